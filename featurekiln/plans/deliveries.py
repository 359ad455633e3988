"""Jobs on delivered CSV files: lines set aside, features, and the way back from a listing to its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.plans.features import run_feature_job
from featurekiln.schema import LISTING_DDL
from featurekiln.sources.delivery_lines import (
    DELIVERY_COLUMNS,
    delivered_listings,
    manifest,
    read_delivery_lines,
    rejected_lines,
)
from featurekiln.sources.tables import checked_broadcast, materialize, new_run_dir, read_table, remove_own_folder


def rejected_csv_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The lines of delivered files that can't be read, each with its reason, stored as a table."""
    run = new_run_dir(spark, "rejected_csv_lines")
    read = read_delivery_lines(read_table(spark, tables_dir, "delivery_lines"))
    read = materialize(read.select("batch_id", "line_no", "reason", "line"), f"{run}/read")
    rejected = rejected_lines(read, read_table(spark, tables_dir, "listing_batches"))
    stored = materialize(rejected, output_path or f"{run}/rejected")
    remove_own_folder(spark, f"{run}/read")
    return stored


def features_from_deliveries(
    spark: SparkSession,
    lines: DataFrame,
    batches: DataFrame,
    fetches: DataFrame,
    resource_lines: DataFrame,
    output_path: str,
    model_dir: str,
    rejected_path: str,
    as_of=None,
) -> DataFrame:
    """The checked feature table of all lines that can be read; the others are stored at ``rejected_path``."""
    staging = new_run_dir(spark, "delivery_features_staging")
    try:
        read = materialize(read_delivery_lines(lines), f"{staging}/lines")
        rejected_lines(read, batches).write.mode("overwrite").parquet(rejected_path)
        listings = delivered_listings(read, batches)
        return run_feature_job(spark, listings, fetches, resource_lines, output_path, model_dir, as_of=as_of)
    finally:
        remove_own_folder(spark, staging)


def delivery_csv_features(spark: SparkSession, tables_dir: str, output_path: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Delivered files turned into the feature table, with models fitted on these files alone."""
    tables = [read_table(spark, tables_dir, name) for name in ("delivery_lines", "listing_batches", "rate_fetches", "resource_lines")]
    run = new_run_dir(spark, "delivery_csv_features")
    return features_from_deliveries(
        spark, *tables, output_path or f"{run}/features", model_dir or f"{run}/models", rejected_path=f"{run}/rejected"
    )


def _comparable(name: str, kind: str) -> Column:
    """A text for each value, equal for equal values; NULL and empty text are equal, and so are all NaN."""
    value = F.col(name)
    if kind == "double":
        value = value + F.lit(0.0)  # makes -0.0 and 0.0 equal
    elif kind == "timestamp":
        value = F.unix_micros(value)
    return F.coalesce(value.cast("string"), F.lit(""))


def _row_digest(types: dict[str, str], places: str) -> Column:
    """A digest of a row's batch and of the columns that its file's header names."""
    named = [F.when(F.get(places, F.lit(i)) > 0, _comparable(name, kind)) for i, (name, kind) in enumerate(types.items())]
    return F.sha2(F.to_json(F.struct(F.col("batch_id"), F.array(*named))), 256)


def source_lines(listings: DataFrame, lines: DataFrame, batches: DataFrame) -> DataFrame:
    """For every different listings row of a delivered file, the numbers of the lines that hold it.

    A file may lack columns, so row and line are compared in the columns that the file's
    header names.  Both sides get one digest of these, which makes an ordinary join of it.
    """
    types = {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(LISTING_DDL) if f.name not in DELIVERY_COLUMNS}
    read = materialize(read_delivery_lines(lines), f"{new_run_dir(lines.sparkSession, 'source_lines')}/lines")
    accepted = read.where("reason is null")
    held = accepted.groupBy("batch_id", _row_digest(types, "places").alias("digest")).agg(F.sort_array(F.collect_list("line_no")).alias("line_nos"))

    files = lines.select("batch_id").distinct().join(accepted.select("batch_id", "places").distinct(), "batch_id", "left")
    delivered = listings.join(checked_broadcast(files), "batch_id")
    counted = delivered.groupBy(*delivered.columns).agg(F.count("*").alias("n_rows")).withColumn("digest", _row_digest(types, "places"))
    rows = counted.select("listing_key", "batch_id", "updated_at", "n_rows", "digest")
    names = checked_broadcast(manifest(batches).select("batch_id", "source_file"))
    return rows.join(held, ["batch_id", "digest"], "left").join(names, "batch_id", "left").select(
        "listing_key", "batch_id", "updated_at", "source_file", "n_rows",
        F.coalesce("line_nos", F.array().cast("array<bigint>")).alias("line_nos"),
    )


def listing_source_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered listing with the lines of the delivery file that hold it."""
    return source_lines(*(read_table(spark, tables_dir, name) for name in ("listings", "delivery_lines", "listing_batches")))


def _changed_columns(types: dict[str, str]) -> Column:
    """The names of those delivered columns in which a line and a row differ; NULL without a row."""
    place = {name: i for i, name in enumerate(types)}
    differing = [
        F.when((F.get("places", F.lit(place[name])) > 0) & (F.get("delivered", F.lit(i)) != F.get("stored", F.lit(i))), name)
        for i, name in enumerate(sorted(types))
    ]
    return F.when(F.col("stored").isNotNull(), F.array_compact(F.array(*differing)))


def lost_lines(listings: DataFrame, lines: DataFrame, batches: DataFrame, restored_path: str) -> DataFrame:
    """The readable lines that no listings row equals, with what became of them.

    A line is ``altered`` if its file's batch has a row of the same listing that no line
    holds; of several such rows the most similar one tells the changed columns.  Other
    lines are ``lost`` and are stored at ``restored_path`` as listings rows.
    """
    types = {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(LISTING_DDL) if f.name not in DELIVERY_COLUMNS}
    run = new_run_dir(lines.sparkSession, "lost_lines")
    read = materialize(read_delivery_lines(lines), f"{run}/lines")
    digest, row = _row_digest(types, "places").alias("digest"), ["batch_id", "digest"]
    accepted = read.where("reason is null").select("*", digest)
    files = checked_broadcast(accepted.select("batch_id", "places").distinct())
    rows = listings.join(files, "batch_id").select("*", digest)
    # Only what differs is compared column by column; the long texts of all other rows stay where they are.
    values = F.array(*(_comparable(name, types[name]) for name in sorted(types)))
    missing = accepted.join(rows.select(*row), row, "left_anti").select("batch_id", "line_no", "listing_key", "places", values.alias("delivered"))
    spare = rows.join(accepted.select(*row), row, "left_anti").dropDuplicates(row).select("batch_id", "listing_key", values.alias("stored"))

    changed = missing.join(spare, ["batch_id", "listing_key"], "left").withColumn("changed", _changed_columns(types))
    nearest = F.min(F.when(F.col("changed").isNotNull(), F.struct(F.size("changed").alias("n"), "changed")))
    found = changed.groupBy("batch_id", "line_no", "listing_key").agg(nearest.alias("nearest"))
    names = checked_broadcast(manifest(batches).select("batch_id", "source_file"))
    result = materialize(found.join(names, "batch_id", "left").select(
        "batch_id", "line_no", "listing_key", "source_file",
        F.when(F.col("nearest").isNull(), "lost").otherwise("altered").alias("status"),
        F.col("nearest.changed").alias("changed_columns"),
    ), f"{run}/found")
    lost = read.join(result.where("status = 'lost'").select("batch_id", "line_no"), ["batch_id", "line_no"], "left_semi")
    delivered_listings(lost, batches).write.mode("overwrite").parquet(restored_path)
    remove_own_folder(lines.sparkSession, f"{run}/lines")
    return result


def lost_delivery_lines(spark: SparkSession, tables_dir: str, restored_path: str | None = None) -> DataFrame:
    """Delivered lines that the listings table lost or altered; lost ones are stored, ready to be added again."""
    tables = [read_table(spark, tables_dir, name) for name in ("listings", "delivery_lines", "listing_batches")]
    return lost_lines(*tables, restored_path or f"{new_run_dir(spark, 'lost_delivery_lines')}/restored")
