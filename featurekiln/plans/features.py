"""The feature job: raw listing lines to an all-numeric table for machine learning.

Steps, in the order that fixes the result:

1. check the input schema against the column roles (stop on a misfit);
2. drop exact repeats, once, and write the distinct rows to the work folder
   so every later pass reads only the columns it needs;
3. load each saved model, or fit the missing ones on the distinct rows and
   save them: category ranks, six list loadings (one aggregate for all
   lists), sparse-attribute components, plus this run's infinity caps;
4. encode in one projection: money to US dollars, label to 0/1, -Infinity
   to -1, ranks, list scores, capped bounds, type-driven gap filling and the
   component scores; then a unique id;
5. write the table, replacing the folder, and return what was written.

Only model-sized values (labels, loadings, caps, rates) reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.functions.fill import fill_by_type, replace_neg_infinity
from featurekiln.functions.parsing import encode_label, parse_decimal
from featurekiln.operators.categories import apply_levels
from featurekiln.operators.cleaning import (
    apply_group_caps,
    apply_infinity_caps,
    caps_per_group,
    drop_repeats,
    fit_infinity_caps,
    text_identity,
    with_row_id,
)
from featurekiln.operators.currency import money_to_usd, money_to_usd_at_arrival, rate_map_literal, rate_table_as_of
from featurekiln.operators.models import save_model
from featurekiln.operators.quality import assert_feature_table, assert_schema, feature_check
from featurekiln.operators.reduction import ListSpec, apply_attribute_components, apply_list_loadings
from featurekiln.plans.categories import default_cutoff, fitted_levels
from featurekiln.plans.lists import fitted_attribute_components, fitted_list_loadings
from featurekiln.schema import ACCEPTED_LABELS, DEFAULT_ROLES, RESPONSE_COLUMN, ListingRoles
from featurekiln.sources import rates as rate_source
from featurekiln.sources import resources
from featurekiln.sources.listing_csv import read_listing_csv
from featurekiln.sources.tables import materialize, new_run_dir, read_table, remove_own_folder

log = logging.getLogger(__name__)


@dataclass
class FeatureModels:
    """Everything fitted once and reused for every later batch."""

    levels: DataFrame
    list_specs: list[ListSpec]
    list_loadings: dict[str, list[float]]
    components: DataFrame
    sparse_attributes: list[str]


def list_specs(roles: ListingRoles, vocabulary: list[int]) -> list[ListSpec]:
    specs = [ListSpec(c, roles.output_name(c), width=w) for c, w in roles.range_lists.items()]
    vocab_spec = ListSpec(roles.vocabulary_list, roles.output_name(roles.vocabulary_list), vocabulary=tuple(vocabulary))
    # Encoder order: the range lists of the feed, the vocabulary list before the renamed room list.
    ordered = [s for s in specs if s.output == s.column] + [vocab_spec] + [s for s in specs if s.output != s.column]
    return ordered


def fit_or_load_models(
    spark: SparkSession,
    fit_rows: DataFrame,
    model_dir: str,
    vocabulary: list[int],
    sparse_attributes: list[str],
    roles: ListingRoles = DEFAULT_ROLES,
) -> FeatureModels:
    """Load saved models from ``model_dir``; fit and save only the missing ones on ``fit_rows``."""
    levels = fitted_levels(spark, fit_rows, f"{model_dir}/category_ranks", roles.categories)
    specs = list_specs(roles, vocabulary)
    loadings = fitted_list_loadings(spark, fit_rows, specs, model_dir)
    filled = fit_rows.select(*sparse_attributes)
    components = fitted_attribute_components(
        spark, filled, sparse_attributes, roles.sparse_components, f"{model_dir}/sparse_components"
    )
    return FeatureModels(levels, specs, loadings, components, sparse_attributes)


def encode(
    df: DataFrame,
    models: FeatureModels,
    money: str,
    fetches: DataFrame,
    as_of=None,
    caps: dict[str, float] | None = None,
    roles: ListingRoles = DEFAULT_ROLES,
    id_offset: int = 0,
) -> DataFrame:
    """Encode distinct listing rows into feature rows.

    ``money`` is ``"as_of"`` (one rate time for all rows), ``"arrival"``
    (rates valid at each row's ``received_at``) or ``"converted"`` (the
    amounts are in US dollars already).  ``caps`` holds the cap
    of each bound; without it, every ``batch_id`` gets caps of its own.
    """
    input_columns = df.columns
    codes = [c for _, c in roles.money_pairs]
    if money == "as_of":
        out = money_to_usd(df, roles.money_pairs, rate_map_literal(rate_table_as_of(fetches, as_of)))
    elif money == "arrival":
        out = money_to_usd_at_arrival(df, fetches, roles.money_pairs)
    else:
        out = df
    has_label = roles.label in input_columns
    if has_label:
        out = out.withColumn(RESPONSE_COLUMN, encode_label(roles.label, ACCEPTED_LABELS)).drop(roles.label)
    out = out.withColumn(roles.lower_bound, replace_neg_infinity(roles.lower_bound))
    out = apply_levels(out, models.levels, list(roles.categories))
    out = apply_list_loadings(out, models.list_specs, models.list_loadings)
    bounds = list(roles.capped_bounds)
    if caps is not None:
        out = apply_infinity_caps(out, caps)
    else:
        out = apply_group_caps(out, caps_per_group(df.select("batch_id", *bounds), bounds, roles.cap_fallback, "batch_id"), bounds, "batch_id")
    out = apply_attribute_components(out, models.components)
    out = with_row_id(out, "id", id_offset)

    encoded = set(roles.categories) | set(roles.list_columns)
    survivors = [
        c for c in input_columns
        if c not in set(codes) | {roles.label} | set(models.sparse_attributes) | encoded
    ]
    types = {f.name: f.dataType for f in out.schema.fields}
    encoded_cols = list(roles.categories) + [s.output for s in models.list_specs]
    pca = [f"pca_{i}" for i in range(1, roles.sparse_components + 1)]
    return out.select(
        *[fill_by_type(c, types[c]) for c in survivors],
        "id",
        *([F.coalesce(F.col(RESPONSE_COLUMN), F.lit(-1)).cast("int").alias(RESPONSE_COLUMN)] if has_label else []),
        *[F.col(c).cast("double").alias(c) for c in encoded_cols],
        *pca,
    )


def report_invalid_labels(rows: DataFrame, roles: ListingRoles = DEFAULT_ROLES) -> int:
    """Log how many labels are neither accepted value (they encode as -1); return the count."""
    if roles.label not in rows.columns:
        return 0
    label = F.col(roles.label)
    n = rows.filter(label.isNotNull() & ~label.isin(*ACCEPTED_LABELS)).count()
    (log.warning if n else log.info)("%d labels are neither %s", n, " nor ".join(ACCEPTED_LABELS))
    return n


def _inputs(spark: SparkSession, tables_dir: str):
    listings = read_table(spark, tables_dir, "listings")
    fetches = read_table(spark, tables_dir, "rate_fetches")
    lines = read_table(spark, tables_dir, "resource_lines")
    return listings, fetches, lines


def distinct_rows(listings: DataFrame, sparse_attributes: list[str], roles: ListingRoles = DEFAULT_ROLES) -> DataFrame:
    """The distinct lines, with free text (long descriptions) reduced to the number it may hold.

    No encoder reads such text, so the staged copy need not carry it.  Lines are told
    apart by the identity of such text, so that only this is shuffled.
    """
    money = {c for pair in roles.money_pairs for c in pair}
    read = money | {roles.label} | set(roles.categories) | set(roles.list_columns) | set(sparse_attributes)
    free = [f.name for f in listings.schema if isinstance(f.dataType, T.StringType) and f.name not in read]
    identities = {f"__text_{c}": text_identity(c) for c in free}
    reduced = listings.withColumns(identities | {c: parse_decimal(c) for c in free})
    return drop_repeats(reduced).drop(*identities)


def run_feature_job(
    spark: SparkSession,
    listings: DataFrame,
    fetches: DataFrame,
    resource_lines: DataFrame,
    output_path: str,
    model_dir: str,
    as_of=None,
    roles: ListingRoles = DEFAULT_ROLES,
    verify: bool = True,
) -> DataFrame:
    """Run the whole feature job and return the written feature table.

    Rerunning with the same ``model_dir`` reuses every saved model and
    fits only missing ones; the output folder is replaced, so an
    interrupted earlier attempt leaves nothing behind.
    """
    sparse = resources.load_sparse_attributes(resource_lines)
    assert_schema(listings.schema, sparse, roles)
    vocab = resources.load_vocabulary(resource_lines)
    as_of = rate_source.latest_snapshot_time(fetches) if as_of is None else as_of
    staging = new_run_dir(spark, "feature_job_staging")
    try:
        distinct = materialize(distinct_rows(listings, sparse, roles), f"{staging}/distinct_rows")
        report_invalid_labels(distinct, roles)
        models = fit_or_load_models(spark, distinct, model_dir, vocab, sparse, roles)
        bounds = list(roles.capped_bounds)
        caps = save_model(fit_infinity_caps(distinct.select(*bounds), bounds, roles.cap_fallback), f"{model_dir}/infinity_caps")
        caps = {r["column_name"]: float(r["cap"]) for r in caps.collect()}
        features = encode(distinct, models, "as_of", fetches, as_of=as_of, caps=caps, roles=roles)
        features.write.mode("overwrite").parquet(output_path)
    finally:
        remove_own_folder(spark, staging)
    written = spark.read.parquet(output_path)
    if verify:
        assert_feature_table(feature_check(written))
    return written


def features_from_csv(
    spark: SparkSession,
    csv_path: str,
    fetches: DataFrame,
    resource_lines: DataFrame,
    output_path: str,
    model_dir: str,
    rejected_path: str,
    as_of=None,
) -> DataFrame:
    """Delivered CSV files to the checked feature table, in one call.

    Lines that do not fit the listing schema are written to ``rejected_path``
    with their file; all others become feature rows at ``output_path``.
    Empty fields are NULL.
    """
    staging = new_run_dir(spark, "csv_delivery")
    try:
        listings, rejected = read_listing_csv(spark, csv_path, staging=staging)
        rejected.write.mode("overwrite").parquet(rejected_path)
        return run_feature_job(spark, listings, fetches, resource_lines, output_path, model_dir, as_of=as_of)
    finally:
        remove_own_folder(spark, staging)


def listing_features(spark: SparkSession, tables_dir: str, as_of=None, output_path: str | None = None, model_dir: str | None = None) -> DataFrame:
    """All raw listing lines to one numeric feature row per distinct line, written and returned."""
    listings, fetches, lines = _inputs(spark, tables_dir)
    run = new_run_dir(spark, "listing_features")
    return run_feature_job(
        spark, listings, fetches, lines, output_path or f"{run}/features", model_dir or f"{run}/models", as_of=as_of
    )


def listing_features_rerun(spark: SparkSession, tables_dir: str, output_path: str, model_dir: str, as_of=None) -> DataFrame:
    """Rerun the feature job into existing folders: saved models are reused, the output is replaced."""
    listings, fetches, lines = _inputs(spark, tables_dir)
    return run_feature_job(spark, listings, fetches, lines, output_path, model_dir, as_of=as_of)


def feature_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the feature table: numeric or not, NULL count and non-finite count.

    The job fails if a numeric column holds NULL.
    """
    listings, fetches, lines = _inputs(spark, tables_dir)
    run = new_run_dir(spark, "feature_table_check")
    features = run_feature_job(spark, listings, fetches, lines, f"{run}/features", f"{run}/models")
    return feature_check(features)


def listing_prices_usd(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Smallest useful slice of the feature job: USD total price, country rank, one security score."""
    listings, fetches, _ = _inputs(spark, tables_dir)
    as_of = rate_source.latest_snapshot_time(fetches) if as_of is None else as_of
    run = new_run_dir(spark, "listing_prices_usd")
    distinct = drop_repeats(listings).select(
        "listing_key", "provided_total_price", "id_ISO_4217_provided_total_price", "id_ISO_3166_1", "list_security"
    )
    distinct = materialize(distinct, f"{run}/distinct_rows")
    levels = fitted_levels(spark, distinct, f"{run}/models/category_ranks", ("id_ISO_3166_1",))
    spec = ListSpec("list_security", "list_security", width=12)
    loadings = fitted_list_loadings(spark, distinct, [spec], f"{run}/models")
    rate_map = rate_map_literal(rate_table_as_of(fetches, as_of))
    out = money_to_usd(distinct, [("provided_total_price", "id_ISO_4217_provided_total_price")], rate_map)
    out = apply_levels(out, levels, ["id_ISO_3166_1"])
    out = apply_list_loadings(out, [spec], loadings)
    return out.select(
        "listing_key",
        F.coalesce(F.col("provided_total_price"), F.lit(-1.0)).alias("provided_total_price"),
        "id_ISO_3166_1",
        "list_security",
    )


def completed_batches(spark: SparkSession, output_root: str) -> DataFrame | None:
    from featurekiln.operators.models import load_model

    return load_model(spark, f"{output_root}/_complete_batches")


def score_new_batches(
    spark: SparkSession,
    listings: DataFrame,
    fetches: DataFrame,
    resource_lines: DataFrame,
    cutoff,
    output_root: str,
    model_dir: str,
    roles: ListingRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Encode batches received at or after ``cutoff`` with models fitted once on earlier rows.

    Each batch lands in its own folder ``batch_id=<id>`` under
    ``output_root``.  Batches recorded as complete are skipped; the rest are
    (re)written with dynamic partition overwrite, so a batch folder left
    half-written by a stopped run is replaced, never appended to.
    """
    sparse = resources.load_sparse_attributes(resource_lines)
    assert_schema(listings.schema, sparse, roles)
    vocab = resources.load_vocabulary(resource_lines)
    cut = F.lit(cutoff).cast("timestamp")
    staging = new_run_dir(spark, "new_batch_staging")
    try:
        distinct = materialize(distinct_rows(listings, sparse, roles), f"{staging}/distinct_rows")
        models = fit_or_load_models(spark, distinct.filter(F.col("received_at") < cut), model_dir, vocab, sparse, roles)
        score = distinct.filter(F.col("received_at") >= cut)
        done = completed_batches(spark, output_root)
        offset = 0
        if done is not None:
            score = score.join(F.broadcast(done.select("batch_id").distinct()), "batch_id", "left_anti")
            prev = spark.read.parquet(output_root).agg(F.max("id").alias("m")).collect()[0]["m"]
            offset = 0 if prev is None else int(prev) + 1
        # Each batch folder gets few files, and a large batch is split over several tasks.
        batches = score.select("batch_id").distinct()
        features = encode(score.hint("rebalance", "batch_id"), models, "arrival", fetches, roles=roles, id_offset=offset)
        features.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output_root)
        batches.write.mode("append").parquet(f"{output_root}/_complete_batches")
    finally:
        remove_own_folder(spark, staging)
    return read_batch_features(spark, output_root)


FEATURE_COLUMNS = (
    "listing_key", "batch_id", "received_at", "updated_at", "agency_id", "financial_prix_net_vendeur",
    "financial_realtor_fees", "provided_total_price", "financial_seller_realtor_fees", "financial_buyer_realtor_fees",
    "selling_price_excl", "financial_key_money", "rent_range_high", "total_price_min", "surf_max", "surf_terrain_max",
    "right_to_the_lease_plus_key_money_max", "surf_rdc_max", "surf_vente_max", "has_lift", "bedrooms", "floor_text",
    "description", "id", "response", "id_ISO_3166_1", "mandate_origin", "bien_list_lois", "list_security",
    "list_proximities", "list_views", "list_equipment", "room_list", "pca_1", "pca_2", "pca_3", "pca_4", "pca_5",
)


def read_batch_features(spark: SparkSession, output_root: str) -> DataFrame:
    """All complete batch folders as one table, columns in feature-table order."""
    df = spark.read.parquet(output_root).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    df = df.join(completed_batches(spark, output_root).select("batch_id").distinct(), "batch_id", "left_semi")
    return df.select(*[c for c in FEATURE_COLUMNS if c in df.columns])


def new_batch_features(
    spark: SparkSession, tables_dir: str, cutoff=None, output_root: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Later delivery batches encoded with models fitted on earlier ones; one folder per batch."""
    listings, fetches, lines = _inputs(spark, tables_dir)
    cutoff = default_cutoff(listings) if cutoff is None else cutoff
    run = new_run_dir(spark, "new_batch_features")
    return score_new_batches(
        spark, listings, fetches, lines, cutoff, output_root or f"{run}/batches", model_dir or f"{run}/models"
    )
