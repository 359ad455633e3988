"""Jobs on the models themselves: refits through time, what each was fitted with, and drift since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.functions.fill import is_finite, utc_day
from featurekiln.operators.categories import label_rows, levels_from_counts
from featurekiln.operators.currency import money_to_usd_at_arrival
from featurekiln.operators.models import load_model, params_json, record_fit, save_model, with_params
from featurekiln.operators.quality import assert_schema
from featurekiln.operators.reduction import (
    ListSpec,
    attribute_moments,
    components_from_moments,
    list_cooccurrence_by,
    loadings_from_counts,
)
from featurekiln.plans.categories import default_cutoff
from featurekiln.plans.features import FEATURE_COLUMNS, distinct_rows, encode, fit_or_load_models, list_specs, listing_features
from featurekiln.schema import DEFAULT_ROLES, RESPONSE_COLUMN, ListingRoles
from featurekiln.sources import resources
from featurekiln.sources.tables import materialize, new_run_dir, read_table, remove_own_folder, work_root

MIN_FIT_ROWS = 100
#: Feature columns that name a row instead of describing it.
NOT_FEATURES = ("listing_key", "batch_id", "agency_id", "id", RESPONSE_COLUMN)
#: Types of the feature table's columns other than double.
FEATURE_TYPES = {
    **dict.fromkeys(("listing_key", "batch_id", "agency_id", "id"), "bigint"), **dict.fromkeys(("has_lift", "bedrooms", "response"), "int"),
    **dict.fromkeys(("received_at", "updated_at", "fitted_before"), "timestamp"),
}
#: Ids of one quarter; more than its tasks can give out.
IDS_PER_QUARTER = 1 << 54


def quarter_of(time: str) -> Column:
    """First day of the calendar quarter, in UTC."""
    return F.trunc(utc_day(time), "quarter")


def _midnight(day: dt.date) -> Column:
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86_400))


def fit_quarters(
    rows: DataFrame, quarters: list[dt.date], model_dir: str, specs: list[ListSpec], sparse: list[str], roles: ListingRoles
) -> None:
    """Fit and save the models of each of ``quarters`` on all rows received before it.

    All that the fits need are counts, sums and maxima, which add up.  So each is taken once
    for every quarter of ``rows``, and a quarter's models come from the sums of those before.
    """
    spark = rows.sparkSession
    categories, bounds = list(roles.categories), list(roles.capped_bounds)
    work_root(spark)
    lists = list_cooccurrence_by(rows, specs, "quarter")
    moments = attribute_moments(rows, sparse, "quarter")
    largest = [F.max(F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double"))).alias(c) for c in bounds]
    maxima = {r["quarter"]: r for r in rows.groupBy("quarter").agg(*largest).collect()}

    later = F.explode(F.filter(F.array(*map(F.lit, quarters)), lambda quarter: quarter > F.col("quarter"))).alias("fitted")
    counts = label_rows(rows, categories, "quarter").select(later, "column_name", "label", "n_rows")
    named = F.concat(F.col("fitted").cast("string"), F.lit(" "), "column_name").alias("column_name")
    counts = counts.groupBy(named, "label").agg(F.sum("n_rows").alias("n_rows")).checkpoint()
    levels = levels_from_counts(counts, [f"{quarter} {c}" for quarter in quarters for c in categories]).checkpoint()

    for quarter in quarters:
        before = [q for q in lists if q < quarter]
        fit_rows, folder = rows.where(F.col("quarter") < F.lit(quarter)), f"{model_dir}/{quarter}"
        record_fit(f"{folder}/category_ranks", [f"encode_list_{c}" for c in categories], fit_rows)
        own = levels.where(F.col("column_name").startswith(f"{quarter} "))
        own = own.withColumn("column_name", F.substring("column_name", len(f"{quarter} ") + 1, 1 << 30))
        save_model(with_params(own, params_json(columns=categories)), f"{folder}/category_ranks")

        record_fit(f"{folder}/list_loadings", [f"pca_{spec.output}" for spec in specs], fit_rows)
        summed = {spec.output: sum(lists[q][1][spec.output] for q in before) for spec in specs}
        loadings = loadings_from_counts(spark, specs, sum(lists[q][0] for q in before), summed)
        loadings.coalesce(1).write.mode("overwrite").partitionBy("column_name").parquet(f"{folder}/list_loadings")

        record_fit(f"{folder}/sparse_components", ["pca_main"], fit_rows)
        merged = moments[before[0]]
        for q in before[1:]:
            merged = merged.merged(moments[q])
        save_model(components_from_moments(spark, sparse, roles.sparse_components, merged), f"{folder}/sparse_components")

        caps = []
        for c in bounds:
            finite = [maxima[q][c] for q in before if maxima[q][c] is not None]
            caps.append((c, 3.0 * (max(finite) if finite else roles.cap_fallback) + 1.0))
        # The caps are saved last, so a folder that has them is complete.
        save_model(spark.createDataFrame(caps, "column_name string, cap double"), f"{folder}/infinity_caps")


def encode_walk_forward(
    spark: SparkSession,
    listings: DataFrame,
    fetches: DataFrame,
    resource_lines: DataFrame,
    output_root: str,
    model_dir: str,
    min_fit_rows: int = MIN_FIT_ROWS,
    refit: bool = False,
    roles: ListingRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Every quarter's rows encoded with models and caps fitted on all rows received before it.

    Each quarter has its own folder of models and of features.  Quarters with complete
    saved models are not fitted again unless ``refit`` is set.  Quarters with fewer than
    ``min_fit_rows`` rows before them are left out; if that leaves none, the table is empty.
    """
    sparse = resources.load_sparse_attributes(resource_lines)
    assert_schema(listings.schema, sparse, roles)
    vocabulary = resources.load_vocabulary(resource_lines)
    staging = new_run_dir(spark, "walk_forward_staging")
    try:
        distinct = distinct_rows(listings, sparse, roles).withColumn("quarter", quarter_of("received_at"))
        distinct = materialize(distinct, f"{staging}/distinct_rows")
        sizes = {r["quarter"]: r["count"] for r in distinct.groupBy("quarter").count().collect()}
        quarters = [q for q in sorted(sizes) if sum(n for before, n in sizes.items() if before < q) >= min_fit_rows]
        if not quarters:
            return spark.createDataFrame([], ", ".join(f"{c} {FEATURE_TYPES.get(c, 'double')}" for c in (*FEATURE_COLUMNS, "fitted_before")))
        new = [q for q in quarters if refit or load_model(spark, f"{model_dir}/{q}/infinity_caps") is None]
        if new:
            fit_quarters(distinct, new, model_dir, list_specs(roles, vocabulary), sparse, roles)

        chosen = distinct.where(F.col("quarter") >= F.lit(quarters[0]))
        converted = materialize(money_to_usd_at_arrival(chosen, fetches, roles.money_pairs), f"{staging}/converted")
        for number, quarter in enumerate(quarters):
            folder = f"{model_dir}/{quarter}"
            models = fit_or_load_models(spark, distinct.where(F.col("quarter") < F.lit(quarter)), folder, vocabulary, sparse, roles)
            caps = {r["column_name"]: r["cap"] for r in spark.read.parquet(f"{folder}/infinity_caps").collect()}
            own = converted.where(F.col("quarter") == F.lit(quarter)).drop("quarter")
            features = encode(own, models, "converted", fetches, caps=caps, roles=roles, id_offset=number * IDS_PER_QUARTER)
            features.withColumn("fitted_before", _midnight(quarter)).write.mode("overwrite").parquet(f"{output_root}/{quarter}")
    finally:
        remove_own_folder(spark, staging)
    written = spark.read.parquet(*(f"{output_root}/{quarter}" for quarter in quarters))
    return written.select(*[c for c in FEATURE_COLUMNS if c in written.columns], "fitted_before")


def _job_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in ("listings", "rate_fetches", "resource_lines")]


def walk_forward_features(
    spark: SparkSession, tables_dir: str, min_fit_rows: int = MIN_FIT_ROWS, output_root: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """A feature history without a look ahead: each quarter encoded with what was known before it."""
    run = new_run_dir(spark, "walk_forward_features")
    return encode_walk_forward(
        spark, *_job_tables(spark, tables_dir), output_root or f"{run}/features", model_dir or f"{run}/models", min_fit_rows
    )


def saved_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """One row for each model saved in a folder: what it reads, how wide it is, and when it was fitted on how many rows."""
    texts = lambda order, text: F.transform(F.sort_array(F.collect_list(F.struct(order, text))), lambda pair: pair[text].cast("string"))
    labels = F.filter(F.sort_array(F.collect_list(F.struct("index", "label"))), lambda pair: pair["label"].isNotNull())
    ranks = spark.read.parquet(f"{model_dir}/category_ranks").groupBy("column_name").agg(labels.alias("labels")).select(
        F.concat(F.lit("encode_list_"), "column_name").alias("model"), F.array("column_name").alias("input_columns"),
        F.size("labels").alias("width"), F.lit(None).cast("int").alias("k"), F.col("labels.label").alias("vocabulary"),
    )
    by_vocabulary = F.get_json_object(F.first("params"), "$.width").isNull()
    lists = spark.read.parquet(f"{model_dir}/list_loadings").groupBy("column_name").agg(
        F.count("*").cast("int").alias("width"), F.when(by_vocabulary, texts("slot", "code")).alias("vocabulary"),
    ).select(
        F.concat(F.lit("pca_"), "column_name").alias("model"), F.array("column_name").alias("input_columns"),
        "width", F.lit(1).alias("k"), "vocabulary",
    )
    columns = F.from_json(F.get_json_object(F.first("params"), "$.columns"), "array<string>")
    main = spark.read.parquet(f"{model_dir}/sparse_components").agg(columns.alias("input_columns"), F.max("component").alias("k")).select(
        F.lit("pca_main").alias("model"), "input_columns", F.size("input_columns").alias("width"), "k",
        F.lit(None).cast("array<string>").alias("vocabulary"),
    )
    fits = [spark.read.parquet(f"{model_dir}/{name}_fits") for name in ("category_ranks", "list_loadings", "sparse_components")]
    facts = fits[0].unionByName(fits[1]).unionByName(fits[2])
    return ranks.unionByName(lists).unionByName(main).join(facts, "model").select(
        "model", "input_columns", "width", "k", "vocabulary", "fitted_rows", "fitted_at"
    )


def model_registry_report(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The models that a run of the feature job saves, read back from their folder."""
    model_dir = model_dir or f"{new_run_dir(spark, 'model_registry')}/models"
    listing_features(spark, tables_dir, model_dir=model_dir)
    return saved_models(spark, model_dir)


def feature_names(features: DataFrame) -> list[str]:
    """The numeric columns that describe a row."""
    return [f.name for f in features.schema if isinstance(f.dataType, T.NumericType) and f.name not in NOT_FEATURES]


def drift_by_batch(features: DataFrame, cutoff) -> DataFrame:
    """Mean and spread of every feature in each batch received from ``cutoff`` on, against all rows before it.

    One pass gives count, mean and variance of every column and batch; those of the earlier
    batches are then merged.
    """
    names = feature_names(features)
    facts = []
    for name in names:
        x = F.col(name).cast("double")
        finite = F.when(is_finite(x), x)
        facts.append(F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count(finite).alias("n"),
            F.avg(finite).alias("mean"), F.var_pop(finite).alias("variance"),
        ))
    later = F.col("received_at") >= F.lit(cutoff).cast("timestamp")
    stats = features.groupBy("batch_id", later.alias("later")).agg(F.array(*facts).alias("facts"))
    stats = materialize(stats.select("batch_id", "later", F.inline("facts")), f"{new_run_dir(features.sparkSession, 'drift')}/statistics")

    fitted = stats.where("not later")
    centre = fitted.groupBy("column_name").agg((F.sum(F.col("n") * F.col("mean")) / F.sum(F.when(F.col("n") > 0, F.col("n")))).alias("fit_mean"))
    apart = F.col("n") * (F.col("variance") + F.pow(F.col("mean") - F.col("fit_mean"), 2))
    spread = fitted.join(centre, "column_name").groupBy("column_name", "fit_mean").agg(F.sum(apart).alias("squares"), F.sum("n").alias("fit_n"))
    sample = lambda squares, n: F.when(n > 1, F.sqrt(squares / (n - 1)))
    both = stats.where("later").join(spread, "column_name", "left").select(
        "batch_id", "column_name", "n_rows", (F.col("n_rows") - F.col("n")).alias("n_nonfinite"), "mean",
        sample(F.col("variance") * F.col("n"), F.col("n")).alias("stddev"), "fit_mean",
        sample(F.col("squares"), F.col("fit_n")).alias("fit_stddev"),
    )
    unit = F.nullif("fit_stddev", F.lit(0.0))
    return both.withColumn("mean_shift", (F.col("mean") - F.col("fit_mean")) / unit).withColumn("spread_ratio", F.col("stddev") / unit)


def feature_drift_by_batch(spark: SparkSession, tables_dir: str, cutoff=None, model_dir: str | None = None) -> DataFrame:
    """How far later batches' features have moved from the rows that the models were fitted on."""
    listings, fetches, lines = _job_tables(spark, tables_dir)
    cutoff = default_cutoff(listings) if cutoff is None else cutoff
    run = new_run_dir(spark, "feature_drift_by_batch")
    sparse, vocabulary = resources.load_sparse_attributes(lines), resources.load_vocabulary(lines)
    distinct = materialize(distinct_rows(listings, sparse), f"{run}/distinct_rows")
    earlier = distinct.where(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    models = fit_or_load_models(spark, earlier, model_dir or f"{run}/models", vocabulary, sparse)
    drift = drift_by_batch(encode(distinct, models, "arrival", fetches), cutoff)
    remove_own_folder(spark, f"{run}/distinct_rows")
    return drift
