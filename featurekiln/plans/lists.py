"""Code-list jobs: parsing, multi-hot vectors, list quality and PCA reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.parsing import multi_hot_range_text as range_vector
from featurekiln.functions.parsing import multi_hot_vocabulary as vocabulary_vector
from featurekiln.functions.parsing import parse_code_list
from featurekiln.operators.cleaning import drop_repeats
from featurekiln.operators.models import check_params, load_model, record_fit, save_model
from featurekiln.operators.reduction import (
    ListSpec,
    apply_attribute_components,
    apply_list_loadings,
    fit_attribute_components,
    fit_list_loadings,
    loadings_by_column,
)
from featurekiln.schema import RANGE_LISTS, RENAMES, SPARSE_COMPONENTS, VOCABULARY_LIST
from featurekiln.sources import resources
from featurekiln.sources.tables import new_run_dir, read_table

LIST_COLUMNS = (*RANGE_LISTS, VOCABULARY_LIST)
PARSE_ORDER = ("bien_list_lois", "list_security", "list_proximities", "list_views", "list_equipment", "list_rooms")


def _listings(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def vocabulary(spark: SparkSession, tables_dir: str) -> list[int]:
    return resources.load_vocabulary(read_table(spark, tables_dir, "resource_lines"))


def sparse_attributes(spark: SparkSession, tables_dir: str) -> list[str]:
    return resources.load_sparse_attributes(read_table(spark, tables_dir, "resource_lines"))


def range_specs(renamed: bool = False) -> list[ListSpec]:
    return [ListSpec(c, RENAMES.get(c, c) if renamed else c, width=w) for c, w in RANGE_LISTS.items()]


def vocabulary_spec(vocab: list[int]) -> ListSpec:
    return ListSpec(VOCABULARY_LIST, VOCABULARY_LIST, vocabulary=tuple(vocab))


def vocabulary_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equipment vocabulary as ordered ``(position, code)`` slots; an empty vocabulary is an error."""
    lines = read_table(spark, tables_dir, "resource_lines")
    resources.load_vocabulary(lines)
    return resources.vocabulary_table(lines)


def sparse_attribute_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse-attribute column names, in position order."""
    return resources.sparse_attribute_table(read_table(spark, tables_dir, "resource_lines"))


def code_list_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each list text parsed into integer codes, bad tokens kept as NULL elements."""
    df = _listings(spark, tables_dir)
    return df.select("listing_key", "batch_id", *[parse_code_list(c).alias(c) for c in PARSE_ORDER])


def multi_hot_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each range-coded list as a fixed-width 0/1 vector."""
    df = _listings(spark, tables_dir)
    return df.select("listing_key", "batch_id", *[range_vector(c, w).alias(c) for c, w in RANGE_LISTS.items()])


def multi_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equipment list as a 0/1 vector over the vocabulary slots."""
    vocab = vocabulary(spark, tables_dir)
    df = _listings(spark, tables_dir)
    return df.select("listing_key", "batch_id", vocabulary_vector(parse_code_list(VOCABULARY_LIST), vocab).alias(VOCABULARY_LIST))


def _in_encoding(column: str, code: F.Column, vocab: list[int]) -> F.Column:
    if column in RANGE_LISTS:
        return (code >= 0) & (code < RANGE_LISTS[column])
    return code.isin(*vocab) if vocab else F.lit(False)


def list_text_counts(df: DataFrame, columns=PARSE_ORDER) -> DataFrame:
    """``(column_name, text, n)``: how many rows carry each raw text of each list column.

    List texts repeat heavily, so the reports below parse each distinct
    text once instead of once per row; the grouped count merges repeats
    inside each task before the shuffle.
    """
    parts = [df.select(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))


def _in_encoding_any(column: F.Column, code: F.Column, vocab: list[int]) -> F.Column:
    out = F.lit(False)
    for c in PARSE_ORDER:
        out = F.when(column == c, _in_encoding(c, code, vocab)).otherwise(out)
    return out


def list_code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying each code of each list, including codes the encoder ignores."""
    vocab = vocabulary(spark, tables_dir)
    texts = list_text_counts(_listings(spark, tables_dir))
    codes = texts.select(
        "column_name", "n", F.explode(F.array_distinct(F.filter(parse_code_list("text"), lambda x: x.isNotNull()))).alias("code")
    )
    counts = codes.groupBy("column_name", "code").agg(F.sum("n").alias("n_rows"))
    return counts.withColumn("in_encoding", _in_encoding_any(F.col("column_name"), F.col("code"), vocab))


def _outside(vocab: list[int]):
    return lambda x: ~_in_encoding_any(F.col("column_name"), x, vocab)


def code_list_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list column: NULL, empty, malformed, out-of-range and repeating texts, and clean ones."""
    vocab = vocabulary(spark, tables_dir)
    texts = list_text_counts(_listings(spark, tables_dir))
    parsed = texts.select("column_name", "text", "n", parse_code_list("text").alias("p"))
    codes = F.filter("p", lambda x: x.isNotNull())
    has_null = F.exists("p", lambda x: x.isNull())
    empty = (F.size("p") == 1) & has_null
    out_of_range = F.exists(codes, _outside(vocab))
    repeated = F.size(F.array_distinct(codes)) < F.size(codes)
    flags = parsed.select(
        "column_name",
        "n",
        F.col("text").isNull().alias("is_null"),
        F.coalesce(empty, F.lit(False)).alias("is_empty"),
        F.coalesce(has_null & ~empty, F.lit(False)).alias("bad"),
        F.coalesce(out_of_range, F.lit(False)).alias("oor"),
        F.coalesce(repeated, F.lit(False)).alias("rep"),
    )

    def weighted(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    return flags.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        weighted(F.col("is_null")).alias("n_null"),
        weighted(F.col("is_empty")).alias("n_empty"),
        weighted(F.col("bad")).alias("n_bad_token"),
        weighted(F.col("oor")).alias("n_out_of_range"),
        weighted(F.col("rep")).alias("n_repeated"),
        weighted(~F.col("is_null") & ~F.col("is_empty") & ~F.col("bad") & ~F.col("oor") & ~F.col("rep")).alias("n_clean"),
    ).select("column_name", *[F.col(c).cast("bigint") for c in ("n_rows", "n_null", "n_empty", "n_bad_token", "n_out_of_range", "n_repeated", "n_clean")])


def fitted_list_loadings(spark: SparkSession, rows: DataFrame, specs: list[ListSpec], model_dir: str) -> dict[str, list[float]]:
    """Per list, the saved loadings, or a fit of all missing lists in one pass, saved.

    All lists share one model table under ``<model_dir>/list_loadings``,
    one folder per list (``column_name=<list>``), so reuse is one read and
    a fit is one write whatever the number of lists.  A list that a stopped
    run saved in part is fitted again and replaced.
    """
    path = f"{model_dir}/list_loadings"
    saved = load_model(spark, path)
    out: dict[str, list[float]] = {}
    missing = []
    for spec in specs:
        if saved is not None:
            mine = saved.filter(F.col("column_name") == spec.output)
            check_params(mine, spec.params(), f"list {spec.output}")
            if mine.select("slot").distinct().count() == spec.size:
                out.update(loadings_by_column(mine))
                continue
        missing.append(spec)
    if missing:
        record_fit(path, [f"pca_{spec.output}" for spec in missing], rows)
        fitted = fit_list_loadings(rows, missing)
        replace = fitted.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        replace.partitionBy("column_name").parquet(path)
        out.update(loadings_by_column(fitted))
    return out


def code_list_reduce_range(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each range-coded list reduced to its first-component score, fitted on the same rows."""
    df = _listings(spark, tables_dir).select("listing_key", "batch_id", *RANGE_LISTS)
    specs = range_specs()
    loadings = fitted_list_loadings(spark, df, specs, model_dir or new_run_dir(spark, "code_list_reduce_range"))
    return apply_list_loadings(df, specs, loadings)


def code_list_reduce_vocabulary(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The equipment list reduced to its first-component score through the vocabulary slots."""
    specs = [vocabulary_spec(vocabulary(spark, tables_dir))]
    df = _listings(spark, tables_dir).select("listing_key", "batch_id", VOCABULARY_LIST)
    loadings = fitted_list_loadings(spark, df, specs, model_dir or new_run_dir(spark, "code_list_reduce_vocabulary"))
    return apply_list_loadings(df, specs, loadings)


def list_pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted first-component loadings of all six list encoders, on distinct rows."""
    specs = range_specs(renamed=True) + [vocabulary_spec(vocabulary(spark, tables_dir))]
    rows = drop_repeats(_listings(spark, tables_dir))
    return fit_list_loadings(rows, specs).drop("params")


def sparse_attribute_pca(spark: SparkSession, tables_dir: str, k: int = SPARSE_COMPONENTS, model_dir: str | None = None) -> DataFrame:
    """Sparse attributes (gaps filled with -1) replaced by k principal-component scores."""
    names = sparse_attributes(spark, tables_dir)
    df = _listings(spark, tables_dir).select("listing_key", "batch_id", *names)
    path = model_dir or new_run_dir(spark, "sparse_attribute_pca")
    comps = fitted_attribute_components(spark, df, names, k, path)
    return apply_attribute_components(df, comps)


def fitted_attribute_components(spark: SparkSession, rows: DataFrame, names: list[str], k: int, path: str) -> DataFrame:
    from featurekiln.operators.models import params_json

    saved = load_model(spark, path)
    if saved is not None:
        check_params(saved, params_json(columns=list(names), k=k), "sparse attribute")
        return saved
    record_fit(path, ["pca_main"], rows)
    return save_model(fit_attribute_components(rows, names, k), path)


def sparse_pca_loadings(spark: SparkSession, tables_dir: str, k: int = SPARSE_COMPONENTS) -> DataFrame:
    """The k fitted attribute components with loadings and explained variance, on distinct rows."""
    names = sparse_attributes(spark, tables_dir)
    rows = drop_repeats(_listings(spark, tables_dir))
    return fit_attribute_components(rows, names, k).drop("params")


# Reference SQL (DuckDB, tables as views) for the jobs above.

_TRIM = "regexp_replace({t}, '^\\s+|\\s+$', '', 'g')"


def parsed_list_sql(c: str) -> str:
    """The code-list parser in DuckDB SQL: inner text split on ',', tokens to int or NULL."""
    tok = _TRIM.format(t="t")
    return (
        f"list_transform(string_split(CASE WHEN {c} IS NULL THEN NULL WHEN length({c}) >= 2 THEN substring({c}, 2, length({c}) - 2) ELSE '' END, ','), "
        f"lambda t: CASE WHEN regexp_matches({tok}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
        f"THEN TRY_CAST(regexp_extract({tok}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
    )


_VOCAB_CTE = """vlines AS (SELECT DISTINCT line_no, line FROM resource_lines WHERE resource = 'equipment_type_array.csv'),
vfirst AS (SELECT arg_min(line, line_no) AS line FROM vlines WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''),
ventries AS (SELECT regexp_replace(unnest(string_split(line, ',')), '^\\s+|\\s+$', '', 'g') AS entry,
                    generate_subscripts(string_split(line, ','), 1) AS raw_pos FROM vfirst),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY raw_pos) - 1 AS INTEGER) AS position, CAST(entry AS INTEGER) AS code
          FROM ventries WHERE entry <> '')"""

VOCABULARY_SQL = "WITH " + _VOCAB_CTE + "\nSELECT position, code FROM vocab"

SPARSE_ATTRIBUTES_SQL = """
WITH s AS (SELECT DISTINCT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS column_name
           FROM resource_lines WHERE resource = 'value_sparse_attribute.txt'),
f AS (SELECT column_name, min(line_no) AS line_no FROM s WHERE column_name <> '' GROUP BY column_name)
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS position, column_name FROM f
"""

PARSED_LISTS_SQL = (
    "SELECT listing_key, batch_id, "
    + ", ".join(f"{parsed_list_sql(c)} AS {c}" for c in PARSE_ORDER)
    + " FROM listings"
)

MULTI_HOT_RANGE_SQL = (
    "SELECT listing_key, batch_id, "
    + ", ".join(
        f"list_transform(range(0, {w}), lambda i: CASE WHEN coalesce(list_contains({parsed_list_sql(c)}, CAST(i AS INTEGER)), false) "
        f"THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS {c}"
        for c, w in RANGE_LISTS.items()
    )
    + " FROM listings"
)

MULTI_HOT_VOCABULARY_SQL = "WITH " + _VOCAB_CTE + f""",
firsts AS (SELECT position, code, position = min(position) OVER (PARTITION BY code) AS is_first FROM vocab),
slots AS (SELECT list(CASE WHEN is_first THEN code END ORDER BY position) AS codes FROM firsts)
SELECT l.listing_key, l.batch_id,
       list_transform(slots.codes, lambda v: CASE WHEN v IS NOT NULL
                                             AND coalesce(list_contains({parsed_list_sql('l.list_equipment')}, v), false)
                                        THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS list_equipment
FROM listings l, slots
"""

LIST_CODE_FREQUENCY_SQL = "WITH " + _VOCAB_CTE + ",\ncodes AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, unnest(list_distinct(list_filter({parsed_list_sql(c)}, lambda x: x IS NOT NULL))) AS code FROM listings"
    for c in PARSE_ORDER
) + ")\nSELECT column_name, code, count(*) AS n_rows, CASE column_name " + " ".join(
    f"WHEN '{c}' THEN code >= 0 AND code < {w}" for c, w in RANGE_LISTS.items()
) + " ELSE code IN (SELECT code FROM vocab) END AS in_encoding\nFROM codes GROUP BY column_name, code"


def _quality_sql(c: str) -> str:
    p = parsed_list_sql(c)
    codes = f"list_filter({p}, lambda x: x IS NOT NULL)"
    has_null = f"(len(list_filter({p}, lambda x: x IS NULL)) > 0)"
    empty = f"(len({p}) = 1 AND {has_null})"
    if c in RANGE_LISTS:
        oor = f"(len(list_filter({codes}, lambda x: x < 0 OR x >= {RANGE_LISTS[c]})) > 0)"
    else:
        oor = f"(len(list_filter({codes}, lambda x: NOT list_contains(vl.codes, x))) > 0)"
    rep = f"(len(list_distinct({codes})) < len({codes}))"
    return f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {empty}) AS n_empty, count(*) FILTER (WHERE {has_null} AND NOT {empty}) AS n_bad_token,
       count(*) FILTER (WHERE {oor}) AS n_out_of_range, count(*) FILTER (WHERE {rep}) AS n_repeated,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {has_null} AND NOT {oor} AND NOT {rep}) AS n_clean
FROM listings, vl"""


CODE_LIST_QUALITY_SQL = (
    "WITH " + _VOCAB_CTE + ", vl AS (SELECT list(code) AS codes FROM vocab)\n"
    + "\nUNION ALL\n".join(_quality_sql(c) for c in PARSE_ORDER)
)
