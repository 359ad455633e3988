"""Text lists and free text of listings reduced to numbers through the values that they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.parsing import strip_space
from featurekiln.operators.cleaning import drop_repeats
from featurekiln.operators.models import load_model, save_model
from featurekiln.operators.value_sets import fit_value_components, value_scores
from featurekiln.sources.delivery_lines import read_delivery_lines
from featurekiln.sources.tables import materialize, new_run_dir, read_table

TEXT_COMPONENTS = 5


def list_values(text: Column) -> Column:
    """The different texts of a list such as ``[sea view,quiet]``: its brackets dropped, white space around values removed."""
    inner = text.substr(F.lit(2), F.length(text) - 2)
    values = F.filter(F.transform(F.split(inner, ","), strip_space), lambda value: value != "")
    return F.coalesce(F.array_distinct(values), F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """The different words of a text, in lower case; a word is a run of letters."""
    found = F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))
    return F.coalesce(F.array_distinct(F.transform(found, F.lower)), F.array().cast("array<string>"))


def reduced_values(rows: DataFrame, text: str, values: Column, names: list[str], model_dir: str, tolerance: float = 1e-12) -> DataFrame:
    """``rows`` with the scores of the values in ``text``, by the model in ``model_dir``, fitted on these rows if it is new."""
    spark = rows.sparkSession
    loadings = load_model(spark, model_dir)
    if loadings is None:
        loadings = save_model(fit_value_components(rows.select(values.alias("values")), len(names), tolerance), model_dir)
    texts = rows.select(text).where(F.col(text).isNotNull()).distinct().withColumn("values", values)
    scores = value_scores(texts, text, loadings, names)
    return rows.join(scores, text, "left").withColumns({name: F.coalesce(name, F.lit(0.0)) for name in names})


def tag_list_reduce(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each delivered list of tags reduced to its score on the first component of all tags."""
    run = new_run_dir(spark, "tag_list_reduce")
    read = read_delivery_lines(read_table(spark, tables_dir, "delivery_lines"), extra=("list_tags",))
    # The extra column stands last, so its place in the header comes last.
    read = read.select("batch_id", "line_no", "reason", "list_tags", (F.element_at("places", -1) > 0).alias("has_tags"))
    lines = materialize(read, f"{run}/lines").where("reason is null and has_tags")
    reduced = reduced_values(lines, "list_tags", list_values(F.col("list_tags")), ["score"], model_dir or f"{run}/model")
    return reduced.select("batch_id", "line_no", "list_tags", F.size(list_values(F.col("list_tags"))).alias("n_values"), "score")


def description_features(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Five numbers for each listing's description, from the words it holds."""
    run = new_run_dir(spark, "description_features")
    distinct = drop_repeats(read_table(spark, tables_dir, "listings")).select("listing_key", "batch_id", "description")
    rows = materialize(distinct, f"{run}/rows")
    names = [f"text_{i}" for i in range(1, TEXT_COMPONENTS + 1)]
    # The sum of variances is off by the square of the residuals at most.
    reduced = reduced_values(rows, "description", words(F.col("description")), names, model_dir or f"{run}/model", tolerance=1e-3)
    return reduced.select("listing_key", "batch_id", F.size(words(F.col("description"))).alias("n_words"), *names)
