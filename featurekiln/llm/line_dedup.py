"""Lines that many documents share, dropped from all of these documents but one.

Lines are compared by key: without white space at both ends and with A-Z
lower-cased.  A key of at least ``MIN_LENGTH`` characters that is found in at least
``MIN_DOCUMENTS`` documents loses all its lines except in the document with the
largest doc_id that holds it.

Only hashes and positions of the lines are shuffled to count the keys; the texts
are read once more to leave out the dropped positions.

Defined results: a NULL or empty text is one empty line.  Every row counts as a
document of its own, also where a doc_id repeats; rows with the largest doc_id all
keep a shared line, and a NULL doc_id is smaller than any other.  All columns of
the input are kept, but for any named n_lines or n_dropped, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.columns import SPACE, ascii_lower, let
from featurekiln.sources.tables import materialize, new_run_dir, read_table

MIN_LENGTH, MIN_DOCUMENTS = 20, 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return ascii_lower(F.trim(line, F.lit(SPACE)))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b")]


def shared_lines(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keys (key_a, key_b) found in enough documents, with the largest doc_id that holds each."""
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), _key), lambda key: F.length(key) >= min_length))
    found = documents.select("doc_id", F.explode(keys).alias("key")).select("doc_id", *_hashes(F.col("key")))
    counts = found.groupBy("key_a", "key_b").agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_documents") >= min_documents)


def without_shared_lines(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``documents`` with shared lines left out of ``text``, and n_lines and n_dropped added."""
    # Written first, so that the join below starts from plain rows and Spark can split a key that very many lines have.
    run_dir = new_run_dir(documents.sparkSession, "line_dedup")
    shared = materialize(shared_lines(documents, min_length, min_documents), f"{run_dir}/shared")
    # The text's hash keeps rows apart that share a doc_id.
    row_key = [F.col("doc_id").alias("dropped_id"), F.xxhash64("text").alias("dropped_text")]
    lines = documents.select(*row_key, F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    lines = lines.withColumn("key", _key(F.col("line"))).where(F.length("key") >= min_length)
    lines = lines.select("dropped_id", "dropped_text", "position", *_hashes(F.col("key")))
    dropped = lines.join(shared, ["key_a", "key_b"]).where(~F.col("dropped_id").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy("dropped_id", "dropped_text").agg(F.collect_set("position").alias("dropped"))

    rows = documents.alias("d").join(
        dropped.alias("x"),
        F.col("d.doc_id").eqNullSafe(F.col("x.dropped_id")) & (F.xxhash64("d.text") == F.col("x.dropped_text")),
        "left",
    )

    def reassembled(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("x.dropped"))
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    text = F.when(F.col("x.dropped").isNull(), F.col("d.text")).otherwise(let(_lines(F.col("d.text")), reassembled))
    others = [
        text.alias("text") if name == "text" else F.col(f"d.`{name}`")
        for name in documents.columns
        if name not in ("n_lines", "n_dropped")
    ]
    n_dropped = F.coalesce(F.size("x.dropped"), F.lit(0)).cast("long")
    return rows.select(*others, F.size(_lines(F.col("d.text"))).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document its lines, how many were dropped, and a digest of the remaining text."""
    kept = without_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
