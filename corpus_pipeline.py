"""A text corpus made ready for training, from raw documents to packed sequences.

Each stage takes all that its predecessor kept.  All stages but the last return the
columns of ``documents``.  ``run`` writes each stage's result to the shared work
folder and reads it again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.decontamination import find_benchmark_text
from featurekiln.llm.language_id import UNKNOWN, identify_languages
from featurekiln.llm.line_dedup import without_shared_lines
from featurekiln.llm.near_duplicates import near_duplicates
from featurekiln.llm.packing import packed_sequences
from featurekiln.sources.tables import materialize, new_run_dir, read_table


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars as long as the changed text."""
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(*columns)


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters; those without a stated language get the predicted one.

    If no document states its language, there is nothing to predict from and it stays NULL.
    """
    found = identify_languages(docs, docs).where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    predicted = F.nullif("lang_pred", F.lit(UNKNOWN))
    return found.withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _with_text(without_shared_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that mostly consist of them go."""
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    kept = found.where("text is null or clean_text is not null")
    return _with_text(kept.withColumn("text", F.col("clean_text")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces, packed into training sequences."""
    return packed_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", drop_unidentified),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    run_dir = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{run_dir}/{number}")
    return docs
