"""Language of texts, by known words first and ever shorter character sequences for the others.

For every language, words and character sequences of up to ``LONGEST`` letters are
counted in labelled documents.  A word of a text adds its log frequency in each
language if it was learned; otherwise it is cut, from its start, into the longest
sequences that were learned.  The most probable language wins.

The model is learned from about ``SAMPLE_DOCUMENTS`` labelled documents per
language, chosen by a hash of their doc_id, and keeps what occurs ``MIN_COUNT``
times.  That bounds the table each worker gets; every text is classified whole.

Defined results: a text that is NULL or has no letter is ``und`` with score 0, as
is every text if there is nothing to learn from.  Of equally probable languages
the first in the alphabet wins.  Only the text decides on a prediction.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.sources.tables import read_table

SAMPLE_DOCUMENTS, MIN_COUNT = 500, 3
LONGEST = 5
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


class LanguageModel(dict):
    """Rows of ``scores``, one for each word seen so far; a column holds the log frequencies in one language."""

    CACHED = 100_000

    def __init__(self, counts: list[tuple[str, str, int, int]]) -> None:
        """``counts``: (lang, part, size, n), where size is 0 for whole words and else the part's length."""
        super().__init__()
        self.languages = sorted({lang for lang, *_ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        #: The row of each part's log frequencies; whole words stand between blanks.
        self.learned: dict[str, int] = {}
        names = (f" {part} " if size == 0 else part for _, part, size, _ in counts)
        rows = [self.learned.setdefault(name, len(self.learned)) for name in names]
        sizes, columns, found = np.zeros(len(self.learned), int), [column[lang] for lang, *_ in counts], [n for *_, n in counts]
        sizes[rows] = [size for _, _, size, _ in counts]
        totals = np.ones((LONGEST + 1, len(column)))
        np.add.at(totals, (sizes[rows], columns), found)
        self.parts = np.full((len(self.learned), len(column)), 0.5, np.float32)
        np.add.at(self.parts, (rows, columns), found)
        self.parts = np.log(self.parts / totals[sizes], dtype=np.float32, casting="same_kind")
        self.scores = np.zeros((self.CACHED, len(column)), np.float32)

    def word_score(self, word: str) -> np.ndarray:
        row = self.learned.get(f" {word} ")
        if row is not None:
            return self.parts[row]
        rows, at = [], 0
        while at < len(word):
            for size in range(min(LONGEST, len(word) - at), 0, -1):
                row = self.learned.get(word[at : at + size])
                if row is not None:
                    rows.append(row)
                    break
            at += size
        return self.parts[rows].sum(axis=0)

    def __missing__(self, word: str) -> int:
        self.scores[len(self)] = self.word_score(word)
        self[word] = len(self)
        return self[word]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = iter(Counter(WORD.findall(text.lower())).items())
        total = np.zeros(len(self.languages))
        while part := list(islice(words, self.CACHED // 4)):
            if len(self) + len(part) > self.CACHED:
                self.clear()
            rows = [self[word] for word, _ in part]
            total += np.array([n for _, n in part], float) @ self.scores[rows]
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def learned_counts(labelled: DataFrame) -> DataFrame:
    """(lang, part, size, n) of the words and character sequences of a sample of rows (doc_id, text, lang)."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    kept = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_DOCUMENTS / n))) if sizes else F.create_map()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(chance < F.try_element_at(kept, F.col("lang"))) if sizes else labelled
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    words = sample.select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    sized = words.select("lang", "n", "word", F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("size")).where("size <= length(word)")
    starts = F.sequence(F.lit(1), F.length("word") - F.col("size") + 1)
    parts = sized.select("lang", "n", "word", "size", F.explode(starts).alias("start"))
    parts = parts.select("lang", F.expr("substring(word, start, size)").alias("part"), "size", "n")
    both = words.select("lang", F.col("word").alias("part"), F.lit(0).alias("size"), "n").union(parts)
    return both.groupBy("lang", "part", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with lang_pred and score, learned from the rows of ``labelled`` (doc_id, text, lang).

    Columns of these names are replaced.
    """
    counts = [tuple(row) for row in learned_counts(labelled).collect()]
    model = documents.sparkSession.sparkContext.broadcast(LanguageModel(counts))
    documents = documents.drop("lang_pred", "score")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(predicted, schema)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned without the third of them that is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(documents.select("doc_id", "text"), documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
