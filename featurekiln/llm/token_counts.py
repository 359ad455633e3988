"""Token counts of whole texts, with very long texts encoded in overlapping chunks.

A text beyond ``CHUNK`` characters is encoded chunk by chunk with offsets.
Neighbouring chunks overlap, and are spliced where both begin a token at white
space that follows another character: the vocabulary's split pattern starts a
new piece there whatever stands before, so both encodings agree from there on.
Where an overlap holds no such place it is widened, and a text without any is
encoded in one piece.

Defined results: NULL counts as empty; an empty text has no tokens.  Special
strings inside texts become their special token, as the tokenizer does by
default.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurekiln.sources.tables import read_table

CHUNK, OVERLAP = 50_000, 200
#: Longer texts without a place to cut go to the library that takes white space of any length.
LONGEST_RUN = 200_000
TOKEN_LIMIT = 1024

#: How the vocabulary splits texts before merging bytes, and its special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


_WORD_END = re.compile(r"(?<!\s)[ \n]")


def parts_between_words(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of ``size`` characters or a little more, to be encoded one by one.

    A part ends before white space that follows another character.  No token spans such
    a place; where a text has none, its part is as long as need be.
    """
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + size)
        end = end.start() if end else len(text)
        yield text[start:end]
        start = end


class Encoder:
    """Token ids and offsets of texts; both libraries read the same vocabulary and give the same ids."""

    def __init__(self, tokenizer_dir: str, name: str) -> None:
        self.path = os.path.join(tokenizer_dir, f"{name}.json")
        with open(os.path.join(tokenizer_dir, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit numbers."""
        if len(text) <= CHUNK:
            return self.ranks.encode_to_numpy(text, allowed_special="all")
        parts = parts_between_words(text, CHUNK)
        return np.concatenate([
            self.ranks.encode_to_numpy(part, allowed_special="all") if len(part) <= LONGEST_RUN
            else np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, np.uint32)
            for part in parts
        ])

    def token_starts(self, text: str) -> np.ndarray:
        """The character at which each token begins."""
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array([start for start, _ in offsets], np.int64)


@lru_cache(maxsize=1)
def encoder(tokenizer_dir: str, name: str) -> Encoder:
    """The encoder of this Python worker."""
    return Encoder(tokenizer_dir, name)


def count_in_chunks(text: str, token_starts: Callable[[str], np.ndarray], chunk: int, overlap: int) -> int:
    """How many tokens a text has, encoding about ``chunk`` characters at a time."""
    total, done, end = 0, 0, min(chunk, len(text))
    left = token_starts(text[:end])
    while end < len(text):
        splice, shared = None, overlap
        while splice is None and end - shared > done:
            begin, reach = end - shared, min(end + chunk, len(text))
            right = token_starts(text[begin:reach]) + begin
            both = np.intersect1d(left[left > begin], right)
            splice = next((p for p in both.tolist() if text[p] in " \n" and not text[p - 1].isspace()), None)
            shared *= 2
        if splice is None:
            end = min(done + 2 * (end - done), len(text))
            left = token_starts(text[done:end]) + done
            continue
        total += int(((left >= done) & (left < splice)).sum())
        left, done, end = right, splice, reach
    return total + int((left >= done).sum())


def token_counts(documents: DataFrame, tokenizer_dir: str, name: str = "byte_bpe_50k") -> DataFrame:
    """``documents`` with n_bytes and n_tokens of each text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir, name)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            counts = [
                len(encode.ids(text)) if len(text) <= CHUNK
                else count_in_chunks(text, encode.token_starts, CHUNK, OVERLAP)
                for text in map(pa.StringScalar.as_py, texts)
            ]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
            })

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return documents.select("doc_id", "text").mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
