"""Byte-pair encoding of texts by merge ranks, and decoding back to text.

A text is split at special strings and then into words, by the pattern of the
vocabulary.  The symbols of a word, at first its bytes, form a doubly linked list.
A priority queue holds the ranks of neighbouring pairs; the pair of lowest rank,
leftmost first, merges, and its new neighbours enter the queue.  Entries whose pair
has merged with something else meanwhile are stale and skipped.  Decoding
concatenates the vocabulary's strings.

Very long texts are encoded part by part.  The ids of frequent words are kept in
each Python worker.

Defined results: NULL counts as empty; an empty text has no ids and decodes to an
empty text.  Repeated rows are encoded once each.  Bytes that are not UTF-8, which
only ids from elsewhere can give, decode to the replacement character.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.token_counts import SPLIT_PATTERN, parts_between_words
from featurekiln.sources.tables import read_table

#: Characters of a long text that are encoded at a time.
PART = 1_000_000
#: How many words a worker remembers, and how long they may be.
KNOWN_WORDS, KNOWN_LENGTH = 500_000, 64
#: Bytes of results after which a worker hands them on.
BATCH_BYTES = 16 << 20

_POSITION_BITS = 40
_POSITION = (1 << _POSITION_BITS) - 1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Bytes that Latin-1 prints stand for themselves; the others take the letters from 256 on, in order.
    """
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class KnownWords(dict[str, bytes]):
    """The ids of words, worked out when a word is first asked for."""

    def __init__(self, merged: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self.merged = merged

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merged(word.encode()), "<u4").tobytes()
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


class BytePairs:
    """The vocabulary and merge ranks of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as lines:
            file = json.load(lines)
        letters = byte_letters()
        ids = file["model"]["vocab"]
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        if file["normalizer"] or file["pre_tokenizer"]["type"] != "ByteLevel" or file["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} does not hold a plain byte-level vocabulary")
        self.strings = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()}
        self.strings |= {i: text.encode() for text, i in special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        #: For each pair of ids its rank and the id that it merges into.
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(file["model"]["merges"])}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if special else None
        self.word_pattern = regex.compile(SPLIT_PATTERN)
        self.known = KnownWords(self.merged)

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols = [self.byte_ids[b] for b in word]
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        merges = self.merges
        queue = [merges[pair][0] << _POSITION_BITS | i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            left = entry & _POSITION
            right = after[left]
            if right == end or symbols[left] < 0:
                continue
            rank, joined = merges.get((symbols[left], symbols[right]), (-1, 0))
            if rank != entry >> _POSITION_BITS:
                continue
            symbols[left], symbols[right] = joined, -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (joined, symbols[following]) in merges:
                    heapq.heappush(queue, merges[joined, symbols[following]][0] << _POSITION_BITS | left)
            if (leading := before[left]) >= 0 and (symbols[leading], joined) in merges:
                heapq.heappush(queue, merges[symbols[leading], joined][0] << _POSITION_BITS | leading)
        return [symbol for symbol in symbols if symbol >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit numbers."""
        ids = []
        for part in parts_between_words(text, PART):
            for piece in self.special_pattern.split(part) if self.special_pattern else [part]:
                ids.append(self.special.get(piece) or b"".join(map(self.known.__getitem__, self.word_pattern.findall(piece))))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of ids that ``encode`` gave, or of any others of the vocabulary."""
        numbers = np.frombuffer(ids, "<u4")
        blocks = (numbers[at : at + PART].tolist() for at in range(0, len(numbers), PART))
        return b"".join(b"".join(map(self.strings.__getitem__, block)) for block in blocks).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of this Python worker."""
    return BytePairs(path)


def _converted(rows: DataFrame, source: str, target: str, kind: str, path: str, convert: Callable) -> DataFrame:
    """``rows`` with the column ``target``, which ``convert`` makes of ``source`` by the vocabulary at ``path``."""

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(path)
        for batch in batches:
            values, size, first = [], 0, 0
            column, others = batch.column(source), batch.drop_columns([target]) if target in batch.schema.names else batch
            for row in range(len(batch)):
                values.append(convert(vocabulary, column[row].as_py()))
                size += len(values[-1])
                if size >= BATCH_BYTES or row + 1 == len(batch):
                    yield others.slice(first, len(values)).append_column(target, pa.array(values, arrow_types[kind]))
                    values, size, first = [], 0, row + 1

    arrow_types = {"binary": pa.binary(), "string": pa.string()}
    kept = rows.drop(target)
    schema = kept.withColumn(target, F.lit(None).cast(kind)).schema
    return rows.mapInArrow(converted, schema)


def with_token_ids(texts: DataFrame, path: str, column: str = "text", ids: str = "token_ids") -> DataFrame:
    """``texts`` with the ids of ``column``, as little-endian unsigned 32-bit numbers in one binary value.

    ``path`` is a tokenizer file that every worker can read.
    """
    return _converted(texts, column, ids, "binary", path, lambda pairs, text: pairs.encode(text or ""))


def with_decoded_text(encoded: DataFrame, path: str, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the ids stand for."""
    return _converted(encoded, ids, column, "string", path, lambda pairs, numbers: pairs.decode(numbers or b""))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = with_token_ids(documents, path).select("doc_id", "token_ids")
    return with_decoded_text(encoded, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
