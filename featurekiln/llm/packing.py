"""Documents packed into training sequences of equal length and similar attention cost.

A document becomes its token ids and a closing id 0.  Full sequences are cut
from it first; what remains is packed with the remains of some thousand other
documents of the same partition, the longest first.  Each piece goes to the
sequence with the lowest cost that still has room, where a piece of n tokens
costs ``n + QUADRATIC * n * n``.  A piece for which no sequence has room is cut
over those with the most room, so that only the last sequence of a pool has
padding worth the name.  No data is shuffled.

Defined results: NULL counts as empty; an empty text is its closing id alone.
Repeated rows are packed once each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Any, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from featurekiln.llm.token_counts import encoder
from featurekiln.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Cost of attention between two tokens of a document against that of a token alone.
QUADRATIC = 1 / 1024
#: Documents whose remains are packed together; bounds the memory of a task.
POOL_DOCUMENTS = 4096
END_OF_DOCUMENT = bytes(4)

COLUMNS = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Piece(NamedTuple):
    doc_id: Any
    start: int
    ids: bytes
    doc_tokens: int


def placed(sizes: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Places for pieces of these sizes, as (piece, start in it, length, sequence, offset there)."""
    used = np.zeros(-(-sum(sizes) // capacity), np.int64)
    cost = np.zeros(len(used))
    for piece in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        start = 0
        while start < sizes[piece]:
            length = sizes[piece] - start
            fitting = used + length <= capacity
            chosen = int(np.argmin(np.where(fitting, cost, np.inf))) if fitting.any() else int(np.argmin(used))
            length = min(length, capacity - int(used[chosen]))
            yield piece, start, length, chosen, int(used[chosen])
            used[chosen] += length
            cost[chosen] += length + QUADRATIC * length * length
            start += length


def packed_sequences(documents: DataFrame, tokenizer_dir: str, name: str = "byte_bpe_50k") -> DataFrame:
    """One row per piece of a document: where it stands in the document and in its sequence."""
    id_field = documents.schema["doc_id"].dataType

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir, name)
        sequence = TaskContext.get().partitionId() << 32
        pool: list[Piece] = []
        rows: list[tuple] = []

        def add(piece: Piece, start: int, length: int, chosen: int, offset: int) -> None:
            ids = piece.ids[4 * start : 4 * (start + length)]
            rows.append((piece.doc_id, piece.start + start, length, crc32(ids), piece.doc_tokens, chosen, offset))

        def emptied() -> pa.RecordBatch:
            nonlocal sequence
            for piece, start, length, chosen, offset in placed([len(p.ids) // 4 for p in pool], SEQUENCE_TOKENS):
                add(pool[piece], start, length, sequence + chosen, offset)
            sequence += len(pool)
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            pool.clear()
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                doc_id, ids = doc_id.as_py(), encode.ids(text.as_py() or "").astype("<u4").tobytes() + END_OF_DOCUMENT
                tokens = len(ids) // 4
                whole = tokens - tokens % SEQUENCE_TOKENS
                for start in range(0, whole, SEQUENCE_TOKENS):
                    add(Piece(doc_id, 0, ids, tokens), start, SEQUENCE_TOKENS, sequence, 0)
                    sequence += 1
                if whole < tokens:
                    pool.append(Piece(doc_id, whole, ids[4 * whole :], tokens))
                if len(pool) == POOL_DOCUMENTS or len(rows) > 100_000:
                    yield emptied()
        if pool or rows:
            yield emptied()

    return documents.select("doc_id", "text").mapInArrow(packed, f"doc_id {id_field.simpleString()}, {COLUMNS}")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return packed_sequences(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
