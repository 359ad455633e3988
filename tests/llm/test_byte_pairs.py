"""Byte-pair encoding against repeated lowest-rank merges, the tokenizer library and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurekiln.llm.byte_pairs import BytePairs, with_decoded_text, with_token_ids
from featurekiln.llm.packing import packed_sequences
from featurekiln.llm.token_counts import parts_between_words, token_counts

#: Texts made up for the test: missing, empty, blank, beyond ASCII, with special strings, very long.
TEXTS = [
    None, "", " ", " \n\t x", "it's  THE 123 test", "é漢字😀\u0085\x1c!", "<|endoftext|>", "a <|endoftext|><|endoftext|> b",
    "same", "same", "long words and blanks " * 60_000, " " * 2_000_000, "x" * 300_000, "　" * 5000 + "end",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, b"old", "old") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids binary, decoded string").repartition(3)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_words_merge_by_lowest_rank(path):
    pairs = BytePairs(path)
    draw = random.Random(3)
    for _ in range(500):
        word = "".join(draw.choices("theinrsa é漢", k=draw.randint(1, 14))).encode()
        symbols = [pairs.byte_ids[b] for b in word]
        while candidates := [(pairs.merges[p][0], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in pairs.merges]:
            _, i = min(candidates)
            symbols[i : i + 2] = [pairs.merges[symbols[i], symbols[i + 1]][1]]
        assert pairs.merged(word) == symbols


def test_ids_equal_the_library_and_decode_to_the_text(documents, path, tokenizer):
    found = with_decoded_text(with_token_ids(documents, path), path)
    assert sorted(found.columns) == sorted(documents.columns)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert ids_of(rows[i]["token_ids"]) == tokenizer.encode(text or "", add_special_tokens=False).ids, i
        assert rows[i]["decoded"] == (text or "")


def test_ids_cut_inside_a_character_decode_as_the_library_does(path, tokenizer):
    pairs = BytePairs(path)
    ids = ids_of(pairs.encode("漢é😀 ok"))
    for start in range(len(ids)):
        for end in range(start, len(ids) + 1):
            part = ids[start:end]
            assert pairs.decode(np.array(part, "<u4").tobytes()) == tokenizer.decode(part, skip_special_tokens=False)


def test_empty_table(documents, path):
    assert with_decoded_text(with_token_ids(documents.limit(0), path), path).count() == 0


def test_parts_make_up_the_text():
    for text in filter(None, TEXTS):
        parts = list(parts_between_words(text, 1000))
        assert "".join(parts) == text and all(part[0] in " \n" and not before[-1].isspace() for before, part in zip(parts, parts[1:]))


def test_long_texts_are_packed_with_the_ids_of_the_library(documents, tokenizer):
    packed = packed_sequences(documents, os.environ["TOKENIZER_DIR"])
    totals = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("stated"))
    expected = {i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for i, text in enumerate(TEXTS)}
    assert {r["doc_id"]: (r["n"], r["stated"]) for r in totals.collect()} == {i: (n, n) for i, n in expected.items()}
    counted = token_counts(documents, os.environ["TOKENIZER_DIR"])
    assert {r["doc_id"]: r["n_tokens"] + 1 for r in counted.collect()} == expected
