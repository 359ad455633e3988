"""Words of whole Arrow text columns, found and hashed with NumPy on the UTF-8 bytes.

A column is handled in blocks of a few megabytes, so the working arrays stay
small; only a single text longer than a block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: An odd number whose powers repeat only after 2**62 steps.
STEP = np.uint64(0x9E3779B97F4A7C15 | 3)
STEP_INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))

_ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

#: Bytes that words consist of: all but ASCII white space, or ASCII letters, digits and everything beyond ASCII.
NOT_SPACE = ~_ASCII_SPACE
WORD_CHARACTERS = _ALPHANUMERIC


class Words(NamedTuple):
    """Words of the texts ``first_row`` and following; ``row_words[i]:row_words[i + 1]`` are those of text i."""

    first_row: int
    data: np.ndarray
    row_bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_words: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


#: A random number for each byte; A-Z have those of a-z.
BYTE_VALUES = _byte_values()


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_blocks(texts: pa.Array, word_bytes: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of a text column, block by block; NULL has no words."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        data = content[offsets[first] : offsets[last]]
        row_bytes = offsets[first : last + 1] - offsets[first]
        inside = word_bytes[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        borders = row_bytes[(row_bytes > 0) & (row_bytes < len(data))]
        before[borders], after[borders - 1] = False, False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        yield Words(first, data, row_bytes, starts, ends, np.searchsorted(starts, row_bytes))
        first = last


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased, the same wherever the word stands."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    length = 1 << int(len(words.data)).bit_length()
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[words.data] * _powers(int(STEP), length)[: len(words.data)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _powers(int(STEP_INVERSE), length)[words.starts])


def window_hashes(hashes: np.ndarray, row_words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words, and the first window of each text.

    A text of fewer words, but not none, is one window.
    """
    index = np.arange(len(hashes))
    counts = np.diff(row_words)
    end = np.repeat(row_words[1:], counts)
    start = np.repeat(row_words[:-1], counts)
    total = np.zeros(len(hashes), np.uint64)
    factor = 1
    for ahead in range(min(width, len(hashes))):
        there = slice(0, len(hashes) - ahead)
        total[there] += np.where(index[there] + ahead < end[there], hashes[ahead:] * np.uint64(factor), np.uint64(0))
        factor = factor * int(STEP) % (1 << 64)
    chosen = (index + width <= end) | (index == start)
    return mix(total[chosen]), np.concatenate([[0], np.cumsum(chosen)])[row_words]
