"""Benchmark passages in training texts, found with a suffix automaton of all benchmark items.

The automaton holds every run of words of every item.  The words of a text are
streamed through it, which gives at each word the longest run that ends there and
stands in some item.  Runs of ``WINDOW`` words or more are hits, as are items of
fewer words that occur whole.  Words that no item holds lead back to the
automaton's start, so only stretches of known words need streaming.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased; whatever stands between them doesn't matter.

An automaton goes to every worker, so a benchmark of more than ``MOST_WORDS`` words
has several, each of which searches all texts; their hits are then united.  An item
that is longer itself is cut into pieces that share all but one word of a window, so
every window stands whole in one of them.

Defined results: NULL and empty texts have no words and no hits, and such items
occur nowhere.  Items without an item_id count as hits but aren't named.  Repeated
items are each named.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.llm.texts import WORD_CHARACTERS, Words, word_blocks, word_hashes
from featurekiln.sources.tables import read_table

WINDOW = 10
MOST_WORDS = 500_000
#: A text of which more than this share is benchmark text is rejected as a whole.
MOST_COVERED = 0.5

FOUND = "n_words long, n_hit long, items array<string>, clean_text string"
#: Two hashes of a text, a bit for each of its words that tells whether it is hit, and the items found.
MARKS = "text_a long, text_b long, hit binary, items array<string>"
#: For texts with hits, by row: the mask of their hit words, and the items.
Hits = dict[int, tuple[np.ndarray, set[str | None]]]


class ItemAutomaton:
    """A suffix automaton over the words of several items; state 0 is the empty run."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]]) -> None:
        """``items``: ids and word hashes."""
        self.words = np.unique(np.concatenate([np.zeros(0, np.uint64), *(hashes for _, hashes in items)]))
        self.follow: list[dict[int, int]] = [{}]
        self.shorter, self.length = [-1], [0]
        texts = [(item, self.word_ids(hashes).tolist()) for item, hashes in items if len(hashes)]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extended(state, word)
        #: The items whose window ends in a state, and for short items also their length.
        self.windows: dict[int, set[str | None]] = defaultdict(set)
        self.short: dict[int, tuple[int, set[str | None]]] = {}
        self.least = min((min(len(words), WINDOW) for _, words in texts), default=WINDOW)
        for item, words in texts:
            for _, state, length in self.runs(words):
                if length >= WINDOW:
                    self.windows[self._cut(state, WINDOW)].add(item)
            if len(words) < WINDOW:
                self.short.setdefault(self._cut(state, len(words)), (len(words), set()))[1].add(item)

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        places = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[places] == hashes, places, -1)

    def _new(self, length: int, like: int | None = None) -> int:
        self.follow.append({} if like is None else dict(self.follow[like]))
        self.shorter.append(0 if like is None else self.shorter[like])
        self.length.append(length)
        return len(self.length) - 1

    def _target(self, state: int, word: int) -> int:
        """Where ``word`` leads from ``state``, split off if that state also holds longer runs."""
        target = self.follow[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._new(self.length[state] + 1, target)
        self.shorter[target] = split
        while state >= 0 and self.follow[state].get(word) == target:
            self.follow[state][word] = split
            state = self.shorter[state]
        return split

    def _extended(self, state: int, word: int) -> int:
        if word in self.follow[state]:
            return self._target(state, word)
        added = self._new(self.length[state] + 1)
        while state >= 0 and word not in self.follow[state]:
            self.follow[state][word] = added
            state = self.shorter[state]
        self.shorter[added] = self._target(state, word) if state >= 0 else 0
        return added

    def _cut(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a state's runs."""
        while self.length[self.shorter[state]] >= length:
            state = self.shorter[state]
        return state

    def runs(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word its index, the state, and the length of the longest run that ends there."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.follow[state]:
                state = self.shorter[state]
                length = self.length[state]
            if word in self.follow[state]:
                state = self.follow[state][word]
                length += 1
            yield i, state, length

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Hit ranges (start, end) with the items found; ranges may overlap."""
        for i, state, length in self.runs(words):
            if length >= WINDOW:
                yield i + 1 - length, i + 1, self.windows[self._cut(state, WINDOW)]
            while self.short and state:
                size, items = self.short.get(state, (length + 1, set()))
                if size <= length:
                    yield i + 1 - size, i + 1, items
                state = self.shorter[state]


def _found(automaton: ItemAutomaton, words: Words) -> Hits:
    ids = automaton.word_ids(word_hashes(words))
    borders = np.zeros(len(ids) + 1, bool)
    borders[words.row_words] = True
    known = np.concatenate([[False], ids >= 0, [False]])
    starts = np.flatnonzero(known[1:-1] & (~known[:-2] | borders[:-1]))
    ends = np.flatnonzero(known[1:-1] & (~known[2:] | borders[1:])) + 1
    long = ends - starts >= automaton.least
    found: Hits = {}
    for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        for first, last, items in automaton.hits(ids[start:end].tolist()):
            row = int(np.searchsorted(words.row_words, start, "right")) - 1
            base = int(words.row_words[row])
            if row not in found:
                found[row] = np.zeros(int(words.row_words[row + 1]) - base, bool), set()
            found[row][0][start + first - base : start + last - base] = True
            found[row][1].update(items)
    return found


def _without(words: Words, row: int, hit: np.ndarray) -> str | None:
    """The text of a row without its hit words, or None if they make up too much of it."""
    if hit.mean() > MOST_COVERED:
        return None
    base, kept, at = int(words.row_words[row]), [], int(words.row_bytes[row])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    for first, last in edges.reshape(-1, 2).tolist():
        kept.append(words.data[at : words.starts[base + first]].tobytes())
        at = int(words.ends[base + last - 1])
    kept.append(words.data[at : words.row_bytes[row + 1]].tobytes())
    return b"".join(kept).decode()


def _automata(benchmark: DataFrame, most_words: int) -> Iterator[ItemAutomaton]:
    """Automata of at most ``most_words`` words each, which together hold all windows and short items."""
    items, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    while part := list(islice(rows, 1000)):
        for words in word_blocks(pa.array([row["text"] for row in part], pa.string()), WORD_CHARACTERS):
            hashes = word_hashes(words)
            for i, (start, end) in enumerate(pairwise(words.row_words.tolist()), words.first_row):
                for at in range(start, max(end - WINDOW + 1, start + 1), most_words - WINDOW + 1):
                    piece = hashes[at : min(at + most_words, end)].copy()
                    if size + len(piece) > most_words:
                        yield ItemAutomaton(items)
                        items, size = [], 0
                    items.append((part[i]["item_id"], piece))
                    size += len(piece)
    yield ItemAutomaton(items)


def _with_found(batch: pa.RecordBatch, words: Words, found: Hits) -> pa.RecordBatch:
    """The rows of ``words`` with the columns of ``FOUND``."""
    counts = np.diff(words.row_words)
    part = batch.slice(words.first_row, len(counts))
    clean = part.column("text").to_pylist()
    n_hit, named = np.zeros(len(counts), np.int64), [[] for _ in counts]
    for row, (hit, items) in found.items():
        n_hit[row], named[row], clean[row] = hit.sum(), sorted(items - {None}), _without(words, row, hit)
    columns = [pa.array(counts, pa.int64()), pa.array(n_hit), pa.array(named, pa.list_(pa.string())), pa.array(clean, pa.string())]
    return pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, "n_words", "n_hit", "items", "clean_text"])


def _marks(texts: DataFrame, automaton: Broadcast) -> DataFrame:
    """The hits of one automaton, one row (``MARKS``) for each different text that has any."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text"), WORD_CHARACTERS):
                found = _found(automaton.value, words)
                rows = batch.select(["text_a", "text_b"]).take(pa.array([words.first_row + row for row in found], pa.int64()))
                hits = pa.array([np.packbits(hit).tobytes() for hit, _ in found.values()], pa.binary())
                items = pa.array([sorted(items - {None}) for _, items in found.values()], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, hits, items], ["text_a", "text_b", "hit", "items"])

    return texts.mapInArrow(marked, MARKS).dropDuplicates(["text_a", "text_b"])


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``documents`` with n_words, n_hit, items (their ids, sorted) and clean_text.

    ``clean_text`` is the text without hit words, or NULL if the text is NULL or
    mostly benchmark text.  Columns of these names are replaced.
    """
    automata = [documents.sparkSession.sparkContext.broadcast(automaton) for automaton in _automata(benchmark, most_words)]
    added = T.StructType.fromDDL(FOUND)
    documents = documents.drop(*added.names)
    schema, names, only = T.StructType([*documents.schema.fields, *added.fields]), documents.columns, automata[0]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text"), WORD_CHARACTERS):
                yield _with_found(batch, words, _found(only.value, words))

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, marks = batch.select(names), batch.column(batch.num_columns - 1)
            for words in word_blocks(rows.column("text"), WORD_CHARACTERS):
                found: Hits = {}
                for row, count in enumerate(np.diff(words.row_words).tolist()):
                    if parts := marks[words.first_row + row].as_py():
                        hit = np.bitwise_or.reduce([np.frombuffer(part["hit"], np.uint8) for part in parts])
                        found[row] = np.unpackbits(hit, count=count).astype(bool), {item for part in parts for item in part["items"]}
                yield _with_found(rows, words, found)

    if len(automata) == 1:
        return documents.mapInArrow(searched, schema)
    hashes = [F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b")]
    texts = documents.select("text", *hashes)
    marks = reduce(DataFrame.union, (_marks(texts, automaton) for automaton in automata))
    marks = marks.groupBy("text_a", "text_b").agg(F.collect_list(F.struct("hit", "items")).alias("marks")).alias("m")
    same = (F.xxhash64("d.text") == F.col("m.text_a")) & (F.xxhash64(F.lit(1), "d.text") == F.col("m.text_b"))
    return documents.alias("d").join(marks, same, "left").select("d.*", "m.marks").mapInArrow(united, schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its words, those in benchmark passages, and the items found."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
