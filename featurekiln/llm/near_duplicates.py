"""Groups of documents that share most of their five-word shingles.

Each distinct set of shingles gets a fast similarity sketch: in round after
round, every shingle is thrown into one of the sketch's bins, and a bin keeps
the smallest value of the first round that reaches it.  From round ``BINS`` on,
round ``BINS + j`` throws everything into bin j, so that all bins are full after
twice ``BINS`` rounds at most, and equal coordinates of two sketches estimate
the similarity with the concentration of independent samples.

Bands of four coordinates bring similar sets into common buckets.  A bucket is
never expanded into all its pairs: its members are compared with one leader
each, which joins large groups of near copies after a few rounds.  For buckets
that still hold several groups, the rest is exact: two sets can only be similar
if they share one of their rarest shingles, so only members of different groups
with such a shingle in common, and enough others behind it, can be linked.  Documents
of one template meet these conditions in large numbers without being similar enough.
Members are therefore met by size, which rules out most of them before they are
joined, and a small parity sketch of each set tells within the join how much two sets
differ at least.  Every link is confirmed on the full sets.

Defined results: a text that is NULL or without words has no shingles and no
links.  Rows that share a doc_id count as linked.  Rows without a doc_id are
kept and have no component.  Only ``doc_id`` and ``text`` are read, so other
columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.texts import NOT_SPACE, mix, window_hashes, word_blocks, word_hashes
from featurekiln.sources.tables import materialize, new_run_dir, read_table

SHINGLE_WORDS = 5
#: Two sets are linked if 100 * intersection >= SIMILAR * union.
SIMILAR = 75
BINS, BAND = 128, 4
#: Rounds of comparing with leaders before the exact step.
LEADER_ROUNDS = 2
#: Sizes within one class differ by this factor at most.
SIZE_STEP = 1.03
#: Length of a parity sketch, in values of 64 bits.
PARITY_LONGS = 16


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for words in word_blocks(texts, NOT_SPACE):
        shingles, rows = window_hashes(word_hashes(words), words.row_words, SHINGLE_WORDS)
        for start, end in zip(rows[:-1], rows[1:], strict=True):
            yield np.unique(shingles[start:end])


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each set; rows of empty sets mean nothing."""
    result = np.full((len(sets), BINS), np.iinfo(np.uint64).max, np.uint64)
    flat = result.reshape(-1)
    sizes = np.array([len(s) for s in sets], np.int64)
    rows, items = np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * BINS):
        if not len(items):
            break
        thrown = mix(items + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        bins = (thrown % np.uint64(BINS)).astype(np.int64) if turn < BINS else turn - BINS
        # The turn stands in the top byte, so that a later one never replaces an earlier value.
        np.minimum.at(flat, rows * BINS + bins, (thrown >> np.uint64(8)) | np.uint64(turn << 56))
        unfilled = (result == np.iinfo(np.uint64).max).any(axis=1)[rows]
        rows, items = rows[unfilled], items[unfilled]
    return result


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, first, group, size = batch.column("doc_id"), 0, [], 0
        for shingles in shingle_sets(batch.column("text")):
            group.append(shingles)
            size += len(shingles)
            if size > 500_000:
                yield _sketched(ids.slice(first, len(group)), group)
                first, group, size = first + len(group), [], 0
        if group:
            yield _sketched(ids.slice(first, len(group)), group)


def _sketched(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    bands = sketches(sets).reshape(len(sets), BINS // BAND, BAND)
    keys = np.tile(np.arange(BINS // BAND, dtype=np.uint64), (len(sets), 1))
    for place in range(BAND):
        keys = mix(keys * np.uint64(31) + bands[:, :, place])
    marks = [[int(mix(s + np.uint64(salt)).sum(dtype=np.uint64)) for s in sets] for salt in (1, 2)]
    return pa.RecordBatch.from_pydict({
        "doc_id": ids,
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "set_a": pa.array(np.array(marks[0], np.uint64).view(np.int64)),
        "set_b": pa.array(np.array(marks[1], np.uint64).view(np.int64)),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * (BINS // BAND), pa.array(keys.reshape(-1).view(np.int64))
        ),
    })


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of some bits, whether an odd number of shingles falls on it.

    Shingles in both of two sets cancel out, so the sketches of the sets differ in as
    many bits at most as there are shingles in only one of them.
    """
    bits = (mix(shingles + np.uint64(3)) % np.uint64(64 * PARITY_LONGS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=64 * PARITY_LONGS) % 2 == 1).view(np.int64)


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles in enumerate(shingle_sets(batch.column("text"))):
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("doc_id").slice(row, 1),
                "shingles": pa.array([shingles.view(np.int64)], pa.list_(pa.int64())),
                "parity": pa.array([parities(shingles)], pa.list_(pa.int64())),
            })


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    both = with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    smaller, larger = F.least(F.size("set_a"), F.size("set_b")), F.greatest(F.size("set_a"), F.size("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    total = F.size("set_a") + F.size("set_b")
    return both.where((100 * smaller >= SIMILAR * larger) & ((100 + SIMILAR) * common >= SIMILAR * total)).select("a", "b")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one link only, to a component that has no link of its own."""
    ends = links.select("node", F.lit(1).alias("linked")).union(links.select("component", F.lit(0)))
    found = ends.groupBy("node").agg(F.sum("linked").alias("links"), F.count("*").alias("found"))
    return found.where("links > 1 or links > 0 and found > links").count() == 0


def components(links: DataFrame, run_dir: str) -> DataFrame:
    """The smallest member of each linked group, as rows (node, component), by large and small stars.

    Each step hangs the neighbours of a node on its smallest neighbour; the
    steps end when every group is one star around its smallest member.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = materialize(links.where("node > component").distinct(), f"{run_dir}/0")
    step = 0
    while not _are_stars(links):
        step += 1
        both = links.union(links.select("component", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "least").distinct()
        large = materialize(large, f"{run_dir}/{step}-large")
        smallest = large.groupBy("node").agg(F.min("least").alias("component"))
        moved = large.join(smallest, "node").where("least > component").select(F.col("least").alias("node"), "component")
        links = materialize(moved.union(smallest).distinct(), f"{run_dir}/{step}")
    return links


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket members with the group of each node; a node without links is its own group."""
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _divided(members: DataFrame) -> DataFrame:
    """Members of those buckets that hold more than one group."""
    keys = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(keys.where("low < high").select("key"), "key")


def _leader_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each node with leaders of its buckets, where those are in other groups.

    At first the node that meets most others leads a bucket, as the original of
    edited copies is closer to them than they are to each other, and a node is
    compared with the foremost of its leaders.  Later leaders are drawn by chance,
    and a node is compared with all of them: one for each band at most.
    """
    chance = F.xxhash64("node", F.lit(turn))
    if turn == 0:
        sizes = members.groupBy("key").agg(F.count("*").alias("found"))
        meets = members.join(sizes, "key").groupBy("node").agg((-F.sum("found")).alias("rank"))
        ranked = members.join(meets, "node")
    else:
        ranked = members.withColumn("rank", chance)
    order = F.struct("rank", chance.alias("chance"), "node", "component")
    leaders = ranked.groupBy("key").agg(F.min(order).alias("leader"))
    met = members.join(leaders, "key").where("component <> leader.component")
    if turn == 0:
        foremost = met.groupBy("node").agg(F.min("leader").alias("leader"))
        return foremost.select(F.col("node").alias("a"), F.col("leader.node").alias("b"))
    return met.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()


def _rare_shingle_pairs(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different groups that share one of their rarest shingles and may be similar enough.

    Similar sets have at least ``SIMILAR`` % of either in common, so they meet
    among the remaining part, plus one, of any common order of shingles.
    """
    shingles = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    counts = shingles.groupBy("key").agg(F.count("*").alias("found")).where("found > 1")
    # Shingles of one set alone come first in the order and link nothing: they only use up places.
    shared = shingles.join(counts, "key")
    ordered = shared.groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("found", "key"))).alias("shared"))
    places = F.col("n") - F.ceil(F.col("n") * SIMILAR / 100) + 1 - (F.col("n") - F.size("shared"))
    first = F.slice("shared", 1, places.cast("int"))["key"]
    rare = ordered.where(places > 0).select("node", "n", "shared", F.posexplode(first).alias("at", "key"))
    # All that two sets have in common stands at or behind their first common shingle.
    rare = rare.select("node", "key", "n", (F.size("shared") - F.col("at")).alias("rest"))
    members = _divided(_labelled(rare, groups))
    members = members.withColumn("size_class", F.floor(F.log("n") / F.log(F.lit(SIZE_STEP))))
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("found"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("found", "component")).alias("largest"))
    few = members.join(largest, "key").where("component <> largest")
    few = few.select("key", "largest", *(F.col(c).alias(f"{c}_a") for c in ("node", "component", "n", "rest")))

    def enough(rest: str, n: str) -> Column:
        return (100 + SIMILAR) * F.least(rest, "rest_a") >= SIMILAR * (F.col(n) + F.col("n_a"))

    # A member only meets size classes whose best case would do.
    classes = members.groupBy("key", "size_class").agg(F.min("n").alias("least_n"), F.max("rest").alias("most_rest"))
    few = few.join(classes, "key").where(enough("most_rest", "least_n")).drop("least_n", "most_rest")
    met = members.join(few.select("key", "size_class").distinct(), ["key", "size_class"], "left_semi")
    met = met.join(sets.select("node", "parity"), "node")
    few = few.join(sets.select(F.col("node").alias("node_a"), F.col("parity").alias("parity_a")), "node_a")
    places = map(F.lit, range(PARITY_LONGS))
    differing = sum(F.bit_count(F.get("parity", i).bitwiseXOR(F.get("parity_a", i))) for i in places)
    pairs = few.join(met, ["key", "size_class"]).where(
        ((F.col("component") == F.col("largest")) | (F.col("component_a") < F.col("component")))
        & enough("rest", "n")
        & ((100 + SIMILAR) * differing <= (100 - SIMILAR) * (F.col("n") + F.col("n_a")))
    )
    return pairs.select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept."""
    spark = documents.sparkSession
    run_dir = new_run_dir(spark, "near_duplicates")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>"
    sketched = materialize(documents.select("doc_id", "text").mapInArrow(_sketch_batches, schema), f"{run_dir}/sketches")

    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"))
    classes = materialize(classes, f"{run_dir}/classes")
    members = classes.select("node", F.explode("bands").alias("key"))
    common = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = materialize(members.join(common.select("key"), "key"), f"{run_dir}/members")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    sets = texts.mapInArrow(_set_batches, f"node {id_type}, shingles array<long>, parity array<long>")
    sets = materialize(sets.where("size(shingles) > 0"), f"{run_dir}/sets")

    # Rows that share a doc_id, and so a node, are linked from the start.
    links = filled.join(classes.select("set_a", "set_b", "node"), ["set_a", "set_b"]).where("doc_id <> node")
    links = links.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("a", "b")
    groups = components(links, f"{run_dir}/groups")
    for turn in range(LEADER_ROUNDS + 1):
        left = materialize(_divided(_labelled(members, groups)), f"{run_dir}/left{turn}")
        if turn < LEADER_ROUNDS:
            pairs = _leader_pairs(left, turn)
        else:
            pairs = _rare_shingle_pairs(sets.join(left.select("node").distinct(), "node", "left_semi"), groups)
        links = groups.toDF("a", "b").union(linked_pairs(pairs, sets))
        groups = components(links, f"{run_dir}/groups{turn}")

    grouped = classes.select("set_a", "set_b", "node").join(groups, "node", "left")
    grouped = grouped.select("set_a", "set_b", F.coalesce("component", "node").alias("component"), F.lit(True).alias("grouped"))
    found = sketched.drop("bands").join(grouped, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
