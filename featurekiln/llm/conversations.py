"""Conversations whose turns follow one another: faults found, and mended at the lowest cost.

A mended conversation is empty, or has an optional system turn and then pairs of a user's
and an assistant's turn.  Edits of turns: Keep costs nothing, Rerole to user or assistant
2, Delete 3, Insert an empty turn of user or assistant 2.  Blank turns and repeated ones
must go; a turn that stays without closing punctuation costs 1 more.  Of the cheapest
edits those are taken whose initials come first in the alphabet.

1. Every turn becomes a letter for its role and its worst fault, every conversation a
   string of such letters.
2. Re-Pair finds the pairs of neighbouring letters that are frequent in all conversations
   and replaces each by a letter of its own; these rules form a grammar.
3. Each rule gets a matrix with the cheapest edits that lead from any state of a
   conversation to any other, the product of the matrices of its two letters, in which
   sums are costs and joined strings are edits.  A conversation then takes a few products.
4. The edits meet the turns again in a second pass, which streams over them.

The first pass moves no texts, only their digests.  Only the letters of one conversation
are ever held together, never its texts.

Defined results: turns stand in order of turn (NULL first), role, and text by its first
characters and digest.  A NULL role or text is an empty one.  Turns with a NULL conv_id
make up one conversation.  A conversation without a turn that can stay has none left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.sources.tables import materialize, new_run_dir

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
#: Initials of the roles that may follow one another.
FOLLOWING = ("su", "ua", "au")
#: Rules of the grammar at most, and how often a pair must occur for each conversation to become one.
MOST_RULES, LEAST_SHARE = 200, 0.01
#: Letters of rules start here, beyond those of turns.
FIRST_RULE = 0x4E00

#: What is expected next in each state: at the start, after system, after user, after assistant.
EXPECTED = ("u", "u", "a", "u")
AFTER = {"s": 1, "u": 2, "a": 3}
ENDS = (0, 3)

Edits = tuple[int, str]
Matrix = list[list[Edits | None]]


class Rule(NamedTuple):
    pair: str
    letter: str


def turn_letter(initial: Column, blank: Column, repeated: Column, unfinished: Column) -> Column:
    """One letter for a turn: ``b`` blank, ``d`` repeated, else its role's initial or ``x``, as a capital if it is unfinished."""
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(blank, "b").when(repeated, "d").when(unfinished, F.upper(role)).otherwise(role)


def turn_matrix(letter: str) -> Matrix:
    """The cheapest edits of one turn, with turns inserted before it, from each state to each other."""
    role, more = letter.lower(), UNFINISHED * letter.isupper()
    found: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        for state, inserted in enumerate(INSERTED[start]):
            if inserted is None:
                continue
            cost, edits = inserted
            options = [(DELETE, "D", state)]
            if role not in "bd":
                expected = EXPECTED[state]
                options.append((REROLE + more, "R", AFTER[expected]))
                if role == expected or role == "s" and state == 0:
                    options.append((KEEP + more, "K", AFTER[role]))
            for price, edit, end in options:
                found[start][end] = min(filter(None, (found[start][end], (cost + price, edits + edit))))
    return found


def _insertions() -> Matrix:
    """The turns that must be inserted to get from one state to another."""
    table: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state, count = start, 0
        while table[start][state] is None:
            table[start][state] = (INSERT * count, "I" * count)
            state, count = AFTER[EXPECTED[state]], count + 1
    return table


INSERTED = _insertions()


def joined(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest edits of two stretches of turns, one after the other.

    Edits of equal cost between the same states never begin with one another, since each
    ends with the edit of a turn; so joining them keeps their order.
    """
    return [
        [
            min(((a[0] + b[0], a[1] + b[1]) for k in range(4) if (a := row[k]) and (b := right[k][end])), default=None)
            for end in range(4)
        ]
        for row in left
    ]


class Grammar:
    """Rules with their matrices, each worked out once from those of its two letters."""

    def __init__(self, rules: list[Rule]) -> None:
        self.rules = rules
        self.matrices = {letter: turn_matrix(letter) for letter in "bdsuaxSUAX"}
        for rule in rules:
            self.matrices[rule.letter] = joined(*map(self.matrices.__getitem__, rule.pair))

    def compressed(self, letters: str) -> str:
        return reduce(lambda text, rule: text.replace(*rule) if rule.pair in text else text, self.rules, letters)

    def cheapest(self, letters: str) -> Edits:
        """Cost and edits of a whole conversation."""
        # For each state its cost, its place among equally cheap ones in the alphabet, and the way there.
        states: list[tuple[int, int, tuple | None] | None] = [(0, 0, None), None, None, None]
        for letter in self.compressed(letters):
            matrix = self.matrices[letter]
            options = [
                min(((s[0] + m[0], s[1], m[1], start) for start, s in enumerate(states) if s and (m := matrix[start][end])), default=None)
                for end in range(4)
            ]
            places = sorted({o[1:3] for o in options if o})
            states = [o and (o[0], places.index(o[1:3]), (states[o[3]][2], o[2])) for o in options]
        ends = [
            (state[0] + more[0], state[1], more[1], state[2])
            for start, state in enumerate(states) if state for end in ENDS if (more := INSERTED[start][end])
        ]
        cost, _, last, way = min(ends, key=lambda found: found[:3])
        parts = [last]
        while way:
            way, part = way
            parts.append(part)
        return cost, "".join(reversed(parts))


def frequent_pairs(conversations: DataFrame) -> list[Rule]:
    """The grammar of all conversations, whose turns the column ``letters`` has.

    Each round counts the neighbouring letters in all different strings and replaces the
    most frequent pairs that cannot overlap.
    """
    counted = conversations.groupBy("letters").agg(F.count("*").alias("n")).checkpoint()
    least = LEAST_SHARE * (counted.agg(F.sum("n")).first()[0] or 0)
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        starts = F.sequence(F.lit(1), F.length("letters") - 1)
        pairs = counted.where(F.length("letters") > 1).select("n", F.explode(F.transform(starts, lambda i: F.substring("letters", i, 2))).alias("pair"))
        frequent = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") > least)
        new: list[Rule] = []
        for pair, _ in frequent.orderBy(F.desc("n"), "pair").limit(MOST_RULES).collect():
            apart = all(pair[0] != other[1] and pair[1] != other[0] for other, _ in new)
            if apart and len(rules) + len(new) < MOST_RULES:
                new.append(Rule(pair, chr(FIRST_RULE + len(rules) + len(new))))
        if not new:
            break
        rules += new
        shorter = reduce(lambda text, rule: F.replace(text, F.lit(rule.pair), F.lit(rule.letter)), new, F.col("letters"))
        counted = counted.select(shorter.alias("letters"), "n").checkpoint()
    return rules


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with what their order and their faults depend on."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.right(F.rtrim(F.translate(text, "\t\n\x0b\f\r", "     ")), F.lit(1))
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.substring(text, 1, 32).alias("head"), F.unhex(F.md5(text)).alias("digest"), last.alias("last"),
    )


ORDER = ("conv_id", "turn", "role", "head", "digest")


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, in order; Spark sorts on disk, so size is no matter."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, *ORDER[1:])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its turns in order."""
    names = ["conv_id", "letters", "gaps", "illegal"]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "initial", "letter")), strict=True)

    def reported() -> Iterator[tuple]:
        for conv_id, turns in groupby(rows(), key=lambda row: row[0]):
            letters, before, illegal, lowest, highest, different = [], None, 0, None, None, 0
            for _, turn, initial, letter in turns:
                illegal += before is not None and before + initial not in FOLLOWING
                letters.append(letter)
                before = initial
                if turn is not None and turn != highest:
                    lowest, highest, different = turn if lowest is None else lowest, turn, different + 1
            yield conv_id, "".join(letters), 0 if lowest is None else highest - lowest + 1 - different, illegal

    yield from _batched(reported(), names, [pa.int64(), pa.string(), pa.int64(), pa.int64()])


def _batched(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType], count: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == count:
            yield _batch(held, names, kinds)
            held = []
    if held:
        yield _batch(held, names, kinds)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def repair_plans(turns: DataFrame) -> DataFrame:
    """For each conversation its faults, and cost and initials of the edits that mend it.

    ``turns`` has conv_id, turn (whole numbers), role and text.  ``gaps`` counts the missing
    turn numbers, ``illegal`` the neighbours whose roles may not follow one another.
    """
    spark = turns.sparkSession
    marks = _marked(turns).drop("text")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    repeated, initial = F.row_number().over(same) > 1, F.substring("role", 1, 1)
    letter = turn_letter(initial, F.col("last") == "", repeated, ~F.col("last").isin(".", "!", "?"))
    lettered = marks.select(*ORDER, initial.alias("initial"), letter.alias("letter"))
    found = _in_order(lettered).mapInArrow(_conversations, "conv_id long, letters string, gaps long, illegal long")
    found = materialize(found, f"{new_run_dir(spark, 'conversations')}/letters")
    rules = frequent_pairs(found)

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, known = Grammar(rules), {}
        for batch in batches:
            plans = []
            for letters in batch.column("letters").to_pylist():
                plan = known.get(letters) or grammar.cheapest(letters)
                if len(letters) <= 16 and len(known) < 100_000:
                    known[letters] = plan
                plans.append(plan)
            costs, edits = zip(*plans, strict=True) if plans else ((), ())
            yield batch.append_column("cost", pa.array(costs, pa.int64())).append_column("edits", pa.array(edits, pa.string()))

    counted = lambda pattern: F.length(F.regexp_replace("letters", f"[^{pattern}]", "")).cast("long")
    return found.mapInArrow(planned, "conv_id long, letters string, gaps long, illegal long, cost long, edits string").select(
        "conv_id", "gaps", counted("b").alias("blank"), counted("d").alias("duplicate"), counted("SUAX").alias("truncated"),
        "illegal", "cost", "edits",
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that stay or are inserted, from each conversation's edits followed by its turns in order."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name) for name in ("conv_id", "edits", "role", "text")), strict=True)

    def mended() -> Iterator[tuple]:
        for conv_id, turns in groupby(((key.as_py(), *others) for key, *others in rows()), key=lambda row: row[0]):
            edits, place, state = next(turns)[1].as_py(), 0, 0
            for edit in edits:
                _, _, role, text = next(turns) if edit != "I" else (None, None, None, None)
                if edit == "D":
                    continue
                role = role.as_py() if edit == "K" else {"u": "user", "a": "assistant"}[EXPECTED[state]]
                state = AFTER[role[0]]
                yield conv_id, place, role, text.as_py() if text is not None else "", edit
                place += 1

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    yield from _batched(mended(), ["conv_id", "position", "role", "text", "edit"], kinds, 500)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the mended conversations, by the edits that ``repair_plans`` gave for them.

    A conversation's turns stand together and in order.
    """
    texts = _marked(turns).select(*ORDER, "text", F.lit(None).cast("string").alias("edits"))
    heads = plans.select("conv_id", "edits")
    both = texts.unionByName(heads, allowMissingColumns=True).withColumn("of_turn", F.col("edits").isNull())
    return _in_order(both, "of_turn").mapInArrow(_edited, "conv_id long, position long, role string, text string, edit string")
