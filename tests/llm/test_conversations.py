"""Conversation repair against a search through all edits, on turns that the tests make up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from featurekiln.llm.conversations import Grammar, Rule, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edits string, letters string"
#: Beginnings of the role initials of a sound conversation.
SOUND_START = re.compile(r"s?(ua)*u?")


def cheapest(turns):
    """Cost, initials and result of the cheapest edits, by trying all that can lead to a sound conversation."""
    best = (1 << 60, "", [])
    seen: set = set()

    def explore(i, cost, edits, result, inserted):
        nonlocal best
        roles = "".join(role[:1] or "-" for role, _ in result)
        if cost > best[0] or not SOUND_START.fullmatch(roles):
            return
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            best = min(best, (cost, edits, result))
        if inserted < 2:
            for role in ("user", "assistant"):
                explore(i, cost + 2, edits + "I", [*result, (role, "")], inserted + 1)
        if i < len(turns):
            role, text, fault = turns[i]
            explore(i + 1, cost + 3, edits + "D", result, 0)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                explore(i + 1, cost + more, edits + "K", [*result, (role, text)], 0)
                for new in ("user", "assistant"):
                    explore(i + 1, cost + 2 + more, edits + "R", [*result, (new, text)], 0)

    explore(0, 0, "", [], 0)
    return best


def faults(rows):
    """Each turn's role, text and first fault."""
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(11)
    texts = ["One.", "Two?", "Three!", "no end", "Four. \n", "", " \t", "é", " "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", "User"]
    found = {i: [(t, draw.choice(roles), draw.choice(texts)) for t in range(draw.randint(1, 6))] for i in range(400)}
    found |= {400 + i: [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(2 * i)] for i in range(1, 30)}
    found[1000] = [(None, "system", "First."), (2, "user", "Same."), (2, "user", "Same."), (7, "assistant", "End")]
    return found


def test_plans_and_turns_equal_a_full_search(spark, conversations):
    rows = [(i, *turn, "x", "y") for i, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plans = repair_plans(turns)
    found = {r["conv_id"]: r for r in plans.collect()}
    mended = defaultdict(list)
    for r in sorted(repaired_turns(turns, plans).collect(), key=lambda r: (r["conv_id"], r["position"])):
        mended[r["conv_id"]].append((r["role"], r["text"]))
    assert set(found) == set(conversations)
    for i, own in conversations.items():
        judged = faults(own)
        cost, edits, result = cheapest(judged) if len(own) < 8 else (0, "K" * len(own), [turn[1:] for turn in own])
        assert (found[i]["cost"], found[i]["edits"], mended[i]) == (cost, edits, result), own
        kinds = [fault for *_, fault in judged]
        assert [found[i][k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        numbers = {t for t, *_ in own if t is not None}
        assert found[i]["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert found[i]["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)


def test_rules_change_nothing_but_the_work():
    draw = random.Random(4)
    rules = [Rule("ua", "1"), Rule("11", "2"), Rule("22", "3"), Rule("U1", "4"), Rule("bd", "5"), Rule("su", "6")]
    plain, short = Grammar([]), Grammar(rules)
    assert short.compressed("ua" * 8) == "33"
    for _ in range(500):
        letters = "".join(draw.choices(["ua", "s", "U", "bd", "A", "x", "X", "u", "a"], k=draw.randint(0, 30)))
        assert plain.cheapest(letters) == short.cheapest(letters)


def test_long_conversation(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.", None, None) for t in range(30_000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = repair_plans(turns)
    assert plans.first()["edits"] == "K" * 30_000
    assert repaired_turns(turns, plans).count() == 30_000


def test_empty_table_and_nulls(spark):
    assert repair_plans(spark.createDataFrame([], SCHEMA)).count() == 0
    turns = spark.createDataFrame([(None, None, None, None, None, None), (2, None, None, "Text.", None, None)], SCHEMA)
    plans = repair_plans(turns)
    assert {r["conv_id"]: (r["gaps"], r["edits"]) for r in plans.collect()} == {None: (0, "D"), 2: (0, "D")}
    assert repaired_turns(turns, plans).count() == 0
