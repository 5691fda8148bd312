"""The trie of openings and the repair of turns, against plain Python versions.

All conversations are made up for these tests, faulty ones included.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from monthwise.llm.prefix_trie import prefix_trie, trie_report
from monthwise.llm.turn_repair import repair_report, repair_turns
from monthwise.session import session_conf

# Extra columns have names that the operators use inside.
SCHEMA = "conv_id long, turn int, role string, text string, depth string, h1 string, `a.b` string"
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", None, "own") for row in rows], SCHEMA).repartition(3)


def some_conversations() -> list[tuple]:
    rng = random.Random(3)
    says = [("user", "hello there."), ("assistant", "hi"), ("system", "be kind!"), ("user", ""), (None, None), ("tool", "a b c?"), ("assistant", " yes. ")]
    rows = []
    for conv in range(-5, 45):
        opening = [says[i] for i in ((0, 1, 0), (2, 0, 1), (0,), ())[conv % 4]]
        said = opening + rng.choices(says, k=rng.choice([0, 1, 2, 5, 40]))
        rows += [(conv, 2 * i if i else None, *turn) for i, turn in enumerate(said)]
    return rows + [(None, 1, "user", "no conversation"), (100, 1, "user", "twice."), (100, 1, "user", "twice.")]


def in_order(rows) -> dict:
    found = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -999, -1 if r[1] is None else r[1])):
        found[conv].append((turn, role or "", text or ""))
    return found


def plain_trie(said: dict) -> dict:
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, convs in members.items():
        words = (len(convs) - 1) * len(prefix[-1][1].split()) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += words
    least = {p: min(convs) for p, convs in members.items()}
    ends = {p: ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(p)) for p, convs in members.items()}
    return {
        (least[p], len(p)): (least[p[:-1]] if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, m in members.items()
    }


def test_trie_equals_a_plain_one(spark):
    rows = [r for r in some_conversations() if r[0] is not None]
    said = {conv: [turn[1:] for turn in turns] for conv, turns in in_order(rows).items()} | {777: []}
    silent = spark.createDataFrame([(777,), (777,), (3,)], "conv_id long")
    with session_conf(spark, SMALL_BATCHES):
        found = trie_report(frame(spark, rows), silent).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(said)


def test_trie_of_nothing_and_of_turns_without_a_conversation(spark):
    nodes, ends = prefix_trie(frame(spark, []))
    assert nodes.collect() == ends.collect() == []
    nodes, ends = prefix_trie(frame(spark, [(None, None, None, None)]))
    assert sorted(tuple(r) for r in nodes.collect()) == [(None, 0, None, 1, 1, 1, 0), (None, 1, None, 1, 0, 1, 0)]
    assert [tuple(r) for r in ends.collect()] == [(None, 1, None)]


def cheapest(turns: list[tuple]) -> tuple:
    """Try edits in order of cost, then of their letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, said, kept = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit, "\n".join(kept), faults
        if (i, said[-1:]) in done:
            continue
        done.add((i, said[-1:]))
        steps = [(3, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            steps.append((4, "D", i + 1, None, None))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                steps += [(more, "K", i + 1, role, text), *((3 + more, "R", i + 1, other, text) for other in ("user", "assistant"))]
        for price, letter, to, role, text in steps:
            after = said if role is None else said + (role[:1] or "?")
            if re.fullmatch("(s?(ua)*u?)?", after):
                heapq.heappush(heap, (cost + price, audit + letter, to, after, kept if role is None else (*kept, f"{role}:{text}")))
    raise AssertionError


def test_repairs_equal_a_search_of_all_edits(spark):
    rows = some_conversations()
    with session_conf(spark, SMALL_BATCHES):
        found = {r.conv_id: r for r in repair_report(frame(spark, rows)).collect()}
    said = in_order(rows)
    assert set(found) == set(said)
    for conv, turns in said.items():
        cost, audit, text, faults = cheapest(turns)
        row = found[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), conv
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        numbers = [t for t, _, _ in turns if t is not None]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


@pytest.mark.parametrize("role", ["tool", "system"])
def test_a_long_conversation_that_is_settled_by_its_end(spark, role):
    """Whether the first turn gets an empty one before it depends on how many follow."""
    for length in (50, 51):
        turns = [(1, i, role, f"part {i}.") for i in range(length)]
        with session_conf(spark, SMALL_BATCHES):
            (row,) = repair_report(frame(spark, turns)).collect()
        assert (row.cost, row.audit) == cheapest(in_order(turns)[1])[:2]


def test_edits_carry_the_texts(spark):
    edits = repair_turns(frame(spark, [(1, 1, "assistant", "Hi."), (1, 2, "user", " "), (1, 3, "user", "What?")])).collect()
    assert [(r.turn, r.edit, r.fault, r.role, r.old_role, r.text) for r in edits] == [
        (None, "I", "", "user", None, ""),
        (1, "K", "", "assistant", "assistant", "Hi."),
        (2, "D", "blank", None, "user", " "),
        (3, "K", "", "user", "user", "What?"),
        (None, "I", "", "assistant", None, ""),
    ]
    assert repair_turns(frame(spark, [])).collect() == []
