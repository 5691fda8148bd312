"""Repair the structure of conversations: who speaks when, at the least cost.

A conversation may open with a system turn; then user and assistant take turns,
and the assistant has the last word. Blank and repeated turns must go. Each
turn is kept, given another speaker or deleted, and empty turns are inserted,
so that the costs are least.

Conversations are streamed twice, each time dealt out by conversation and
sorted by turn. The first pass sees a few bytes of each turn, last turn first.
It carries the costs of finishing from each state, from batch to batch, and
spills one small code for each turn: the best edit from every state. The second
pass sees the texts, first turn first, each run of codes sorted in just before
the turns it is about. No pass holds more than a batch of a conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; a truncated turn that stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
FAULTS = ("", "blank", "duplicate", "truncated")
BLANKS = " \t\n\x0b\x0c\r"

# States: nothing said yet, and system, user or assistant spoke last.
_SAID = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
#: Who has to speak next in each state, and the state after that.
_DUE = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: Empty turns that complete a conversation in each state.
_MISSING = (0, 2, 1, 0)
_EDITS = tuple("I" * inserted + edit for inserted in range(3) for edit in "DKR")
_KEY = ("conv_id", "turn", "h1", "h2")
_NO_ID = -(1 << 63) + 1


@cache
def _look_ahead(costs: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """From the costs after a turn to those before it, and the best edit from each state.

    Of equally good edits the first in ASCII order counts. Costs are relative to the least.
    """
    before, code = [], 0
    for state in range(4):
        options, at = [], state
        for inserted in range(3):
            paid = inserted * INSERT
            options.append((paid + DELETE + costs[at], _EDITS[3 * inserted]))
            if fault in (0, 3):
                stays = paid + (TRUNCATED if fault == 3 else 0)
                if (initial, at) in _SAID:
                    options.append((stays + KEEP + costs[_SAID[initial, at]], _EDITS[3 * inserted + 1]))
                options.append((stays + REROLE + costs[_DUE[at][1]], _EDITS[3 * inserted + 2]))
            at = _DUE[at][1]
        cost, edit = min(options)
        before.append(cost)
        code |= _EDITS.index(edit) << 4 * state
    return tuple(c - min(before) for c in before), code | fault << 16


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit codes of turns that come last first; a row for each conversation and batch."""
    conversation, costs, run = None, (), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy()
        first = np.append(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])), len(ids))
        initials, faults = batch["initial"].to_pylist(), batch["fault"].to_pylist()
        codes, runs = [], []
        for lo, hi in zip(first[:-1], first[1:]):
            if ids[lo] != conversation:
                conversation, run = ids[lo], 0
                costs = tuple(n * INSERT for n in _MISSING)
            found = np.empty(hi - lo, np.int32)
            for i in range(lo, hi):
                costs, found[i - lo] = _look_ahead(costs, initials[i], faults[i])
            codes.append(found[::-1].tobytes())
            runs.append(run)
            run -= 1
        edge = batch.select(list(_KEY)).take(pa.array(first[1:] - 1))
        yield pa.RecordBatch.from_arrays([*edge.columns, pa.array(runs, pa.int32()), pa.array(codes, pa.binary())], names=[*_KEY, "run", "codes"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the codes to turns that come first first."""
    conversation, state = None, 0
    ahead: deque[int] = deque()
    for batch in batches:
        ids, codes, roles = (batch[name].to_pylist() for name in ("conv_id", "codes", "role"))
        out: list[tuple] = []  # conversation, edit, fault, role, row of the batch

        def insert(times: int) -> None:
            nonlocal state
            for _ in range(times):
                role, state = _DUE[state]
                out.append((conversation, "I", "", role, None))

        for row, (found, code) in enumerate(zip(ids, codes)):
            if found != conversation:
                insert(_MISSING[state])
                conversation, state = found, 0
            if code is not None:
                ahead.extend(np.frombuffer(code, np.int32).tolist())
                continue
            code = ahead.popleft()
            edits, fault = _EDITS[code >> 4 * state & 15], FAULTS[code >> 16]
            insert(len(edits) - 1)
            role = roles[row]
            if edits[-1] == "K":
                state = _SAID[role[:1], state]
            elif edits[-1] == "R":
                role, state = _DUE[state]
            else:
                role = None
            out.append((found, edits[-1], fault, role, row))
        if out:
            yield _rows(batch, out)
    if conversation is not None and _MISSING[state]:
        out = []
        for _ in range(_MISSING[state]):
            role, state = _DUE[state]
            out.append((conversation, "I", "", role, None))
        yield _rows(batch, out)


def _rows(batch: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
    found, edit, fault, role, row = zip(*out)
    at = pa.array(row, pa.int64())
    columns = {"conv_id": pa.array(found, pa.int64()), "turn": batch["turn"].take(at), "edit": pa.array(edit), "fault": pa.array(fault)}
    columns |= {"role": pa.array(role, pa.string()), "old_role": batch["role"].take(at), "text": batch["text"].take(at).fill_null("")}
    return pa.RecordBatch.from_pydict(columns)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that bring every conversation in order.

    ``turns`` has ``conv_id`` (long), ``turn`` (a number), ``role`` and
    ``text``; other columns are ignored. Turns are taken by ``turn``, nulls
    first; different turns of one number come in the order of a fingerprint.
    A null role or text counts as empty. Turns without a conversation form one.
    A role's first letter says who speaks: s, u or a; anyone else can't stay.

    Returns a row for each edit, in order within each conversation:
    ``conv_id``, ``turn`` (null if inserted), ``edit`` (K keep, R other role, D
    delete, I insert), ``fault`` (blank, duplicate, truncated or empty; the
    first that holds), ``role`` (null if deleted), ``old_role`` and ``text``.
    A turn is blank without a character other than white space, a duplicate
    if role and text stood in an earlier turn, and truncated unless its last such
    character is one of ``.!?``. An empty table gives an empty one.
    """
    number = turns.schema["turn"].dataType.simpleString()
    rows = turns.select(F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "text", "role")})
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    marks = rows.select(*_KEY, F.left("role", F.lit(1)).alias("initial"), last.alias("last"))
    # Copies of a turn meet by conversation and content, so a giant conversation is many groups.
    nth = F.row_number().over(Window.partitionBy("conv_id", "h1", "h2").orderBy("turn"))
    fault = F.when(F.col("last") == "", 1).when(F.col("nth") > 1, 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    marks = marks.withColumn("nth", nth).withColumn("fault", fault).drop("last")
    backwards = marks.repartition("conv_id").sortWithinPartitions(*(F.col(c).desc() for c in (*_KEY, "nth")))
    codes = backwards.mapInArrow(_codes, f"conv_id long, turn {number}, h1 long, h2 long, run int, codes binary")
    both = rows.withColumn("run", F.lit(1)).unionByName(codes, allowMissingColumns=True)
    forwards = both.repartition("conv_id").sortWithinPartitions(*_KEY, "run").select("conv_id", "turn", "role", "text", "codes")
    edits = forwards.mapInArrow(_edited, f"conv_id long, turn {number}, edit string, fault string, role string, old_role string, text string")
    return edits.withColumn("conv_id", F.nullif("conv_id", F.lit(_NO_ID)))


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string"


class _Summary:
    """What the edits of one conversation add up to."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.first = self.turn = self.speaker = None
        self.distinct, self.audit, self.digest, self.between = 0, [], hashlib.sha256(), b""

    def add(self, turn: int | None, edit: str, fault: str, role: str | None, old_role: str | None, text: str) -> None:
        self.audit.append(edit)
        cost = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        self.counts["cost"] += cost + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"
        if edit == "I":
            return
        if fault:
            self.counts[fault] += 1
        if self.speaker is not None and self.speaker + old_role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.speaker = old_role[:1]
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.distinct = turn, self.distinct + 1

    def row(self) -> tuple:
        if self.distinct:
            self.counts["gaps"] = int(self.turn - self.first) + 1 - self.distinct
        return *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    conversation, summary = None, None
    for batch in batches:
        done = []
        for found, *edit in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "edit", "fault", "role", "old_role", "text"))):
            if summary is None or found != conversation:
                if summary:
                    done.append((conversation, *summary.row()))
                conversation, summary = found, _Summary()
            summary.add(*edit)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if summary:
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((conversation, *summary.row()), schema)], schema=schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair took.

    Takes what ``repair_turns`` takes. Returns for each conversation ``conv_id``,
    ``gaps`` (turn numbers missing between the first and the last), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours
    that may not follow each other), ``cost``, ``audit`` (the edits' letters in
    order) and ``repaired_sha256`` (of ``role:text`` of the turns that are left,
    joined by newlines).
    """
    return repair_turns(turns).mapInArrow(_summaries, _REPORT)
