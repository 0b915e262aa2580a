"""Repairs conversations whose turns were lost, emptied, repeated or mislabelled.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each row is kept, given another role or deleted, and empty turns
may be inserted, at the least total cost. The edits' initials in order (``D``, ``I``,
``K``, ``R`` for delete, insert, keep, rerole) are the conversation's audit; of the
cheapest audits the first in alphabetical order is taken.

Costs are found from the last row to the first. The edits on cheapest ways then form a
graph; its nodes are ranked by the first 1, 2, 4, ... letters of their audits, with
pointers that double their reach each time, and the same pointers spell out the audit.

Defined cases: a null or blank text and a text seen earlier under the same role must be
deleted; roles other than system, user and assistant (by their first letter) can only be
changed or deleted; rows without a turn number come first; rows of one turn are ordered by
role and the start of the text; a null conversation id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import ship_by_value

ship_by_value(__name__)

ROLES = "sua"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: Rows that are repaired at a time; a longer conversation is taken whole.
_ROWS = 20_000
_SPACE = " \t\n\x0b\x0c\r"
_FAR = 1 << 40

# Before the first kept turn, after a system, after a user and after an assistant turn.
# Each state names the states that a system, user and assistant turn lead to.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = (_FAR, _FAR, _FAR, 0)
#: One more state, in which nothing is kept to the end.
_EMPTY, _STATES = 4, 5
_LETTERS = np.frombuffer(b" DIKR", np.uint8)


def _acting(state: int) -> tuple[str, int]:
    """Role that a rerole or an insert gives in a state, and the state after it."""
    return next((role, to) for role, to in _NEXT[state].items() if role != "s")


def _edits(role: str, fault: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], list[int], list[int]]:
    """Cheapest cost from each state before a row, the letter of the first edit there
    (its place in " DIKR") and where it leads: a state before this row, or 5 more after it.

    ``fault`` is 0 for a sound row, 1 for a truncated one, 2 for one that must go and 3
    for the end of the conversation, where ``after`` is not used."""
    ways = [[(_ENDS[state], 0, state)] if fault == 3 else [(DELETE + after[state], 1, _STATES + state)] for state in range(_EMPTY)]
    if fault < 2:
        for state, following in enumerate(_NEXT):
            extra, (_, to) = TRUNCATED * fault, _acting(state)
            ways[state].append((extra + REROLE + after[to], 4, _STATES + to))
            if role in following:
                ways[state].append((extra + after[following[role]], 3, _STATES + following[role]))
    cost = [min(w)[0] for w in ways]
    for _ in range(3):  # two inserts in a row are the most that can help
        for state in range(_EMPTY):
            _, to = _acting(state)
            ways[state].append((INSERT + cost[to], 2, to))
            cost[state] = min(cost[state], INSERT + cost[to])
    first = [min((letter, to) for c, letter, to in w if c == cost[state]) for state, w in enumerate(ways)]
    none = (0, _EMPTY) if fault == 3 else (1, _STATES + _EMPTY)
    letters, targets = zip(*first, none)
    return tuple(cost), list(letters), list(targets)


def _cheapest_edits(roles: list[str], faults: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost, letter and target node of the first cheapest edit at each node (row, state).
    Each conversation's rows are followed by one row of fault 3, its end."""
    n = len(roles)
    costs, letters, targets = [None] * n, [None] * n, [None] * n
    after, lowest, left, edits = _ENDS, 0, 0, cache(_edits)  # few different calls occur
    for i in range(n - 1, -1, -1):
        if faults[i] == 3:
            lowest = left = 0
        else:
            left += DELETE
        cost, letters[i], targets[i] = edits(roles[i], faults[i], after)
        least = min(cost)
        after, lowest = tuple(c - least for c in cost), lowest + least
        costs[i] = (*(c + lowest for c in after), left)
    target = np.array(targets, np.int64) + _STATES * np.arange(n)[:, None]
    return np.array(costs, np.int64).ravel(), np.array(letters, np.int64).ravel(), target.ravel()


def _least_audits(cost: np.ndarray, letter: np.ndarray, target: np.ndarray, first_rows: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of each conversation, given the row that it starts with."""
    starts = np.concatenate([first_rows * _STATES, first_rows * _STATES + _EMPTY])
    whose, step, node = np.arange(len(starts)), np.zeros(len(starts), np.int64), starts
    rank, jump, reach = letter, target, 1
    while True:
        far = jump[node]
        on = letter[far] > 0
        if not on.any():
            break
        whose, step, node = (np.concatenate(c) for c in ((whose, whose[on]), (step, step[on] + reach), (node, far[on])))
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1].ravel()
        jump, reach = jump[jump], 2 * reach
    some, none = starts.reshape(2, -1)
    empty = (cost[none] < cost[some]) | (cost[none] == cost[some]) & (rank[none] < rank[some])
    in_order = np.lexsort((step, whose))
    text = _LETTERS[letter[node[in_order]]].tobytes().decode()
    ends = np.searchsorted(whose[in_order], np.arange(len(starts) + 1))
    picks = np.arange(len(first_rows)) + np.where(empty, len(first_rows), 0)
    return cost[starts[picks]], [text[ends[p] : ends[p + 1]] for p in picks]


def _audit(rows: pa.Table) -> pa.RecordBatch:
    """Faults, cost and audit of whole conversations, in order."""
    ids = rows["conv_id"].combine_chunks()
    code = np.asarray(ids.dictionary_encode("encode").indices)
    new = np.concatenate([[True], code[1:] != code[:-1]])
    start, conv = np.flatnonzero(new), np.cumsum(new) - 1
    n = len(start)

    roles = rows["role"].to_pylist()
    blank = np.asarray(rows["blank"].combine_chunks().cast(pa.int8())).astype(bool)
    said = np.asarray(rows["said"])
    alike = np.lexsort((said, conv))  # keeps the order of equal rows
    again = np.zeros(len(conv), bool)
    again[alike[1:]] = (conv[alike[1:]] == conv[alike[:-1]]) & (said[alike[1:]] == said[alike[:-1]])
    repeated = again & ~blank
    truncated = np.asarray(rows["truncated"].combine_chunks().cast(pa.int8())).astype(bool) & ~blank & ~again
    pairs = [a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:])]
    illegal = np.concatenate([[False], ~np.array(pairs, bool)]) & ~new

    known = np.asarray(rows["turn"].is_valid())
    turn = np.asarray(rows["turn"].fill_null(0))
    distinct = known & (new | np.concatenate([[True], (turn[1:] != turn[:-1]) | ~known[:-1]]))
    low, high = np.minimum.reduceat(np.where(known, turn, 2**62), start), np.maximum.reduceat(np.where(known, turn, -(2**62)), start)
    counts = [np.bincount(conv, weights=w, minlength=n).astype(np.int64) for w in (distinct, blank, repeated, truncated, illegal)]
    gaps = np.where(counts[0] > 0, high - low + 1 - counts[0], 0)

    # Put an end after each conversation.
    end = np.concatenate([start[1:], [len(conv)]])
    fault = np.insert(np.where(blank | again, 2, truncated.astype(np.int64)), end, 3).tolist()
    acting = np.insert(np.array(roles, "U1"), end, "").tolist()
    cost, audits = _least_audits(*_cheapest_edits(acting, fault), start + np.arange(n))
    found = [ids.take(pa.array(start)), *(pa.array(c) for c in (gaps, *counts[1:], cost)), pa.array(audits, pa.string())]
    return pa.RecordBatch.from_arrays(found, ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n < _ROWS:
            continue
        rows = pa.Table.from_batches(waiting)
        code = np.asarray(rows["conv_id"].combine_chunks().dictionary_encode("encode").indices)
        last = int(np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))[-1])
        if last:
            yield _audit(rows.slice(0, last))
            waiting = rows.slice(last).combine_chunks().to_batches()
        n = len(rows) - last
    if n:
        yield _audit(pa.Table.from_batches(waiting))


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows of each conversation together and in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "role", "opening", "said").drop("opening")


def audit_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``gaps`` (turn numbers missing between the first and the last), counts of
    ``blank``, ``duplicate``, ``truncated`` rows and ``illegal`` successions of roles, and the
    ``cost`` and ``audit`` of the repair. Reads ``conv_id, turn, role, text``.

    Tasks hold no texts, only some hundred bytes for each row of a conversation."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    facts = _in_order(
        rows.select(
            "conv_id",
            F.lit(1).alias("part"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.substring("text", 1, 50).alias("opening"),
            F.xxhash64(*(F.coalesce(c, F.lit("")) for c in ("role", "text"))).alias("said"),
            (text == "").alias("blank"),
            (~F.right(text, F.lit(1)).isin(*".!?")).alias("truncated"),
        )
    )
    result = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    initials = facts.withColumn("role", F.substring("role", 1, 1))
    return initials.mapInArrow(_whole_conversations, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {result}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, edit, role, text) of each repaired turn; edit and role are null where a conversation starts."""
    conv, audit, at, state = None, "", 0, 0

    def inserts():
        nonlocal at, state
        while audit[at : at + 1] == "I":
            role, state = _acting(state)
            at += 1
            yield conv, "insert", {"u": "user", "a": "assistant"}[role], ""

    for batch in batches:
        for of, part, role, text, edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "role", "text", "audit"))):
            yield from inserts()
            if part == 0:
                conv, audit, at, state = of, edits, 0, 0
                yield conv, None, None, None
                continue
            edit = audit[at]
            at += 1
            if edit == "K":
                state = _NEXT[state][role[0]]
                yield conv, "keep", role, text
            elif edit == "R":
                initial, state = _acting(state)
                yield conv, "rerole", {"u": "user", "a": "assistant"}[initial], text
    yield from inserts()


def _repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, rows, size, position = ["conv_id", "position", "edit", "role", "text"], [], 0, 0
    for conv, edit, role, text in _edited(batches):
        position = position + 1 if edit else 0
        if edit:
            rows.append((conv, position, edit, role, text))
            size += len(text) + 100
        if size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, conv, digest, first = [], None, None, True
    for of, edit, role, text in _edited(batches):
        if edit is None:
            if digest:
                found.append((conv, digest.hexdigest()))
            conv, digest, first = of, hashlib.sha256(), True
            continue
        digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
        first = False
    if digest:
        found.append((conv, digest.hexdigest()))
    for i in range(0, len(found), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found[i : i + 50_000])], ["conv_id", "repaired_sha256"])


def _with_audits(rows: DataFrame, audits: DataFrame) -> DataFrame:
    told = rows.select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.substring("text", 1, 50).alias("opening"), F.xxhash64(*(F.coalesce(c, F.lit("")) for c in ("role", "text"))).alias("said"), "text")
    return _in_order(told.unionByName(audits.select("conv_id", F.lit(0).alias("part"), "audit"), allowMissingColumns=True)).drop("turn", "said")


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``position`` from 1, ``edit``
    (keep, rerole or insert), ``role`` and ``text``. ``audits`` are those of the same rows."""
    conv_type = rows.schema["conv_id"].dataType.simpleString()
    return _with_audits(rows, audits).mapInArrow(_repaired_rows, f"conv_id {conv_type}, position long, edit string, role string, text string")


def repaired_hashes(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines. A conversation
    is hashed as it streams through its task, which never holds its texts together."""
    conv_type = rows.schema["conv_id"].dataType.simpleString()
    return _with_audits(rows, audits).mapInArrow(_hashes, f"conv_id {conv_type}, repaired_sha256 string")
