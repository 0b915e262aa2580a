"""Repairs of made-up, deliberately broken conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from paylens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})


def plain_repair(rows):
    """Counts, cost, audit and turns, by trying the cheapest and then alphabetically first edits first."""
    faults, said = [], set()
    for role, text in rows:
        text = text or ""
        fault = "blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in said else ""
        faults.append(fault or ("truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else ""))
        said.add((role, text))
    waiting, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, turns = heapq.heappop(waiting)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in (0, 3):
            return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit), turns
        letter, to = next((r, t) for r, t in NEXT[state].items() if r != "s")
        name = {"u": "user", "a": "assistant"}[letter]
        heapq.heappush(waiting, (cost + 3, audit + "I", i, to, (*turns, (name, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, state, turns))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                heapq.heappush(waiting, (cost + more + 3, audit + "R", i + 1, to, (*turns, (name, text))))
                if (role or "")[:1] in NEXT[state]:
                    heapq.heappush(waiting, (cost + more, audit + "K", i + 1, NEXT[state][role[0]], (*turns, (role, text))))


@pytest.fixture(scope="module")
def broken(spark):
    rng, rows = random.Random(8), []
    texts = ["Yes.", "No!", "why", "so?  \n", " \t", "", None, "ok", "...", "数据。"]
    for conv in range(400):
        turns = sorted(rng.randrange(12) for _ in range(rng.choice((1, 2, 3, 6, 10))))
        for n, turn in enumerate(turns):
            text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {n} of {conv}{rng.choice('.?!,')}"
            rows.append((conv if conv else None, turn if turn else None, rng.choice(("system", "user", "user", "assistant", "assistant", "tool", None, "")), text, "clash"))
    # A conversation much longer than the others.
    rows += [(1000, n, rng.choice(("user", "assistant")), f"Word {n}{rng.choice('.,')}", None) for n in range(3_000)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repairs_are_the_cheapest(broken):
    found = {r.conv_id: r for r in conversations.audit_conversations(broken).collect()}
    turns, hashes = {}, dict(tuple(r) for r in conversations.repaired_hashes(broken, conversations.audit_conversations(broken)).collect())
    for r in conversations.repair_conversations(broken, conversations.audit_conversations(broken)).collect():
        turns.setdefault(r.conv_id, []).append((r.position, r.role, r.text))
    own = {}
    for r in broken.collect():
        own.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or "", r.text))
    assert found.keys() == own.keys() == hashes.keys()
    for conv, rows in own.items():
        rows.sort(key=lambda r: r[:4])
        want, repaired = plain_repair([(r[2], r[4]) for r in rows])
        got = found[conv]
        assert (got.blank, got.duplicate, got.truncated, got.cost, got.audit) == want
        known = {r[1] for r in rows if r[0]}
        assert got.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert got.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert [t[1:] for t in sorted(turns.get(conv, []))] == list(repaired)
        assert hashes[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_small_groups_of_rows_give_the_same(broken, monkeypatch):
    some = broken.where("conv_id < 60")
    want = set(conversations.audit_conversations(some).collect())
    monkeypatch.setattr(conversations, "_ROWS", 7)
    some.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        assert set(conversations.audit_conversations(some).collect()) == want
    finally:
        some.sparkSession.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_rows(broken):
    nothing = broken.where("1 = 0")
    audits = conversations.audit_conversations(nothing)
    assert audits.count() == conversations.repair_conversations(nothing, audits).count() == 0
