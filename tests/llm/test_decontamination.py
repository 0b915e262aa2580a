"""Benchmark passages in documents, against a plain search for every window."""

import hashlib
import random
import re

import pytest

from paylens.llm import decontamination

# Made-up words, some with letters that only full case folding would change.
WORDS = ["The", "of", "tion", "ÉTÉ", "été", "x9", "42", "naïve", "数据"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    say = lambda n: rng.choice((" ", ", ", "\n")).join(rng.choice(WORDS) for _ in range(n))
    items = [(i, say(rng.choice((2, 3, 7, 9, 10, 11, 30)))) for i in range(40)]
    items += [(40, items[6][1]), (None, say(12)), (41, None), (42, " ,. ")]
    texts = [None, "", "...", "été"]
    for _ in range(200):
        text = say(rng.choice((1, 5, 12, 60)))
        if rng.random() < 0.6:
            text += " " + rng.choice(items[:41])[1].upper().replace("É", "É") + " - " + say(3)
        texts.append(text)
    texts += [texts[-1]] * 3 + [" ".join(rng.choice(WORDS) for _ in range(30_000)) + " " + items[3][1]]
    docs = [(i, t, "clash", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(docs, "doc_id long, text string, items string, row string"), spark.createDataFrame(items, "item_id long, text string")


def expected(docs, items):
    windows = {}
    for i, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at : at + 10]), set()).update(() if i is None else {str(i)})
    sizes, found = {len(w) for w in windows}, {}
    for doc in docs:
        w, hit, ids = words(doc.text), set(), set()
        for n in sizes:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    ids |= windows[tuple(w[at : at + n])]
        found[doc.doc_id] = (len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit))
    return found


def test_every_window_is_found(tables):
    docs, items = tables
    got = {r[0]: tuple(r)[1:] for r in decontamination.leak_digest(docs, items).collect()}
    want = expected(docs.collect(), items.collect())
    assert got == want
    assert 20 < sum(w[-1] for w in want.values()) < len(want)


def test_a_large_table_of_windows_is_not_sent(tables, monkeypatch):
    docs, items = tables
    want = set(decontamination.leak_digest(docs, items).collect())
    monkeypatch.setattr(decontamination, "MOST_SENT", 5)
    assert set(decontamination.leak_digest(docs, items).collect()) == want


def test_removing_passages_leaves_other_text_alone(tables):
    docs, items = tables
    items = items.where("length(text) > 60")
    before = {r.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    after = decontamination.remove_leaks(docs, items)
    assert after.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in after.collect():
        covered = {i for s in before[r.doc_id].spans for i in range(s.first - 1, s.last)}
        assert words(r.text) == [w for i, w in enumerate(words(texts[r.doc_id])) if i not in covered]
        assert covered or r.text == texts[r.doc_id]
    clean = {r.doc_id for r in decontamination.remove_leaks(docs, items, whole=True).collect()}
    assert clean == {i for i, r in before.items() if not r.spans}


def test_empty_tables(tables):
    docs, items = tables
    assert decontamination.leak_digest(docs.where("1 = 0"), items).count() == 0
    assert decontamination.leak_digest(docs, items.where("1 = 0")).where("contaminated or n_hit > 0").count() == 0
