"""Corpus operators on small documents that the tests make up, against brute force."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import language_model, mixing, near_duplicates, packing, pseudonyms, quality, secret_spans, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"
WORDS = [a + b for a in ("ba", "ko", "ti", "ru", "se") for b in ("lan", "mor", "pik", "sut", "wen", "dar")]


def texts(seed: int = 5) -> list:
    """Made-up prose with near copies around the threshold, exact copies, and odd values."""
    rng, out = random.Random(seed), [None, "", " \t\n", "one", "One", "two words", "é ü ß", "a b c d e", "A b\tc d  e"]
    for _ in range(25):
        base = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.choice((6, 30, 120, 400)))]
        out.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for _ in range(max(1, int(len(base) * rng.choice((0.01, 0.02, 0.03, 0.04))))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            out.append(" ".join(copy))
    return [*out, out[-1], "of the same line\n" * 40, "x" * 300_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"host{i % 4}", None, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[30], (None, "without an id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("1 = 0")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_near_duplicate_groups_match_all_pairs(docs, few, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_LINKS", few)
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text) for r in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r.doc_id is None and r.component_id is None or (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), find(r.doc_id))
    assert len({find(i) for i in ids}) < len(ids) - 40


def test_drop_near_duplicates_keeps_one_of_each_group(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    groups = near_duplicates.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*(r.doc_id for r in groups.collect()), None])


def test_quality_measures(docs):
    for r in quality.quality_digest(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        w, lines, again = words(r.text), [x for x in (r.text or "").split("\n") if words(x)], set()
        seen = defaultdict(list)
        for i in range(len(w) - 2):
            seen[tuple(w[i : i + 3])].append(i)
        for at in seen.values():
            again |= {i + k for i in at for k in range(3) if len(at) > 1}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w)) and not (r.base_failed and r.kept)


def test_boilerplate_needs_different_documents(spark):
    rng = random.Random(1)
    prose = [" ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(60)) for _ in range(31)]
    note = "All rights are reserved by this made-up company"
    rows = [(i, f"{p}\n{note}", "en", "h", 0, "") for i, p in enumerate(prose[:30])]
    rows += [(100 + i, f"{prose[30]}\nonly copies have this line", "en", "h", 0, "") for i in range(50)]
    rows += [(200, f"{note}\n" * 40 + " ".join(prose[0].split()[:60]), "en", "h", 0, "")]
    kept = {r.doc_id: r.text for r in quality.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept[3] == prose[3] and kept[120].endswith("only copies have this line") and 200 not in kept and len(kept) == 80


def test_boilerplate_may_be_the_longest_line(spark):
    licence = " ".join(f"term{i}" for i in range(60))
    rows = [(i, f"{licence}\nShort line of document {i}", "en", "h", 0, "") for i in range(40)]
    assert quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).where("kept or base_failed").count() == 0


def test_copies_do_not_hide_boilerplate_of_other_documents(spark):
    rng = random.Random(6)
    prose = [[rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(80)] for _ in range(31)]
    near = [[*prose[30][:k], f"edit{k}", *prose[30][k + 1 :]] for k in range(80)]
    rows = [(i, " ".join(p) + "\nshared note", "en", "h", 0, "") for i, p in enumerate(prose[:30])]
    rows += [(100 + i, " ".join(p) + "\nshared note\nnote of one text", "en", "h", 0, "") for i, p in enumerate([prose[30]] * 300 + near)]
    kept = [r.text for r in quality.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(kept) == len(rows) and not any("shared note" in t for t in kept) and sum("note of one text" in t for t in kept) == 380


def test_secret_spans(spark):
    # Credentials made up for this test.
    text = 'é token = "abcdefgh1234" Password:short AKIA' + "B2" * 8 + " " + "0f" * 20 + " my pwd is Tr7x!qP9vZ, passphrase: password123 the secret is out"
    assert [(k, text[a:b]) for k, a, b in secret_spans.secret_spans(text)] == [
        ("assign", 'token = "abcdefgh1234'),
        ("access", "AKIA" + "B2" * 8),
        ("hex", "0f" * 20),
        ("credential", "Tr7x!qP9vZ"),
    ]
    r = secret_spans.secret_digest(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (r[0].n_assign, r[0].n_access, r[0].n_hex, r[1].spans) == (1, 1, 1, "")
    assert r[0].base_sha256 == hashlib.sha256(r[0].spans.rsplit(",", 1)[0].encode()).hexdigest() and r[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_words_of_the_documents_are_no_credentials(spark):
    # Credentials made up for this test.
    texts = ["Your password is case-sensitive.", "pwd: QxZkTbWmPlRv", "pwd: QxZkTbWmPlRv again", "In that case, sensitive skin burns.", "A sensitive case"]
    got = {r.doc_id: r.redacted for r in secret_spans.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {**dict(enumerate(texts)), 1: "pwd: [credential]", 2: "pwd: [credential] again"}


def test_rare_words_odd_columns_and_many_secrets(spark, monkeypatch):
    # Credentials made up for this test.
    texts = ["The password is Zwiebelkuchen today", "Some Zwiebelkuchen, please", "zwiebelkuchen again", "pwd: Xq7!vLp2#Rt", None, ""]
    rows = [(t, "mine", {"a": i}, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, redacted string, `row` map<string,int>, `weak no.` int")
    for size in (secret_spans.MAX_BROADCAST_BYTES, -1):
        monkeypatch.setattr(secret_spans, "MAX_BROADCAST_BYTES", size)
        got = sorted(secret_spans.redact_secrets(df).collect(), key=lambda r: r["weak no."])
        assert [tuple(r) for r in got] == [*rows[:3], ("pwd: [credential]", *rows[3][1:]), *rows[4:]]
    many = "password: abcdefgh1 pwd is Xq7!vLp2#Rt\n" * 20_000
    assert Counter(k for k, _, _ in secret_spans.secret_spans(many)) == {"assign": 20_000, "credential": 20_000}


def test_guessing_cost_prefers_the_cheapest_pieces():
    easy = ("password", "qwertyuiop", "aaaaaaaaaa", "1987-05-17", "P4ssw0rd2019")
    assert all(secret_spans.guess_bits(v) < 25 for v in easy) and secret_spans.guess_bits("xK8#vQz2Lm") > 45 and secret_spans.guess_bits("") == 0


def test_pseudonyms_keep_form_and_links(spark):
    # Personal data made up for this test.
    values = ["ann.lee42@mail.example.com", "+1 (212) 555-0123", "2001-02-28", "078-05-1120", "203.0.113.77", "4111111111111111", "5500 0000 0000 0004"]
    other = "4111111111111112 version 2.0.1 in 2024 or 999.1.1.1"
    df = spark.createDataFrame([(1, " ; ".join(values)), (2, values[5] + " x " + values[0]), (3, other), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "k").collect()}
    new = got[1].text.split(" ; ")
    assert got[1].n_replaced == len(values) and all(a != b for a, b in zip(values, new, strict=True))
    assert all(re.sub("[a-z]", "a", re.sub(r"\d", "0", a)) == re.sub("[a-z]", "a", re.sub(r"\d", "0", b)) for a, b in zip(values, new, strict=True) if "203" not in a)
    assert got[2].text == f"{new[5]} x {new[0]}" and got[3].text == other and got[3].n_replaced == 0 and got[4].text is None
    digits = [int(d) for d in new[5]][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_are_one_to_one(spark):
    ids = spark.range(3000).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("v"))
    assert ids.select(pseudonyms.permute_characters(F.col("v"), "k").alias("p")).distinct().count() == 3000
    pairs = spark.range(17 * 300).select(pseudonyms.permute_pair(F.floor(F.col("id") / 300), F.col("id") % 300, (17, 300), "k").alias("p"))
    assert pairs.distinct().count() == 17 * 300


def test_shards(docs, nothing):
    got = sharding.shard_documents(docs).collect()
    text = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.slot)
        assert (r.size, r.text_crc32) == (len(text[r.doc_id]) + 1, zlib.crc32(text[r.doc_id])) and r.grown_shard in (r.shard, 16)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and sharding.shard_documents(nothing).count() == 0


def test_shards_are_even(spark):
    sizes = [r["count"] for r in spark.range(32_000).groupBy(sharding.jump_shard(F.col("id"), 16)).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 2250 and min(sizes) > 1750


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text, copies = {r.doc_id: r.text or "" for r in docs.collect()}, Counter(r.doc_id for r in docs.collect())
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].add((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, found in pieces.items():
        ids = np.array([*tokenizer.encode(text[i], add_special_tokens=False).ids, 1], "<u4")
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c and t == len(ids) for s, n, c, t in found)
        assert copies[i] > 1 or sum(n for _, n, _, _ in found) == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and parts[0][0] == 0 and sum(n for _, n in parts) <= 2048
    assert len(pieces) == len(text)


def test_fill_finds_the_best_sum():
    rng = random.Random(3)
    for _ in range(100):
        lengths = [rng.randrange(1, 40) for _ in range(8)]
        room = rng.randrange(1, 90)
        best = max(s for s in (sum(n for i, n in enumerate(lengths) if m >> i & 1) for m in range(256)) if s <= room)
        chosen = packing.fill(np.bincount(lengths, minlength=100), room)
        assert sum(chosen) == best and not Counter(chosen) - Counter(lengths)


def test_token_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encode, rng = Tokenizer.from_file(path), packing.encoder(open(path, encoding="utf-8").read()), random.Random(2)
    alphabet = "ab zé'tls\n\t 09½٣_-!中文🙂​ 　\r\x00́ſ<|endoftext|>"
    for _ in range(1500):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(30)))
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    for text in (" " * 1_000_000, "\n" * 1_000_000 + "a", "a<|endoftext|> b"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_backoff_scores_match_plain_counts(docs, nothing):
    corpus = [(r.doc_id, words((r.text or "").lower())) for r in docs.collect()]
    counts = [Counter(tuple(w[i : i + n]) for _, w in corpus for i in range(len(w) - n + 1)) for n in (1, 2, 3)]
    total = sum(counts[0].values())

    def score(w, i, n):
        if n == 1:
            return counts[0][w[i],] / total
        gram = tuple(w[i - n + 1 : i + 1])
        return counts[n - 1][gram] / counts[n - 2][gram[:-1]] if counts[n - 1][gram] >= 2 else 0.4 * score(w, i, n - 1)

    want = {i: sum(math.log(score(w, k, min(k + 1, 3))) for k in range(len(w))) for i, w in corpus}
    got = language_model.backoff_scores(docs).collect()
    assert len(got) == len(corpus) and all(math.isclose(r.log_score, want[r.doc_id], rel_tol=1e-5, abs_tol=1e-6) for r in got)
    assert language_model.backoff_scores(nothing).count() == 0


def test_mixture_reaches_target_shares(spark):
    rows = [(i, "word " * 9 + ("Copyright" if i % 5 == 0 else "x"), "en" if i % 4 else "de", "big" if i % 3 else "small", 0, "") for i in range(6000)]
    targets = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "de": 0.4}}
    got = mixing.sampling_plan(spark.createDataFrame(rows, SCHEMA), targets)
    weight = {tuple(r)[:2]: r.w for r in got.groupBy("source", "lang").agg(F.sum(F.col("probability") * F.col("n_tokens")).alias("w")).collect()}
    total = sum(weight.values())
    assert math.isclose(sum(w for k, w in weight.items() if k[0] == "big") / total, 0.5, abs_tol=1e-6)
    assert math.isclose(sum(w for k, w in weight.items() if k[1] == "de") / total, 0.4, abs_tol=1e-6)
    expected, sampled = got.agg(F.sum("probability"), F.count_if("sampled")).first()
    assert abs(expected - sampled) < 4 * math.sqrt(expected) and got.agg(F.max("probability")).first()[0] <= 1


def test_one_more_document_hardly_changes_the_sample(spark):
    rows = [(i, "word " * 9 + "x", "en", "large", 0, "") for i in range(5000)]
    alone, joined = (mixing.sampling_plan(spark.createDataFrame(r, SCHEMA), share=0.8).agg(F.sum("copies"), F.sum("weight")).first() for r in (rows, [*rows, (9999, "word " * 9 + "x", "en", "tiny", 0, "")]))
    assert math.isclose(alone[1], 4000) and abs(joined[1] - alone[1]) < 3 and abs(joined[0] - alone[0]) < 10


@pytest.mark.parametrize("cells", [mixing.MAX_LOCAL_CELLS, 0])
def test_wanted_documents_are_repeated(spark, monkeypatch, cells):
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", cells)
    rows = [(i, "some words", "en", "a" if i % 10 else "b", 0, "") for i in range(5000)]
    got = mixing.sampling_plan(spark.createDataFrame(rows, SCHEMA), {"source": {"a": 0.5, "b": 0.5}}, share=1.0)
    copies = {r.source: (r.n, r.most) for r in got.groupBy("source").agg(F.sum("copies").alias("n"), F.max("copies").alias("most")).collect()}
    assert copies["b"] == (2500, 5) and abs(copies["a"][0] - 2500) < 150 and copies["a"][1] == 1


def test_every_source_has_its_own_target(spark, monkeypatch):
    rows = [(i * 100 + k, "word " * 9 + "x", "en" if k % 2 else "de", f"s{i}", 0, "") for i in range(300) for k in range(2 + i % 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    sizes = Counter(r[3] for r in rows)
    for cells in (mixing.MAX_LOCAL_CELLS, 0):
        monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", cells)
        got = {r.source: r.w for r in mixing.sampling_plan(df).groupBy("source").agg(F.sum("probability").alias("w")).collect()}
        total, wanted = sum(got.values()), sum(n**mixing.TEMPERING for n in sizes.values())
        assert all(math.isclose(got[s] / total, n**mixing.TEMPERING / wanted, rel_tol=1e-6) for s, n in sizes.items())


def test_categories_without_a_target_keep_their_share(spark):
    rows = [(i, "some words", "en", "abcd"[i % 4], 0, "") for i in range(400)]
    got = mixing.sampling_plan(spark.createDataFrame(rows, SCHEMA), {"source": {"a": 0.9, "b": 0.1}})
    weight = {r.source: r.w for r in got.groupBy("source").agg(F.sum("probability").alias("w")).collect()}
    assert math.isclose((weight["c"] + weight["d"]) / sum(weight.values()), 0.5, rel_tol=1e-6)


def test_empty_and_odd_tables(docs, nothing):
    for job in (near_duplicates.near_duplicate_groups, quality.quality_digest, secret_spans.secret_digest, packing.pack_documents, mixing.sampling_plan, lambda d: pseudonyms.pseudonymise(d, "key"), quality.clean_documents):
        assert job(nothing).count() == 0
    n = docs.count()
    assert mixing.sampling_plan(docs).count() == n and pseudonyms.pseudonymise(docs, "key").count() == n and secret_spans.secret_digest(docs).count() == n


def test_long_domains_and_short_names(spark):
    # Made-up addresses.
    texts = ["x@" + "a." * 20_000 + "org", "x@example.com", "ab@example.com", "abc@example.com", "x@1.2"]
    got = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert all(a != b and len(a) == len(b) for a, b in zip(texts[:4], got[:4])) and got[4] == texts[4]
    assert got[3].endswith("@example.com")
