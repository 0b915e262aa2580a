"""Score documents by an n-gram language model of the whole corpus, with stupid backoff.

Blocks of documents count their distinct n-grams and send them, partitioned by
hash, to the count tables; the totals come back to each block and are summed per
document. An n-gram seen once in the corpus was seen only in the text that is being
scored, so it counts as unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.text import WordHasher, column_bytes, cut_lineage, mix
from paylens.session import ship_by_value

ship_by_value(__name__)

ORDER = 3
BACKOFF = 0.4
MIN_COUNT = 2
#: Words after which a block of documents ends, and words of the corpus for each part of the count tables.
BLOCK_WORDS = 1_000_000
TABLE_WORDS = 2_000_000


def _squeeze(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.astype("<u4") if values.dtype != np.float32 else values, "zstd", asbytes=True)


def _unsqueeze(data: bytes, kind: str = "<u4") -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd", asbytes=True), kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as 32-bit word ids, many documents in a row."""
    hasher = WordHasher()
    ids: list = []
    lengths: list = []
    words: list = []

    def block() -> pa.RecordBatch:
        w = np.concatenate([*words, np.empty(0, np.uint32)])
        row = [[list(ids)], [_squeeze(np.array(lengths, np.uint32))], [_squeeze(w)], [len(w)]]
        for x in (ids, lengths, words):
            x.clear()
        return pa.RecordBatch.from_arrays([pa.array(row[0], pa.list_(pa.int64())), pa.array(row[1]), pa.array(row[2]), pa.array(row[3], pa.int64())], ["doc_ids", "lengths", "words", "n_words"])

    size = 0
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for at, to, h, counts in hasher.texts(column_bytes(batch.column(1))):
            ids += doc_ids[at:to]
            lengths += counts.tolist()
            words.append((h >> np.uint64(32)).astype(np.uint32))
            size += len(h)
            if size >= BLOCK_WORDS:
                yield block()
                size = 0
    if ids:
        yield block()


def ngrams(words: np.ndarray, lengths: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``: end positions of the n-grams within documents, and their hashes."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    h = np.zeros(len(words), np.uint64)
    for n in range(1, order + 1):
        h[n - 1 :] = h[n - 1 :] * np.uint64(0xD6E8FEB86659FD93) + words[: len(words) - n + 1].astype(np.uint64) + np.uint64(1)
        at = np.flatnonzero(place >= n - 1)
        yield at, mix(h[at] + np.uint64(n))


def _requests(order: int, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lengths, words in zip(*(batch.column(c).to_pylist() for c in ("block", "lengths", "words")), strict=True):
                rows = []
                for n, (_, h) in enumerate(ngrams(_unsqueeze(words), _unsqueeze(lengths), order), 1):
                    h, counts = np.unique(h, return_counts=True, sorted=True)
                    # Table and place in it: whole and fractional part of h * tables / 2^64.
                    table = ((h >> np.uint64(32)) * np.uint64(tables)) >> np.uint64(32)
                    place = (h * np.uint64(tables)) >> np.uint64(32)
                    cuts = np.searchsorted(table, np.arange(tables + 1))
                    for t in np.flatnonzero(np.diff(cuts)).tolist():
                        p = place[cuts[t] : cuts[t + 1]]
                        rows.append((t, n, block, _squeeze(np.diff(p, prepend=np.uint64(0))), _squeeze(counts[cuts[t] : cuts[t + 1]])))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["part", "n", "block", "grams", "counts"])

    return run


def _totals(rows: pa.Table) -> pa.Table:
    """Corpus count of each n-gram that blocks asked one part of the count tables for."""
    out = []
    for n in set(rows.column("n").to_pylist()):
        asked = rows.filter(pc.equal(rows.column("n"), n))
        grams = [np.cumsum(_unsqueeze(g), dtype=np.uint64).astype(np.uint32) for g in asked.column("grams").to_pylist()]
        counts = np.concatenate([_unsqueeze(c) for c in asked.column("counts").to_pylist()])
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(place, counts).astype(np.float32)[place]
        cuts = np.cumsum([len(g) for g in grams])[:-1]
        out += [(b, n, p, _squeeze(t)) for b, p, t in zip(asked.column("block").to_pylist(), asked.column("part").to_pylist(), np.split(total, cuts), strict=True)]
    return pa.table([pa.array(c) for c in zip(*out, strict=True)], names=["block", "n", "part", "totals"])


def backoff_logs(counts: list[np.ndarray], total: float) -> np.ndarray:
    """Natural log of the stupid-backoff score of each word. ``counts[n - 1]`` has the
    corpus count of the n-gram ending at each position, 0 where the text is too short."""
    score = np.log(np.maximum(counts[0], 1) / total)
    for n in range(2, len(counts) + 1):
        whole, context = counts[n - 1], np.append(0, counts[n - 2][:-1])
        known = whole >= MIN_COUNT
        score = np.where(known, np.log(np.maximum(whole, 1) / np.maximum(context, 1)), score + np.where(whole > 0, np.log(BACKOFF), 0))
    return score


def _scores(order: int, total: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        ids, sizes, sums = [], [], []
        for row in blocks.to_pylist():
            words, lengths = _unsqueeze(row["words"]), _unsqueeze(row["lengths"]).astype(np.int64)
            counts = []
            for n, (at, h) in enumerate(ngrams(words, lengths, order), 1):
                back = totals.filter(pc.equal(totals.column("n"), n)).sort_by("part")
                found = np.concatenate([*(_unsqueeze(t, "<f4") for t in back.column("totals").to_pylist()), np.empty(0, np.float32)])
                c = np.zeros(len(words))
                c[at] = found[np.unique(h, return_inverse=True)[1]]
                counts.append(c)
            logs = np.append(backoff_logs(counts, total), 0.0)
            ids += row["doc_ids"]
            sizes.append(lengths)
            sums.append(np.diff(np.append(0.0, np.cumsum(logs))[np.append(0, np.cumsum(lengths))]))
        return pa.table([pa.array(ids, pa.int64()), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums))], names=["doc_id", "n_words", "log_score"])

    return run


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every row of ``docs``.

    ``log_score`` sums the natural logs over a text's words, the mean divides by
    their number. A text that is null or has no words scores 0 with a null mean.
    Every row counts towards the corpus, repeated rows each time; null ids stay null.
    """
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_blocks, "doc_ids array<long>, lengths binary, words binary, n_words long")
    blocks = cut_lineage(blocks.withColumn("block", F.monotonically_increasing_id()))
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    asked = blocks.select("block", "lengths", "words").mapInArrow(_requests(order, total // TABLE_WORDS + 1), "part long, n long, block long, grams binary, counts binary")
    totals = asked.groupBy("part").applyInArrow(_totals, "block long, n long, part long, totals binary")
    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_scores(order, float(max(total, 1))), "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
