"""Exact near-duplicate groups: documents whose sets of word shingles have a
Jaccard similarity of at least 0.75, and everything those links connect.

Tiles hold the documents that share a key. A document's shingle hashes are
sorted, and each two neighbours among the first 96 make one key. Two sets with
similarity 0.75 or more share at least eight such keys but for a chance of
2e-15 (always, when the sets are short), so each set may ignore its seven most
common keys: licence lines and shared passages then bring nobody together.
Inside a tile, sets are sorted by size and compared only within the band that
the threshold allows; parity bitmaps of 2,048 bits bound the overlap from above,
and only pairs that pass get the exact intersection of their sorted arrays.

Equal sets are one node from the start, and pairs already connected need no look.
So a first round links each node with the smallest node it shares most keys with,
a second one with its closest node of another group in the tiles of its common
keys, and only the last asks for every pair of different groups that is left.
Large groups of copies are thus joined by a few pairs for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.text import WordHasher, column_bytes, cut_lineage, mix
from paylens.session import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
#: Highest share of both sets' elements that only one has at similarity 0.75, with room for rounding.
MOST_APART = 1 / 7 + 1e-9
KEYED_HASHES = 96
COMMON_KEYS = 7
BITMAP_WORDS = 32
#: Most rows that one side of a tile holds; a larger tile becomes several.
TILE_ROWS = 512
#: Rounds that look for the closest node only, and the keys of each node that they use.
CLOSEST_ROUNDS = 1
CLOSEST_KEYS = 8
#: Most links (16 bytes each) whose groups one task works out; more take rounds of joins.
FEW_LINKS = 1_000_000
#: Most ids that are broadcast to pick documents (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def shingle_sets(texts: list[bytes], hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer than five
    words has its whole word sequence as one shingle, a text without words none."""
    for _, _, words, counts in hasher.texts(texts):
        if len(words) >= SHINGLE_WORDS:
            last = len(words) - SHINGLE_WORDS + 1
            h = words[:last]
            for k in range(1, SHINGLE_WORDS):
                h = h * np.uint64(0xD6E8FEB86659FD93) + words[k : last + k]
            h = mix(h)
        at = 0
        for n in counts.tolist():
            if n >= SHINGLE_WORDS:
                s = np.sort(h[at : at + n - SHINGLE_WORDS + 1])
                yield s[np.concatenate(([True], s[1:] != s[:-1]))]
            elif n:
                yield mix(np.array([hash((n, *words[at : at + n].tolist())) % 2**64], np.uint64))
            else:
                yield words[:0]
            at += n


def _set_hash(s: np.ndarray) -> int:
    return int(mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0


def _set_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        found = [(len(s), _set_hash(s)) for s in shingle_sets(column_bytes(batch.column(1)), hasher)]
        sizes, nodes = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())], ["doc_id", "n_shingles", "node"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        nodes, sizes, bitmaps = [], [], []
        for s in shingle_sets(column_bytes(batch.column(0)), hasher):
            bits = np.bincount((s % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
            nodes.append(_set_hash(s))
            sizes.append(len(s))
            bitmaps.append(np.packbits(bits.astype(np.uint8)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bitmaps, pa.binary())], ["node", "n_shingles", "bitmap"])


def _node_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        nodes, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for s in shingle_sets(column_bytes(batch.column(0)), hasher):
            low = s[:KEYED_HASHES]
            keys.append(mix(low[:-1] * np.uint64(5) + low[1:]).view(np.int64))
            nodes.append(np.full(len(keys[-1]), _set_hash(s)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], ["key", "node"])


def _sorted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for part in range(0, batch.num_rows, 1000):
            sets = list(shingle_sets(column_bytes(batch.column(0).slice(part, 1000)), hasher))
            yield pa.RecordBatch.from_arrays([pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets reach the threshold."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
            both = np.concatenate((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)))
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= 75 * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _apart(n: np.ndarray, m: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least share of both sets' elements that only one of them has, by sizes and
    bitmaps; similarity 0.75 leaves a seventh at most."""
    return np.maximum(np.bitwise_count(x ^ y).sum(1, dtype=np.int64), np.abs(n - m)) / (n + m)


def _bitmap_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITMAP_WORDS)


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, m = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
        keep = _apart(n, m, _bitmap_array(batch.column("bitmap_a")), _bitmap_array(batch.column("bitmap_b"))) <= MOST_APART
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _compare_tiles(closest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of different groups in each tile that may reach the threshold: all of
    them, or for each row its closest. Rows arrive sorted by tile and size; a tile
    that goes on in the next batch is held back until it is whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            tile = table.column("tile").to_numpy()
            whole = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            held = table.slice(whole)
            if whole:
                yield _compare(table.slice(0, whole), closest)
        if held is not None and held.num_rows:
            yield _compare(held, closest)

    return run


def _compare(rows: pa.Table, closest: bool) -> pa.RecordBatch:
    tile, node, n, group, side, within = (rows.column(c).to_numpy() for c in ("tile", "node", "n_shingles", "grp", "side", "one_side"))
    bits = _bitmap_array(rows.column("bitmap").combine_chunks())
    ends = np.append(np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile))
    end = ends[np.searchsorted(ends, np.arange(len(tile)), side="right")]
    partner, distance = np.zeros(len(tile), np.int64), np.full(len(tile), np.inf)
    i, step, found = np.arange(len(tile)), 1, []
    while len(i):
        i = i[i + step < end[i]]
        i = i[3 * n[i + step] <= 4 * n[i]]  # sorted by size: later rows are larger still
        a = i[(group[i] != group[i + step]) & (within[i] | (side[i] != side[i + step]))]
        apart = np.concatenate([_apart(n[p], n[p + step], bits[p], bits[p + step]) for p in np.array_split(a, len(a) // 50_000 + 1)])
        a, apart = a[apart <= MOST_APART], apart[apart <= MOST_APART]
        if closest:
            for own, other in ((a, a + step), (a + step, a)):
                nearer = apart < distance[own]
                partner[own[nearer]], distance[own[nearer]] = other[nearer], apart[nearer]
        else:
            found.append(np.stack((a, a + step)))
        step += 1
    if closest:
        own = np.flatnonzero(np.isfinite(distance))
        found = [np.stack((own, partner[own]))]
    pairs = node[np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)]
    pairs = np.unique(np.sort(pairs, axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node reachable from each node, given all links."""
    links = [np.empty((2, 0), np.int64), *(np.stack([b.column("a").to_numpy(), b.column("b").to_numpy()]) for b in batches)]
    nodes, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    low, (a, b) = np.arange(len(nodes)), ends.reshape(2, -1)
    while True:
        lower, least = low.copy(), np.minimum(low[a], low[b])
        for end in (a, b):
            np.minimum.at(lower, low[end], least)
        lower = lower[lower]
        if (lower == low).all():
            break
        low = lower
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[low])], ["node", "grp"])


def connected_components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """(node, grp) for every node of ``links`` (a, b), ``grp`` being the smallest
    node reachable. Alternates between moving larger and smaller neighbours to the
    smallest one known, until no link changes; the number of rounds grows with the
    logarithm of the longest chain. After a given number of ``rounds``, ``grp`` is
    some node that is reachable, and one component may still have several.
    ``links`` should be stored; when they are few, one task does it all."""
    if links.count() <= FEW_LINKS:
        return links.select("a", "b").coalesce(1).mapInArrow(_components, "node long, grp long")

    def both(e):
        return e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def to_smallest(e):
        low = e.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        return e.join(low, "a")

    edges, before, done = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), None, 0
    while True:
        large = to_smallest(both(edges)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = to_smallest(large.where("a <> b"))
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        edges, done = cut_lineage(small.where("a <> b").distinct()), done + 1
        if done == rounds:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("grp"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("grp")).union(edges.select("b", "b").distinct())


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with distinct ``ids`` (doc_id); few enough ids are broadcast, so that no text is shuffled."""
    ids = cut_lineage(ids.distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def _exact_links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that reach the threshold, from their documents' texts."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = nodes.select("node", "doc_id").join(wanted, "node").select("doc_id")
    sets = join_ids(docs, ids, "left_semi").select("text").mapInArrow(_sorted_sets, "node long, shingles binary")
    sets = cut_lineage(sets.join(wanted, "node", "left_semi").dropDuplicates(["node"]))
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    return cut_lineage(both.select("a", "b", "left", "right").mapInArrow(_exact, "a long, b long"))


def _tile_pairs(shared: DataFrame, groups: DataFrame, sized: DataFrame, closest: bool) -> DataFrame:
    """Pairs (a, b) of nodes that share a key, are in different groups and may reach the threshold."""
    key = Window.partitionBy("key")
    mixed = shared.join(groups, "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    mixed = mixed.withColumns({"low": F.min("grp").over(key), "high": F.max("grp").over(key)}).where("low < high")
    # A set whose neighbours by size are too small and too large for it has no partner among the key's rows.
    by_size, n = key.orderBy("n_shingles", "node"), F.col("n_shingles")
    mixed = mixed.withColumns({"smaller": F.lag(n).over(by_size), "larger": F.lead(n).over(by_size)})
    mixed = mixed.where((4 * F.col("smaller") >= 3 * n) | (3 * F.col("larger") <= 4 * n)).drop("smaller", "larger")
    side = F.floor((F.row_number().over(by_size) - 1) / TILE_ROWS)
    mixed = mixed.withColumns({"side": side, "sides": F.ceil(F.count("*").over(key) / TILE_ROWS)})
    other = F.explode(F.sequence(F.lit(0), F.col("sides").cast("int") - 1))
    tiles = mixed.join(sized.drop("n_shingles"), "node").select("*", other.alias("other"))
    tile = F.xxhash64("key", F.least("side", "other"), F.greatest("side", "other")).alias("tile")
    tiles = tiles.select(tile, "node", "n_shingles", "grp", "side", (F.col("side") == F.col("other")).alias("one_side"), "bitmap")
    return tiles.repartition("tile").sortWithinPartitions("tile", "n_shingles").mapInArrow(_compare_tiles(closest), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links of similarity 0.75 or more
    reach, the document's own included. Texts that are null or hold no word have
    no shingles and only themselves. A row without an id keeps a null component
    and links with nothing; repeated rows come back as often as they came.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = cut_lineage(docs.mapInArrow(_set_ids, "doc_id long, n_shingles long, node long"))
    known = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    # From here on, one document stands for all with the same shingles.
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        one_each = join_ids(docs, nodes.select("doc_id"), "left_semi").select("text")
    else:  # a repeated id may stand for several texts
        one_each = join_ids(docs, nodes.select("doc_id"), "left_semi").select("text").dropDuplicates()
    sized = cut_lineage(one_each.mapInArrow(_bitmaps, "node long, n_shingles long, bitmap binary").dropDuplicates(["node"]).where("n_shingles > 0"))

    key = Window.partitionBy("key")
    rarest = Window.partitionBy("node").orderBy(F.desc("n_key"), "key")
    ignored = F.least(F.lit(COMMON_KEYS), F.greatest(F.lit(0), F.floor(F.col("n_shingles") / 2) - 2))
    # Most keys occur once and can link nothing. Nothing but the key and its node is shuffled to find them.
    shared = one_each.mapInArrow(_node_keys, "key long, node long").withColumn("n_key", F.count("*").over(key)).where("n_key > 1").join(sized.drop("bitmap"), "node")
    shared = cut_lineage(shared.withColumn("place", F.row_number().over(rarest)).where(F.col("place") > ignored).select("key", "node", "n_shingles", (F.col("place") - ignored).alias("place")))

    first = shared.withColumn("first", F.min("node").over(key)).where("first < node").groupBy("node", "first").count()
    first = first.groupBy("node").agg(F.max_by("first", F.struct("count", "first")).alias("a")).select("a", F.col("node").alias("b"))
    a, b = (sized.select(F.col("node").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("bitmap").alias(f"bitmap_{s}")) for s in "ab")
    close = first.join(a, "a").join(b, "b").mapInArrow(_close_pairs, "a long, b long")
    links = _exact_links(docs, nodes, close)

    for left in range(CLOSEST_ROUNDS, -1, -1):
        rows = shared.where(F.col("place") <= CLOSEST_KEYS) if left else shared
        links = cut_lineage(links.union(_exact_links(docs, nodes, _tile_pairs(rows, connected_components(links, rounds=1 if left else None), sized, left > 0))))

    members = nodes.withColumnRenamed("doc_id", "first_id").join(connected_components(links), "node", "left")
    members = members.withColumn("grp", F.coalesce("grp", "node"))
    members = members.join(members.groupBy("grp").agg(F.min("first_id").alias("component_id")), "grp").select("node", "component_id")
    found = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(members, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id.

    Rows without an id all stay. Rows that share an id stay or go together, and of
    wholly equal ones a single row stays.
    """
    groups = cut_lineage(near_duplicate_groups(docs))
    rest = join_ids(docs, groups.where("doc_id <> component_id").select("doc_id"), "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    # Rows are compared as text, since map columns cannot be compared.
    copies = join_ids(rest, repeated, "left_semi").select(row.alias("row"), F.to_json(row).alias("same")).dropDuplicates(["same"])
    return join_ids(rest, repeated, "left_anti").select(docs.columns).union(copies.select("row.*"))
