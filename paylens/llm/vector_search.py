"""Exact top-k inner products by a dual-tree search over cover trees.

Candidates and queries are dealt to blocks; each pair of blocks is searched in one
task, and each query keeps the best of what its blocks found. Within a task both
blocks are indexed by trees whose nodes cover their points by a ball around one of
them. A pair of nodes is skipped when no inner product between the two balls can
reach the worst k-th score of the queries in it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.text import cut_lineage
from paylens.session import ship_by_value

ship_by_value(__name__)

TOP = 20
SCALE = 64
#: Rows of one block; a task holds one block of queries and one of candidates.
BLOCK_ROWS = 8192
LEAF_ROWS = 128
BRANCHES = 8


@dataclass
class Node:
    """Points ``rows`` within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Tree over ``points[rows]``. Children are centred on points picked farthest-first,
    so they lie further apart than the radius within which they cover all points."""
    waiting = [(None, rows)]
    root = None
    while waiting:
        parent, rows = waiting.pop()
        own = points[rows]
        # The point nearest to the mean gives a tighter ball than an arbitrary one.
        centre = own[np.argmin(((own - own.mean(0)) ** 2).sum(1))]
        distance = ((own - centre) ** 2).sum(1)
        node = Node(rows, centre, float(np.sqrt(distance.max())), float(np.sqrt(centre @ centre)))
        if parent is None:
            root = node
        else:
            parent.children.append(node)
        if len(rows) > LEAF_ROWS and distance.max() > 0:
            nearest = np.zeros(len(rows), np.int64)
            for child in range(1, BRANCHES):
                far = int(distance.argmax())
                if distance[far] == 0:
                    break
                to_far = ((own - own[far]) ** 2).sum(1)
                nearest[to_far < distance] = child
                distance = np.minimum(distance, to_far)
            waiting += [(node, rows[nearest == c]) for c in np.unique(nearest)]
    return root


class TopScores:
    """The best ``k`` candidates of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        all_scores = np.concatenate((self.scores[rows], scores), axis=1)
        all_ids = np.concatenate((self.ids[rows], np.broadcast_to(ids, scores.shape)), axis=1)
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(all_scores, best, 1)
        self.ids[rows] = np.take_along_axis(all_ids, best, 1)


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> TopScores:
    """The ``k`` largest inner products of each query with all points but those of its own id."""
    top = TopScores(len(queries), k)

    def bound(q: Node, x: Node) -> float:
        reach = q.centre @ x.centre + q.norm * x.radius + x.norm * q.radius + q.radius * x.radius
        return float(reach) + 1e-6 * (abs(float(reach)) + 1)

    pairs = [(cover_tree(queries, np.arange(len(queries))), cover_tree(points, np.arange(len(points))))]
    while pairs:
        q, x = pairs.pop()
        if bound(q, x) < top.scores[q.rows, -1].min():
            continue
        if not q.children and not x.children:
            scores = queries[q.rows] @ points[x.rows].T
            scores[query_ids[q.rows][:, None] == ids[x.rows]] = -np.inf
            top.add(q.rows, scores, ids[x.rows])
        elif q.children and (not x.children or q.radius >= x.radius):
            pairs += [(c, x) for c in q.children]
        else:
            pairs += sorted(((q, c) for c in x.children), key=lambda p: bound(*p))
    return top


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    flat, sizes = values.flatten().to_numpy(zero_copy_only=False), np.diff(values.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _search_blocks(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if queries.num_rows and points.num_rows:
            width = max(pc.max(pc.list_value_length(t.column("v"))).as_py() for t in (queries, points))
            query_ids, ids = queries.column("vec_id").to_numpy(), points.column("vec_id").to_numpy()
            top = search(_matrix(queries.column("v"), width), query_ids, _matrix(points.column("v"), width), ids, k)
            real = np.isfinite(top.scores)
            found = [np.repeat(query_ids, real.sum(1)), top.ids[real], top.scores[real].astype(np.int64)]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of each query.

    ``vectors`` has vec_id and embedding; components become floor(scale * x), and
    scores are exact while they stay below 2^53. Rows whose id or vector is null,
    or whose vector has a null or non-finite component, take no part. Shorter
    vectors count as padded with zeros. Of rows that share an id, the one with the
    smallest vector counts.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    rows = cut_lineage(rows.select("vec_id", scaled.alias("v"), is_query.alias("is_query")).groupBy("vec_id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query")))
    sizes = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = (n // BLOCK_ROWS + 1 for n in sizes)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    queries = dealt(rows.where("is_query"), "query_block", query_blocks, "block", blocks)
    points = dealt(rows, "block", blocks, "query_block", query_blocks)
    found = queries.groupBy("block", "query_block").cogroup(points.groupBy("block", "query_block")).applyInArrow(_search_blocks(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
