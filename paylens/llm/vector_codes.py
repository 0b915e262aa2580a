"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components are scaled and floored to integers, so codes and errors are exact and do
not depend on how rows are dealt. The nearest entry is found over a coarse grid: a
part's cell is looked up in a table that keeps, for each cell seen so far, only the
entries that can be nearest to some point of it. Just those are measured.

Defined cases: vectors that are null or hold null, non-finite or huge components
(beyond 2**20 times 256 / ``scale``) get no code. Shorter vectors, and parts that do
not come out even, are filled up with zeros. Rows that repeat are coded and counted
each time. Without vectors the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paylens.llm.text import cut_lineage
from paylens.session import ship_by_value

ship_by_value(__name__)

#: Cells that a task remembers before it starts its table anew.
_MEMO_CELLS = 50_000


@dataclass
class Codebooks:
    """``entries[part, entry, position]`` in scaled integers."""

    entries: np.ndarray
    scale: int = 256
    cell: int = 32

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class CellTable:
    """Nearest entries of one part's codebook, by memoised grid cells."""

    def __init__(self, entries: np.ndarray, cell: int) -> None:
        self.entries, self.cell = entries, cell
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.near = np.empty((0, len(self.entries)), np.int64)

    def _add(self, cells: np.ndarray) -> None:
        """Remember the entries that no other entry beats all over a cell."""
        low = cells[:, None, :] * self.cell
        below, above = low - self.entries, self.entries - (low + self.cell - 1)
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        able = nearest <= farthest.min(1, keepdims=True)
        # Able entries come first, in order; the last of them fills the row.
        order = np.argsort(~able, axis=1, kind="stable")
        last = able.sum(1, keepdims=True) - 1
        fill = np.minimum(np.arange(order.shape[1]), last)
        self.near = np.concatenate([self.near, np.take_along_axis(order, fill, 1)])

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point (the lower one of equals) and its squared distance."""
        cells, place = np.unique(points // self.cell, axis=0, return_inverse=True)
        if len(self.known) + len(cells) > _MEMO_CELLS:
            self.clear()
        keys = [c.tobytes() for c in cells]
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            self.known.update((keys[i], n) for n, i in enumerate(new, len(self.near)))
            self._add(cells[new])
        near = self.near[[self.known[k] for k in keys]]
        wide = 1 + int((near[:, 1:] != near[:, :-1]).sum(1).max(initial=0))
        near = near[place.ravel(), :wide]
        distance = ((points[:, None, :] - self.entries[near]) ** 2).sum(2)
        best = distance.argmin(1)[:, None]
        return np.take_along_axis(near, best, 1)[:, 0], np.take_along_axis(distance, best, 1)[:, 0]


def _integers(column: pa.Array, scale: int, parts: int, width: int) -> np.ndarray:
    """Scaled components as an array of (rows, parts, width), filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(column.value_lengths().fill_null(0))
    filled = np.zeros((len(column), parts * width), np.int64)
    filled[np.arange(parts * width) < sizes[:, None]] = np.floor(np.asarray(column.flatten(), np.float64) * scale)
    return filled.reshape(-1, parts, width)


def usable(vector: Column, scale: int = 256) -> Column:
    """Whether a vector can be coded: not null, and all components finite and of sane size."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) <= 2.0**28 / scale, F.lit(False)))


def learn_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, cell: int = 32) -> Codebooks | None:
    """Codebooks that start as the parts of the ``entries`` vectors with the smallest ids
    and move to the floored mean of their parts ``rounds`` times. None without vectors.

    The driver holds the codebooks only; sums are combined on the executors."""
    kept = vectors.where(usable(F.col(vector_col), scale)).select(id_col, vector_col)
    size = kept.agg(F.max(F.size(vector_col))).first()[0]
    if size is None:
        return None
    width = max(1, -(-size // parts))
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).collect()
    start = _integers(pa.array([r[1] for r in first], pa.list_(pa.float64())), scale, parts, width)
    books = Codebooks(start.transpose(1, 0, 2).copy(), scale, cell)
    for _ in range(rounds):
        sums = kept.select(vector_col).mapInArrow(_part_sums(books), "part int, entry int, position int, total long, n long")
        sums = sums.groupBy("part", "entry", "position").agg(F.sum("total"), F.sum("n")).collect()
        for part, entry, position, total, n in sums:
            books.entries[part, entry, position] = total // n
    return books


def _part_sums(books: Codebooks):
    shape = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [CellTable(e, books.cell) for e in books.entries]
        total, n = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            points = _integers(batch.column(0), books.scale, shape[0], shape[2])
            for p, table in enumerate(tables):
                entry, _ = table.assign(points[:, p])
                np.add.at(total[p], entry, points[:, p])
                n[p] += np.bincount(entry, minlength=shape[1])
        used = np.broadcast_to(n[:, :, None], shape)
        part, entry, position = (a.astype(np.int32) for a in np.nonzero(used))
        at = part, entry, position
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*at, total[at], used[at])], ["part", "entry", "position", "total", "n"])

    return sums


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns of each usable vector with its ``code`` (two hex digits for each
    part) and ``error`` (squared distance to what the code stands for)."""
    parts, _, width = books.entries.shape
    rows = vectors.where(usable(F.col(vector_col), books.scale)).select(F.struct(*keep).alias("kept"), vector_col)
    digits = np.array([f"{i:02x}" for i in range(max(256, books.entries.shape[1]))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [CellTable(e, books.cell) for e in books.entries]
        for batch in batches:
            points = _integers(batch.column(1), books.scale, parts, width)
            code, error = np.zeros((parts, len(points)), "U2"), np.zeros(len(points), np.int64)
            for p, table in enumerate(tables):
                entry, distance = table.assign(points[:, p])
                code[p], error = digits[entry], error + distance
            texts = ["".join(c) for c in code.T.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(error)], ["kept", "code", "error"])

    fields = [StructField("kept", rows.schema["kept"].dataType), StructField("code", StringType()), StructField("error", LongType())]
    return rows.mapInArrow(encode, StructType(fields)).select("kept.*", "code", "error")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id_col``, ``code``, ``error``, ``label_error`` (error of all vectors with that label,
    nulls being one label) and ``codebooks_sha256`` of each usable vector."""
    books = learn_codebooks(vectors, id_col, vector_col)
    if books is None:
        nothing = vectors.where("1 = 0").select(id_col, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return nothing.select("*", F.col("error").alias("label_error"), F.col("code").alias("codebooks_sha256"))
    coded = cut_lineage(encode_vectors(vectors, books, vector_col, (id_col, label_col)))
    totals = coded.groupBy(F.col(label_col).alias("of_label")).agg(F.sum("error").alias("label_error"))
    # A label may hold most rows: its errors are summed before the shuffle, and adaptive execution splits it in the join.
    joined = coded.join(totals, F.col(label_col).eqNullSafe(F.col("of_label")))
    return joined.select(id_col, "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
