"""One CSV file that is too large for a single task, quoted multi-line fields included.

Spark deals the file's lines to tasks, but a line may lie inside a quoted field that
began in an earlier task's part. How many quotes a part holds tells whether the next part
starts inside such a field. So a first pass counts, for each part, its quotes and the
records that end in it, once for either way it may start. Sums over the parts before it
then give each part its true start and the number of its first record, and a second pass
puts the lines of each record together. Only records that cross from one part into the
next are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.session import ship_by_value
from paylens.sources.csv_files import RAW_CSV_COLUMNS, record_fields

ship_by_value(__name__)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, bool]]:
    """Batches cut where a new part of the file begins, with the quotes up to the end of each
    line, counted from the start of the part, and whether the part begins there."""
    at, quotes = None, 0
    for batch in batches:
        starts = np.asarray(batch.column("part"))
        cuts = [0, *(np.flatnonzero(starts[1:] != starts[:-1]) + 1).tolist(), len(batch)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            new = at != starts[low]
            at, quotes = starts[low], 0 if new else quotes
            lines = batch.slice(low, high - low)
            seen = quotes + np.cumsum(np.asarray(pc.count_substring(lines.column("line"), '"')), dtype=np.int64)
            quotes = int(seen[-1])
            yield lines, seen, new


def _blank(lines: pa.RecordBatch, before: np.ndarray) -> np.ndarray:
    """Lines without text that do not lie inside a field."""
    return np.asarray(pc.is_in(lines.column("line"), value_set=pa.array(["", "\r"]))) & (before % 2 == 0)


def _count_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list[int]] = {}
    for lines, seen, _ in _parts(batches):
        ends = [int(((seen + inside) % 2 == 0).sum() - _blank(lines, seen + inside).sum()) for inside in (0, 1)]
        own = found.setdefault(lines.column("part")[0].as_py(), [0, 0, 0])
        own[:] = int(seen[-1]), own[1] + ends[0], own[2] + ends[1]
    columns = [pa.array(c, pa.int64()) for c in zip(*((part, *own) for part, own in found.items()))]
    if columns:
        yield pa.RecordBatch.from_arrays(columns, ["part", "quotes", "ends_outside", "ends_inside"])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, and what a part holds of records that reach beyond it (``whole`` is false)."""
    names = ["part", "record", "whole", "text"]
    rest: list[str] = []
    part = number = inside = 0
    starts = True

    def row(text: list[str], whole: bool) -> pa.RecordBatch:
        columns = [pa.array([value]) for value in (part, number, whole, "\n".join(text))]
        return pa.RecordBatch.from_arrays(columns, names)

    for lines, seen, new in _parts(batches):
        if new:
            if rest:
                yield row(rest, False)
            part, number, inside = (lines.column(c)[0].as_py() for c in ("part", "first_record", "inside"))
            rest, starts = [], not inside
        quotes = seen + inside
        kept = ~_blank(lines, quotes)
        text, ends = lines.column("line").filter(pa.array(kept)), np.flatnonzero(quotes[kept] % 2 == 0) + 1
        if not len(ends):
            rest += text.to_pylist()
            continue
        yield row([*rest, *text[: ends[0]].to_pylist()], starts)
        offsets = pa.array(ends, pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, text), "\n")
        n = len(joined)
        numbers = pa.array(np.arange(number + 1, number + 1 + n))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, part)), numbers, pa.array(np.ones(n, bool)), joined], names)
        number, starts, rest = number + 1 + n, True, text[ends[-1] :].to_pylist()
    if rest:
        yield row(rest, False)


def read_large_csv(spark: SparkSession, path: str, columns: Sequence[str] = RAW_CSV_COLUMNS) -> DataFrame:
    """``record_no`` (from 1, after the header) and the declared ``columns`` of one UTF-8 CSV
    file of any size. The rules are those of ``read_postings_csv``: carriage returns inside
    quotes, edge spaces and doubled quotes are kept as meant, an empty field is null, blank
    lines are skipped. A missing file is an error."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.input_file_block_start().alias("part"), F.col("value").alias("line"))
    counts = lines.mapInArrow(_count_ends, "part long, quotes long, ends_outside long, ends_inside long")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part of the file
    inside = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2
    counts = counts.withColumn("inside", inside).withColumn("ends", F.when(F.col("inside") == 1, F.col("ends_inside")).otherwise(F.col("ends_outside")))
    parts = counts.select("part", "inside", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("first_record"))
    # The parts are as many as tasks, so their table is small whatever the file's size.
    pieces = lines.join(F.broadcast(parts), "part").mapInArrow(_join_lines, "part long, record long, whole boolean, text string")
    crossing = pieces.where("not whole").groupBy("record").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("pieces"))
    records = pieces.where("whole").select("record", "text").unionByName(crossing.select("record", F.array_join("pieces.text", "\n").alias("text")))
    text = F.regexp_replace("text", r"\r\z", "")
    return records.where("record > 0").select(F.col("record").alias("record_no"), *record_fields(text, columns))
