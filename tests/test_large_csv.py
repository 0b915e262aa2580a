"""A CSV file divided at many places, against Python's csv module."""

import csv
import io
import os
import random

import pytest

from paylens.sources.large_csv import read_large_csv


def made_up_file(path, line_end):
    rng = random.Random(11)
    parts = ["数据", ",", '"', "\n", "\r\n", " ", "a", "", "南京", "\n\n", '""', "15-25K"]
    rows = [["".join(rng.choice(parts) for _ in range(rng.randrange(7))) for _ in range(4)] for _ in range(300)]
    rows += [["long", "", "", "line\n" * 400 + '"'], rows[0], rows[0]]
    text = io.StringIO()
    csv.writer(text, lineterminator=line_end).writerows([["title", "salary", "city", "raw_text"], *rows])
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write(text.getvalue().replace(f"{line_end}long", f"{line_end}{line_end}long"))  # and a blank line
    with open(path, encoding="utf-8-sig", newline="") as f:
        return [tuple(v or None for v in r) for r in csv.reader(f) if r][1:]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("size", [61, 128, 997, 1 << 20])
def test_records_survive_any_division(spark, scratch, line_end, size):
    want = made_up_file(f"{scratch}/postings.csv", line_end)
    assert os.path.getsize(f"{scratch}/postings.csv") > 8_000
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        table = read_large_csv(spark, f"{scratch}/postings.csv")
        got = sorted(tuple(r) for r in table.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r[0] for r in got] == list(range(1, len(want) + 1))
    assert [r[1:] for r in got] == want


def test_missing_file_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_large_csv(spark, f"{scratch}/nothing.csv")


def test_header_only(spark, scratch):
    with open(f"{scratch}/empty.csv", "w", encoding="utf-8-sig") as f:
        f.write("title,salary,city,raw_text\n")
    assert read_large_csv(spark, f"{scratch}/empty.csv").count() == 0
