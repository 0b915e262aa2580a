"""The collection target and the exact split, checked against brute force."""

import math
import os

from pyspark.sql import functions as F

from paylens.operators import ingest
from paylens.operators import model as m
from paylens.plans import cards as card_jobs


def test_collect_until_target_matches_top_k(spark, small_dir, scratch):
    table = spark.read.parquet(f"{small_dir}/job_cards.parquet")
    distinct = ingest.ingest_cards(table).count()
    for n in (5, distinct + 10):
        out = os.path.join(scratch, f"n{n}")
        got = card_jobs.collect_until_target(spark, small_dir, n=n, out_dir=out)
        want = ingest.take_first(ingest.ingest_cards(table), n)
        assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(tuple(r) for r in want.collect())
        stops = {r["stop_batch"] for r in got.select("stop_batch").distinct().collect()}
        if n > distinct:
            assert stops == {table.agg(F.max("batch_no")).first()[0]}
        else:
            # the batch holding the n-th posting in arrival order
            nth = want.orderBy(F.desc("seq")).first()["seq"]
            assert stops == {table.where(F.col("seq") == nth).first()["batch_no"]}
        assert os.path.isdir(os.path.join(out, "snapshot"))


def test_exact_split_matches_sorted_hashes(spark):
    df = spark.range(0, 997).withColumnRenamed("id", "row_no")
    got = {r["row_no"] for r in m.exact_split(df, "row_no", leaf_rows=10).where("split = 'test'").collect()}
    hashed = df.select("row_no", F.xxhash64(F.lit(42), F.col("row_no")).alias("h")).collect()
    want = {r["row_no"] for r in sorted(hashed, key=lambda r: (r["h"], r["row_no"]))[: math.ceil(0.2 * 997)]}
    assert got == want


def test_collect_refuses_a_used_folder(spark, small_dir, scratch):
    import pytest

    out = os.path.join(scratch, "used")
    card_jobs.collect_until_target(spark, small_dir, n=3, out_dir=out)
    with pytest.raises(ValueError):
        card_jobs.collect_until_target(spark, small_dir, n=3, out_dir=out)


def test_monthly_trend_matches_clean_rows(spark, small_dir):
    import statistics

    from paylens.operators import cleaning

    cards = spark.read.parquet(f"{small_dir}/job_cards.parquet")
    postings = ingest.ingest_cards(cards.select("seq", "captured_at", "card_text", "salary_text"), keep=("captured_at",))
    rows = cleaning.clean_postings(postings, id_cols=("seq", "captured_at")).select(
        F.date_trunc("month", "captured_at").alias("m"), "avg_salary"
    ).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r["m"], []).append(r["avg_salary"])
    got = {r["month"]: r for r in card_jobs.monthly_salary_trend(spark, small_dir).collect()}
    assert set(got) == set(by_month)
    for month, vals in by_month.items():
        assert got[month]["n"] == len(vals)
        assert math.isclose(got[month]["mean_salary"], sum(vals) / len(vals), rel_tol=1e-9)
        assert math.isclose(got[month]["median_salary"], statistics.median(vals), rel_tol=1e-9)
