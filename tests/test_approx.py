"""The approximate reports keep their stated error bounds."""

import math

from pyspark.sql import functions as F

from paylens.plans import postings


def test_city_quartiles_within_rank_error(spark, small_dir):
    clean = postings.clean_table(spark, small_dir)
    values = {}
    for r in clean.select("city_clean", "avg_salary").collect():
        values.setdefault(r["city_clean"], []).append(r["avg_salary"])
    for r in postings.approx_salary_quantiles_by_city(spark, small_dir).collect():
        vals = sorted(values[r["city_clean"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert got in vals
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_texts_within_five_percent(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/postings_raw.parquet")
    exact = raw.where(F.col("raw_text").isNotNull()).select("raw_text").distinct().count()
    row = postings.approx_distinct_postings(spark, small_dir).first()
    assert row["n_rows"] == raw.count()
    assert row["n_null_text"] == raw.where(F.col("raw_text").isNull()).count()
    assert abs(row["distinct_texts"] - exact) <= 0.05 * exact
