"""Report and check edge cases on small clean tables built here."""

import pytest

from paylens import vocab
from paylens.operators import cleaning, quality, reports

CLEAN_SCHEMA = (
    "row_no long, city_clean string, avg_salary double, degree_value int, exp_years double, "
    + ", ".join(f"{c} int" for c in cleaning.FLAG_COLUMNS)
)


def clean(spark, rows):
    """rows: (city, salary, degree, python flag); other flags are 1 everywhere."""
    data = [
        (i, city, sal, deg, 1.0, py, *([1] * (len(cleaning.FLAG_COLUMNS) - 1)))
        for i, (city, sal, deg, py) in enumerate(rows)
    ]
    return spark.createDataFrame(data, CLEAN_SCHEMA)


def test_single_posting_city_is_left_out(spark):
    df = clean(spark, [("南京", 10000.0, 2, 1), ("南京", 20000.0, 2, 0), ("合肥", 30000.0, 1, 0)])
    got = [tuple(r) for r in reports.city_salary_ranking(df).collect()]
    assert got == [("南京", 15000.0, 2)]


def test_skill_on_every_row_is_left_out(spark):
    df = clean(spark, [("南京", 10000.0, 2, 1), ("南京", 20000.0, 2, 0)])
    got = {r["skill"]: r["premium"] for r in reports.skill_premium(df).collect()}
    assert got == {"Python": -10000.0}


def test_tie_fails_and_missing_degree_skips(spark):
    df = clean(spark, [("南京", 10000.0, 1, 0), ("南京", 10000.0, 2, 0), ("南京", 9000.0, 4, 0)])
    got = [tuple(r) for r in quality.degree_monotonicity(quality.degree_salary_stats(df)).collect()]
    assert got == [(2, 1, 10000.0, 10000.0, False)]


def test_guards_reject_nine_rows(spark):
    df = clean(spark, [("南京", 10000.0 + i, 2, 0) for i in range(9)])
    row = quality.training_guards(df).first()
    assert row["n_training"] == 9 and not row["ok"]
    with pytest.raises(ValueError):
        quality.enforce_training_guards(row)


def test_empty_table_kpis(spark):
    df = clean(spark, [])
    row = reports.market_kpis(df).first()
    assert row["n_postings"] == 0 and row["n_cities"] == 0 and row["mean_salary"] is None


def test_box_stats_interpolates_and_counts_outliers(spark):
    rows = [("南京", v, 1, 0) for v in (1.0, 2.0, 3.0, 10.0, 100.0)]
    df = cleaning.with_labels(clean(spark, rows))
    r = reports.salary_box_stats(df).first()
    # positions 1, 2, 3 of [1, 2, 3, 10, 100]: q1 2, median 3, q3 10, IQR 8
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 10.0)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 10.0, 1)


def test_dashboard_values(spark):
    rows = [("南京", 10000.0, 1, 1), ("南京", 20000.0, 2, 0), ("合肥", 30000.0, 2, 0)]
    got = {tuple(r)[:3]: r["value"] for r in reports.market_dashboard(cleaning.with_labels(clean(spark, rows))).collect()}
    assert got == {
        ("kpi", "", "rows"): 3.0,
        ("kpi", "", "mean"): 20000.0,
        ("kpi", "", "median"): 20000.0,
        ("kpi", "", "top_annual_wan"): float(int(30000 * vocab.KPI_ANNUAL_MONTHS / 10000)),
        ("kpi", "", "cities"): 2.0,
        ("city", "南京", "mean"): 15000.0,
        ("city", "南京", "count"): 2.0,
        ("degree", "大专", "count"): 1.0,
        ("degree", "大专", "share"): 1 / 3,
        ("degree", "本科", "count"): 2.0,
        ("degree", "本科", "share"): 2 / 3,
        ("skill", "Python", "premium"): -15000.0,
    }


def test_quality_report_values(spark):
    # 2,000 and 50,000 lie outside the band but are not counted as above or below it
    rows = [("南京", 10000.0, 1, 1), ("南京", 20000.0, 1, 0), ("合肥", 9000.0, 2, 0), ("合肥", 60000.0, 2, 0), ("合肥", 1000.0, 0, 0), ("合肥", 2000.0, 3, 0), ("合肥", 50000.0, 3, 0)]
    got = {tuple(r)[:2]: r["value"] for r in quality.quality_report(clean(spark, rows)).collect()}
    assert got == {
        ("degree_count", "0"): 1.0,
        ("degree_count", "1"): 2.0,
        ("degree_count", "2"): 2.0,
        ("degree_count", "3"): 2.0,
        ("above_50000", ""): 1.0,
        ("below_2000", ""): 1.0,
        ("filtered_rows", ""): 3.0,
        ("degree_mean", "大专"): 15000.0,
        ("degree_count_filtered", "大专"): 2.0,
        ("degree_median", "大专"): 15000.0,
        ("degree_mean", "本科"): 9000.0,
        ("degree_count_filtered", "本科"): 1.0,
        ("degree_median", "本科"): 9000.0,
        ("bachelor_over_college", ""): 0.0,
    }


def test_long_reports_of_an_empty_table(spark):
    empty = clean(spark, [])
    got = {tuple(r)[:3]: r["value"] for r in reports.market_dashboard(cleaning.with_labels(empty)).collect()}
    assert got[("kpi", "", "rows")] == got[("kpi", "", "cities")] == 0 and len(got) == 5
    checks = [tuple(r) for r in quality.quality_report(empty).collect()]
    assert checks == [("above_50000", "", 0.0), ("below_2000", "", 0.0), ("filtered_rows", "", 0.0)]
