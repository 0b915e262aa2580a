"""Salary history of postings against a plain loop over their cards."""

from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import functions as F

from paylens.operators import ingest
from paylens.plans import cards as jobs


def plain_history(cards):
    found = {}
    for text, own in groupby(sorted(cards, key=lambda c: (c[2], c[1], c[0])), key=lambda c: c[2]):
        for version, (salary, run) in enumerate(groupby(own, key=lambda c: c[3]), 1):
            run = list(run)
            found[text, version] = (salary, run[0][1], run[-1][1], len(run))
    return found


def as_dict(df):
    return {(r[0], r[1]): tuple(r)[2:] for r in df.collect()}


def test_runs_go_on_across_hours(spark):
    start = datetime(2026, 3, 2, 9, 50)
    salaries = "AABBBAACCCCCCABAAAAB"
    cards = [(i, start + timedelta(minutes=7 * (i // 2)), text, s) for text in ("x", "X ") for i, s in enumerate(salaries)]
    df = spark.createDataFrame(cards, "seq long, captured_at timestamp, card_text string, salary_norm string")
    assert as_dict(ingest.salary_history(df)) == plain_history(cards)


def test_history_of_captured_cards(spark, small_dir):
    cards = ingest.reject_bad_cards(ingest.distinct_cards(jobs.job_cards(spark, small_dir)))
    rows = [tuple(r) for r in cards.select("seq", "captured_at", "card_text", F.col("salary_norm")).collect()]
    assert as_dict(jobs.posting_salary_history(spark, small_dir)) == plain_history(rows)
