"""Every job that has a DuckDB restatement returns the same rows as it."""

import os

import duckdb
import pytest

from paylens.plans import cards, documents, model, postings
from paylens.plans.reference_sql import ORACLE_SQL

TABLES = ("postings_raw", "job_cards", "documents", "listing_pages", "candidate_profiles")
PLAN_MODULES = (postings, cards, documents, model)


def job(name):
    for mod in PLAN_MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = rows(con.execute(ORACLE_SQL[name]).fetchall())
    got = rows(job(name)(spark, folder).collect())
    assert got == want


def test_ranking_order(spark, small_dir):
    got = postings.city_salary_ranking(spark, small_dir).collect()
    keys = [(r["mean_salary"], r["city_clean"]) for r in got]
    assert keys == sorted(keys)
    assert all(r["n"] > 1 for r in got)
