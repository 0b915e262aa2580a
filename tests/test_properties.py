"""Randomised checks: the Spark parsers and their DuckDB restatement agree on
arbitrary salary-like and card-like strings, and never fail."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens import functions as fx
from paylens.plans import reference_sql as ref

SALARY_ALPHABET = "0123456789０１２３-Kk 万元/天·.～~薪面议　"
CARD_ALPHABET = "南京北京上海合肥·市区公司科技\n\r 　年应届本科硕士博士大专学历不限要求0123456789-"

salaries = st.lists(st.text(alphabet=SALARY_ALPHABET, max_size=14), min_size=1, max_size=40)
cards = st.lists(st.text(alphabet=CARD_ALPHABET, max_size=30), min_size=1, max_size=40)


def duck(values, select_sql):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return sorted(con.execute(select_sql).fetchall())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=salaries)
def test_salary_parsers_agree(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string")
    got = sorted(
        tuple(r)
        for r in df.select("i", fx.parse_salary(F.col("s")).alias("p"), fx.normalize_salary_text(F.col("s")).alias("n"))
        .select("i", "p.*", "n")
        .collect()
    )
    want = duck(
        values,
        f"WITH src AS (SELECT i, s AS salary FROM t), {ref._PARSE} SELECT i, min_salary, max_salary, avg_salary, "
        f"{ref._normalize('salary')} FROM parsed",
    )
    assert got == want
    for _, lo, hi, mid, _n in got:
        if mid is not None:
            assert lo <= mid <= hi


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=cards)
def test_card_field_parsers_agree(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string")
    got = sorted(
        tuple(r)
        for r in df.select(
            "i",
            fx.extract_city(F.col("s")),
            fx.guess_city_line(F.col("s")),
            fx.parse_experience(F.col("s")),
            fx.parse_degree(F.col("s")),
        ).collect()
    )
    want = duck(
        values,
        f"SELECT i, {ref._city('s')}, {ref._guess('s')}, {ref._exp('s')}, {ref._degree('s')} FROM t",
    )
    assert got == want
