"""Edge cases of the posting rules, on rows built here (all values are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from paylens import functions as fx


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


SALARY_CASES = [
    ("15-25K", (15000.0, 25000.0, 20000.0)),
    ("25 - 15k", (15000.0, 25000.0, 20000.0)),
    ("11-18K15新", (11000.0, 18000.0, 14500.0)),
    ("8000-12000", (8000.0, 12000.0, 10000.0)),
    ("812K", (8000.0, 12000.0, 10000.0)),
    ("2140K14新", (21000.0, 40000.0, 30500.0)),
    ("4020K", (20000.0, 40000.0, 30000.0)),
    ("15K-25K", (15000.0, 15000.0, 15000.0)),
    ("8000", (0.0, 80000.0, 40000.0)),
    ("1.5-2.5万", (2000.0, 5000.0, 3500.0)),
    ("120K", (120000.0, 120000.0, 120000.0)),
    ("150-200元/天", (150000.0, 200000.0, 175000.0)),
    ("１５-２０K", (15000.0, 20000.0, 17500.0)),
    ("15 　- 20K", (15000.0, 20000.0, 17500.0)),
    ("1000-2000", (None, None, None)),
    ("300-500元/天", (None, None, None)),
    ("12345", (None, None, None)),
    ("面议", (None, None, None)),
    ("99999999999999999999999-1K", (None, None, None)),
    (None, (None, None, None)),
]


def test_parse_salary(spark):
    df = one_col(spark, [s for s, _ in SALARY_CASES])
    got = {r["s"]: (r["min_salary"], r["max_salary"], r["avg_salary"]) for r in df.select("s", fx.parse_salary(F.col("s")).alias("p")).select("s", "p.*").collect()}
    for s, want in SALARY_CASES:
        assert got[s] == want, s


NORMALIZE_CASES = [
    ("15-25k·13薪", "15-25K"),
    ("2040K", "20-40K"),
    ("812K", "8-12K"),
    ("120K", "1-20K"),
    ("200K", "200K"),
    ("30K13薪", "30K13薪"),
    ("46K", "46K"),
    ("0120K", "01-20K"),
    ("１５-２５k", "15-25K"),
    ("4020K", None),
    ("8000-12000", None),
    ("双休", None),
    ("", None),
    ("-K", None),
    (None, None),
]


def test_normalize_salary_text(spark):
    df = one_col(spark, [s for s, _ in NORMALIZE_CASES])
    got = {r["s"]: r["n"] for r in df.select("s", fx.normalize_salary_text(F.col("s")).alias("n")).collect()}
    for s, want in NORMALIZE_CASES:
        assert got[s] == want, s


CITY_CASES = [
    ("武汉示例科技\n南京·建邺区", "南京"),
    ("南京市·鼓楼区", "南京市"),
    ("江苏·南京", "南京"),
    ("上海/北京", "北京"),
    ("北京示例科技·研发部", "北京示例科技"),
    ("深圳示例科技\n远程", "未知"),
    ("武汉示例\n远程", "武汉"),
    ("南京软件园", "未知"),
    ("天津·和平区", "未知"),
    ("成都\r\n　\n", "成都"),
    ("　杭州 \n", "杭州"),
    (None, "未知"),
]


def test_extract_city(spark):
    df = one_col(spark, [s for s, _ in CITY_CASES])
    got = [r["c"] for r in df.select(fx.extract_city(F.col("s")).alias("c")).collect()]
    assert got == [c for _, c in CITY_CASES]


def test_guess_city_line(spark):
    rows = ["标题\n江苏·南京\n南京", "北京示例科技有限公司总部\n上海", "南京\r", "无城市", None]
    got = [r["g"] for r in one_col(spark, rows).select(fx.guess_city_line(F.col("s")).alias("g")).collect()]
    assert got == ["江苏·南京", "上海", "南京\r", "未知", "未知"]


EXP_DEGREE_CASES = [
    ("3-5年\n本科", 4.0, 2),
    ("在校/应届\n硕士", 0.5, 3),
    ("1年以内\n大专", 1.0, 1),
    ("10年以上\n博士", 10.0, 4),
    ("接受应届\n1-3年\n本科或硕士", 2.0, 3),
    ("2025年校招\n高中", 2025.0, 0),
    ("经验不限\n学历不限", 0.0, 0),
    ("学历要求：本科\n经验不限", 0.0, 0),
    ("３-５年\n本科", 4.0, 2),
    (None, 0.0, 0),
]


def test_experience_and_degree(spark):
    df = one_col(spark, [s for s, _, _ in EXP_DEGREE_CASES])
    got = df.select(fx.parse_experience(F.col("s")).alias("e"), fx.parse_degree(F.col("s")).alias("d")).collect()
    assert [(r["e"], r["d"]) for r in got] == [(e, d) for _, e, d in EXP_DEGREE_CASES]


def test_skill_flags(spark):
    df = spark.createDataFrame(
        [("JavaScript 开发", "x"), ("运维", "mysql"), ("Power BI", "报表"), (None, "python"), ("Machine\nLearning", "")],
        "title string, raw_text string",
    )
    text = fx.skill_text(F.col("title"), F.col("raw_text"))
    rows = df.select(*fx.skill_flags(text)).collect()
    assert rows[0]["has_java"] == 1 and rows[0]["has_python"] == 0
    assert rows[1]["has_sql"] == 1
    assert rows[2]["has_powerbi"] == 0
    assert all(v == 0 for v in rows[3].asDict().values())
    assert rows[4]["has_machine_learning"] == 0


def test_degree_label_and_tags(spark):
    df = spark.createDataFrame([(0,), (4,), (9,), (None,)], "d int")
    got = [r["l"] for r in df.select(fx.degree_label(F.col("d")).alias("l")).collect()]
    assert got == ["学历不限", "博士", "其他", "其他"]
    flags = spark.createDataFrame([(1, 1), (0, 0)], "a int, b int")
    tags = [r["t"] for r in flags.select(fx.skill_tags([("Python", F.col("a")), ("SQL", F.col("b"))]).alias("t")).collect()]
    assert tags == ["Python,SQL", "无"]


@pytest.mark.parametrize("value", ["", "\n", "K年", "-" * 500, "9" * 400 + "K"])
def test_parsers_never_throw(spark, value):
    df = one_col(spark, [value])
    df.select(
        fx.parse_salary(F.col("s")),
        fx.normalize_salary_text(F.col("s")),
        fx.extract_city(F.col("s")),
        fx.parse_experience(F.col("s")),
    ).collect()


def test_yuan_ranges_stay_exact(spark):
    from paylens.functions.salary import parse_salary

    df = spark.createDataFrame([("1005-2995",), ("2100-4100",)], "s string").select(parse_salary(F.col("s")).alias("p"))
    assert [tuple(r.p) for r in df.collect()] == [(1005.0, 2995.0, 2000.0), (2100.0, 4100.0, 3100.0)]
