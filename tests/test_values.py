"""Jobs over a few made-up postings, with results worked out by hand."""

import pytest

from paylens import vocab
from paylens.operators.model import ForestParams
from paylens.plans import files, model, pages, postings
from paylens.sources.tables import load_clean_table, newest_version

# (title, salary, text); midpoints are 15000, 20000, none, 1500, 50000, 35000, 9000, none and 15000
ROWS = [
    ("Python分析师", "10-20K", "Python分析师\n本科\n1-3年\n南京·玄武区"),
    ("数据员", "15-25K", "数据员\n大专\n3年\n北京"),
    ("顾问", "面议", "顾问\n本科\n南京"),
    ("实习", "1-2K", "实习\n大专\n南京"),
    ("总监", "40-60K", "总监\n博士\n南京"),
    ("SQL Java顾问", "30-40K", "SQL Java顾问\n硕士\n5-10年\n南京"),
    ("文员", "8-10K", "文员\n学历不限\n苏州"),
    ("空", None, "空\n本科\n南京"),
    ("Python分析师", "10-20K", "Python分析师\n本科\n1-3年\n南京·玄武区"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("values"))
    rows = [(i, title, salary, "collected", text) for i, (title, salary, text) in enumerate(ROWS)]
    spark.createDataFrame(rows, "row_no long, title string, salary string, city string, raw_text string").write.parquet(f"{path}/postings_raw.parquet")
    return path


WANT = {
    "drop_unparsed_salary": [(0, "10-20K", 15000.0), (1, "15-25K", 20000.0), (3, "1-2K", 1500.0), (4, "40-60K", 50000.0), (5, "30-40K", 35000.0), (6, "8-10K", 9000.0), (8, "10-20K", 15000.0)],
    "filter_salary_band": [(0, 15000.0), (1, 20000.0), (5, 35000.0), (6, 9000.0), (8, 15000.0)],
    "market_kpis": [(5, 18800, 15000, 49, 3)],
    "degree_distribution": [("大专", 1, 0.2), ("学历不限", 1, 0.2), ("本科", 2, 0.4), ("硕士", 1, 0.2)],
    "distinct_cities": [("北京",), ("南京",), ("苏州",)],
    "export_summary": [(5, 18800)],
    "salary_by_degree_label": [("学历不限", 9000.0), ("本科", 15000.0), ("大专", 20000.0), ("硕士", 35000.0)],
    "degree_code_counts": [(0, 1), (1, 1), (2, 2), (3, 1)],
    "salary_by_experience": [(0.0, 1, 9000.0, 9000.0), (2.0, 2, 15000.0, 15000.0), (3.0, 1, 20000.0, 20000.0), (7.5, 1, 35000.0, 35000.0)],
    "city_degree_salary": [("南京", "本科", 2, 15000.0)],
    "city_spot_check": [(i, city, ROWS[i][2]) for i, city in ((0, "南京"), (1, "北京"), (5, "南京"), (6, "苏州"), (8, "南京"))],
}


@pytest.mark.parametrize("job", WANT)
def test_job(spark, folder, job):
    assert sorted(tuple(r) for r in getattr(postings, job)(spark, folder).collect()) == sorted(WANT[job])


def test_sorted_reports_are_sorted(spark, folder):
    assert [r[0] for r in postings.salary_by_degree_label(spark, folder).collect()] == ["学历不限", "本科", "大专", "硕士"]
    assert [r[0] for r in postings.degree_code_counts(spark, folder).collect()] == [0, 1, 2, 3]
    assert postings.degree_distribution(spark, folder).first()[0] == "本科"


def test_degree_salary_stats(spark, folder):
    got = {r["degree_value"]: r.asDict() for r in postings.degree_salary_stats(spark, folder).collect()}
    assert {d: (r["mean_salary"], r["n"], r["median_salary"]) for d, r in got.items()} == {1: (20000.0, 1, 20000.0), 2: (15000.0, 2, 15000.0), 3: (35000.0, 1, 35000.0)}


def test_filter_funnel(spark, folder):
    got = [tuple(r) for r in postings.filter_funnel(spark, folder).collect()]
    assert [r[2:] for r in sorted(got)] == [(9, 0), (7, 2), (5, 2), (5, 0), (4, 1), (4, 0)]


def test_export_view(spark, folder):
    got = {r[0]: tuple(r)[1:] for r in postings.export_view(spark, folder).collect()}
    assert len(got) == 5
    assert got[5] == ("SQL Java顾问", "南京", "硕士", 7.5, 30000.0, 40000.0, 35000.0, "SQL,Java", ROWS[5][2])
    assert got[6] == ("文员", "苏州", "学历不限", 0.0, 8000.0, 10000.0, 9000.0, "无", ROWS[6][2])


def test_each_run_leaves_its_rows_as_the_newest_table(spark, folder, small_dir, scratch):
    for job, keys in ((postings.clean_postings, ["row_no"]), (files.clean_snapshot_files, ["file_id", "record_no"]), (pages.pages_to_clean_table, ["page_id", "pos"])):
        place = f"{scratch}/{job.__name__}"
        first, second = (job(spark, small_dir, path=place) for _ in range(2))
        stored = load_clean_table(spark, newest_version(spark, place)).select(second.columns)
        assert stored.count() == second.count() == first.select(keys).distinct().count() > 0
        assert stored.exceptAll(second).count() == 0


def test_the_feature_that_sets_the_pay_is_the_most_important(spark, scratch):
    rows = [(i, "职员", f"{5 + i % 8}-{5 + i % 8}K", "", f"职员\n本科\n{i % 8}年\n{'南京' if i % 3 else '北京'}") for i in range(400)]
    spark.createDataFrame(rows, "row_no long, title string, salary string, city string, raw_text string").write.parquet(f"{scratch}/postings_raw.parquet")
    got = [tuple(r) for r in model.feature_importance(spark, scratch, ForestParams(num_trees=5, max_depth=5)).collect()]
    assert [r[0] for r in got] == list(range(1, 11)) and got[0][1] == "exp_years" and got[0][2] > 0.95
    assert [r[2] for r in got] == sorted((r[2] for r in got), reverse=True) and sum(r[2] for r in got) <= 1 + 1e-9
    assert [r[0] for r in model.model_skill_options(spark, scratch).collect()] == sorted(vocab.SKILLS)
    scores = model.evaluate_model(spark, scratch, ForestParams(num_trees=5, max_depth=5)).first()
    assert (scores.n_train, scores.n_test) == (320, 80) and scores.r2_test > 0.99 and scores.mae_test < 100
