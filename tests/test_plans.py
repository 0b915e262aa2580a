"""Plan shape: parsers stay in the JVM and run once per row."""

from paylens.plans import postings


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_band_filter_does_not_repeat_the_parser(spark, small_dir):
    plan = plan_text(postings.city_salary_ranking(spark, small_dir))
    assert plan.count("regexp_extract") <= 6
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(postings.city_salary_ranking(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "row_no" not in scan.split("ReadSchema")[1]


def test_skill_premium_is_one_scan(spark, small_dir):
    plan = plan_text(postings.skill_premium(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan


def test_clean_table_runs_each_regex_once(spark, small_dir):
    plan = plan_text(postings.clean_table(spark, small_dir))
    # salary: pair (2 groups) and first digit run; experience: range (2 groups) and n年
    assert plan.count("regexp_extract(") <= 6
    assert "EvalPython" not in plan


def test_reports_stay_in_the_jvm(spark, small_dir):
    for job in (postings.market_dashboard, postings.quality_report, postings.salary_box_stats):
        assert "EvalPython" not in plan_text(job(spark, small_dir))
