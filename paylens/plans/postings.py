"""Jobs over the collector's saved postings: cleaning, export, reports and checks.

Every function takes a session and the folder holding the input tables and
returns a DataFrame.  Jobs that store a table write it to a fresh folder in
the shared checkpoint location and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens import functions as fx
from paylens.operators import cleaning, quality, reports
from paylens.sources.tables import load_clean_table, place_for, read_table


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's saved postings."""
    return read_table(spark, data_dir, "postings_raw")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table computed from the saved postings (not stored)."""
    return cleaning.clean_postings(raw_postings(spark, data_dir))


def stored_clean_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean the saved postings, store the clean table as the newest version at
    ``path`` (default: a new folder), log the funnel and return the stored rows
    under working names."""
    path = place_for(spark, path, "clean-table")
    obs = Observation("clean_postings")
    clean = cleaning.clean_postings(raw_postings(spark, data_dir), stored_names=True, observation=obs)
    clean.write.parquet(path)
    cleaning.log_clean_funnel(obs)
    return load_clean_table(spark, path)


# -- row-level rules ---------------------------------------------------------


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw posting's real city, from the bottom-up line scan of its card text."""
    raw = raw_postings(spark, data_dir)
    return raw.select("row_no", fx.extract_city(F.col("raw_text")).alias("city_clean"))


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly minimum, maximum and midpoint in yuan for every raw posting (nulls when unparsed)."""
    raw = raw_postings(spark, data_dir)
    return cleaning.with_salary(raw.select("row_no", "salary")).select("row_no", *cleaning.SALARY_COLUMNS)


def drop_unparsed_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings whose salary text parses to a midpoint; no band yet."""
    parsed = cleaning.with_salary(raw_postings(spark, data_dir).select("row_no", "salary"))
    return cleaning.drop_unparsed_salary(parsed).select("row_no", "salary", "avg_salary")


def filter_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings whose parsed midpoint lies strictly between 2,000 and 50,000."""
    parsed = cleaning.with_salary(raw_postings(spark, data_dir).select("row_no", "salary"))
    return cleaning.filter_salary_band(cleaning.drop_unparsed_salary(parsed)).select("row_no", "avg_salary")


def parse_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of experience each raw posting asks for."""
    raw = raw_postings(spark, data_dir)
    return raw.select("row_no", fx.parse_experience(F.col("raw_text")).alias("exp_years"))


def parse_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree code each raw posting asks for (0 any or unknown, 1 to 4 rising)."""
    raw = raw_postings(spark, data_dir)
    return raw.select("row_no", fx.parse_degree(F.col("raw_text")).alias("degree_value"))


def skill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine 0/1 skill flags of each raw posting."""
    raw = raw_postings(spark, data_dir)
    text = fx.skill_text(F.col("title"), F.col("raw_text"))
    return raw.select("row_no", *fx.skill_flags(text))


def clean_postings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The twenty-column clean table, stored as the newest version at ``path`` and read back."""
    return stored_clean_table(spark, data_dir, path).select("row_no", *cleaning.CLEAN_COLUMNS)


def degree_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable degree label of each clean posting."""
    clean = clean_table(spark, data_dir)
    return clean.select("row_no", "degree_value", fx.degree_label(F.col("degree_value")).alias("degree_label"))


def skill_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined skill names of each clean posting, or 无."""
    return cleaning.with_labels(clean_table(spark, data_dir)).select("row_no", "skill_tags")


def export_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine readable export columns of the clean table (band applied again)."""
    return cleaning.export_view(clean_table(spark, data_dir))


# -- market reports ----------------------------------------------------------


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the clean table: count, mean, median, top annual pay, cities."""
    return reports.market_kpis(clean_table(spark, data_dir))


def city_salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cities pay best: mean pay and count per city with more than one posting."""
    return reports.city_salary_ranking(clean_table(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per degree label and each label's share."""
    return reports.degree_distribution(cleaning.with_labels(clean_table(spark, data_dir)))


def skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay with each skill minus mean pay without it."""
    return reports.skill_premium(clean_table(spark, data_dir))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted cities a user can choose from."""
    return reports.distinct_cities(clean_table(spark, data_dir))


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and truncated mean pay of the export."""
    return reports.export_summary(cleaning.export_view(clean_table(spark, data_dir)))


def salary_by_degree_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay per degree label of the export, lowest first."""
    return reports.salary_by_degree_label(cleaning.export_view(clean_table(spark, data_dir)))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of pay for junior college to doctorate."""
    return reports.salary_box_stats(cleaning.export_view(clean_table(spark, data_dir)))


def approx_salary_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate pay quartiles per city, for sizing reports at scale."""
    return reports.approx_salary_quantiles_by_city(clean_table(spark, data_dir))


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts and an approximate distinct-text count of the raw postings."""
    return reports.approx_distinct_postings(raw_postings(spark, data_dir))


def market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure in one long table over the stored clean table."""
    return reports.market_dashboard(cleaning.with_labels(stored_clean_table(spark, data_dir)))


# -- quality checks ----------------------------------------------------------


def degree_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean postings per degree code."""
    return quality.degree_code_counts(clean_table(spark, data_dir))


def salary_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clean rows outside the band (zero for a correctly built table)."""
    return quality.salary_outlier_counts(stored_clean_table(spark, data_dir))


def degree_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, count and median pay per stated degree."""
    return quality.degree_salary_stats(clean_table(spark, data_dir))


def degree_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether pay rises from junior college to bachelor to master."""
    return quality.degree_monotonicity(quality.degree_salary_stats(clean_table(spark, data_dir)))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and removed by each cleaning and training filter."""
    return quality.filter_funnel(raw_postings(spark, data_dir))


def city_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five clean postings with their city and text, to eyeball the city rule."""
    return quality.city_spot_check(clean_table(spark, data_dir))


def training_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after the training filters and the degree-0 check."""
    return quality.training_guards(clean_table(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data-quality checks as one long table over the stored clean table."""
    return quality.quality_report(stored_clean_table(spark, data_dir))


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, mean and median pay per required experience value."""
    return reports.salary_by_experience(clean_table(spark, data_dir))


def city_degree_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay per city and degree label, for cells with more than one posting."""
    return reports.city_degree_salary(cleaning.with_labels(clean_table(spark, data_dir)))
