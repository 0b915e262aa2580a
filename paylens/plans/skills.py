"""Jobs on what candidates offer and postings ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import skill_text
from paylens.functions.text import strip_unicode
from paylens.operators import dictionary, matching, skill_words
from paylens.operators import title_terms as terms
from paylens.plans.postings import clean_table
from paylens.session import stored_rows
from paylens.sources.tables import read_table


def match_profiles_to_postings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` postings that suit each candidate profile best."""
    return matching.match_profiles(read_table(spark, data_dir, "candidate_profiles"), clean_table(spark, data_dir), k)


def new_skill_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that postings mention beyond the listed skills, with their demand and pay."""
    clean = clean_table(spark, data_dir).select("raw_text", "avg_salary")
    totals = skill_words.word_totals(clean, skill_words.latin_words(F.col("raw_text")))
    return skill_words.word_premiums(stored_rows(totals.where(F.col("word").isNull() | ~skill_words.is_listed(F.col("word"))), "skill-words"))


def title_terms(spark: SparkSession, data_dir: str, min_postings: int = 10) -> DataFrame:
    """Chinese terms in at least ``min_postings`` job titles, with their demand and pay."""
    clean = clean_table(spark, data_dir).select("title", "avg_salary")
    totals = skill_words.word_totals(clean, terms.chinese_strings(F.col("title")))
    often = stored_rows(totals.where(F.col("word").isNull() | (F.col("n_postings") >= min_postings)), "title-terms")
    return skill_words.word_premiums(terms.whole_terms(often)).withColumnRenamed("word", "term")


def skill_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every skill that candidates name: how many name it, how many postings mention it
    and what those pay."""
    profiles = read_table(spark, data_dir, "candidate_profiles")
    names = F.array_distinct(F.transform("skills", lambda s: F.lower(strip_unicode(s))))
    offered = profiles.select(F.explode_outer(names).alias("skill")).where("skill != ''").groupBy("skill").agg(F.count("*").alias("n_candidates"))
    offered = stored_rows(offered, "offered-skills")
    clean = clean_table(spark, data_dir).select("title", "raw_text", "avg_salary")
    asked = dictionary.word_demand(clean, skill_text(F.col("title"), F.col("raw_text")), offered.select("skill"))
    both = offered.join(asked.withColumnRenamed("word", "skill"), "skill", "left")
    return both.select("skill", "n_candidates", F.coalesce("n_postings", F.lit(0).cast("long")).alias("n_postings"), "mean_salary")
