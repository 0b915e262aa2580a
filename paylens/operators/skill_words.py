"""Skills beyond the listed ones: words that postings use, with their demand and pay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import vocab


def latin_words(text: Column) -> Column:
    """The different words of a text in lower case: longest runs of ASCII letters, ``+`` and
    ``#`` that start with a letter and have two characters or more."""
    runs = F.regexp_extract_all(text, F.lit("[A-Za-z+#]+"), F.lit(0))
    return F.array_distinct(F.transform(F.filter(runs, lambda w: w.rlike("^[A-Za-z].")), F.lower))


def is_listed(word: Column, skills: Sequence[str] = vocab.SKILLS) -> Column:
    """Whether a skill flag covers a word: it holds a one-word skill or is part of a longer name."""
    names = [s.lower().split() for s in skills]
    single = [word.contains(n[0]) for n in names if len(n) == 1]
    parts = [word == part for n in names if len(n) > 1 for part in n]
    listed = F.lit(False)
    for test in (*single, *parts):
        listed = listed | test
    return listed


def word_totals(clean: DataFrame, words: Column) -> DataFrame:
    """Rows and summed pay for each of the ``words`` (an array for each row), in one pass.
    The null word stands for every row, whatever its words."""
    every = F.array(F.lit(None).cast("string"))
    # The outer form keeps Spark from finding the words twice, to test for empty arrays.
    rows = clean.select("avg_salary", F.explode_outer(F.concat(every, F.coalesce(words, F.array().cast("array<string>")))).alias("word"))
    return rows.groupBy("word").agg(F.count("*").alias("n_postings"), F.sum("avg_salary").alias("total"))


def word_premiums(totals: DataFrame) -> DataFrame:
    """Mean pay of the rows with each word, and how much more that is than the mean of all
    others (null without others). ``totals`` should be stored: it is read twice."""
    every = totals.where("word is null").first()
    n, total = (every["n_postings"], every["total"]) if every else (0, 0.0)
    others = F.lit(n) - F.col("n_postings")
    mean = F.col("total") / F.col("n_postings")
    premium = F.when(others > 0, mean - (F.lit(total) - F.col("total")) / others)
    return totals.where("word is not null").select("word", "n_postings", mean.alias("mean_salary"), premium.alias("premium"))
