"""Terms that Chinese job titles are made of, found without a word list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chinese_strings(text: Column) -> Column:
    """The different strings of two or more Chinese characters standing together in a text."""
    runs = F.regexp_extract_all(text, F.lit(r"[一-鿿]{2,}"), F.lit(0))

    def parts(run: Column) -> Column:
        n = F.length(run)
        return F.flatten(F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.transform(F.sequence(F.lit(2), n - i + 1), lambda k: run.substr(i, k))))

    return F.array_distinct(F.flatten(F.transform(runs, parts)))


def whole_terms(totals: DataFrame) -> DataFrame:
    """``totals`` (word, n_postings, ...) without strings that only occur inside one longer
    string. The null word, which stands for all rows, stays."""
    inner = F.array(F.expr("left(word, length(word) - 1)"), F.expr("right(word, length(word) - 1)"))
    longer = totals.where(F.length("word") > 2).select(F.explode(inner).alias("word"), "n_postings")
    most = longer.groupBy("word").agg(F.max("n_postings").alias("most"))
    return totals.join(most, "word", "left").where("most is null or most < n_postings").drop("most")
