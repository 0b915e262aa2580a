"""Cities and skills from word tables of any size.

The built-in rules test each text for each of a few words. With thousands of words that
would take thousands of searches a text. Here one automaton finds all words that occur in a
text in a single pass over it; the rules then only look at those few.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from paylens import vocab
from paylens.functions.fields import card_lines
from paylens.functions.text import strip_unicode
from paylens.session import ship_by_value

ship_by_value(__name__)

#: Words in one automaton, which each task builds. More are searched for in several passes.
MOST_WORDS = 200_000


def found_words(text: Column, words: Sequence[str]) -> Column:
    """The different ``words`` that occur anywhere in ``text``, in the order of ``words``;
    none for null. No character in a word has a special meaning."""
    listed = [w for w in dict.fromkeys(words) if w]

    @F.pandas_udf(ArrayType(StringType()))
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for i, word in enumerate(listed):
            automaton.add_word(word, i)
        automaton.make_automaton()
        for texts in batches:
            yield texts.map(lambda t: [listed[i] for i in sorted({i for _, i in automaton.iter(t)})] if t else [])

    return find(text) if listed else F.array().cast("array<string>")


def city_among(raw_text: Column, cities: Column, company_words: Column, unknown: str = vocab.UNKNOWN_CITY) -> Column:
    """The city rule of ``extract_city`` for the ``cities`` and ``company_words`` (arrays, in order
    of priority) that occur in a card: the last line that tells a place wins."""

    def within(line: Column, words: Column) -> Column:
        return F.filter(words, lambda w: F.contains(line, w))

    def line_value(line: Column) -> Column:
        head = F.substring_index(line, "·", 1)
        named = F.get(within(line, cities), F.lit(0))
        return F.when(line.contains("·") & (F.size(within(head, cities)) > 0), head).when(F.size(within(line, company_words)) == 0, named)

    hits = F.filter(F.transform(card_lines(raw_text), lambda line: line_value(strip_unicode(line))), lambda v: v.isNotNull())
    return F.coalesce(F.try_element_at(hits, F.lit(-1)), F.lit(unknown))


def with_city(postings: DataFrame, cities: Sequence[str], company_words: Sequence[str] = vocab.COMPANY_WORDS) -> DataFrame:
    """Add ``city_clean`` by the usual rule, but for the caller's cities, however many."""
    found = postings.withColumns({"_cities": found_words(F.col("raw_text"), cities), "_companies": found_words(F.col("raw_text"), company_words)})
    return found.withColumn("city_clean", city_among(F.col("raw_text"), F.col("_cities"), F.col("_companies"))).drop("_cities", "_companies")


def word_demand(postings: DataFrame, text: Column, words: DataFrame) -> DataFrame:
    """``word``, ``n_postings`` and ``mean_salary`` of the postings whose ``text`` holds it, for each
    row of ``words`` (one column, no repeats) that occurs. The driver and each task hold up to
    ``MOST_WORDS`` words at a time."""
    n = words.count()
    groups = -(-n // MOST_WORDS)
    name = words.columns[0]
    rows = postings.select("avg_salary", text.alias("text"))
    found = None
    for i in range(groups):
        own = [r[0] for r in words.where(F.pmod(F.xxhash64(name), F.lit(groups)) == i).collect()]
        part = rows.select("avg_salary", F.explode_outer(found_words(F.col("text"), own)).alias("word")).where("word is not null")
        part = part.groupBy("word").agg(F.count("*").alias("n_postings"), F.avg("avg_salary").alias("mean_salary"))
        found = part if found is None else found.unionByName(part)
    return found if groups else postings.sparkSession.createDataFrame([], "word string, n_postings bigint, mean_salary double")
