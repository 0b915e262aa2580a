"""Card ingestion: rejection, first-card deduplication and its laws."""

from paylens.operators import ingest

# Made-up cards: seq, card text, salary as read off the screen.
CARDS = [
    (1, "A\n南京", "双休"),       # unreadable: rejected
    (2, "A\n南京", "15-25K"),     # first readable copy of A wins
    (3, "A\n南京", "2040K"),
    (3, "A\n南京", "2040K"),      # delivered twice
    (4, "B\r\n上海", "8000"),     # not a salary under the collector's rule
    (5, "B\r\n上海", "812K"),
    (6, "", "10K"),               # a blank text is an ordinary text
    (7, "a\n南京", "12K"),        # case counts
]


def cards_df(spark):
    return spark.createDataFrame(CARDS, "seq long, card_text string, salary_text string")


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_keeps_first_readable(spark):
    got = {r["raw_text"]: r for r in ingest.ingest_cards(cards_df(spark)).collect()}
    assert got["A\n南京"]["seq"] == 2 and got["A\n南京"]["salary"] == "15-25K"
    assert got["B\r\n上海"]["seq"] == 5 and got["B\r\n上海"]["title"] == "B\r"
    assert got["B\r\n上海"]["salary"] == "8-12K"
    assert set(got) == {"A\n南京", "B\r\n上海", "", "a\n南京"}


def test_dedup_counts_distinct_cards(spark):
    accepted = ingest.reject_bad_cards(cards_df(spark))
    got = {r["card_text"]: r["n_seen"] for r in ingest.dedup_postings(accepted).collect()}
    assert got["A\n南京"] == 2


def test_dedup_is_idempotent_and_partition_free(spark):
    df = cards_df(spark)
    once = ingest.ingest_cards(df)
    again = ingest.ingest_cards(once.selectExpr("seq", "raw_text AS card_text", "salary AS salary_text"))
    assert as_set(once) == as_set(again)
    shuffled = ingest.ingest_cards(df.repartition(5).sortWithinPartitions("card_text"))
    assert as_set(once) == as_set(shuffled)


def test_hot_text_collapses_before_shuffle(spark):
    hot = spark.range(0, 20000).selectExpr("id AS seq", "'promoted' AS card_text", "'15-20K' AS salary_text")
    plan = ingest.ingest_cards(hot.repartition(8))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan or "partial_" in plan
    assert ingest.ingest_cards(hot).count() == 1
