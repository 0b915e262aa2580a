"""Card extraction holds few pages at a time."""

from paylens.sources.pages import extract_cards


def test_pages_do_not_come_in_arrow_batches(spark, capsys):
    pages = spark.createDataFrame([(1, '<li class="job-card-wrapper">made-up card</li>' * 2), (2, "")], "page_id long, html string")
    cards = extract_cards(pages)
    assert [tuple(r) for r in cards.orderBy("pos").collect()] == [(1, 1, "made-up card", None), (1, 2, "made-up card", None)]
    cards.explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "InPandas" not in plan
