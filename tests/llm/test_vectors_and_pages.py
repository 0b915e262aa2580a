"""Vector search against all scores, and page extraction on pages made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import page_text, vector_search


def test_top_scores_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate((rng.normal(size=(900, 12)), np.repeat(rng.normal(size=(1, 12)), 300, 0)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [math.nan] * 12), (2003, [math.inf] * 12), (None, [1.0] * 12), rows[7]]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.top_inner_products(df, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(vectors * 64).astype(np.int64)
    for q in range(0, len(vectors), 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got.pop(q) == [(i, scores[i]) for i in best]
    assert not got and vector_search.top_inner_products(df.where("1 = 0"), F.lit(True)).count() == 0


def page(i: int, extra: str = "") -> str:
    return f"""<html><head><title>T{i}</title><script>var a = "<p>no</p>";</script></head><body><ul class="main-menu"><li>Home<li>News</ul>
    <div id="cookie-notice">We use cookies</div><article><h1>Title {i}</h1><p>First &amp; <b>bold</b>
    text {i}<p>Second<br>line</p>{extra}<aside>Read more</aside><section class="comments"><p>Nice!</p></section></article><footer>&copy; {i}</footer>"""


def test_article_text(spark):
    rows = [(i, f"https://a.example/{i}", page(i, "<ul><li>point</li></ul>" if i % 2 else "")) for i in range(6)] + [(7, None, None), (8, "https://b.example", "")]
    got = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2].text == "Title 2\n\nFirst & bold text 2\n\nSecond line" and got[3].text.endswith("Second line\n\npoint")
    assert got[2].n_chars == len(got[2].text) and got[7].text == got[8].text == "" and len(got) == len(rows)


def test_text_that_never_changes_is_template_on_hosts_without_articles(spark):
    rows = [(i, f"http://c.example/{i}", f"<div><div>Welcome to our site</div><div>Story number {i}</div></div>") for i in range(5)]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == [f"Story number {i}" for i in range(5)]


def test_template_text_is_found_beside_empty_pages_and_in_lists(spark):
    notice = "These terms hold for every page. " * 20
    menu = "".join(f"<li>Entry {k}</li>" for k in range(5))
    rows = [(i, f"http://d.example/{i}", f"<div><ul>{menu}</ul><div>{notice}</div><p>Story number {i}</p></div>") for i in range(6)]
    rows += [(6, "http://d.example/6", None), (7, "http://d.example/7", "<h1>Not found</h1>")]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {**{i: f"Story number {i}" for i in range(6)}, 6: "", 7: "Not found"}


def test_text_repeated_inside_articles_is_template(spark):
    rows = [(i, f"http://e.example/{i}", f"<article><p>Story {i}</p><p>More of {i}</p><div>Tell your friends</div></article>") for i in range(30)]
    rows += [(100 + i, f"http://f.example/{i}", "<article><p>One story</p><p>Copied often</p></article>") for i in range(30)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story {i}\n\nMore of {i}" and got[100 + i] == "One story\n\nCopied often" for i in range(30))


def test_patterns_align_optional_and_repeated_blocks():
    a, b = (page_text.page_pattern([(p, p + x) for p in s]) for s, x in (("hppppf", "1"), ("hptf", "2")))
    assert [i[:3] for i in page_text.merge_patterns(a, b)] == [["h", False, False], ["p", False, False], ["p", True, True], ["t", False, True], ["f", False, False]]


@pytest.mark.parametrize("page", ['<body class="post right-sidebar">{}</body>', '<div class="content no-sidebar">{}</div>', '<div class="no-sidebar"><div class="page-header-fixed">{}</div></div>'])
def test_a_class_name_does_not_hide_the_page(spark, page):
    text = "A long paragraph about the weather in the north. " * 8
    inner = f'<nav>Menu</nav><p>{text}</p><p>And {text}</p><div class="comments"><p>First comment, from a reader.</p></div>'
    pages = spark.createDataFrame([(1, "http://a.example/1", page.format(inner))], "page_id long, url string, html string")
    assert page_text.extract_pages(pages).first().text == f"{text.strip()}\n\nAnd {text.strip()}"
