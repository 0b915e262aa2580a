"""Card extraction from listing pages (pages below are made up for the test)."""

from paylens.sources.pages import extract_cards, parse_cards

PAGE = (
    "<html><head><style>li{content:'3K 5年'}</style><script>var t='15K 3年';</script></head><body>"
    "<ul class='nav'><li>首页</li><li>薪资5K 1年</li></ul>"
    "<ul><li class='job-card-wrapper'><span class='job-name'>数据分析师 &amp; BI</span>"
    "<span class='salary'>-K</span><ul><li>3-5年</li><li>本科</li></ul>"
    "<!-- card end --></li>"
    "<li class='job-card-wrapper x'><span>Python 工程师</span><span class='salary'>15-25K</span>"
    "<div>南京·江宁区</div></li></ul></body></html>"
)


def test_wrapper_cards():
    cards = parse_cards(PAGE)
    assert [c[0] for c in cards] == ["数据分析师 & BI\n-K\n3-5年\n本科", "Python 工程师\n15-25K\n南京·江宁区"]
    assert [c[1] for c in cards] == ["-K", "15-25K"]


def test_fallback_li_cards_and_span_salary():
    page = (
        "<ul><li>首页</li><li>薪资5K以上 经验1年</li></ul>"
        "<ul><li><span>工程师</span><span class='red'>20-30K</span><ul><li>3-5年</li></ul></li>"
        "<li><span>助理</span><ul><li>1年</li></ul></li></ul>"
    )
    cards = parse_cards(page)
    assert cards[0] == ("薪资5K以上 经验1年", None)
    assert cards[1] == ("工程师\n20-30K\n3-5年", "20-30K")
    assert len(cards) == 2


def test_truncated_and_broken_pages():
    cut = "<ul><li class='job-card-wrapper'><span>A</span><span class='salary'>9K</span><ul class=\""
    assert parse_cards(cut) == [("A\n9K", "9K")]
    assert parse_cards("") == []
    assert parse_cards("<div class='verify'>请完成安全验证</div>") == []


def test_extract_cards_distributed(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, PAGE), (3, "<p>nothing</p>")], "page_id long, html string")
    rows = extract_cards(pages).orderBy("page_id", "pos").collect()
    assert [(r["page_id"], r["pos"]) for r in rows] == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_less_than_sign_stays_inside_its_text():
    page = "<li class='job-card-wrapper'>经验<3年<!-- x -->15K</li>"
    assert parse_cards(page) == [("经验<3年\n15K", None)]


def test_card_under_thousands_of_unclosed_elements():
    page = "<div>" * 5000 + "<li class='job-card-wrapper'><span class='salary'>9-12K</span></li>"
    assert parse_cards(page) == [("9-12K", "9-12K")]
