"""Job cards from stored listing pages.

Spark has no tolerant HTML parser (its XPath functions need well-formed XML),
so pages are parsed on the executors with the standard library's
``html.parser`` in a plain Python function.  Pages can be large, and Spark hands a
plain function a hundred of them at a time, where Arrow batches hold ten thousand.
Each page is independent, so the work partitions with the pages.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from paylens.session import ship_by_value

CARD_CLASS = "job-card-wrapper"
SALARY_CLASS = "salary"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen command basefont frame".split()
)
HIDDEN_TAGS = frozenset(("script", "style"))

# The parser runs in Python workers; send this module's code with the tasks.
ship_by_value(__name__)


class _Node:
    __slots__ = ("tag", "classes", "children", "hidden")

    def __init__(self, tag: str, classes: list[str], hidden: bool):
        self.tag = tag
        self.classes = classes
        self.children: list = []
        self.hidden = hidden


class _TreeBuilder(HTMLParser):
    """Builds a light element tree; unclosed elements end where the document ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", [], False)
        self.stack = [self.root]
        self.after_comment = False

    def _open(self, tag, attrs, push):
        classes = []
        for k, v in attrs:
            if k == "class" and v:
                classes = v.split()
        parent = self.stack[-1]
        node = _Node(tag, classes, parent.hidden or tag in HIDDEN_TAGS)
        parent.children.append(node)
        if push and tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_comment(self, data):
        self.after_comment = True

    def handle_data(self, data):
        # The parser hands over text in pieces, for instance around a lone "<".
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str) and not self.after_comment:
            siblings[-1] += data
        else:
            siblings.append(data)
        self.after_comment = False


def _descendants(node: _Node):
    """Elements and texts below ``node`` in document order. A loop, since pages
    with unclosed elements nest thousands deep."""
    waiting = node.children[::-1]
    while waiting:
        child = waiting.pop()
        yield child
        if not isinstance(child, str) and not (child.hidden and child.tag in HIDDEN_TAGS):
            waiting += child.children[::-1]


def _texts(node: _Node) -> list[str]:
    return [] if node.hidden else [c for c in _descendants(node) if isinstance(c, str)]


def _elements(node: _Node):
    return (c for c in _descendants(node) if not isinstance(c, str))


def card_text(node: _Node) -> str:
    """Visible text nodes in document order, each stripped, blanks skipped, one per line."""
    return "\n".join(t for t in (s.strip() for s in _texts(node)) if t)


def salary_text(card: _Node) -> str | None:
    """Text of the first descendant with class ``salary``, else of the first span
    whose own text contains ``K``; characters are kept as they are."""
    spans = []
    for el in _elements(card):
        if SALARY_CLASS in el.classes:
            return "".join(_texts(el))
        if el.tag == "span":
            spans.append(el)
    for el in spans:
        own = "".join(c for c in el.children if isinstance(c, str))
        if "K" in own and not el.hidden:
            return "".join(_texts(el))
    return None


def _complete_markup(html: str) -> str:
    """Drop a tag cut off at the end of the document."""
    cut = html.rfind("<")
    if cut != -1 and html.find(">", cut) == -1:
        return html[:cut]
    return html


def parse_cards(html: str) -> list[tuple[str, str | None]]:
    """(card_text, salary_text) of each card on a page, in document order.

    Cards are elements whose class list holds ``job-card-wrapper``; a page
    without any falls back to every ``li`` whose text has both ``K`` and ``年``.
    A page that cannot be parsed yields no cards.
    """
    if not html:
        return []
    try:
        builder = _TreeBuilder()
        builder.feed(_complete_markup(html))
        builder.close()
    except Exception:
        return []
    elements = list(_elements(builder.root))
    cards = [e for e in elements if CARD_CLASS in e.classes and not e.hidden]
    if cards:
        return [(card_text(c), salary_text(c)) for c in cards]
    out = []
    for e in elements:
        if e.tag == "li" and not e.hidden:
            text = card_text(e)
            if "K" in text and "年" in text:
                out.append((text, salary_text(e)))
    return out


@F.udf(ArrayType(StructType().add("card_text", StringType()).add("salary_text", StringType())), useArrow=False)
def _cards(html: str) -> list[tuple[str, str | None]]:
    return parse_cards(html)


def extract_cards(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per card of each page: ``page_id``, the ``keep`` columns of its
    page, ``pos``, ``card_text`` and ``salary_text``."""
    found = pages.select("page_id", *keep, F.posexplode(_cards("html")).alias("place", "card"))
    return found.select("page_id", *keep, (F.col("place") + 1).alias("pos"), "card.card_text", "card.salary_text")
