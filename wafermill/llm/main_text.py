"""Extracts the main text of web pages by the text that each tag path holds.

A page is read into blocks of text, each with its path of tags from the root.
Blocks on the same path are added up: main text lies on paths with much text
and much punctuation per block, menus and notices on paths with little of
both. Both ratios are multiplied, and each path shares its value with the
paths in the same container, so headings, short paragraphs and lists rise with
the text around them, while a box inside an article has to hold text of its
own. Being in ``<article>`` or ``<main>`` doesn't decide, since teasers are
articles too. Paths above the threshold are content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML elements by what they mean for text
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
SILENT = frozenset("script style noscript template svg math head title iframe object canvas audio video select textarea button".split())
ASIDE = frozenset("nav aside footer form menu dialog".split())
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
P_HOLDERS = CLOSES_P - {"p"}
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# parts of a text that belong to what surrounds them, unlike a div or an article
PARTS = PARAGRAPHS | LISTS | frozenset("li dt dd caption thead tbody tfoot tr td th blockquote pre figure figcaption header hgroup section details summary address fieldset".split())
# words in class, id or role that name what isn't main text
NOT_MAIN = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disclaimer disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter
notice notices notification pager pagination popup promo promoted promotion related reply replies respond search share sharing
sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget""".split())
HEADERS = frozenset(("header", "masthead"))
MAIN_TAGS = frozenset(("article", "main"))
PUNCTUATION = re.compile(r"[.,;:!?、。]")
SPACE = re.compile(r"\s+")
DIGITS = re.compile(r"\d+")
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")  # a tag cut off by the end of the page
THRESHOLD = 0.2  # of the best path's value


class _Blocks(HTMLParser):
    """Text blocks of a page, each with the number of its tag path.

    Path 0 is the page's; every other one has a parent with a smaller number.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, path, whether it or a container is ruled out
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents, self.tags = [0], [""]
        self.mains = [0]  # the innermost <article> or <main> of each path, 0 without one
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.path = 0

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # not a section that HTML knows; browsers take it for a comment
            return self.parse_bogus_comment(i, 0)

    def _step(self, parent: int, tag: str, name: str) -> int:
        path = self.numbers.setdefault((parent, name), len(self.tags))
        if path == len(self.tags):
            self.parents.append(parent)
            self.tags.append(tag)
            self.mains.append(path if tag in MAIN_TAGS else self.mains[parent])
        return path

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag in CLOSES_P:
            self._close({"p"}, P_HOLDERS)
        if tag in SELF_CLOSING:
            self._close(SELF_CLOSING[tag], LISTS)
        _, parent, out = self.stack[-1]
        marks = [v for k, v in attrs if k in ("class", "id", "role") and v]
        out = out or tag in SILENT or tag in ASIDE or _named_otherwise(tag, marks, inside=self.mains[parent] > 0)
        # numbered boxes such as block-1 and block-2 are on one path
        path = parent if tag in INLINE else self._step(parent, tag, ".".join([tag, *sorted(DIGITS.sub("", v) for v in marks)]))
        self.stack.append((tag, path, out))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _close(self, tags, stops):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in tags:
                self.flush()
                del self.stack[i:]
                return
            if self.stack[i][0] in stops:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if tag in INLINE and self.stack[i][0] not in INLINE:
                return

    def handle_data(self, data):
        if self.stack[-1][2]:
            return
        if not self.text:
            self.path = self.stack[-1][1]
        self.text.append(data)

    def flush(self):
        if self.text:
            text = SPACE.sub(" ", "".join(self.text)).strip()
            if text:
                self.blocks.append((self.path, text))
            self.text = []


def _named_otherwise(tag: str, marks: list[str], inside: bool) -> bool:
    """Whether a tag's names say that it isn't main text; ``inside`` an article or main, headers belong to it.

    One word of a box's name is enough, as in ``cookie-notice``. A paragraph
    has to have it for a whole name: ``related-work`` may well be content.
    """
    if tag == "header" and not inside:
        return True
    if not marks or tag in ("html", "body", *MAIN_TAGS):
        return False
    if tag in PARAGRAPHS:
        words = {w.lower() for v in marks for w in v.split()}
    else:
        words = {w for v in marks for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", v).lower())}
    return bool(words & (NOT_MAIN - HEADERS if inside else NOT_MAIN))


def main_text(html: str | None) -> str:
    """The page's main text: content blocks in page order, joined by one space."""
    if not html:
        return ""
    page = _Blocks()
    page.feed(UNFINISHED.sub("", html))
    page.close()
    page.flush()
    if not page.blocks:
        return ""
    sums = defaultdict(lambda: [0, 0, 0])
    for path, text in page.blocks:
        own = sums[path]
        own[0] += len(text)
        own[1] += len(PUNCTUATION.findall(text))
        own[2] += 1
    # a container takes the best value among the paths of its own text
    container = {path: page.parents[path] if page.tags[path] in PARAGRAPHS else path for path in sums}
    value = [0.0] * len(page.tags)
    for path, (chars, marks, n) in sums.items():
        value[container[path]] = max(value[container[path]], chars / n * (1 + marks / n))
    least = THRESHOLD * max(value)
    # parts of a container that holds content are content too, such as a list inside an article
    holds = []
    for path, tag in enumerate(page.tags):
        holds.append(value[path] >= least or (tag in PARTS and holds[page.parents[path]]))
    content = {path for path in sums if holds[container[path]]}
    # a title may have a box of its own beside the text's
    held = {page.mains[path] for path in content} - {0}
    content |= {path for path in sums if page.tags[path] == "h1" and page.mains[path] in held}
    return " ".join(text for path, text in page.blocks if path in content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text`` and ``n_chars``.

    White space inside a block becomes one space. Null, empty or textless
    pages give an empty text. Other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    schema = rows.limit(0).withColumnRenamed("html", "text").schema
    return rows.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
