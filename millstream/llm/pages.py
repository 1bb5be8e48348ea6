"""The main text of web pages, by boosted trees over their element trees.

Each element is described by the text, links and tags below it, its depth, its place among
its siblings and the words of its tag and attributes. Elements within a line count too if they
have such words. Boosted trees, trained on elements whose own markup says what they are, score
the others too. The decision is taken for the whole tree at once: an element can only count as
content if its parent does, and of all such choices the one with the highest total score is taken.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import corpus_table
from millstream.llm.trees import Tree, boosted_chance, fit_boosted

#: Pages that the trees are trained on, at most.
SAMPLE_PAGES = 400
#: Log odds of the page itself, and at most of any element.
SURE = 8.0

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|<[!?][^>]*>|[^<]+|<", re.DOTALL)
_ATTRIBUTES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")
#: White space of HTML; a no-break space is a character of the text.
_SPACE = re.compile(r"[ \t\n\r\f]+")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
RAW = frozenset("script style title textarea noscript template iframe xmp noembed noframes".split())
HIDDEN = RAW | frozenset("head svg math select button option object canvas audio video datalist".split())
#: Elements that a page's head may hold; anything else begins the body.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: Elements of other languages, in which ``/>`` ends an element.
FOREIGN = frozenset("svg math".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An open element of the value's kinds ends where one of the key begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie consent disqus footer form login menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
MAIN_WORDS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())


class Element:
    """An element, its place among its siblings, and sums over all below it."""

    __slots__ = ("place", "tag", "words", "parent", "depth", "children", "chars", "linked", "tags", "stops", "score", "aside")

    def __init__(self, tag: str, words: frozenset[str], parent: Element | None) -> None:
        self.tag, self.words, self.parent = tag, words, parent
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Element] = []
        self.place = len(parent.children) if parent else 0
        if parent:
            parent.children.append(self)
        self.chars = self.linked = self.stops = 0
        self.tags, self.score, self.aside = 1, 0.0, False


@lru_cache(maxsize=len(RAW))
def end_of(name: str) -> re.Pattern:
    """Finds the end tag of a raw element, whatever its text looks like."""
    return re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)


def tokens(page: str) -> Iterator[re.Match]:
    """The tags, comments and pieces of text of a page, without what is in raw elements."""
    at = 0
    while at < len(page):
        for token in _TOKEN.finditer(page, at):
            yield token
            at = token.end()
            if token[2] and not token[1] and token[2].lower() in RAW:
                end = end_of(token[2].lower()).search(page, at)
                at = end.start() if end else len(page)
                break


def begins_body(token: re.Match) -> bool:
    """Whether a tag or text before the body begins it or can only be part of it."""
    if token[2]:
        return not token[1] and token[2].lower() not in HEAD_PARTS | {"html", "head"}
    return bool(token[0].strip()) and token[0][:2] not in ("<!", "<?")


def parse(page: str) -> tuple[list[Element], list[tuple[Element, str] | None]]:
    """The elements of a page in order, and its pieces of text; None ends a block.

    They are its blocks, and the elements within a line that have a class, an id or a role.
    """
    root = Element("html", frozenset(), None)
    elements, pieces = [root], []
    open_tags: list[tuple[str, Element]] = [("html", root)]
    hidden, links = 0, 0
    for token in tokens(page):
        text, name = token[0], token[2]
        if open_tags[-1][0] in ("html", "head") and begins_body(token):
            # The tags that end the head and begin the body may be missing.
            hidden -= len(open_tags) - 1
            del open_tags[1:]
            if not name or name.lower() != "body":
                elements.append(Element("body", frozenset(), root))
                open_tags.append(("body", elements[-1]))
        if name is None:
            if text.startswith("<!") or text.startswith("<?") or hidden:
                continue
            here = open_tags[-1][1]
            pieces.append((here, text))
            size = len(text) - text.count(" ")
            here.chars += size
            here.linked += size if links else 0
            here.stops += text.count(".") + text.count(",")
            continue
        name = name.lower()
        if token[1]:
            if name in BLOCKS:
                pieces.append(None)
            at = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
            # An inline end tag doesn't reach over the borders of a block.
            if at and (name in BLOCKS or not any(t in BLOCKS for t, _ in open_tags[at + 1 :])):
                for closed, _ in open_tags[at:]:
                    hidden -= closed in HIDDEN
                    links -= closed == "a"
                del open_tags[at:]
            continue
        if name == "br":
            pieces.append((open_tags[-1][1], " "))
        if name in BLOCKS:
            pieces.append(None)
            ends = {"p"} if name not in ("html", "body") else set()
            ends |= CLOSES.get(name, set())
            while len(open_tags) > 1 and open_tags[-1][0] in ends:
                open_tags.pop()
        if name in VOID or name == "html" or (name == "body" and any(t == "body" for t, _ in open_tags)):
            continue
        if token[3].endswith("/") and (name in FOREIGN or any(t in FOREIGN for t, _ in open_tags)):
            continue
        parent = open_tags[-1][1]
        words = frozenset(_PARTS.findall(" ".join(a or b or c for a, b, c in _ATTRIBUTES.findall(token[3])).lower())) if token[3] else frozenset()
        if name in BLOCKS or (words and not hidden):
            parent = Element(name, words, parent)
            elements.append(parent)
        else:
            parent.tags += 1
        open_tags.append((name, parent))
        hidden += name in HIDDEN
        links += name == "a"
    for element in reversed(elements):
        if element.parent:
            for part in ("chars", "linked", "tags", "stops"):
                setattr(element.parent, part, getattr(element.parent, part) + getattr(element, part))
    for element in elements[1:]:
        element.aside = element.parent.aside or looks_aside(element, root.chars)
    return elements, pieces


def looks_aside(element: Element, page_chars: int) -> bool:
    """Whether the element's own markup says that it isn't content.

    Words such as ``with-sidebar`` also stand on what surrounds the content, so they say
    nothing about the body, an article or what holds most of the page's text.
    """
    if element.tag in ("body", "article", "main") or 2 * element.chars > page_chars:
        return False
    if element.tag == "header" and not any(e.tag in ("article", "main") for e in ancestors(element)):
        return True
    return element.tag in SIDE_TAGS or bool(element.words & SIDE_WORDS)


def ancestors(element: Element) -> Iterator[Element]:
    while element.parent:
        element = element.parent
        yield element


#: Traits that come from an element's words, and that which says that it isn't content.
WORDS, ASIDE = [9, 11, 12], 11


def traits(element: Element, with_words: bool = True) -> list[float]:
    parent = element.parent or element
    return [
        math.log1p(element.chars),
        element.linked / (element.chars + 1),
        element.chars / element.tags,
        element.stops / (element.chars + 1),
        float(element.depth),
        element.chars / (parent.chars + 1),
        math.log1p(len(parent.children)),
        element.place / (len(parent.children) + 1),
        float(len(element.children)),
        float(with_words and bool(element.words & CONTENT_WORDS)),
        float(element.tag in ("ul", "ol", "li", "table", "tr", "td")),
        float(with_words and element.aside),
        float(with_words and element.tag in ("article", "main")),
    ]


def labelled(page: str) -> Iterator[tuple[list[float], int]]:
    """Elements inside content and beside it, as far as the markup tells."""
    elements, _ = parse(page)
    inside: set[int] = set()
    for element in elements:
        if element.tag in ("article", "main") or (element.tag != "body" and element.words & MAIN_WORDS) or id(element.parent) in inside:
            inside.add(id(element))
        if (element.aside or id(element) in inside) and element.tag not in ("html", "body"):
            # Without their words too, so that the trees also learn what bare elements look like.
            yield traits(element), int(not element.aside)
            yield traits(element, False), int(not element.aside)


def fit_pages(pages: DataFrame) -> list[Tree] | None:
    """Boosted trees from a fixed choice of at most ``SAMPLE_PAGES`` pages; None if they label nothing."""
    sample = pages.select("html").where("html IS NOT NULL").orderBy(F.xxhash64("html"), "html").limit(SAMPLE_PAGES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for page in batch.column(0).to_pylist() for r in labelled(page)]
            if rows:
                x, y = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y, pa.int32())], ["traits", "label"])

    rows = sample.mapInArrow(read, "traits array<double>, label int").toPandas()
    if rows["label"].nunique() < 2:
        return None
    return learn(np.array(rows["traits"].tolist()), rows["label"].to_numpy(dtype=np.float64))


def learn(rows: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Trees from the traits of labelled elements.

    What says that it isn't content is also shown in the place of content, so that the trees
    know an advert within an article too.
    """
    aside, content = rows[rows[:, ASIDE] > 0], rows[labels > 0]
    moved = content[np.random.default_rng(0).integers(0, len(content), len(aside))]
    moved[:, WORDS] = aside[:, WORDS]
    return fit_boosted(np.concatenate([rows, moved]), np.concatenate([labels, np.zeros(len(moved))]), trees=20)


def decide(elements: list[Element]) -> set[int]:
    """The elements that count as content: the best choice in which each has its parent."""
    best: dict[int, float] = {}
    for element in reversed(elements):
        best[id(element)] = element.score + sum(max(0.0, best[id(c)]) for c in element.children)
    chosen = {id(elements[0])}
    for element in elements[1:]:
        if id(element.parent) in chosen and best[id(element)] > 0:
            chosen.add(id(element))
    return chosen


def main_texts(pages: list[str | None], trees: list[Tree] | None) -> list[str]:
    """The main text of each page, its blocks divided by line breaks."""
    parsed = [parse(page or "") for page in pages]
    rows = [e for elements, _ in parsed for e in elements]
    if trees and rows:
        chance = boosted_chance(trees, np.array([traits(e) for e in rows]))
        scores = np.log(chance / (1 - chance)).clip(-SURE, SURE).tolist()
    else:
        scores = [-SURE if e.aside else 0.4 for e in rows]
    for element, score in zip(rows, scores, strict=True):
        # The body is the page itself, which is what the choice is made from.
        element.score = SURE if element.tag in ("html", "body") else score
    out = []
    for elements, pieces in parsed:
        text = joined(pieces, decide(elements))
        if not text:  # a page in which nothing looks like an article has the text that doesn't look aside
            for element in elements:
                element.score = -SURE if element.aside else max(element.score, 0.1)
            text = joined(pieces, decide(elements))
        out.append(text)
    return out


def joined(pieces: list[tuple[Element, str] | None], chosen: set[int]) -> str:
    """The blocks of text in the chosen elements, a line each."""
    blocks, block = [], []
    for piece in [*pieces, None]:
        if piece is None:
            text = _SPACE.sub(" ", html.unescape("".join(block))).strip(" ") if block else ""
            if text:
                blocks.append(text)
            block = []
        elif id(piece[0]) in chosen:
            block.append(piece[1])
    return "\n".join(blocks)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Null and empty
    pages have an empty text. Where nothing looks like an article, and if no page's markup
    says what is content, only elements whose markup says that they are something else are left out.
    """
    trees = fit_pages(pages)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = main_texts(part.column(2).to_pylist(), trees)
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    pages = pages.selectExpr("cast(page_id AS long) AS page_id", "url", "cast(html AS string) AS html")
    return pages.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(corpus_table(spark, tables, "pages"))
