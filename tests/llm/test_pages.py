"""Main text of pages made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millstream.llm.pages import decide, extract_pages, labelled, learn, main_texts, parse
from millstream.llm.trees import fit_boosted

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
<body class="page"><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy now.</div>
{open}<h1>Title &amp; more</h1><p>First <b>bold
 text</b>,  and &eacute;&#233; a &lt;tag&gt;.<p>Second, with<br>a break.</p><ul><li>One<li>Two</ul>
<div class="comments"><p>Reader says no.</p></div>{close}<footer>&copy; 2024</footer>"""
TEXT = "Title & more\nFirst bold text, and éé a <tag>.\nSecond, with a break.\nOne\nTwo"


@pytest.fixture(scope="module")
def texts(spark):
    pages = [PAGE.format(open="<article>", close="</article>")] * 30 + [PAGE.format(open='<div class="post-content">', close="</div>")]
    pages += [None, "", "plain words", "<p>unclosed <b>tag", "a < b <", "<div>" * 3000 + "deep", "<p>" + "long text. " * 50000]
    df = spark.createDataFrame([(i, f"u{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rows = extract_pages(df.withColumn("text", F.lit("own"))).orderBy("page_id").collect()
    assert [r.page_id for r in rows] == list(range(len(pages))) and all(r.n_chars == len(r.text) for r in rows)
    return [r.text for r in rows]


def test_articles(texts):
    assert set(texts[:30]) == {TEXT}
    assert texts[30] == TEXT


def test_odd_pages(texts):
    assert texts[31:37] == ["", "", "plain words", "unclosed tag", "a < b <", "deep"]
    assert len(texts[37]) == 550000 - 1


@pytest.mark.parametrize(
    ("body", "open_tag", "close"),
    [
        ('<body class="has-sidebar">', "<article>", "</article>"),
        ("<body>", '<main class="with-sidebar">', "</main>"),
        ("<body>", '<article class="post share-enabled">', "</article>"),
        ("<body>", '<div class="layout with-sidebar"><article>', "</article></div>"),
    ],
)
def test_words_around_the_content(body, open_tag, close):
    plain = PAGE.format(open="<article>", close="</article>")
    x, y = zip(*labelled(plain), strict=True)
    trees = fit_boosted(np.array(x * 30), np.array(y * 30, dtype=float), trees=20)
    page = PAGE.format(open=open_tag, close=close).replace('<body class="page">', body)
    assert main_texts([plain, page], trees) == [TEXT, TEXT]


@pytest.mark.parametrize("script", ["for(i=0;i<n;i++)f(i);", "<!-- f()", "a<b"])
def test_text_after_scripts(script):
    page = f"<p>One</p><script>{script}</script><p>Two</p><SCRIPT>{script}</SCRIPT ><p>Three</p>"
    assert main_texts([page], None) == ["One\nTwo\nThree"]


def test_no_content_inside_what_is_dropped():
    elements, _ = parse("<div><div><p>x</p></div><div><p>y</p></div></div>")
    for element, score in zip(elements, [1, 1, -1, -5, 3, 1, 1], strict=True):
        element.score = score
    # The first inner block isn't worth its parent's cost; the second is, and takes its parent along.
    assert decide(elements) == {id(elements[i]) for i in (0, 1, 2, 5, 6)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_pages(empty).collect() == []


@pytest.fixture(scope="module")
def learned():
    plain = PAGE.format(open="<article>", close="</article>")
    x, y = zip(*labelled(plain), strict=True)
    return plain, learn(np.array(x * 30), np.array(y * 30, dtype=float))


def test_missing_tags_around_the_head(learned):
    plain, trees = learned
    page = plain.replace("<body", "<head><title>t</title><meta a=b></head><body")
    cut = [page.replace("</head>", ""), page.replace("</head>", "").replace("</body>", "").replace('<body class="page">', "")]
    assert main_texts([page, *cut], trees) == [TEXT] * 3


def test_markup_within_lines(learned):
    plain, trees = learned
    first = plain.index("<p>", plain.index("<article>")) + 3
    for inside in ['<span class="advert">Buy now!</span>', "<svg/>", '<svg><path d="M0 0"/></svg>', "<math/>"]:
        assert main_texts([plain[:first] + inside + plain[first:]], trees) == [TEXT], inside
    assert main_texts([plain.replace("<p>", "<p title=it's>")], trees) == [TEXT]
    menu = '<span class="menu"><a href="/">Home</a></span>'
    assert main_texts([plain.replace('<body class="page">', '<body class="page">' + menu)], trees) == [TEXT]
