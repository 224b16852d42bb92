import html
import re
from itertools import product

import numpy as np
import pytest

from fermata.llm.html_text import decode, extract_texts, page_text, train_extractor

PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header class="site-header"><h2>Site</h2></header>
<nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies.</div><aside class=sidebar><p>Popular posts.</p></aside>
<TAG><h1>Title &amp; more</h1><p>First <b>bo</b>ld \n text.<p>Short.<form><label>Mail</label><input name=a></form>
<div class="comments"><p>Great, says a reader, thanks a lot for it.</p></div></TAG><footer>&copy; 2020</footer>
<script>var a="<p>";</script></body></html>"""


@pytest.fixture(scope="module")
def pages_table(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/pages.parquet")


@pytest.fixture(scope="module")
def trees(pages_table):
    return train_extractor(pages_table)


def test_made_up_page(trees):
    for tag in ("article", "section"):
        assert page_text(PAGE.replace("TAG", tag), trees) == "Title & more First bold text. Short."


def test_head_without_end_tag(trees):
    for page in (PAGE.replace("</head>", ""), PAGE.replace("</head><body>", "")):
        assert page_text(page.replace("TAG", "article"), trees) == "Title & more First bold text. Short."
    assert page_text("<head><title>t</title><meta name=a>Some <b>text</b>.", None) == "Some text."


# What real sites wrap around an article: class names that speak of sidebars, menus or comments, and forms.
LAYOUTS = [
    ("<div class='page'>", "</div>"), ("<div class='layout has-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"),
    ("<form action=/>", "</form>"), ("<div class='sidebar-left layout'>", "</div>"), ("<div id=main-with-menu>", "</div>"),
    ("<div class='header-fixed footer-dark'>", "</div>"), ("<section class='comments-closed'>", "</section>"),
    ("<div class='wrapper search-page'>", "</div>"), ("<div class=cookie-banner-active>", "</div>"),
    ("<table class='nav-top'><tr><td>", "</td></tr></table>"), ("<div class=social><div class='modal-open'>", "</div></div>"),
    ("<main class='without-ads'>", "</main>"),
]


@pytest.mark.parametrize("before, after", LAYOUTS)
def test_layouts_around_an_article(trees, before, after):
    text = "A plain sentence, of some length, that goes on for a while. " * 6
    menu = "<nav><a href=a>Home</a> <a href=b>News</a></nav>"
    for body in ("<body>", "<body class='single no-sidebar'>"):
        page = f"<html>{body}{before}{menu}<article><h1>Title</h1><p>{text}<p>{text}</article><footer>About us</footer>{after}</body></html>"
        assert page_text(page, trees) == f"Title {text}{text}".strip()


def test_long_comments_and_headers_go(trees):
    article = "<article><header><h1>Title</h1></header><p>A plain sentence, of some length, that goes on for a while.</article>"
    comments = f"<div class=comments>{'<p>I think that this is right, and said so before.' * 20}</div>"
    assert page_text(f"<body>{article}{comments}</body>", trees) == "A plain sentence, of some length, that goes on for a while."


def test_formulas_are_text(trees):
    formula = """<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>
    <annotation encoding="application/x-tex">E=mc^2</annotation></semantics></math>"""
    for tag in ("article", "section"):
        page = PAGE.replace("TAG", tag).replace("Short.", f"Short: {formula} holds.")
        assert page_text(page, trees) == "Title & more First bold text. Short: E = m c 2 holds."


def test_all_test_pages(pages_table, trees):
    source = {r.page_id: r.html for r in pages_table.collect()}
    for row in extract_texts(pages_table, trees).collect():
        body = re.search("<article>(.*)</article>", source[row.page_id], re.S)[1]
        blocks = re.sub("<[^>]*>", "", re.sub("</?(?:p|h1|br)>", "\0", body)).split("\0")
        assert row.text == " ".join(t for b in blocks if (t := " ".join(html.unescape(b).split())))
        assert row.n_chars == len(row.text)


def test_odd_pages(table, trees):
    rows = [(1, None), (2, ""), (3, "<p>"), (4, "</div></p><"), (5, "<div>" * 3000 + "deep"), (None, "<article><p>word " * 20_000)]
    frame = table([(i, "u", h, "x") for i, h in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_texts(frame, trees).collect()}
    assert len(got) == len(rows) and got[1] == got[2] == got[3] == ""
    assert train_extractor(frame.limit(0)) is None and extract_texts(frame.limit(0), None).count() == 0


def test_decoding_is_the_best_consistent_choice():
    rng, parents = np.random.default_rng(1), [0, 0, 1, 1, 0, 4, 5]
    for _ in range(50):
        chances = rng.uniform(0.05, 0.95, 7)
        consistent = [c for c in product([0, 1], repeat=7) if all(c[i] <= c[parents[i]] for i in range(7))]
        best = max(consistent, key=lambda c: np.log(np.where(c, chances, 1 - chances)).sum())
        assert decode(parents, chances).tolist() == list(map(bool, best))
