"""Main text of web pages: boosted trees over DOM-node features, decoded along the hierarchy.

Each element gets features of its place (depth, siblings), its subtree (text density, link density,
punctuation) and its tag and attribute words. Trees estimate whether it holds main text. The best
joint choice for the page then forbids contradictions: what lies inside a rejected element is
rejected too.

The trees learn from up to ``TRAINING_PAGES`` of the pages themselves, where semantic markup
(``article``, ``main``) tells which elements hold main text.

A word such as "sidebar" in an element's class condemns what lies inside. It does not where it describes the layout:
in "no-sidebar", or on an element around the page's headline or article that holds most of its text. Headers
never count, not even an article's own.

Text comes out whole: references decoded, white space within a block reduced to one space, blocks
joined in page order by one space. Scripts, styles and other invisible elements never count. Nulls
and odd rows: null or empty html gives an empty text; unclosed and stray tags are tolerated.
Repeated pages each get a row. An empty table gives an empty result. Other columns are never read.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.boosted_trees import probabilities, tree_arrays
from fermata.llm.tables import pages, written

TRAINING_PAGES = 1500

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INVISIBLE = frozenset(
    "script style head title noscript template svg iframe object canvas select option button textarea annotation "
    "annotation-xml".split()
)
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr img".split()
)
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)
MAIN = frozenset("article main".split())
BOILERPLATE = frozenset(
    "nav menu navbar footer header masthead sidebar aside ad ads adbox advert advertisement sponsor sponsored promo "
    "banner cookie cookies consent notice popup modal form search login signup subscribe newsletter comment comments "
    "reply replies disqus respond share social related recommended widget breadcrumb breadcrumbs pagination".split()
)
CONTENT = frozenset("article main content post entry story body text".split())
LAYOUT = frozenset("has no with without".split())
_WORD = re.compile("[a-z]+")


def class_words(named: str) -> frozenset[str]:
    """The words of class names and the like, without names that only say what the page has or lacks."""
    names = map(_WORD.findall, named.lower().split())
    return frozenset(word for words in names if LAYOUT.isdisjoint(words) for word in words)


class Dom(HTMLParser):
    """Elements in page order and the text blocks between their boundaries."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words = ["#page"], [0], [frozenset()]
        self.open, self.block = [0], 0
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.feed(html)
        self.close()

    def _end_head(self):
        """The end tag of ``head`` may be left out."""
        if self.tags[self.open[-1]] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.block += 1
        if tag in CLOSES_PARAGRAPH and self.tags[self.open[-1]] == "p":
            self.open.pop()
        if tag in ("li", "tr", "td", "th", "dt", "dd", "option") and self.tags[self.open[-1]] == tag:
            self.open.pop()
        if tag in VOID:
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.words.append(class_words(named))
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                return
            if tag in INLINE and self.tags[self.open[depth]] not in INLINE:
                return  # a stray inline end tag never closes a block

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        self.texts.append((self.open[-1], self.block, data))


def marks_of(dom: Dom, element: int) -> frozenset[str]:
    return dom.words[element] | {dom.tags[element]}


def boilerplate_elements(dom: Dom) -> list[bool]:
    """Elements whose tag or class words say that they are not main text."""
    n = len(dom.tags)
    marked = [not BOILERPLATE.isdisjoint(marks_of(dom, i)) for i in range(n)]
    holds = [dom.tags[i] == "h1" or (dom.tags[i] in MAIN and not marked[i]) for i in range(n)]
    hidden, size = [False] * n, [0] * n
    for i in range(1, n):
        hidden[i] = hidden[dom.parents[i]] or dom.tags[i] in INVISIBLE
    for i, _, text in dom.texts:
        size[i] += 0 if hidden[i] else len(text.strip())
    for i in range(n - 1, 0, -1):
        size[dom.parents[i]] += size[i]
        holds[dom.parents[i]] |= holds[i]
    return [marked[i] and not (2 * size[i] > size[0] and (holds[i] or dom.tags[i] == "form")) for i in range(n)]


def node_features(dom: Dom, see_content_marks: bool = True) -> np.ndarray:
    """One row of features per element. Marks count for all that lies inside the marked element."""
    n = len(dom.tags)
    own = np.zeros((n, 4))  # characters, characters in links, sentence marks, elements
    own[:, 3] = 1
    depth, linked, siblings, place = (np.zeros(n) for _ in range(4))
    hidden, boilerplate, content = (np.zeros(n, bool) for _ in range(3))
    condemned = boilerplate_elements(dom)
    for i in range(1, n):
        parent = dom.parents[i]
        boilerplate[i] = boilerplate[parent] or condemned[i]
        content[i] = see_content_marks and (content[parent] or not CONTENT.isdisjoint(marks_of(dom, i)))
        depth[i] = depth[parent] + 1
        linked[i] = linked[parent] or dom.tags[i] == "a"
        hidden[i] = hidden[parent] or dom.tags[i] in INVISIBLE
        place[i] = siblings[parent]
        siblings[parent] += 1
    for i, _, text in dom.texts:
        if not hidden[i]:
            size = len(text.strip())
            own[i, :3] += size, size * linked[i], text.count(".") + text.count(",")
    whole = own.copy()
    for i in range(n - 1, 0, -1):
        whole[dom.parents[i]] += whole[i]
    parents = np.array(dom.parents)
    chars = np.maximum(whole[:, 0], 1)
    return np.column_stack([
        np.log1p(whole[:, 0]), np.log1p(own[:, 0]), whole[:, 0] / whole[:, 3], whole[:, 1] / chars, 100 * whole[:, 2] / chars,
        whole[:, 0] / max(whole[0, 0], 1), whole[:, 0] / np.maximum(whole[parents, 0], 1),
        depth, siblings[parents], place / np.maximum(siblings[parents], 1),
        boilerplate, content, hidden,
    ]).astype(float)


def semantic_labels(dom: Dom) -> np.ndarray | None:
    """1 for elements that lie in or hold main text by the page's own markup; None without such markup."""
    n = len(dom.tags)
    inside, out, condemned = np.zeros(n, bool), np.zeros(n, bool), boilerplate_elements(dom)
    for i in range(1, n):
        parent = dom.parents[i]
        out[i] = out[parent] or dom.tags[i] in INVISIBLE or condemned[i]
        inside[i] = (inside[parent] or dom.tags[i] in MAIN) and not out[i]
    if not inside.any():
        return None
    for i in range(n - 1, 0, -1):
        inside[dom.parents[i]] |= inside[i]
    return inside


def decode(parents: list[int], chances: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which every chosen element's parent is chosen."""
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chances), np.log(1 - chances)
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    chosen = keep > drop
    for i in range(1, len(parents)):
        chosen[i] &= chosen[parents[i]]
    return chosen


def chosen_text(dom: Dom, chosen: np.ndarray) -> str:
    blocks: dict[int, list[str]] = {}
    for element, block, text in dom.texts:
        if chosen[element]:
            blocks.setdefault(block, []).append(text)
    return " ".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def train_extractor(source: DataFrame, max_pages: int = TRAINING_PAGES) -> list | None:
    """Trees learnt from the pages with semantic markup; None if there are none."""

    def examples(batches):
        for batch in batches:
            for html in batch["html"]:
                dom = Dom(html)
                labels = semantic_labels(dom)
                if labels is not None:
                    # Seen again without its content marks, a page teaches how to do without them.
                    for marked in (True, False):
                        features = node_features(dom, marked)
                        seen = features[:, -1] == 0
                        yield pd.DataFrame({"label": labels[seen].astype(float), "features": list(features[seen])})

    # The pages with the smallest hashes; only hashes are sorted.
    full, order = source.where("html is not null"), F.xxhash64("page_id", "url", F.length("html"))
    last = full.select(order.alias("order")).orderBy("order").limit(max_pages).agg(F.max("order")).first()[0]
    picked = full.where(order <= F.lit(last)).select("html").limit(max_pages).repartition(6)
    sample = written(picked.mapInPandas(examples, "label double, features array<double>"), "page-elements")
    if sample.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    vectors = sample.select("label", array_to_vector("features").alias("features"))
    return tree_arrays(GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(vectors))


def page_text(html: str | None, trees: list | None) -> str:
    """Main text of a page. Without trees, elements with boilerplate words are left out."""
    dom = Dom(html or "")
    features = node_features(dom)
    chances = probabilities(trees, features) if trees else 0.9 - 0.8 * features[:, -3]
    hidden = features[:, -1] > 0
    return chosen_text(dom, decode(dom.parents, np.where(hidden, 0.0, chances)) & ~hidden)


def extract_texts(source: DataFrame, trees: list | None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return pd.Series([page_text(h, trees) for h in html], index=html.index, dtype=object)

    return source.select("page_id", "url", texts("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by trees learnt from a sample of the pages."""
    source = pages(spark, data_dir)
    return extract_texts(source, train_extractor(source))
