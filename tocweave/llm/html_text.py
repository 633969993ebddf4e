"""Main text of web pages, chosen by gradient-boosted trees over the page's blocks.

A page is read into a tree of block elements. The trees score each block from its
tag and attribute words, those of its ancestors, its depth, the text and link
density below it, and its siblings. Decoding is hierarchical: a block can only be
kept inside kept ancestors, and the most likely consistent choice wins.

The model is fitted on a fixed set of made-up pages in common layouts, in which
the main text is known.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 600
# Elements that never hold visible text of the page.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "iframe", "svg", "select", "textarea", "button"}
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = {"area", "base", "basefont", "bgsound", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# Any other element, and any text, ends a head that is still open.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# An opening tag closes an open element of these kinds.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
# A quote opens a string only as the first character of an attribute's value; elsewhere it is an ordinary character.
ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+|(?=>))|(?!\s*=)))*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>|<(?=/?[a-zA-Z]).*\Z""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+|\d")


@dataclass
class Page:
    """Block elements in page order, and the text runs between their borders."""

    parents: list[int] = field(default_factory=lambda: [-1])
    words: list[tuple[str, ...]] = field(default_factory=lambda: [("<html>",)])
    runs: list[tuple[int, str]] = field(default_factory=list)  # (block, text)
    links: list[int] = field(default_factory=lambda: [0])  # characters of link text directly in the block


def parse_page(source: str) -> Page:
    """Reads any text as HTML; unclosed, stray and cut-off tags do no harm."""
    page, open_, pieces = Page(), [("html", 0)], []
    places: dict[str, list[int]] = defaultdict(list)  # where in open_ each tag stands
    at, hidden, in_link = 0, 0, 0

    def end_run() -> None:
        if pieces and (text := " ".join(html.unescape("".join(pieces)).split())):
            page.runs.append((open_[-1][1], text))
        pieces.clear()

    def close(index: int) -> None:
        nonlocal hidden, in_link
        if any(tag not in INLINE for tag, _ in open_[index:]):
            end_run()
        for tag, _ in open_[index:]:
            places[tag].pop()
            hidden -= tag in HIDDEN
            in_link -= tag == "a"
        del open_[index:]

    def find(tags: set[str], stop: tuple = ()) -> int:
        """Place of the innermost open element of these tags, or 0 if there is none or a `stop` inside it."""
        found = 0
        for tag in tags:
            if (at := places[tag]) and at[-1] > found:
                found = at[-1]
        if found:
            for tag in stop:
                if (at := places[tag]) and at[-1] > found:
                    return 0
        return found

    while at < len(source):
        match = MARKUP.search(source, at)
        text = source[at : match.start() if match else len(source)]
        if open_[-1][0] == "head" and text.strip():
            close(len(open_) - 1)
        if text and not hidden:
            pieces.append(text)
            if in_link:
                page.links[open_[-1][1]] += len(text)
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if k := find({tag}):
                close(k)
            continue
        if open_[-1][0] == "head" and tag not in IN_HEAD:
            close(len(open_) - 1)
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            if k := find({"p"}, ("div", "td", "th", "li", "button")):
                close(k)
            if tag in CLOSED_BY and (k := find(CLOSED_BY[tag], ("ul", "ol", "dl", "table"))):
                close(k)
            end_run()
        if tag in VOID or match[3].endswith("/") and tag in HIDDEN:
            continue
        block = open_[-1][1]
        if tag not in INLINE and not hidden and tag not in HIDDEN:
            names = " ".join(ATTRIBUTE.findall(match[3])).lower() if match[3] else ""
            page.parents.append(block)
            page.words.append((f"<{tag}>", *WORD.findall(names)))
            page.links.append(0)
            block = len(page.parents) - 1
        places[tag].append(len(open_))
        open_.append((tag, block))
        hidden += tag in HIDDEN
        in_link += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(source, at)
            at = end.start() if end else len(source)
    end_run()
    return page


def page_features(page: Page, scores: dict[str, float]) -> np.ndarray:
    """One row per block; `scores` says how strongly a tag or attribute word speaks for main text."""
    n = len(page.parents)
    own, above, depth = [0.0] * n, [0.0] * n, [0] * n
    chars, links, below = [0] * n, list(page.links), [1] * n
    children: dict[int, Counter[str]] = defaultdict(Counter)  # tags of each block's children
    for block, text in page.runs:
        chars[block] += len(text)
    direct = list(chars)
    rows = []
    for k in range(1, n):
        parent, words = page.parents[k], [scores.get(w, 0.0) for w in page.words[k]]
        own[k] = min(words) if min(words) < -1 else max(words)
        above[k], depth[k] = min(above[parent], own[parent]), depth[parent] + 1
        children[parent][page.words[k][0]] += 1
    for k in range(n - 1, 0, -1):
        parent = page.parents[k]
        chars[parent] += chars[k]
        links[parent] += links[k]
        below[parent] += below[k]
    counts = {parent: tags.total() for parent, tags in children.items()}
    for k in range(n):
        tag = page.words[k][0]
        count = counts[page.parents[k]] if k else 1
        alike = children[page.parents[k]][tag] if k else 1
        rows.append((
            own[k], above[k], depth[k], chars[k], direct[k], links[k] / (chars[k] + 1), chars[k] / below[k],
            count, alike / count, chars[k] / (chars[0] + 1),
        ))
    return np.array(rows, np.float64)


@dataclass
class BoostedTrees:
    """Complete binary trees: at node i the row goes to 2i + 1, or to 2i + 2 if its feature exceeds the cut."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node[0] < len(features) if len(node) else False:
                node = 2 * node + 1 + (rows[every, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(rows: np.ndarray, truth: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Gradient boosting for the logistic loss, with cuts at quantiles."""
    edges = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 40))) for c in rows.T]
    bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)], axis=1)
    share = truth.mean()
    model = BoostedTrees(float(np.log(share / (1 - share))), *(np.zeros((trees, 2**depth - 1)) for _ in range(2)),
                         np.zeros((trees, 2**depth)))
    model.features = model.features.astype(np.int64)
    margin = np.full(len(rows), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, node = truth - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for k in range(2**depth - 1):
            here = np.flatnonzero(node == k)
            best = (1e-9, 0, np.inf)
            for f, cuts in enumerate(edges):
                g, h = (np.cumsum(np.bincount(bins[here, f], x[here], len(cuts) + 1)) for x in (slope, curve))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if len(cuts) and gain[:-1].max() > best[0]:
                    at = int(gain[:-1].argmax())
                    best = (gain[at], f, cuts[at])
            model.features[t, k], model.cuts[t, k] = best[1:]
            node[here] = 2 * k + 1 + (rows[here, best[1]] > best[2])
        leaf = node - (2**depth - 1)
        sums = (np.bincount(leaf, x, 2**depth) for x in (slope, curve))
        model.leaves[t] = rate * next(sums) / (next(sums) + 1)
        margin += model.leaves[t][leaf]
    return model


def kept_blocks(parents: list[int], margins: np.ndarray) -> list[bool]:
    """The most likely set of blocks in which every kept block's parent is kept; the root always is."""
    yes = (-np.logaddexp(0, -margins)).tolist()
    no = (-np.logaddexp(0, margins)).tolist()
    with_it, without = list(yes), list(no)
    for k in range(len(parents) - 1, 0, -1):
        with_it[parents[k]] += max(with_it[k], without[k])
        without[parents[k]] += without[k]
    kept = [True] * len(parents)
    for k in range(1, len(parents)):
        kept[k] = kept[parents[k]] and with_it[k] > without[k]
    return kept


# Made-up layouts for training: tag and class names of page parts with and without main text.
MAIN_PARTS = [
    ("article", ""), ("main", ""), ("article", "post entry"), ("div", "article-body"), ("div", "post-content"),
    ("div", "entry-content"), ("div", "content"), ("section", "story"), ("div", "main text"), ("div", ""),
]
OTHER_PARTS = [
    ("nav", ""), ("nav", "menu"), ("ul", "menu nav"), ("div", "navbar navigation"), ("header", "site-header"),
    ("header", ""), ("footer", ""), ("footer", "site-footer"), ("div", "footer copyright"), ("aside", ""),
    ("aside", "sidebar"), ("div", "sidebar widget"), ("div", "ad"), ("div", "ads banner"), ("div", "advert sponsored"),
    ("div", "advertisement promo"), ("div", "cookie-notice consent"), ("div", "notice popup"), ("form", "search"),
    ("form", ""), ("div", "newsletter subscribe signup"), ("div", "comments"), ("section", "comment-list reader"),
    ("ol", "comments comment"), ("div", "related recommended"), ("div", "share social"), ("div", "breadcrumb"),
    ("div", "header masthead logo"),
]


def training_page(seed: int) -> str:
    """A made-up page; data-main tells for each block whether it belongs to the main text."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("aeinrstlo", k=rng.randint(2, 8))) for _ in range(rng.randint(least, most)))

    def block(tag: str, names: str, main: bool, inside: str) -> str:
        shown = f' {rng.choice(["class", "class", "id"])}="{names}"' if names else ""
        return f'<{tag}{shown} data-main="{int(main)}">{inside}</{tag}>'

    def paragraphs(main: bool, least: int, most: int, long: int) -> str:
        parts = []
        for _ in range(rng.randint(least, most)):
            text = words(1, long)
            if rng.random() < 0.2:
                text += f' <a href="/x">{words(1, 4)}</a> {words(0, 9)}'
            kind = rng.choices(["p", "h2", "li", "blockquote", "pre", "td"], [12, 2, 2, 1, 1, 1])[0]
            part = block(kind, "", main, text)
            wrap = {"li": "ul", "td": "table"}.get(kind)
            parts.append(block(wrap, "", main, part) if wrap else part)
        return "".join(parts)

    def other() -> str:
        tag, names = rng.choice(OTHER_PARTS)
        style = rng.random()
        if style < 0.4:
            links = (f'<a href="/x">{words(1, 3)}</a>' for _ in range(rng.randint(2, 9)))
            inside = "".join(block("li", "", False, x) for x in links)
            inside = inside if tag in ("ul", "ol") else block("ul", "", False, inside)
        else:
            inside = words(1, 30) if style < 0.7 else paragraphs(False, 1, 8, 40)
        return block(tag, names, False, inside)

    heading = block("h1", rng.choice(["", "title", "headline"]), True, words(2, 12))
    body = heading + paragraphs(True, 1, 12, 120)
    if rng.random() < 0.3:
        body += other() + paragraphs(True, 0, 4, 80)
    main = block(*rng.choice(MAIN_PARTS), True, body)
    for _ in range(rng.randint(0, 2)):
        beside = other() if rng.random() < 0.5 else ""
        main = block("div", rng.choice(["", "wrapper", "container", "page", "row"]), True, beside + main)
    before, after = ("".join(other() for _ in range(rng.randint(0, 4))) for _ in range(2))
    return f"<html><body>{before}{main}{after}</body></html>"


def labelled_page(seed: int) -> tuple[Page, list[bool]]:
    """A made-up page without its answers, and the answers; html and body always count as main."""
    page = parse_page(training_page(seed))
    truth = [words[-1] != "0" for words in page.words]
    page.words = [tuple(w for w in words if not w.isdigit()) for words in page.words]
    return page, truth


@functools.cache
def trained_model(pages: int = TRAINING_PAGES) -> tuple[dict[str, float], BoostedTrees]:
    """Scores of tags and attribute words, and the trees; the same in every process."""
    examples = [labelled_page(seed) for seed in range(pages)]
    counts = defaultdict(lambda: [1.0, 1.0])
    for page, truth in examples:
        for words, main in zip(page.words, truth, strict=True):
            for word in words:
                counts[word][main] += 1
    scores = {word: float(np.log(main / other)) for word, (other, main) in counts.items()}
    rows = np.concatenate([page_features(page, scores) for page, _ in examples])
    return scores, fit_trees(rows, np.concatenate([truth for _, truth in examples]).astype(float))


def main_texts(sources: list[str | None]) -> list[str]:
    """Main text of each page, one line per block; empty if there is none."""
    scores, trees = trained_model()
    pages = [parse_page(source or "") for source in sources]
    if not pages:
        return []
    rows = [page_features(page, scores) for page in pages]
    margins = np.split(trees.margins(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    texts = []
    for page, margin in zip(pages, margins, strict=True):
        kept = kept_blocks(page.parents, margin)
        texts.append("\n".join(text for block, text in page.runs if kept[block]))
    return texts


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Adds text, the main text of every page's HTML.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by line breaks in page order. A NULL, empty or
    purely decorative page has an empty text. A column named text is replaced.
    """

    @F.arrow_udf("string")
    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [main_texts(column.slice(k, 256).to_pylist()) for k in range(0, len(column), 256)]
            yield pa.array([x for part in found for x in part], pa.string())

    return pages.withColumn("text", text(F.col(source)))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, main text and its length for every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    found = extract_main_text(pages).select("page_id", "url", "text")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
