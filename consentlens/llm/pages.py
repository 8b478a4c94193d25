"""Main text of web pages by wrapper induction.

Pages of one host share a template. The DOM tree of each page is aligned with that
of a reference page of its host by simple tree matching. A node that says the same
on most pages of different content is template; nodes whose text varies are content
slots. Where a page marks its article, that is its text; elsewhere it is what the
slots say, so menus and notices go even if no name of an element gives them away.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.llm.shipping import ship_package
from consentlens.session import materialize

#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
#: Elements without main text.
SKIPPED = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template "
                    "textarea title".split())
#: Class names, ids and roles of such elements: one of these words, or several joined.
_SKIPPED_WORD = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|"
                 r"disqus|footer|hidden|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|"
                 r"search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)")
SKIPPED_NAMES = re.compile(rf"(?<!\S){_SKIPPED_WORD}(?:[_-]+{_SKIPPED_WORD})*(?!\S)", re.IGNORECASE)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening element closes, if it is still open.
CLOSES = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}

#: A node is template if it says the same in this part of a host's different articles, and in one article more for certainty.
TEMPLATE_SHARE = 0.5
#: Blocks of a page whose alignment is remembered for pages of the same shape.
REMEMBERED_BLOCKS = 500
#: Up to so many hosts their templates are broadcast; more are joined by a shuffle.
BROADCAST_HOSTS = 20_000


class _Tree(HTMLParser):
    """Blocks of a page in order: depth, label, text, whether in an article and whether to skip it.

    A name alone doesn't skip an element with most of the page's text, unless the page has an article apart from it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # tag, in an article, skipped, elements around to skip by name
        self.named: list[bool] = []  # for each element to skip by name, whether in an article
        self.found: list[tuple[int, str, str, bool, bool, tuple[int, ...]]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.flush()
        sizes = [0] * len(self.named)
        for _, _, text, _, skipped, named in self.found:
            for i in named:
                sizes[i] += 0 if skipped else len(text)
        half = sum(len(text) for _, _, text, _, skipped, _ in self.found if not skipped) / 2
        marked = any(article and not skipped and not named for _, _, _, article, skipped, named in self.found)
        small = [marked or article or size <= half for article, size in zip(self.named, sizes)]
        self.blocks = [(*block, skipped or any(small[i] for i in named)) for *block, skipped, named in self.found]

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            tag, article, skipped, named = self.open[-1] if self.open else ("", False, False, ())
            self.found.append((len(self.open), tag, text, article, skipped, named))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.text.append(" ")
            if tag == "hr":
                self.flush()
        elif tag in BLOCKS or tag in SKIPPED or tag == "span" and attrs:
            if tag in BLOCKS:
                self.flush()
                for other in ("p", CLOSES.get(tag, "")):
                    if self.open and self.open[-1][0] == other:
                        self.open.pop()
            elif tag in SKIPPED:
                self.flush()
            _, article, skipped, named = self.open[-1] if self.open else ("", False, False, ())
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            main = tag in ("article", "main") or "main" in names.split()
            skip = tag in SKIPPED or tag == "header" and not article
            by_name = bool(names and tag not in ("html", "body") and SKIPPED_NAMES.search(names))
            if tag == "span" and not by_name:
                return
            if tag == "span":
                self.flush()
            if main and not article:
                skipped, named = False, ()
            if by_name:
                named = (*named, len(self.named))
                self.named.append(article)
            self.open.append((tag, article or main and not skip and not by_name, skip or skipped, named))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.flush()
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str, str, bool, bool]]:
    """The text blocks of a page: depth and name of the element, text, in an article, skipped."""
    return _Tree(html or "").blocks


Shape = tuple[tuple[int, str], ...]


@lru_cache(maxsize=20_000)
def align(page: Shape, reference: Shape) -> tuple[int, ...]:
    """For each block of ``page`` its partner in ``reference``, or -1, by simple tree matching.

    Shapes list depth and name of the blocks in order; blocks of the same depth
    under one parent are siblings, deeper ones after them their children. Partners
    have the same name and partnered parents, and keep their order. Pages can be nested
    to any depth.
    """
    partner = [-1] * len(page)

    def children(shape: Shape, start: int, end: int) -> list[tuple[int, int]]:
        """Top blocks between ``start`` and ``end``, each with the end of what is below it."""
        tops = []
        while start < end:
            stop = start + 1
            while stop < end and shape[stop][0] > shape[start][0]:
                stop += 1
            tops.append((start, stop))
            start = stop
        return tops

    def below(i: int, i_end: int, j: int, j_end: int) -> tuple[list, list]:
        return children(page, i + 1, i_end), children(reference, j + 1, j_end)

    def match(a: list[tuple[int, int]], b: list[tuple[int, int]]):
        """Most partners between two lists of siblings and everything below them, as (number, linked pairs).

        Yields the lists below two siblings and is sent their match.
        """
        same = lambda k: page[a[k][0]:a[k][1]] == reference[b[k][0]:b[k][1]]
        front = back = size = 0
        pairs, shorter = None, min(len(a), len(b))
        # Equal elements at either end are partners in some best match, with all that is below them.
        while front < shorter and same(front):
            front += 1
        while back < shorter - front and same(-1 - back):
            back += 1
        for k in (*range(front), *range(-back, 0)):
            i, end = a[k]
            size, pairs = size + end - i, (pairs, (i, b[k][0], end - i), None)
        a, b = a[front:len(a) - back], b[front:len(b) - back]

        # One byte for each pair of siblings tells how the best match up to it came about.
        skip_page, skip_reference, partners = range(3)
        steps, inners, above = [], {}, [0] * (len(b) + 1)
        for i, i_end in a:
            row, step = [0], bytearray(len(b))
            for k, (j, j_end) in enumerate(b):
                best, how = (above[k + 1], skip_page) if above[k + 1] >= row[k] else (row[k], skip_reference)
                if page[i] == reference[j]:
                    more, inner = (yield below(i, i_end, j, j_end)) if i_end - i > 1 and j_end - j > 1 else (0, None)
                    if above[k] + more + 1 > best:
                        best, how = above[k] + more + 1, partners
                        if inner:
                            inners[i, j] = inner
                row.append(best)
                step[k] = how
            steps.append(step)
            above = row
        m, n = len(a), len(b)
        while m and n:
            how = steps[m - 1][n - 1]
            if how == partners:
                i, j = a[m - 1][0], b[n - 1][0]
                pairs = (pairs, (i, j, 1), inners.get((i, j)))
            m, n = m - (how != skip_reference), n - (how != skip_page)
        return size + above[-1], pairs

    open_matches, found = [match(children(page, 0, len(page)), children(reference, 0, len(reference)))], None
    while open_matches:
        try:
            asked = open_matches[-1].send(found)
            open_matches.append(match(*asked))
            found = None
        except StopIteration as done:
            open_matches.pop()
            found = done.value
    links = [found[1]]
    while links:
        link = links.pop()
        if link:
            earlier, (i, j, length), inner = link
            partner[i:i + length] = range(j, j + length)
            links += [earlier, inner]
    return tuple(partner)


def _shape(blocks) -> Shape:
    """Depth and name of blocks."""
    return tuple((int(b["depth"]), b["tag"]) for b in blocks)


_BLOCKS = "array<struct<depth: int, tag: string, text: string, article: boolean, skipped: boolean>>"


def extract_articles(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Every page as (page_id, url, text, n_chars): its article, one line for each block.

    Character references are decoded and white space within a block is one space.
    A line that a marked article shares with others stays. Null or empty pages, and
    those that say nothing of their own, have an empty text. Pages
    without a readable host share one template. Every row gives one, repeated ones too.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf(_BLOCKS)
    def parsed(texts: pd.Series) -> pd.Series:
        names = ("depth", "tag", "text", "article", "skipped")
        return pd.Series([[dict(zip(names, b)) for b in page_blocks(t)] for t in texts], dtype=object)

    host = F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit(""))
    # Skipped elements can't become content. The texts are read twice rather than stored in between.
    read = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"),
                        F.filter(parsed(F.col(html)), lambda b: ~b["skipped"]).alias("blocks"))
    trees = F.transform("blocks", lambda b: F.struct(b["depth"].alias("depth"), b["tag"].alias("tag")))
    hashes = F.transform("blocks", lambda b: F.xxhash64(b["text"]))
    # What a page is about: its longest block. Copies of an article count once.
    longest = F.array_max(F.transform("blocks", lambda b: F.struct(F.length(b["text"]), F.xxhash64(b["text"]).alias("hash"))))["hash"]
    shapes = materialize(read.where("size(blocks) > 0").select("host", trees.alias("tree"), hashes.alias("hashes"), longest.alias("about")))
    references = _broadcast_if_few(materialize(shapes.groupBy("host").agg(F.max_by(
        F.to_json("tree"), F.struct(F.least(F.size("tree"), F.lit(50)), -F.size("tree"), "about")).alias("reference"))))

    @F.pandas_udf("array<int>")
    def aligned(trees: pd.Series, references: pd.Series) -> pd.Series:
        known = {r: _shape(json.loads(r)) for r in references.dropna().unique()}
        matched = lambda page, reference: (align if len(page) <= REMEMBERED_BLOCKS else align.__wrapped__)(page, reference)
        return pd.Series([list(matched(_shape(b), known[r])) if r else [] for b, r in zip(trees, references)], dtype=object)

    nodes = shapes.join(references, "host").select("host", "about", F.explode(F.arrays_zip(
        aligned("tree", "reference").alias("partner"), F.col("hashes").alias("hash"))).alias("node"))
    said = (nodes.where("node.partner >= 0").select("host", "about", "node.partner", "node.hash").distinct()
            .groupBy("host", "partner", "hash").agg(F.count("*").alias("pages")))
    articles = shapes.select("host", "about").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    constant = (said.where("pages > 1").join(articles, "host").where(F.col("pages") - 1 > TEMPLATE_SHARE * F.col("articles"))
                .groupBy("host").agg(F.collect_list(F.struct("partner", "hash")).alias("template")))
    templates = _broadcast_if_few(materialize(constant.join(references, "host")))

    slots = F.filter("blocks", lambda b, i: ~F.coalesce(F.array_contains(
        "template", F.struct(F.get("partners", i).alias("partner"), F.xxhash64(b["text"]).alias("hash"))), F.lit(False)))
    chosen = F.when(F.exists("blocks", lambda b: b["article"]), F.filter("blocks", lambda b: b["article"])).otherwise(F.col("slots"))
    text = F.array_join(F.transform(chosen, lambda b: b["text"]), "\n")
    return (read.join(templates, "host", "left").withColumn("partners", aligned(trees, F.col("reference"))).withColumn("slots", slots)
            .select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))


def _broadcast_if_few(hosts: DataFrame) -> DataFrame:
    """Spares the pages a shuffle while there are few hosts; each takes about a kilobyte."""
    return F.broadcast(hosts) if hosts.count() <= BROADCAST_HOSTS else hosts
