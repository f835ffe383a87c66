"""The main text of web pages, by what the pages of a site have in common.

The pages of a host are merged into one tree of styles: a node is a place in
the markup, and it gathers what the pages show there.  A node where pages show
ever different text or markup matters; one that repeats itself from page to
page is furniture.  Entropy measures that, from 0 (always the same) to 1 (never
twice the same).  An article's markup adds some weight to what it holds, which
settles nodes that were seen on too few pages.  Elements with another purpose,
such as a menu or a form, are taken at their word.  A class or id is only a
hint, since layouts also name what they surround or lack: it does not count
where most of the text lies under it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.urls import host_of

INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and roles that mark what is not the main text, and words in a class or id that hint at it.
ASIDE_TAGS = set(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title video".split()
)
ASIDE_ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
HEADINGS = {f"h{k}" for k in range(1, 7)}
#: Elements that end an open paragraph.
ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


#: Tasks over which the pages of one host are dealt, at most.
SALTS = 256

#: Importance of a node seen on too few pages, and what an article's markup adds within or takes from the rest.
UNKNOWN, ARTICLE = 0.5, 0.25
#: Share of the text above which a hint does not count: for elements around an article, and for others.
AROUND, OTHERS = 0.5, 0.75


class _Blocks(HTMLParser):
    """Parts a page into blocks of text: (node, whether in an article, text, markup within, hints, whether a heading).

    Hints are those of all elements around the block: for each element, its
    hinting names and whether it lies outside of any article.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, bool, str, int, tuple, bool]] = []
        self.has_article = False
        self.text: list[str] = []
        self.style = xxhash.xxh3_64()
        self.open: list[tuple] = [("", 0, False, False, ())]  # tag, node, aside, article, hints
        self.count: Counter = Counter()
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        tag, node, aside, article, hints = self.open[-1]
        if text and not aside:
            self.blocks.append((node, article, text, self.style.intdigest() >> 1, hints, tag in HEADINGS))
        self.text, self.style = [], xxhash.xxh3_64()

    def _close(self, tag: str) -> None:
        while self.open[-1][0] != tag:
            self.count[self.open.pop()[0]] -= 1
        self.count[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.style.update(tag)
        else:
            self._end_block()
        if tag in ENDS_P and self.count["p"]:
            self._close("p")
        if tag in VOID:
            return
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}".lower()
        _, node, aside, article, hints = self.open[-1]
        aside = (
            aside
            or tag in ASIDE_TAGS
            or given.get("role", "").lower() in ASIDE_ROLES
            or "hidden" in given
            or (not article and tag == "header")
        )
        if names != " " and tag not in ("html", "body"):
            words = ASIDE_WORDS if article else ASIDE_WORDS | {"header"}
            found = frozenset((name, not article) for name in names.split() if not words.isdisjoint(re.findall("[a-z]+", name)))
            hints = (*hints, found) if found and found not in hints else hints
        if tag not in INLINE:
            node = xxhash.xxh3_64_intdigest(f"{node} {tag} {names}") >> 1
        article = article or tag in ("article", "main") or given.get("role") == "main"
        self.has_article |= article
        self.open.append((tag, node, aside, article, hints))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self.count[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers read ``<![``, whatever follows, as a comment up to the next ``>``."""
        return self.parse_bogus_comment(i, 0)


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page shows at each node: a hash of all texts there and one of the markup within."""
    for batch in batches:
        out: list[tuple] = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            shown: dict = {}
            for node, _, text, style, _, _ in _Blocks(html.as_py() or "").blocks:
                texts, styles = shown.setdefault(node, (xxhash.xxh3_64(), xxhash.xxh3_64()))
                texts.update(text + "\n")
                styles.update(style.to_bytes(8))
            for node, hashes in shown.items():
                out += [(host, node, is_style, h.intdigest() >> 1) for is_style, h in zip((False, True), hashes)]
        columns = list(zip(*out)) or [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64()]
        yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["host", "node", "is_style", "shown"])


def node_importance(pages: DataFrame) -> DataFrame:
    """``host``, ``node``, the pages on which it is ``seen`` and its ``importance``, from ``host`` and ``html``.

    A node's importance is the larger of the entropies of its texts and of its
    markup, as a share of the most that so many pages can have.
    """
    shown = pages.select("host", "html").mapInArrow(_tree_rows, "host string, node long, is_style boolean, shown long")
    n = F.col("n")
    spread = shown.groupBy("host", "node", "is_style", "shown").agg(F.count("*").alias("n"))
    spread = spread.groupBy("host", "node", "is_style").agg(F.sum("n").alias("seen"), F.sum(n * F.log(n)).alias("same"))
    entropy = 1 - F.try_divide(F.col("same") / F.col("seen"), F.log("seen"))
    return spread.groupBy("host", "node").agg(F.max("seen").alias("seen"), F.max(F.coalesce(entropy, F.lit(1.0))).alias("importance"))


def _without_asides(page: _Blocks, importance: dict, least: float) -> list[tuple]:
    """The blocks (node, whether in an article, text, whether a heading) of a page that no hint speaks against."""
    total, under = 0, Counter()
    for node, article, text, _, hints, _ in page.blocks:
        if article == page.has_article and importance.get(node, UNKNOWN) >= least:
            total += len(text)
            for name in set().union(*hints):
                under[name] += len(text)
    void = {name for name, size in under.items() if size > total * (AROUND if page.has_article and name[1] else OTHERS)}
    return [(node, article, text, heading) for node, article, text, _, hints, heading in page.blocks if not any(void.isdisjoint(names) for names in hints)]


def _main_text(page: _Blocks, importance: dict, least: float) -> str:
    """The blocks of a page that matter, given the importance of its site's nodes."""
    blocks = _without_asides(page, importance, least)
    sizes = {True: 0, False: 0}
    for node, article, text, _ in blocks:
        if importance.get(node, UNKNOWN) >= least:
            sizes[article] += len(text)
    # An article with less text than the rest is a teaser and says nothing about the rest.
    outside = -ARTICLE if sizes[True] and sizes[True] >= sizes[False] else 0
    matters = [importance.get(node, UNKNOWN) + (ARTICLE if article else outside) >= least for node, article, _, _ in blocks]
    # A heading belongs to the article's text below it, though other pages may have the same one.
    told = any(m and b[1] for m, b in zip(matters, blocks))
    chosen = [text for m, (_, article, text, heading) in zip(matters, blocks) if m or (heading and article and told)]
    # Where a site has only copies of one page, no node differs, and the markup is all there is to go by.
    return " ".join(chosen or [text for _, article, text, _ in blocks if article])


def main_texts(pages: DataFrame, least_importance: float = 0.5, least_seen: int = 5) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    A page gives the nodes of at least ``least_importance``, as measured where
    its host has shown them on at least ``least_seen`` pages.  Text in an
    article may have a little less; next to an article that holds most of the
    page's text, other text needs a little more.  An article keeps its headings,
    even if every page has the same ones.  White space within a block
    becomes one space, and one space joins the blocks.

    One row per input row.  A null or empty page gives an empty text, as does
    one with nothing but furniture.  Pages without a host form a site of their
    own.  Cut-off or wrongly nested markup is read as far as it goes.  Other
    columns are ignored.
    """
    read = pages.select("page_id", "url", F.col("html").cast("string"), host_of(F.col("url")).alias("host"))
    known = node_importance(read).where(F.col("seen") >= least_seen)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    nodes = F.map_from_entries(F.collect_list(F.struct("node", "importance"))).alias("nodes")
    site = known.groupBy("host").agg(nodes).select("host", "nodes", salts)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages_nodes = zip(batch["html"], batch["nodes"].to_pylist())
            texts = [_main_text(_Blocks(html.as_py() or ""), dict(nodes or ()), least_importance) for html, nodes in pages_nodes]
            sizes = pa.array(list(map(len, texts)), pa.int64())
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    salted = read.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    joined = salted.join(site, ["host", "salt"], "left").select(F.col("page_id").cast("long"), "url", "html", "nodes")
    return joined.mapInArrow(rows, "page_id long, url string, text string, n_chars long")
