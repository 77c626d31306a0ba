"""Main text of web pages by wrapper induction.

Every page is read as a tree of its block elements and aligned, from the root down, with a
reference page of the same host and layout. A text block that most other pages of the layout repeat
word for word while its varying slots differ belongs to the template; the varying slots are content.
Pages of a rare layout are aligned with the reference of the host's most similar common one.
Elements whose tag or class names their purpose, such as menus, adverts, forms or comments, are left
out from the start, since their text often varies too.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from statistics import median
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import Scratch, written
from tessera.sources.tables import table_path

SKIPPED = frozenset("head title script style noscript template svg iframe object canvas nav header footer aside form "
                    "button select textarea dialog menu".split())
#: What a class, id or role of such an element consists of: a purpose, alone or with words that only place or group it.
#: Names such as has-sidebar or no-comments describe what surrounds the element, or is missing there.
_PURPOSE = (r"(?:ads?|advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|promos?|banner|cookies?|consent|notice|popup|modal|newsletter|"
            r"subscribe|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|footer|masthead|comments?|replies|disqus|related|share|social)")
_PLACE = r"(?:site|page|main|top|bottom|list|links|buttons?|bar|box|posts|articles|widget|thread)"
SKIPPED_NAMES = re.compile(rf"(?:^|\s)(?:{_PLACE}[_-])*{_PURPOSE}(?:[_-](?:{_PURPOSE}|{_PLACE}))*(?:$|\s)", re.I)
#: Elements that hold a page or its main text, whatever they are called.
NEVER_SKIPPED = frozenset("html body main article".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: An open element that the same or a kindred tag ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}

#: What a head holds; anything else ends it.
HEAD = frozenset("title meta link script style base noscript template".split())
#: Contents of an element without an end tag that may belong to a menu.
LISTS = frozenset("ul ol li dl dt dd".split())
#: Nesting of the trees.
LEVELS = 60

#: Pages that must differ from the reference, and their share that repeats a block, for a template.
LEAST_PAGES = 5
TEMPLATE_SHARE = 0.9
#: Pages of a host, and their share, from which a layout is common and has a reference of its own.
COMMON_PAGES = 10
COMMON_SHARE = 0.01
#: Pages of a layout that its reference is chosen from, at most.
CANDIDATES = 16
#: A slot varies if it has this share of the other texts that the layout's most varied slot has.
VARIED_SHARE = 0.05


class _Element:
    """An open element: its tag, the list that its contents go to, and whether it is left out."""

    __slots__ = ("tag", "node", "skipped")

    def __init__(self, tag: str, node: list, skipped: bool = False):
        self.tag, self.node, self.skipped = tag, node, skipped


class _Tree(HTMLParser):
    """Nested lists [tag, child, ...] of block elements; texts are strings.

    Elements nested deeper than ``LEVELS`` add their texts to the one at that level.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root: list = ["html"]
        self.open, self.text, self.tags = [_Element("html", self.root)], [], Counter()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed, so none are counted."""
        return j

    def flush(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.open[-1].node.append(text)
            self.text = []

    def pop(self, ended: bool = True) -> None:
        """End the last element. One that is left out but has no end tag ends before its first content."""
        self.flush()
        last = self.open.pop()
        self.tags[last.tag] -= 1
        if last.skipped and not ended:
            rest = (i for i, x in enumerate(last.node) if i and not isinstance(x, str) and x[0] not in LISTS)
            self.open[-1].node += last.node[next(rest, len(last.node)):]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if self.open[-1].tag == "head" and tag not in HEAD:
            self.pop()
        names = [v for k, v in attrs if v and k in ("class", "id", "role")] if attrs else ()
        skipped = (tag in SKIPPED and not (tag == "header" and (self.tags["article"] or self.tags["main"]))
                   or tag not in NEVER_SKIPPED and any(map(SKIPPED_NAMES.search, names)))
        if tag in INLINE and not skipped or tag in VOID or tag == "br":
            if tag == "hr":
                self.flush()
            return
        self.flush()
        last = self.open[-1]
        if len(self.open) > 1 and (last.tag == "p" or tag in ENDED_BY.get(last.tag, ())):
            self.pop()
            last = self.open[-1]
        node = [tag]
        if not skipped and len(self.open) > LEVELS:
            node = last.node
        elif not skipped:
            last.node.append(node)
        self.tags[tag] += 1
        self.open.append(_Element(tag, node, skipped))

    def handle_endtag(self, tag):
        if self.tags[tag]:
            while self.open[-1].tag != tag:
                self.pop(ended=False)
            self.pop()
        elif tag not in INLINE:
            self.flush()

    def handle_data(self, data):
        if self.open[-1].tag == "head" and not data.isspace():
            self.pop()
        self.text.append(data)


def page_tree(html: str | None) -> list:
    parser = _Tree()
    parser.feed(html or "")
    parser.close()
    while len(parser.open) > 1:
        parser.pop(ended=False)
    parser.flush()
    return parser.root


@lru_cache(maxsize=256)
def _reference_tree(tree: str | None) -> list:
    return json.loads(tree) if tree else ["html"]


_written = json.JSONEncoder(ensure_ascii=False, check_circular=False).encode


def _label(node) -> str:
    return "" if isinstance(node, str) else node[0]


def _matching(a: list, b: list) -> list[tuple[int, int]]:
    """Places of the children of two nodes that belong together, in order.

    Equal children that occur once are paired first, those between them by their tags: from the start, from the
    end, then each with the next of its tag. The work grows with the size of a page and not with its square.
    """
    if len(a) == len(b) == 2:
        return _matching_tags(a, b, 1, 1, 2, 2)
    names = [[x if isinstance(x, str) else (_written(x),) for x in side[1:]] for side in (a, b)]
    once = [{n for n, times in Counter(side).items() if times == 1} for side in names]
    place = {n: j for j, n in enumerate(names[1], 1) if n in once[1]}
    equal = [(i, place[n]) for i, n in enumerate(names[0], 1) if n in once[0] and n in place]
    ends: list[int] = []  # the longest run of pairs in rising order, by its last places
    chain: list[tuple] = []
    for pair in equal:
        at = bisect_left(ends, pair[1])
        link = (pair, chain[at - 1] if at else None)
        ends[at:at + 1], chain[at:at + 1] = [pair[1]], [link]
    fixed, link = [], chain[-1] if chain else None
    while link:
        fixed.append(link[0])
        link = link[1]
    pairs, last = [], (0, 0)
    for i, j in [*fixed[::-1], (len(a), len(b))]:
        pairs += _matching_tags(a, b, last[0] + 1, last[1] + 1, i, j)
        pairs.append((i, j))
        last = i, j
    return pairs[:-1]


def _matching_tags(a: list, b: list, i: int, j: int, i_end: int, j_end: int) -> list[tuple[int, int]]:
    """Pairs of equal tags among the children from ``i`` of one node and from ``j`` of another."""
    head, tail = [], []
    while i < i_end and j < j_end and _label(a[i]) == _label(b[j]):
        head.append((i, j))
        i, j = i + 1, j + 1
    while i < i_end and j < j_end and _label(a[i_end - 1]) == _label(b[j_end - 1]):
        i_end, j_end = i_end - 1, j_end - 1
        tail.append((i_end, j_end))
    places: dict[str, list[int]] = {}
    for k in range(j_end - 1, j - 1, -1):
        places.setdefault(_label(b[k]), []).append(k)
    for k in range(i, i_end):
        left = places.get(_label(a[k]), [])
        while left and left[-1] < j:
            left.pop()
        if left:
            j = left.pop() + 1
            head.append((k, j - 1))
    return head + tail[::-1]


def _texts(tree) -> list[str]:
    return [tree] if isinstance(tree, str) else [t for child in tree[1:] for t in _texts(child)]


def aligned_texts(page: list, reference: list, first: int = 0) -> list[tuple[str, int, bool]]:
    """Text blocks of a page in order: text, slot in the reference (-1: none) and whether it repeats it."""
    slots, at = [], first
    for child in reference[1:]:
        slots.append(at)
        at += len(_texts(child))
    pairs = dict(_matching(page, reference))
    out: list[tuple[str, int, bool]] = []
    for i, child in enumerate(page[1:], 1):
        j = pairs.get(i)
        if j is None:
            out += [(text, -1, False) for text in _texts(child)]
        elif isinstance(child, str):
            out.append((child, slots[j - 1], child == reference[j]))
        else:
            out += aligned_texts(child, reference[j], slots[j - 1])
    return out


def tag_paths(tree: list) -> list[int]:
    """Distinct paths of tags from the root to each element, hashed; repeated elements count once."""
    found, open_nodes = set(), [(tree, 0)]
    while open_nodes:
        node, above = open_nodes.pop()
        path = crc32(node[0].encode("utf-8", "replace"), above)
        found.add(path)
        open_nodes += [(child, path) for child in node[1:] if not isinstance(child, str)]
    return sorted(found)


def typical_page(trees: list[list]) -> int:
    """Position of the page with the most texts that other pages have too; of several, one of middling length."""
    texts = [set(_texts(tree)) for tree in trees]
    pages = Counter(text for page in texts for text in page)
    middle = median(map(len, texts))
    return max(range(len(trees)), key=lambda i: (sum(pages[t] > 2 for t in texts[i]), -abs(len(texts[i]) - middle), -i))


def _parsed_pages(pages: pa.Array) -> pa.Array:
    """Trees as JSON, and the tag paths of those with text."""
    trees = [page_tree(p.as_py()) for p in pages]
    return pa.array([{"tree": _written(t), "paths": tag_paths(t) if _texts(t) else None} for t in trees],
                    pa.struct([("tree", pa.string()), ("paths", pa.list_(pa.int64()))]))


def _typical_trees(candidates: pa.Array) -> pa.Array:
    return pa.array([trees[typical_page([json.loads(t) for t in trees])] for trees in candidates.to_pylist()], pa.string())


def _aligned_blocks(pages: pa.Array, references: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("text", pa.string()), ("slot", pa.int32()), ("same", pa.bool_())]))
    rows = [aligned_texts(json.loads(p.as_py()), _reference_tree(r.as_py())) for p, r in zip(pages, references)]
    return pa.array([[dict(zip(("text", "slot", "same"), b)) for b in row] for row in rows], kind)


def _similar_layouts(layouts: DataFrame) -> DataFrame:
    """The most similar common layout, ``model``, of each ``layout`` of a ``host``; common ones are their own.

    Hosts without a common layout use the one with the most elements over all its pages.
    """
    hosts = layouts.groupBy("host").agg(
        F.greatest(F.lit(COMMON_PAGES), F.sum("n") * COMMON_SHARE).alias("least"), F.max("n").alias("most"),
        F.max_by("layout", F.struct(F.col("n") * F.size("paths"), "layout")).alias("main"))
    common = layouts.join(hosts, "host").where("n >= least or most < least and layout = main").select(
        "host", F.col("layout").alias("model"), F.col("paths").alias("model_paths"), F.col("n").alias("model_n"))
    alike = F.size(F.array_intersect("paths", "model_paths")) / F.size(F.array_union("paths", "model_paths"))
    return layouts.join(common, "host").groupBy("host", "layout").agg(
        F.max_by("model", F.struct(alike, "model_n", "model")).alias("model"))


def _template_slots(blocks: DataFrame) -> DataFrame:
    """``template``, the constant slots of each ``host`` and ``model``.

    Pages that repeat half or more of the varying slots are copies of the reference and don't count.
    """
    layout = ["host", "model"]
    slots = F.filter("blocks", lambda b: b["slot"] >= 0)
    others = F.approx_count_distinct(F.when(~F.col("b.same"), F.col("b.text")))
    seen = blocks.select(*layout, F.explode(slots).alias("b")).groupBy(*layout, "b.slot").agg(others.alias("others"))
    seen = seen.groupBy(*layout).agg(F.max("others").alias("most"), F.collect_list(F.struct("slot", "others")).alias("seen"))
    varied = F.filter("seen", lambda s: (s["others"] > 0) & (s["others"] >= F.col("most") * VARIED_SHARE))
    varied = seen.select(*layout, F.transform(varied, lambda s: s["slot"]).alias("varied"))
    varying = F.filter(slots, lambda b: F.array_contains("varied", b["slot"]))
    differs = F.size(F.filter(varying, lambda b: b["same"])) * 2 < F.size(varying)
    with Scratch(blocks.sparkSession) as scratch:  # small tables, so that a busy host's pages stay spread over tasks
        constant = (blocks.join(scratch.write(varied, "page-slots"), layout).where(differs)
                    .select(*layout, F.explode(slots).alias("b"))
                    .groupBy(*layout, "b.slot").agg(F.count(F.lit(1)).alias("n"), F.count_if("b.same").alias("same"))
                    .where((F.col("same") >= LEAST_PAGES) & (F.col("same") >= F.col("n") * TEMPLATE_SHARE)))
        return written(constant.groupBy(*layout).agg(F.collect_set("slot").alias("template")), "page-templates")


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``), with its length ``n_chars``.

    Null, empty and text-free pages have an empty text. White space within a block becomes one
    space, and blocks are joined by one space. Pages without a host in their ``url`` form one host. Pages
    may be of any length and nesting; none is stored before its blocks are aligned, but read again.
    """
    parse = F.arrow_udf(_parsed_pages, "struct<tree:string,paths:array<bigint>>")
    typical = F.arrow_udf(_typical_trees, "string")
    align = F.arrow_udf(_aligned_blocks, "array<struct<text:string,slot:int,same:boolean>>")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    with Scratch(pages.sparkSession) as scratch:
        trees = pages.select("page_id", "url", host.alias("host"), parse("html").alias("page"))
        trees = trees.select("page_id", "url", "host", "page.*", F.xxhash64("page.paths").alias("layout"))
        order = F.xxhash64("url", "page_id")
        first = F.min(F.struct(order.alias("order"), "url", "tree")).alias("first")
        part = F.pmod(order, F.lit(CANDIDATES)).alias("part")
        candidates = scratch.write(trees.where("paths is not null").groupBy("host", "layout", part).agg(
            F.first("paths").alias("paths"), F.count(F.lit(1)).alias("n"), first), "page-candidates")
        layouts = candidates.groupBy("host", "layout").agg(F.first("paths").alias("paths"), F.sum("n").alias("n"))
        models = scratch.write(_similar_layouts(scratch.write(layouts, "page-layouts")), "page-models")
        placed = trees.join(models, ["host", "layout"], "left")
        candidates = candidates.join(models, ["host", "layout"]).groupBy("host", "model", "part").agg(F.min("first").alias("first"))
        reference = candidates.groupBy("host", "model").agg(F.sort_array(F.collect_list("first.tree")).alias("trees"))
        # as a table, one that a busy host's pages can be split over
        reference = scratch.write(reference.select("host", "model", typical("trees").alias("reference")), "page-references")
        blocks = written(placed.join(reference, ["host", "model"], "left").select(
            "page_id", "url", "host", "model", align("tree", "reference").alias("blocks")), "page-blocks")

    content = F.filter("blocks", lambda b: ~(b["same"] & F.coalesce(F.array_contains("template", b["slot"]), F.lit(False))))
    text = F.array_join(F.transform(content, lambda b: b["text"]), " ")
    return (blocks.join(_template_slots(blocks), ["host", "model"], "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(spark.read.parquet(table_path(sf_dir, "pages")))
