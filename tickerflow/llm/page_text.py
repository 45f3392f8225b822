"""The main text of web pages, by wrappers learned from the pages of each host.

A wrapper is a regular expression over elements and texts without alternatives.  It begins as
the first page of a host; every further page is aligned with it.  Where the two differ, elements
become optional or repeated groups, and texts become slots.  What then is fixed belongs to the
template, and slots hold what the pages say.  A wrapper sees from all pages which part of a
template holds the article; names of elements tell menus, adverts and comments in it.

Every task learns wrappers from its own pages, and these are aligned with each other by host.  So a
host with a third of all pages costs no more than one wrapper for each task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.llm.page_tree import SILENT, Node, parse_page
from tickerflow.llm.storage import stored

#: Elements that a wrapper may grow to; parts of pages that find no room in it are judged by their own page.
CAPACITY = 4000
#: Elements in the wrappers that a task holds at a time.
HELD = 200_000
#: Longest group of neighbours that is recognised as repeating.
GROUP = 6
#: A text that so many pages have in one place, and nearly all of the host, belongs to the template.
FIXED = 3
NEARLY_ALL = 0.9

# Elements that never belong to an article, and words in names of elements (class, id, role) that tell the same.
OUTSIDE = frozenset("nav footer aside menu search dialog".split()) | SILENT
WORDS = frozenset("""
ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments commentlist complementary
consent contentinfo cookie cookies dialog discussion disqus donate footer gdpr hidden login menu modal nav navbar navigation
newsletter notice notification notifications pager pagination paywall popup promo promoted promotion recommended related replies
respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toolbar widget
""".split())
_CONTAINERS = frozenset("page body div section form table tbody tr center fieldset details header".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _like(a: list[Node], b: list[Node]) -> bool:
    return len(a) == len(b) and all(x.name == y.name for x, y in zip(a, b))


def _absorb(known: Node, new: Node, room: list[int]) -> None:
    """Make ``known`` cover ``new`` too."""
    if known.value != new.value:
        known.value = None
    known.chars += new.chars
    known.linked += new.linked
    known.seen += new.seen
    if new.children:
        for part in align(known.children, new.children, room):
            known.chars += sum(n.chars for n in _nodes(part))
            known.linked += sum(n.linked for n in _nodes(part))


def align(known: list[Node], new: list[Node], room: list[int], pairs: list | None = None) -> list[Node]:
    """Extend the siblings ``known`` of a wrapper so that they cover ``new``; ``room`` is what it may grow by.

    Returns the nodes of ``new`` that found no room.  With ``pairs``, nothing changes; each node of
    ``new`` is listed with the one that covers it, or None.
    """
    learn = pairs is None
    left: list[Node] = []
    i = j = 0
    while j < len(new):
        if i < len(known) and known[i].name == new[j].name:
            if learn:
                _absorb(known[i], new[j], room)
                known[i].back = max(known[i].back, new[j].back if new[j].back <= i + 1 else 0)
            else:
                pairs.append((new[j], known[i]))
            i, j = i + 1, j + 1
            continue
        back = known[i - 1].back if i else 0
        if back and known[i - back].name == new[j].name:
            i -= back
            continue
        if learn:
            # The page goes on with what it just had: a group that repeats.
            width = next((k for k in range(1, min(i, GROUP) + 1) if _like(known[i - k:i], new[j:j + k])), 0)
            if width:
                known[i - 1].back = width
                i -= width
                continue
            # The wrapper does: fold its repetition.
            width = next((k for k in range(1, min(i, GROUP) + 1) if _like(known[i - k:i], known[i:i + k])), 0)
            if width:
                for kept, surplus in zip(known[i - width:i], known[i:i + width]):
                    _absorb(kept, surplus, room)
                known[i - 1].back = width
                del known[i:i + width]
                continue
        # Whatever stands before the next common element is optional.
        ahead = next((k for k in range(i, len(known)) if known[k].name == new[j].name), None)
        if ahead is not None and not any(known[i].name == other.name for other in new[j + 1:j + 1 + ahead - i]):
            i = ahead
        elif learn:
            if room[0] > 0:
                known.insert(i, new[j])
                room[0] -= _size(new[j])
                i += 1
            else:
                left.append(new[j])
            j += 1
        else:
            pairs.append((new[j], None))
            j += 1
    return left


def _size(node: Node) -> int:
    return 1 + sum(map(_size, node.children))


def _nodes(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _nodes(child)


def _words(node: Node) -> set[str]:
    return {w.lower() for w in _WORD.findall(node.name.partition(".")[2])}


def _tag(node: Node) -> str:
    return node.name.partition(".")[0]


def _blocks(node: Node) -> Iterator[Node]:
    return (n for n in _nodes(node) if n.name == "#text")


def _find(node: Node, wanted: str) -> list[Node]:
    """The outermost elements of a kind that are not in a menu, sidebar or the comments."""
    if _tag(node) == wanted or wanted in node.name.split(".")[1:]:
        return [] if _words(node) & WORDS else [node]
    if _tag(node) in OUTSIDE or _words(node) & {"comments", "comment", "sidebar", "related"} and _tag(node) != "body":
        return []
    return [found for child in node.children for found in _find(child, wanted)]


def judge(wrapper: Node) -> None:
    """Mark every block of text of a wrapper: whether it belongs to the main text."""
    def weight(node: Node) -> int:
        return sum(n.chars - n.linked for n in _nodes(node) if n.value is None or n.seen < FIXED)

    total = weight(wrapper)
    for block in _blocks(wrapper):
        block.verdict = False

    def outside(node: Node, in_article: bool) -> bool:
        tag = _tag(node)
        if tag in OUTSIDE:
            return True
        if in_article:
            return tag == "form" or bool(_words(node) & WORDS)
        # Page frames are often named after what they hold besides the article ("with-sidebar").
        named = tag in ("form", "header") or bool(_words(node) & (WORDS | {"header", "masthead"}))
        return named and 2 * weight(node) <= total

    regions = _find(wrapper, "article") or _find(wrapper, "main")
    in_article = bool(regions)
    if not regions:
        node = wrapper
        while True:
            inner = [(weight(c), k) for k, c in enumerate(node.children) if not outside(c, False)]
            most, k = max(inner, default=(0, 0))
            if not most or 2 * most <= sum(w for w, _ in inner) or _tag(node.children[k]) not in _CONTAINERS:
                break
            node = node.children[k]
        regions = [node]

    def keep(node: Node, top: bool) -> None:
        if node.name == "#text":
            node.verdict = True
        elif top or not outside(node, in_article):
            links = not in_article and _tag(node) in ("ul", "ol", "table", "div", "p")
            parts = list(_nodes(node)) if links and not top else []
            if 2 * sum(n.linked for n in parts) > sum(n.chars for n in parts):
                return
            for child in node.children:
                keep(child, False)

    for region in regions:
        keep(region, True)
    kept = [b for b in _blocks(wrapper) if b.verdict]
    often = max(FIXED, NEARLY_ALL * wrapper.seen)
    fixed = [b for b in kept if b.value is not None and b.seen >= often]
    # Where pages are copies of each other, their articles are fixed too, and nothing is dropped for it.
    if 4 * sum(b.chars for b in fixed) < sum(b.chars for b in kept):
        for block in fixed:
            block.verdict = False


def main_text(page: Node, wrapper: Node | None) -> str:
    """The kept blocks of a page.

    Parts that the wrapper doesn't cover are judged by the page alone, and so is all of it if the
    wrapper finds no text in it.
    """
    texts: list[str] = []
    judged = False

    def alone(node: Node) -> None:
        nonlocal judged
        if not judged:
            judge(page)
            judged = True
        texts.extend(block.text for block in _blocks(node) if block.verdict)

    def walk(new: list[Node], covering: list[Node]) -> None:
        pairs: list = []
        align(covering, new, [0], pairs)
        for node, cover in pairs:
            if cover is None:
                alone(node)
            elif node.name != "#text":
                walk(node.children, cover.children)
            elif cover.verdict:
                texts.append(node.text)

    if wrapper is not None:
        walk(page.children, wrapper.children)
    if not texts:
        alone(page)
    return "\n\n".join(texts)


def _judged(node: Node) -> list:
    """A judged wrapper in short: name, verdict, back and children, where neighbours alike in all this are one group."""
    children: list[list] = []
    for child in map(_judged, node.children):
        if children and children[-1][:2] == child[:2] and children[-1][3] == child[3] and {child[2], children[-1][2]} <= {0, 1}:
            children[-1][2] = 1
        else:
            # Folding moves what stands before; a longer group then begins no earlier than the list does.
            child[2] = min(child[2], len(children) + 1)
            children.append(child)
    return [node.name, node.verdict, node.back, children]


def _read_judged(data: list) -> Node:
    node = Node(data[0], [_read_judged(c) for c in data[3]], back=data[2])
    node.verdict = data[1]
    return node


def _as_text(wrapper: list) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = [_read_wrapper(w) for w in batch.column(1).to_pylist()]
        for wrapper in wrappers:
            judge(wrapper)
        yield pa.record_batch([batch.column(0), pa.array([_as_text(_judged(w)) for w in wrappers], pa.string())], names=["host", "wrapper"])


def _wrappers(hosts: dict[str, Node]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(hosts), pa.string()), pa.array([_as_text(w.packed()) for w in hosts.values()], pa.string())],
                           names=["host", "wrapper"])


def _extend(wrapper: Node, page: Node) -> int:
    """Make a wrapper cover a page, or another wrapper, too; returns by how many elements it grew."""
    before = max(0, CAPACITY - _size(wrapper)) if page.children else 0
    room = [before]
    _absorb(wrapper, page, room)
    return before - room[0]


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of (host, html) rows, or several if a task can't hold all hosts at once."""
    hosts, held = {}, 0
    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = parse_page(html.as_py())
            if host in hosts:
                held += _extend(hosts[host], page)
            else:
                hosts[host] = page
                held += _size(page)
            if held > HELD:
                yield _wrappers(hosts)
                hosts, held = {}, 0
    if hosts:
        yield _wrappers(hosts)


def _read_wrapper(text: str) -> Node:
    return Node.unpacked(json.loads(text))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of (host, wrapper) rows that are sorted by host."""
    merged: dict[str, Node] = {}
    for batch in batches:
        for host, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            wrapper = _read_wrapper(data.as_py())
            if host in merged:
                _extend(merged[host], wrapper)
            else:
                if merged:
                    yield _wrappers(merged)
                merged = {host: wrapper}
    if merged:
        yield _wrappers(merged)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and its judged ``wrapper``, from all pages (host, html); those without a host or html teach nothing."""
    schema = "host string, wrapper string"
    known = stored(pages.where("host <> '' and html is not null").select("host", "html")
                   .mapInArrow(_learn, schema), "page-wrappers")
    for lots in (64, 1):  # a host that many tasks met is merged in two steps
        known = known.repartition("host", F.pmod(F.xxhash64("wrapper"), F.lit(lots))) \
            .sortWithinPartitions("host", "wrapper").mapInArrow(_merge, schema)
    return stored(known.mapInArrow(_verdicts, schema), "page-wrappers")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    judged: dict[str, Node] = {}
    for batch in batches:
        texts = []
        for html, wrapper in zip(batch.column(1), batch.column(2)):
            wrapper = wrapper.as_py()
            if wrapper is not None and wrapper not in judged:
                if len(judged) >= 200:
                    judged.clear()
                judged[wrapper] = _read_judged(json.loads(wrapper))
            texts.append(main_text(parse_page(html.as_py() or ""), judged.get(wrapper)))
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def host_of(url: Column) -> Column:
    """The host in a URL, lower-cased; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, "^.*?://([^/?#]*)", 1), F.lit("")))


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``row`` (all columns but the html) and the main ``text`` of every page.

    The text has the blocks of the article in page order, with a blank line between two.  In a
    block, character references are decoded and white space is one space.  Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and comments of readers are left out, and
    texts that the template puts into every article.

    A null, empty or textless page gives an empty text.  Pages without a host are judged alone.
    Repeated rows are kept, and ``row`` takes columns of any name.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html])
    given = pages.select(rest.alias("row"), F.col(html).cast("string").alias("html"),
                         host_of(F.col(url).cast("string")).alias("host"))
    wrappers = learn_wrappers(given)
    return given.join(wrappers, "host", "left").select("row", "html", "wrapper").mapInArrow(
        _extract, T.StructType([given.schema["row"], T.StructField("text", T.StringType())]))
