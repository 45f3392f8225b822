"""Web pages as trees of block elements with their texts, tolerant of unclosed and stray tags."""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

# Elements that end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody tfoot thead tr ul
""".split())
# Elements whose content no reader sees as text, or sees as a control.
SILENT = frozenset("audio button canvas datalist head iframe label math noscript object option select svg template video".split())
# Elements whose content isn't markup.
_RAW = "script|style|textarea|title|xmp|noembed|noframes"
# What an opening tag ends, although it is not closed: elements, and those that hide them.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, set())}
_SPACED = frozenset("br td th img wbr".split()) - {"wbr"}
#: Elements below this depth hang on the one at this depth.
DEPTH = 60

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|([^<]+|<)""",
    re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class Node:
    """An element, or a block of text (``name`` "#text"), of a page or of a wrapper made of several pages."""

    __slots__ = ("name", "children", "text", "value", "chars", "linked", "seen", "back", "verdict")

    def __init__(self, name: str, children: list | None = None, value: str | None = None, chars: int = 0, linked: int = 0,
                 seen: int = 1, back: int = 0):
        self.name = name
        self.children = children if children is not None else []
        self.text = ""          # of a page's block
        self.value = value      # hash of the text; None where pages differ
        self.chars = chars      # of text, over all pages; of an element, in parts of it that the wrapper has no room for
        self.linked = linked    # of these, inside links
        self.seen = seen        # pages, repeats in one page included
        self.back = back        # this node and so many - 1 before it form a group that may repeat
        self.verdict = None

    def packed(self) -> list:
        return [self.name, [c.packed() for c in self.children], self.value, self.chars, self.linked, self.seen, self.back]

    @staticmethod
    def unpacked(data: list) -> "Node":
        return Node(data[0], [Node.unpacked(c) for c in data[1]], *data[2:])


def _named(tag: str, attributes: str) -> str:
    """The tag with its classes, id and role, digits left out."""
    words = [w for found in _NAMES.findall(attributes) for w in "".join(found).split()] if "=" in attributes else []
    if attributes and _HIDDEN.search(attributes):
        words.append("hidden")
    return ".".join([tag, *sorted({re.sub(r"\d+", "", w) for w in words})]) if words else tag


def parse_page(html: str) -> Node:
    """The tree of a page.  Inline elements give their text to the block around them."""
    root = Node("page")
    stack, tags = [root], ["page"]
    pieces: list[str] = []
    linked, link = 0, False

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                block = Node("#text", value=blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest(),
                             chars=len(text), linked=min(linked, len(text)))
                block.text = text
                stack[-1].children.append(block)
            pieces.clear()
        linked = 0

    def close(down_to: int) -> None:
        finish()
        del stack[down_to:], tags[down_to:]

    for token in _TOKEN.finditer(html):
        words = token[5]
        if words is not None:
            piece = unescape(words)
            pieces.append(piece)
            linked += len(piece) * link
            continue
        if token[3] is None:
            continue
        tag, ending = token[3].lower(), token[2]
        if tag == "a":
            link = not ending
        elif tag in _SPACED:
            pieces.append(" ")
        elif tag in BLOCKS or tag in SILENT:
            if ending:
                if tag in tags:
                    close(len(tags) - 1 - tags[::-1].index(tag))
                else:
                    finish()
                link = False
                continue
            finish()
            if "p" in tags and tag in BLOCKS:
                close(tags.index("p"))
            ended, walls = _ENDS.get(tag, ((), ()))
            for k in range(len(tags) - 1, 0, -1):
                if tags[k] in walls:
                    break
                if tags[k] in ended:
                    close(k)
                    break
            if tag == "hr" or token[4].endswith("/") and tag in SILENT:
                continue
            node = Node(_named(tag, token[4]))
            stack[-1].children.append(node)
            if len(stack) < DEPTH:
                stack.append(node)
                tags.append(tag)
    finish()
    return root
