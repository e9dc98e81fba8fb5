"""Parse HTML into a tree of block-level elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"

# Block-level elements. Inline tags neither end a text node nor create a node of their own.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is never rendered as page text.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "caption"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises when parsing integers with thousands of digits. Valid code points need at most 7.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """A block element or text node. `linked` counts the characters of `text` inside links."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    hidden: bool = False
    text: str = ""
    linked: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order (pre-order), starting with a root with parent -1.

    Accepts any string. Unclosed elements end with their parent, and unmatched end tags are
    ignored. In text nodes, character references are decoded and whitespace is collapsed.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_run()
    return _collapse_wrappers(builder.nodes)


def _collapse_wrappers(nodes: list[Node]) -> list[Node]:
    """Merge `body`, and each `div` with no `names` and no siblings, into its parent."""
    child_counts = Counter(node.parent for node in nodes)
    collapsed = nodes[:1]
    index_map = [0]
    for node in nodes[1:]:
        parent = index_map[node.parent]
        is_wrapper = child_counts[node.parent] == 1 and not node.names.strip()
        if node.tag == "body" or (node.tag == "div" and is_wrapper):
            index_map.append(parent)
        else:
            node.parent, node.depth = parent, collapsed[parent].depth + 1
            index_map.append(len(collapsed))
            collapsed.append(node)
    return collapsed


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#root", parent=-1, depth=0)]
        self._open, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._unshown: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in NON_CONTENT_TAGS or (self._unshown and tag in BLOCK_TAGS):
            self._unshown.append(tag)
        elif self._unshown:
            return
        elif tag in BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_run()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unshown:
            while self._unshown.pop() != tag:
                pass
        elif self._open_tags[tag]:
            self._unshown.clear()
            self.end_run()
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pieces.append(data)
            self._linked += self._in_link * len(data)
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as a browser does; some Python versions raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        text = " ".join("".join(self._pieces).split())
        parent = self._open[-1]
        if text and not self.nodes[parent].hidden:
            link_chars = min(self._linked, len(text))
            self.nodes.append(
                Node(TEXT, parent, len(self._open), text=text, linked=link_chars)
            )
        self._pieces, self._linked, self._after_break = [], 0, False

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_run()
        while (current_node := self.nodes[self._open[-1]]).tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ) or (
            current_node.tag == "p"
            or (current_node.tag in _HEADINGS and (tag == "p" or tag in _HEADINGS))
        ):
            self._close()
        names = " ".join(
            attributes.get(name) or "" for name in ("id", "class", "role", "itemprop")
        )
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        self.nodes.append(
            Node(
                tag,
                self._open[-1],
                len(self._open),
                names,
                hidden or current_node.hidden,
            )
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag
