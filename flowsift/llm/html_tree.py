"""Parse HTML into an element tree, inferring omitted optional tags as browsers do."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
ESCAPABLE_TEXT_TAGS = frozenset({"textarea", "title"})
FOREIGN_TAGS = frozenset({"math", "svg"})
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
DEFAULT_SCOPE = CELL_TAGS | {"button", "caption", "object", "table", "template"}
INLINE_SCOPE = DEFAULT_SCOPE | BLOCK_TAGS
LIST_ITEM_SCOPE = DEFAULT_SCOPE | {"dir", "menu", "ol", "ul"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, INLINE_SCOPE),
    "li": ({"li"}, LIST_ITEM_SCOPE),
    "dd": ({"dd", "dt"}, DEFAULT_SCOPE | {"dl"}),
    "dt": ({"dd", "dt"}, DEFAULT_SCOPE | {"dl"}),
    "option": ({"option"}, {"datalist", "select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
    "tr": (CELL_TAGS | {"caption", "tr"}, {"table"}),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table"})),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, {"table"})),
}

MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag, self.attributes = tag, attributes or {}
        self.children: list[Element | str] = []


class _TreeBuilder:
    """Maintains the stack of open elements. Depths are indexed by tag to avoid linear scans on deeply nested pages."""

    def __init__(self) -> None:
        self.open = [Element("body")]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.title: Element | None = None

    def depth(self, tags: Iterable[str]) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self.depths[tag][-1] for tag in self.depths.keys() & tags), default=0
        )

    def close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        depth = self.depth(tags)
        if not depth or depth < self.depth(scope):
            return False
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self.depths[tag].pop()
            if not self.depths[tag]:
                del self.depths[tag]
        return True

    def append(self, node: Element | str) -> None:
        self.open[-1].children.append(node)

    def start(
        self,
        tag: str,
        attributes: dict[str, str] | None = None,
        is_self_closing: bool = False,
    ) -> None:
        if tag in ("html", "body"):
            self.open[0].attributes = (attributes or {}) | self.open[0].attributes
            return
        # <head> needs no node: its valid children are invisible, and any other content would implicitly close it.
        if tag in ("head", "colgroup") or (
            tag in TABLE_PART_TAGS and "table" not in self.depths
        ):
            return
        self._supply_tags(tag)
        element = Element(tag, attributes)
        if tag == "title" and self.title is None and not self.depth(FOREIGN_TAGS):
            self.title = element
        self.append(element)
        if tag not in VOID_TAGS and not is_self_closing:
            self.depths[tag].append(len(self.open))
            self.open.append(element)

    def _supply_tags(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.close({"p"}, DEFAULT_SCOPE)
        while tag in IMPLIED_END_TAGS and self.close(*IMPLIED_END_TAGS[tag]):
            pass
        current = self.open[-1].tag
        if (tag in HEADING_TAGS and current in HEADING_TAGS) or (
            tag == "table" and current in TABLE_STRUCTURE_TAGS
        ):
            self.end(tag)
        while tag in TABLE_PART_TAGS and self.open[
            -1
        ].tag not in TABLE_STRUCTURE_TAGS | {"template"}:
            self.close({self.open[-1].tag}, ())
        if tag in CELL_TAGS and self.open[-1].tag != "tr":
            self.start("tr")

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag in TABLE_PART_TAGS or tag == "table":
            self.close({tag}, {"table"})
        elif tag in BLOCK_TAGS or tag in DEFAULT_SCOPE:
            scope = (
                ()
                if tag == "template"
                else LIST_ITEM_SCOPE if tag == "li" else DEFAULT_SCOPE
            )
            if (
                not self.close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
                and tag == "p"
            ):
                self.append(Element(tag))
        else:
            self.close({tag}, INLINE_SCOPE)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): _unescape(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def _unescape(text: str) -> str:
    """Decode character references. Those with 100 or more digits can be too long to parse and become U+FFFD."""
    return html.unescape(
        re.sub(r"&#\d{100,};?", "\ufffd", text) if "&#" in text else text
    )


def parse(source: str) -> tuple[Element, str]:
    """Return a page's body element and title text. Accepts any string; unterminated markup is dropped."""
    source = (
        source.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(source, pos):
        if match.start() > pos:
            builder.append(_unescape(source[pos : match.start()]))
        is_end_tag, tag, raw_attrs = match.groups("")
        tag, pos = tag.lower(), match.end()
        if is_end_tag:
            builder.end(tag)
        elif tag:
            is_self_closing = raw_attrs.endswith("/") and (
                tag in FOREIGN_TAGS or builder.depth(FOREIGN_TAGS) > 0
            )
            builder.start(
                tag,
                _parse_attributes(raw_attrs) if raw_attrs else None,
                is_self_closing,
            )
            if tag in RAW_TEXT_TAGS and not is_self_closing:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(source, pos)
                    .start()
                )
                builder.append(
                    _unescape(source[pos:end])
                    if tag in ESCAPABLE_TEXT_TAGS
                    else source[pos:end]
                )
                pos = end
    builder.append(_unescape(source[pos:]))
    return builder.open[0], builder.title.children[0] if builder.title else ""
