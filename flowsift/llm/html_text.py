"""Render HTML pages as layout-preserving plain text.

All visible text is kept, including navigation and footers. Block elements start new lines, paragraphs and headings
are separated by a blank line, list items get markers and indentation, and table cells are aligned into columns.
Visibility follows the browser's default styles and each element's own attributes; style sheets are not applied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from flowsift.functions.batches import Columns
from flowsift.llm.batches import add_batch_columns
from flowsift.llm.html_tree import BLOCK_TAGS, CELL_TAGS, HEADING_TAGS, Element, parse
from flowsift.llm.tables import sanitize_text

# Tags grouped by their default browser styling.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "textarea"}
INDENTED_TAGS = frozenset({"blockquote", "dd", "li"})

# Limits on padding, which could otherwise grow quadratically with page size. They never truncate text.
MAX_COLUMN_WIDTH = 80
MAX_COLSPAN = 50
MAX_LAYOUT_DEPTH = 16

WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")


class _TextBuffer:
    """Output buffer that collapses line breaks and spaces by deferring them until more text is written."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.has_space = 0, False

    def separate(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def verbatim(self, text: str) -> None:
        if text:
            self.parts.append(
                ("\n" * self.breaks or " " * self.has_space) + text
                if self.parts
                else text
            )
            self.breaks, self.has_space = 0, False

    def words(self, text: str) -> None:
        text = WHITESPACE_PATTERN.sub(" ", text)
        self.has_space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self.has_space |= text.endswith(" ")

    def text(self) -> str:
        return "".join(self.parts)


class _TableCell(NamedTuple):
    column: int
    span: int
    lines: list[str]


@dataclass
class _TableLayout:
    rows: list[list[_TableCell]] = field(default_factory=list)
    taken_until: dict[int, int] = field(default_factory=dict)

    def add(self, text: str, column_span: int, row_span: int) -> None:
        row = self.rows[-1]
        column = row[-1].column + row[-1].span if row else 0
        limit = column + MAX_COLSPAN
        while column < limit and self.taken_until.get(column, 0) > len(self.rows):
            column += 1
        row.append(_TableCell(column, column_span, text.split("\n")))
        self.taken_until.update(
            dict.fromkeys(
                range(column, column + column_span), len(self.rows) + row_span
            )
        )

    def text(self) -> str:
        cells_by_end: dict[int, list[_TableCell]] = {}
        for cell in (cell for row in self.rows for cell in row):
            cells_by_end.setdefault(cell.column + cell.span, []).append(cell)
        offsets = [0]
        for column in range(1, max(cells_by_end, default=0) + 1):
            widths = [
                (cell, min(max(map(len, cell.lines)), MAX_COLUMN_WIDTH))
                for cell in cells_by_end.get(column, [])
            ]
            offsets.append(
                max(
                    [
                        offsets[-1],
                        *(
                            offsets[cell.column] + width + 2
                            for cell, width in widths
                            if width
                        ),
                    ]
                )
            )

        lines = []
        for row in self.rows:
            for cell_lines in zip_longest(*(cell.lines for cell in row)):
                line = ""
                for cell, cell_line in zip(row, cell_lines, strict=True):
                    if cell_line:
                        line = (line and line + "  ").ljust(
                            offsets[cell.column]
                        ) + cell_line
                lines.append(line)
        return "\n".join(filter(None, lines))


class _RenderContext(NamedTuple):
    """Inherited rendering state, including the output buffer and the innermost list and table."""

    flow: _TextBuffer
    is_visible: bool = True
    keeps_spaces: bool = False
    in_list: bool = False
    numbers: Iterator[int] | None = None
    grid: _TableLayout | None = None
    depth: int = 0


def _parse_style(element: Element) -> dict[str, str]:
    declarations = (
        decl.partition(":")
        for decl in element.attributes.get("style", "").lower().split(";")
    )
    return {
        name.strip(): value.replace("!important", "").strip()
        for name, _, value in declarations
    }


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _derive_child_context(
    element: Element, context: _RenderContext
) -> _RenderContext | None:
    """Return the context for an element's children, or None if the element is not displayed."""
    tag = element.tag
    attributes = element.attributes
    child_context = context
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return None
    if tag in PREFORMATTED_TAGS:
        child_context = child_context._replace(keeps_spaces=True)
    if "style" in attributes:
        style = _parse_style(element)
        if style.get("display") == "none":
            return None
        if style.get("visibility") in ("collapse", "hidden", "visible"):
            child_context = child_context._replace(
                is_visible=style["visibility"] == "visible"
            )
        if "white-space" in style:
            child_context = child_context._replace(
                keeps_spaces=style["white-space"].startswith(("pre", "break-spaces"))
            )
    if tag in LIST_TAGS:
        child_context = child_context._replace(
            in_list=True,
            numbers=(
                count(_parse_int_attribute(element, "start", 1))
                if tag == "ol"
                else None
            ),
        )
    elif tag == "table":
        child_context = child_context._replace(
            grid=_TableLayout() if context.depth < MAX_LAYOUT_DEPTH else None
        )
    elif (tag in INDENTED_TAGS and context.depth < MAX_LAYOUT_DEPTH) or (
        tag in CELL_TAGS and context.grid
    ):
        child_context = child_context._replace(
            flow=_TextBuffer(), depth=context.depth + 1
        )
    return child_context


def _write_text(text: str, context: _RenderContext) -> None:
    if context.is_visible and context.keeps_spaces:
        stripped = text.strip("\n")
        context.flow.breaks += (
            len(text) - len(text.lstrip("\n")) if not context.flow.breaks else 0
        )
        context.flow.verbatim(stripped)
        context.flow.breaks += len(text) - len(text.rstrip("\n")) if stripped else 0
    else:
        context.flow.words(text if context.is_visible else " ")


def _render_element(
    element: Element, context: _RenderContext
) -> Iterator[tuple[Element, _RenderContext]]:
    """Render one element, yielding its child elements to the caller to avoid recursion."""
    tag = element.tag
    child_context = _derive_child_context(element, context)
    buffer = context.flow
    if child_context is None:
        return
    breaks = (
        2
        if tag in PARAGRAPH_BREAK_TAGS and not (tag in LIST_TAGS and context.in_list)
        else int(tag in LINE_BREAK_TAGS)
    )
    buffer.separate(breaks)
    if tag == "br":
        buffer.breaks += 1
    elif tag == "tr" and context.grid:
        context.grid.rows.append([])
    is_collapsed = tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, str):
            _write_text("" if is_collapsed else child, child_context)
        elif not is_collapsed or child.tag == "summary":
            yield child, child_context

    if tag == "table" and child_context.grid:
        buffer.separate(1)
        buffer.verbatim(child_context.grid.text())
    elif tag in CELL_TAGS and context.grid:
        column_span = min(
            max(_parse_int_attribute(element, "colspan", 1), 1), MAX_COLSPAN
        )
        context.grid.add(
            child_context.flow.text(),
            column_span,
            _parse_int_attribute(element, "rowspan", 1),
        )
    elif tag in CELL_TAGS:
        buffer.words(" ")
    elif child_context.flow is not buffer:
        marker = (
            "  "
            if tag != "li"
            else f"{next(context.numbers)}. " if context.numbers else "* "
        )
        if text := child_context.flow.text():
            buffer.verbatim(marker + re.sub(r"\n(?=.)", "\n" + " " * len(marker), text))
    buffer.separate(breaks)


def render(source: str) -> tuple[str, str]:
    """Return the title and visible text of an HTML page."""
    (body, title), buffer = parse(source), _TextBuffer()
    stack = [_render_element(body, _RenderContext(buffer))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child))
        else:
            stack.pop()
    return WHITESPACE_PATTERN.sub(" ", title).strip(" "), buffer.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and visible ``text`` extracted from ``html``. Both are empty for null or empty pages."""

    def extract_batch(sources: pa.Array) -> Columns:
        rendered = [render(source) for source in sources.to_numpy(zero_copy_only=False)]
        return {
            "title": [title for title, _ in rendered],
            "text": [text for _, text in rendered],
        }

    return add_batch_columns(
        pages, sanitize_text("html"), extract_batch, "title string, text string"
    )
