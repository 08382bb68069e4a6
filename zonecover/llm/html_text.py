"""Extract visible text from HTML, with browser-like layout of blocks, lists and aligned tables."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.llm.columns import pack, unpack, sanitize_text
from zonecover.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, build_tree
from zonecover.llm.workers import limit_arrow_batch_size

_NON_RENDERED_TAGS = frozenset("""
    audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video
    """.split())
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
# Block elements rendered with a blank line above and below.
_MARGIN_TAGS = HEADINGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
_LINE_BREAKING_TAGS = BLOCKS | {"caption", "option", "tr"}
_BLOCK_DISPLAYS = frozenset("block flex flow-root grid table-caption".split())
# CSS ``display`` values that make any element behave like the corresponding tag.
_TAG_BY_DISPLAY = {
    "list-item": "li",
    "table": "table",
    "table-cell": "td",
    "table-row": "tr",
}

_BULLETS = "*+-"
_INDENT = "  "
_COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_ZERO_OPACITY_PATTERN = re.compile(r"(?:-[0-9.]+|[0.]*0)%?")


class PaddingLimits(NamedTuple):
    """Limits on padding, which could otherwise grow quadratically with page size.

    The limits never remove words, list markers or table rows, and each can be disabled with
    ``math.inf``. A cell wider than ``widest_column`` shifts the cells next to it instead of
    widening the whole column. ``widest_gap`` caps the length of a run of spaces. In deeply nested
    lists and tables, only the outermost and innermost ``levels`` are indented and aligned.
    """

    widest_column: float = 120
    widest_gap: float = 1000
    levels: float = 20


def extract_text(
    pages: DataFrame, padding: PaddingLimits = PaddingLimits()
) -> DataFrame:
    """Add ``title`` (null if missing) and visible ``text`` columns extracted from ``html``.

    Scripts, styles, comments, fallback content and anything hidden by an attribute or inline style
    are dropped; stylesheets are not applied. Paragraphs and headings are separated by a blank line,
    list items are prefixed with a bullet or number, and table cells are padded into columns.

    All available text is extracted from malformed, truncated, very long and deeply nested pages.
    Null and empty pages produce an empty string. Rows are processed independently, without a
    shuffle, so duplicates are preserved and empty input produces empty output. Existing ``title``
    and ``text`` columns are replaced. Pages are sent to Python in batches, whose size is set
    session-wide by ``workers.limit_arrow_batch_size``.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @F.arrow_udf("title string, text string")
    def extract(documents: pa.Array) -> pa.Array:
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array(
            [render(html.as_py(), padding) for html in documents], result_type
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the text.
    page = extract.asNondeterministic()(sanitize_text("html"))
    return unpack(pack(pages, page=page).select("row", "page.*"), "title", "text")


def render(
    html: str, padding: PaddingLimits = PaddingLimits()
) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    page = _Page(padding)
    # Each element's generator yields its children's generators, so deep nesting needs no recursion.
    stack = [page.lay_out(build_tree(html), _Context(page.box))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    return page.title, "\n".join(page.box.finish())


class _TextBox:
    """A line buffer that defers spaces, blank lines and list markers until text follows."""

    def __init__(self):
        self._lines: list[str] = []
        self._line: list[str] = []
        self._spaces = 0
        self._gap = 0
        self.marker = ""

    def write(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self.keep_apart(text.startswith(" "))
        if stripped := text.strip(" "):
            self._append(stripped)
            self._spaces = text.endswith(" ")

    def keep_apart(self, n_spaces: int) -> None:
        self._spaces = max(self._spaces, n_spaces)

    def write_lines(self, lines: list[str], *, collapse: bool = False) -> None:
        for index, line in enumerate(lines):
            if index:
                self.line_break()
            if collapse:
                self.write(line)
            elif line:
                self._append(line)

    def line_break(self) -> None:
        if self._line:
            self.end_line()
        else:
            self._gap += 1

    def end_line(self, margin: int = 0) -> None:
        if self._line:
            self._lines.append("".join(self._line).replace("\xa0", " ").rstrip(" "))
            self._line = []
        self._gap = max(self._gap, margin)

    def finish(self) -> list[str]:
        self.end_line()
        non_empty = [index for index, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def _append(self, text: str) -> None:
        if not self._line:
            self._lines += [""] * self._gap
            self._gap = 0
        elif self._spaces:
            self._line.append(" " * self._spaces)
        self._line.append(self.marker + text)
        self._spaces, self.marker = 0, ""


class _Cell(NamedTuple):
    start: int
    end: int
    lines: list[str]
    alignment: str


class _Table:
    """A grid of cells. Each cell's ``start`` and ``end`` are column boundary indices."""

    def __init__(self, padding: PaddingLimits):
        self._padding = padding
        self._rows: list[list[_Cell]] = [[]]
        self._hanging: dict[int, tuple[int, int]] = {}

    def add_row(self) -> None:
        self._rows.append([])

    def add_cell(
        self, lines: list[str], colspan: int, rowspan: int, alignment: str
    ) -> None:
        row = self._rows[-1]
        start = row[-1].end if row else 0
        while start in self._hanging and self._hanging[start][1] >= len(self._rows):
            start = self._hanging[start][0]
        row.append(_Cell(start, start + max(colspan, 1), lines, alignment))
        if rowspan > 1:
            self._hanging[start] = row[-1].end, len(self._rows) + rowspan - 1

    def lines(self) -> Iterator[str]:
        offsets = self._edges()
        for row in self._rows:
            height = max((len(cell.lines) for cell in row), default=0)
            fragments, line_ends = [[] for _ in range(height)], [-_COLUMN_GAP] * height
            for cell in row:
                cell_width = offsets[cell.end] - offsets[cell.start] - _COLUMN_GAP
                for index, line in enumerate(cell.lines):
                    free_width = max(cell_width - _display_width(line), 0)
                    shift = {"right": free_width, "center": free_width // 2}.get(
                        cell.alignment, 0
                    )
                    left = max(
                        offsets[cell.start] + shift, line_ends[index] + _COLUMN_GAP
                    )
                    padding = min(
                        left - max(line_ends[index], 0), self._padding.widest_gap
                    )
                    fragments[index] += [" " * padding, line]
                    line_ends[index] = left + _display_width(line)
            yield from ("".join(line).rstrip(" ") for line in fragments)

    def _edges(self) -> dict[int, int]:
        """Return the horizontal offset of each column boundary."""
        cells_by_end: dict[int, list[_Cell]] = {}
        for cell in (cell for row in self._rows for cell in row):
            cells_by_end.setdefault(cell.start, [])
            cells_by_end.setdefault(cell.end, []).append(cell)
        offsets, offset = {}, 0
        for boundary in sorted(cells_by_end):
            for cell in (cell for cell in cells_by_end[boundary] if cell.lines):
                width = min(
                    max(map(_display_width, cell.lines)), self._padding.widest_column
                )
                offset = max(offset, offsets[cell.start] + width + _COLUMN_GAP)
            offsets[boundary] = offset
        return offsets


class _List:
    """Generates the bullet or number marker for each item in a list."""

    def __init__(self, level: int, number: int | None):
        self.level, self._number = level, number

    def marker(self, item: Element) -> str:
        if self._number is None:
            return f"{_BULLETS[self.level % len(_BULLETS)]} "
        number = _parse_int_attribute(item, "value", self._number)
        self._number = number + 1
        return f"{number}. "


class _Context(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    box: _TextBox
    depth: int = 0
    visible: bool = True
    white_space: str = "normal"
    items: _List | None = None
    table: _Table | None = None


class _Page:
    def __init__(self, padding: PaddingLimits):
        self._padding = padding
        self.box = _TextBox()
        self.title: str | None = None

    def lay_out(self, element: Element, parent_ctx: _Context) -> Iterator:
        """Render an element, yielding a layout generator for each child element."""
        tag = element.tag
        style = _parse_inline_style(element)
        if tag == "title" and self.title is None:
            self.title = " ".join("".join(element.children).split())
        if _is_hidden(element, style):
            return
        if style.get("display") in _TAG_BY_DISPLAY:
            tag = _TAG_BY_DISPLAY[style["display"]]
            element = element._replace(tag=tag)
        margin = _block_margin(element, style, parent_ctx)
        if margin is not None:
            parent_ctx.box.end_line(margin)
        if tag == "br":
            parent_ctx.box.line_break()
        elif tag == "tr" and parent_ctx.table:
            parent_ctx.table.add_row()

        ctx = _child_context(element, style, parent_ctx, self._padding)
        is_unindented_item = (
            tag == "li" and margin is not None and ctx.box is parent_ctx.box
        )
        if is_unindented_item:
            parent_ctx.box.marker += _list_marker(element, parent_ctx)
        elif tag in CELLS and ctx.box is parent_ctx.box:
            parent_ctx.box.keep_apart(_COLUMN_GAP)
        for index, child in enumerate(element.children):
            if isinstance(child, Element):
                yield self.lay_out(child, ctx)
            elif not ctx.visible:
                ctx.box.write(" ")
            elif ctx.white_space.startswith("pre"):
                text = child.removeprefix("\n") if (tag, index) == ("pre", 0) else child
                ctx.box.write_lines(
                    text.split("\n"), collapse=ctx.white_space == "pre-line"
                )
            else:
                ctx.box.write(child)

        if is_unindented_item:
            parent_ctx.box.marker = ""
        elif ctx.box is not parent_ctx.box:
            _place_box(element, style, ctx.box.finish(), parent_ctx)
        elif tag == "table" and ctx.table:
            parent_ctx.box.end_line()
            parent_ctx.box.write_lines(list(ctx.table.lines()))
        if margin is not None:
            parent_ctx.box.end_line(margin)


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    is_transparent = "opacity" in style and _ZERO_OPACITY_PATTERN.fullmatch(
        style["opacity"]
    )
    if is_transparent or element.tag in _NON_RENDERED_TAGS:
        return True
    if "display" in style:
        return style["display"] == "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return is_closed_dialog or "hidden" in element.attributes


def _block_margin(
    element: Element, style: dict[str, str], parent_ctx: _Context
) -> int | None:
    """Return the number of blank lines around a block element, or None for an inline element."""
    tag = element.tag
    display = style.get("display", "")
    if display.startswith("inline") and tag != "table":
        return None
    if tag in _MARGIN_TAGS or (tag in LISTS and not parent_ctx.items):
        return 1
    return 0 if tag in _LINE_BREAKING_TAGS or display in _BLOCK_DISPLAYS else None


def _child_context(
    element: Element, style: dict[str, str], ctx: _Context, padding: PaddingLimits
) -> _Context:
    tag = element.tag
    within_depth_limit = ctx.depth < padding.levels or _is_within_depth(
        element, padding.levels
    )
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        ctx = ctx._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        ctx = ctx._replace(white_space=style.get("white-space", "pre"))
    if tag in LISTS:
        level = ctx.items.level + 1 if ctx.items else 0
        start_number = (
            _parse_int_attribute(element, "start", 1) if tag == "ol" else None
        )
        return ctx._replace(items=_List(level, start_number))
    if tag == "table":
        return ctx._replace(table=_Table(padding) if within_depth_limit else None)
    is_indented = tag in ("blockquote", "dd", "li") and "inline" not in style.get(
        "display", ""
    )
    if (is_indented and within_depth_limit) or (tag in CELLS and ctx.table):
        return ctx._replace(box=_TextBox(), depth=ctx.depth + 1, table=None)
    return ctx


def _is_within_depth(element: Element, n_levels: float) -> bool:
    """Return whether the element has no descendant elements ``n_levels`` or more levels deep."""
    level = [element]
    for _ in range(int(n_levels)):
        level = [
            child
            for node in level
            for child in node.children
            if isinstance(child, Element)
        ]
    return not level


def _list_marker(item: Element, parent_ctx: _Context) -> str:
    return (parent_ctx.items or _List(0, None)).marker(item)


def _place_box(
    element: Element, style: dict[str, str], lines: list[str], parent_ctx: _Context
) -> None:
    """Add rendered lines to the parent as a table cell, list item or indented block."""
    if element.tag in CELLS:
        alignment = (
            style.get("text-align") or element.attributes.get("align", "").lower()
        )
        spans = (
            _parse_int_attribute(element, name, 1) for name in ("colspan", "rowspan")
        )
        parent_ctx.table.add_cell(lines, *spans, alignment)
        return
    marker = _list_marker(element, parent_ctx) if element.tag == "li" else _INDENT
    continuation_lines = [
        " " * len(marker) + line if line else "" for line in lines[1:]
    ]
    parent_ctx.box.write_lines(
        [marker + line for line in lines[:1]] + continuation_lines
    )


def _parse_inline_style(element: Element) -> dict[str, str]:
    if "style" not in element.attributes:
        return {}
    text = element.attributes["style"].lower().replace("!important", "")
    declarations = (declaration.partition(":") for declaration in text.split(";"))
    return {name.strip(): value.strip() for name, _, value in declarations}


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    spacing_chars = (
        c for c in line if unicodedata.category(c) not in ("Mn", "Me", "Cf")
    )
    return sum(
        2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in spacing_chars
    )
