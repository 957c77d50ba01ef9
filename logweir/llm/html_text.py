"""Extract the visible text of web pages, laid out as in a text-based browser."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.llm.html_styles import inline_style_sheets, parse_inline_style
from logweir.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

# Wider cells are not truncated, but they do not widen the column any further in other rows.
MAX_COLUMN_WIDTH = 200

# Default rendering of elements, from the HTML standard.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_BLOCK_LEVEL_TAGS = BLOCKS | {"caption", "legend", "optgroup", "option"}
_MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_PREFORMATTED = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTED = frozenset({"blockquote", "dd"})

_COLUMN_GAP = 2
_MAX_COLUMN_SPAN = 1000
_COLLAPSIBLE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def extract_visible_text(html: Column | str) -> Column:
    """Apply ``render`` to a column of HTML pages, preserving nulls and replacing invalid UTF-8 with U+FFFD."""

    @F.arrow_udf("string")
    def render_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            (render(page.as_py()) if page.is_valid else None for page in pages),
            pa.string(),
        )

    return render_pages(F.make_valid_utf8(html))


def render(html: str) -> str:
    """Return the visible text of a page, or an empty string if there is none.

    Block elements get their own lines, and paragraphs, headings, lists and tables are surrounded by blank lines.
    List items are bulleted or numbered, and table cells are aligned in columns. The output excludes non-rendered
    elements such as scripts, elements with the ``hidden`` attribute, the contents of closed dialogs and details, and
    anything hidden by ``display`` or ``visibility`` in inline styles or embedded style sheets (see ``html_styles``).
    External style sheets are not fetched.
    """
    normalized_html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    page = parse(_OVERLONG_REFERENCE.sub("\ufffd", normalized_html))
    return "\n".join(_render_lines(inline_style_sheets(page), _Style()))


class _Style(NamedTuple):
    """An element's computed style. All fields except ``display`` and ``align`` are inherited."""

    display: str = "inline"
    align: str = ""
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False

    def of(self, element: Element) -> "_Style":
        tag = element.name
        attributes = element.attributes
        inline_style = parse_inline_style(element)
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = inline_style.get(
            "display",
            "none" if is_hidden else "block" if tag in _BLOCK_LEVEL_TAGS else "inline",
        )
        visibility = inline_style.get("visibility")
        white_space = inline_style.get("white-space", "inherit")
        inherits_preformatted = white_space == "inherit" and (
            self.preformatted or tag in _PREFORMATTED
        )
        return _Style(
            "none" if tag in _HIDDEN_TAGS else display,
            inline_style.get("text-align", attributes.get("align", "").lower()),
            visibility == "visible"
            or (self.visible and visibility not in ("hidden", "collapse")),
            inherits_preformatted
            or white_space in ("pre", "pre-line", "pre-wrap", "break-spaces"),
            self.in_list or tag == "li",
        )


class _Canvas:
    """A line buffer that defers spaces and blank lines until more text is written."""

    def __init__(self):
        self._lines: list[str] = []
        self._words: list[str] = []
        self._margins: list[str] = []
        self._blank_lines = 0
        self._space = False

    def write(self, text: str) -> None:
        text = _COLLAPSIBLE.sub(" ", text)
        if stripped := text.strip(" "):
            self._put(
                " " + stripped
                if self._words and (self._space or text[0] == " ")
                else stripped
            )
        self._space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._put(" " + line if self._words and self._space else line)
                self._space = False

    def break_line(self) -> None:
        self._blank_lines += not self._words
        self.end_block()

    def end_block(self, blank_lines: int = 0) -> None:
        if self._words:
            self._lines.append("".join(self._words).replace("\xa0", " ").rstrip(" "))
        self._words, self._space, self._blank_lines = (
            [],
            False,
            max(self._blank_lines, blank_lines),
        )

    def indent(self, first_line_prefix: str) -> None:
        """Start the next line with ``first_line_prefix`` and indent subsequent lines by the same width."""
        self._margins.append(first_line_prefix)

    def unindent(self) -> None:
        self._margins.pop()

    def lines(self) -> list[str]:
        self.end_block()
        non_empty_indices = [
            line_index for line_index, line in enumerate(self._lines) if line
        ]
        return (
            self._lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def _put(self, text: str) -> None:
        if not self._words:
            self._lines += [""] * self._blank_lines
            self._words, self._blank_lines = self._margins, 0
            self._margins = [" " * len(margin) for margin in self._margins]
        self._words.append(text)


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


def _render_lines(element: Element, style: _Style) -> list[str]:
    canvas = _Canvas()
    _draw_children(canvas, element, style)
    return canvas.lines()


def _draw_children(canvas: _Canvas, parent: Element, style: _Style) -> None:
    children = parent.children
    if parent.name == "details" and "open" not in parent.attributes:
        children = list(parent.elements({"summary"}))[:1]
    step = -1 if "reversed" in parent.attributes else 1
    item_number = _parse_int_attribute(
        parent,
        "start",
        1 if step > 0 else len(list(_iter_displayed_children(parent, {"li"}, style))),
    )
    for child_index, child in enumerate(children):
        if isinstance(child, str):
            if not style.visible:
                canvas.write(" ")
            elif style.preformatted:
                canvas.write_verbatim(
                    child
                    if child_index or parent.name not in _PREFORMATTED
                    else child.removeprefix("\n")
                )
            else:
                canvas.write(child)
        elif (
            child.name not in ROW_GROUPS
            and child.name != "tr"
            and (child_style := style.of(child)).display != "none"
        ):
            prefix = "  " if child.name in _INDENTED else ""
            if child.name == "li":
                item_number = _parse_int_attribute(child, "value", item_number)
                prefix = f"{item_number}. " if parent.name == "ol" else "* "
                item_number = item_number + step
            _draw(canvas, child, child_style, prefix)


def _draw(canvas: _Canvas, element: Element, style: _Style, prefix: str) -> None:
    if element.name == "br":
        return canvas.break_line()
    if element.name != "table" and style.display.startswith(("inline", "contents")):
        return _draw_inline(canvas, element, style)
    blank_lines = int(
        element.name in _MARGIN_TAGS and not (element.name in LISTS and style.in_list)
    )
    canvas.end_block(blank_lines)
    canvas.indent(prefix)
    _draw_children(canvas, element, style)
    if element.name == "table":
        canvas.end_block()
        canvas.write_verbatim(
            "\n".join(_render_table_lines(list(_build_table_grid(element, style))))
        )
    canvas.end_block(blank_lines)
    canvas.unindent()


def _draw_inline(canvas: _Canvas, element: Element, style: _Style) -> None:
    """Draw an element inline. Block tags, such as menu items, are padded with spaces so their words stay separate."""
    if is_block_tag := element.name in BLOCKS:
        canvas.write(" ")
    _draw_children(canvas, element, style)
    if is_block_tag:
        canvas.write(" ")


def _iter_displayed_children(
    parent: Element, tags: frozenset[str] | set[str], style: _Style
) -> Iterator[tuple[Element, _Style]]:
    return (
        (child, child_style)
        for child in parent.elements(tags)
        if (child_style := style.of(child)).display != "none"
    )


def _build_table_grid(parent: Element, style: _Style) -> Iterator[list[_Cell]]:
    """Yield each row's non-empty cells, placed in columns not occupied by a ``rowspan`` from an earlier row."""
    rowspan_ends: dict[int, int] = {}
    for row_index, (row, row_style) in enumerate(
        _iter_displayed_children(parent, ROW_GROUPS | {"tr"}, style)
    ):
        if row.name != "tr":
            yield from _build_table_grid(row, row_style)
            continue
        cells, column = [], 0
        for cell, cell_style in _iter_displayed_children(row, CELLS, row_style):
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            if (
                rowspan := _parse_int_attribute(cell, "rowspan", 1)
                or len(parent.children)
            ) > 1:
                rowspan_ends |= dict.fromkeys(
                    range(column, column + colspan), row_index + rowspan
                )
            cells.append(
                _Cell(
                    column,
                    colspan,
                    _render_lines(cell, cell_style),
                    cell_style.align or row_style.align,
                )
            )
            column += colspan
        yield [cell for cell in cells if cell.lines]


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    """Render table rows as aligned lines of text.

    Each column starts after the widest preceding cell, so empty columns have zero width.
    """
    cells_by_end_column: dict[int, list[_Cell]] = {}
    for cell in (cell for row in rows for cell in row):
        cells_by_end_column.setdefault(cell.column, [])
        cells_by_end_column.setdefault(cell.column + cell.span, []).append(cell)
    column_offsets, position = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            position = max(position, column_offsets[cell.column] + width + _COLUMN_GAP)
        column_offsets[column] = position
    for row in rows:
        for line_index in range(max((len(cell.lines) for cell in row), default=0)):
            line_parts, position = [], 0
            for cell in (cell for cell in row if line_index < len(cell.lines)):
                width = _display_width(cell.lines[line_index])
                unused_width = max(
                    column_offsets[cell.column + cell.span]
                    - column_offsets[cell.column]
                    - _COLUMN_GAP
                    - width,
                    0,
                )
                start = column_offsets[cell.column] + {
                    "right": unused_width,
                    "center": unused_width // 2,
                }.get(cell.align, 0)
                padding = max(start - position, _COLUMN_GAP if line_parts else 0)
                line_parts.append(" " * padding + cell.lines[line_index])
                position += padding + width
            yield "".join(line_parts)


def _display_width(text: str) -> int:
    """Return the monospace display width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        (unicodedata.east_asian_width(char) in "WF") + (not unicodedata.combining(char))
        for char in text
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    int_match = attribute in element.attributes and _INTEGER.match(
        element.attributes[attribute]
    )
    return int(int_match[1]) if int_match else default
