"""Extract all visible text from HTML using a text-browser layout: blocks, lists and aligned tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from obslake.llm.columns import map_text_batches
from obslake.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    parse,
    tags,
)

# Blocks with a blank line above and below; other blocks only start a new line.
_PARAGRAPH_TAGS = (
    HEADINGS | LISTS | PREFORMATTED | tags("blockquote dl figure hr p table")
)
_INDENTED_TAGS = tags("blockquote dd")
# Inline boxes, which are separated from adjacent text by a space.
_INLINE_BOX_TAGS = tags("button img input select textarea")
# Input types that display their value as text.
_TEXT_INPUTS = tags("button email number reset search submit tel text url")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

# Padding limits that keep the output size proportional to the input. Content is never truncated.
_MAX_INDENT = 40
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_START = 400
_MAX_SPAN = 100
_COLUMN_GAP = 2
# Tables nested deeper than this are laid out as plain blocks.
_MAX_TABLE_DEPTH = 8


def extract_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add each page's full visible text, without a shuffle. Pages that are null, empty or have no visible text yield ''.

    Visible boilerplate such as navigation, advertisements and footers is kept. Scripts, styles, the title, comments and
    hidden elements are dropped. Malformed or truncated markup is repaired, never rejected.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array([render(html) for html in batch.to_pylist()], pa.string())

    return pages.withColumn(
        text_col, map_text_batches(html_col, render_batch, "string")
    )


def render(html: str) -> str:
    canvas = _Canvas()
    # Each element's layout generator yields its children's generators, which avoids recursion on deeply nested HTML.
    stack = [_lay_out(parse(html), canvas, _LayoutContext())]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child)
    return "\n".join(canvas.finish())


class _LayoutContext(NamedTuple):
    """Inherited layout state: whitespace preservation, list numbering and table nesting depth."""

    keeps_space: bool = False
    numbering: "_Numbering | None" = None
    tables: int = 0


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _Numbering:
    def __init__(self, element: Element):
        self._is_ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        num_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        self._next = _parse_int_attribute(
            element, "start", num_items if self._step < 0 else 1
        )

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. " if self._is_ordered else "- "


class _Canvas:
    """Output line buffer. Defers spaces, breaks and list markers until text is written, so empty elements emit nothing."""

    def __init__(self):
        self.indent, self.marker = 0, ""
        self._lines: list[str] = []
        self._line: list[str] = []
        self._breaks, self._space = 0, False

    def separate(self, breaks: int) -> None:
        """Request a space (0), a new line (1) or a blank line (2) before the next text."""
        self._space, self._breaks = True, max(self._breaks, breaks)

    def new_line(self) -> None:
        self._breaks += 1

    def write(self, text: str, keeps_space: bool) -> None:
        if keeps_space:
            for line_idx, line in enumerate(text.split("\n")):
                self._breaks += line_idx > 0
                self._put(line)
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            self._space |= text.startswith(" ")
            self._put(text.strip(" "))
            self._space |= text.endswith(" ")

    def finish(self) -> list[str]:
        return [*self._lines, "".join(self._line).rstrip()] if self._line else []

    def _put(self, text: str) -> None:
        if (
            not text
            or text.isspace()
            and (self._breaks or not self._line)
            and "\xa0" in text
        ):
            return
        if self._line and self._breaks:
            self._lines += ["".join(self._line).rstrip(), *[""] * (self._breaks - 1)]
            self._line = []
        if not self._line:
            self._line.append(self.marker.rjust(min(self.indent, _MAX_INDENT)))
        elif self._space:
            self._line.append(" ")
        self._line.append(text.replace("\xa0", " ").replace("\xad", ""))
        self._breaks, self._space, self.marker = 0, False, ""


def _lay_out(
    element: Element, canvas: _Canvas, context: _LayoutContext
) -> Iterator[Iterator]:
    tag, children = element.tag, element.children
    if tag == "br":
        return canvas.new_line()
    if (
        tag == "input"
        and element.shows_text
        and element.attributes.get("type", "text").lower() in _TEXT_INPUTS
    ):
        children = [element.attributes.get("value", "")]

    breaks = _breaks_around(element, context)
    if tag in PREFORMATTED or tag == "textarea" or "white-space" in element.style:
        context = context._replace(
            keeps_space=element.style.get("white-space", "pre").startswith(
                ("pre", "break")
            )
        )
        if tag in ("pre", "textarea") and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
    if tag in LISTS:
        context = context._replace(numbering=_Numbering(element))
    marker = (
        (context.numbering.marker(element) if context.numbering else "- ")
        if tag == "li" and breaks
        else ""
    )
    indent = 2 if tag in _INDENTED_TAGS else len(marker)

    if breaks is not None:
        canvas.separate(breaks)
    canvas.indent += indent
    canvas.marker = (canvas.marker + marker)[-_MAX_INDENT:]
    if tag == "table" and context.tables < _MAX_TABLE_DEPTH:
        yield from _lay_out_table(element, canvas, context)
    else:
        for child in children:
            if isinstance(child, str):
                canvas.write(child, context.keeps_space)
            else:
                yield _lay_out(child, canvas, context)
    canvas.indent -= indent
    canvas.marker = canvas.marker.removesuffix(marker)
    if breaks is not None:
        canvas.separate(breaks)


def _breaks_around(element: Element, context: _LayoutContext) -> int | None:
    """Return the break count to pass to `_Canvas.separate` around an element, or None if it needs no separator."""
    tag = element.tag
    display = element.style.get("display", "")
    if display in ("inline", "contents"):
        return None
    if (
        display.startswith(("inline-", "table-cell"))
        or not display
        and tag in _INLINE_BOX_TAGS
    ):
        return 0
    if tag in _PARAGRAPH_TAGS:
        return 1 if context.numbering else 2
    return (
        1
        if display or tag in BLOCKS or tag in CELLS or tag in ("caption", "option")
        else None
    )


def _lay_out_table(
    table: Element, canvas: _Canvas, context: _LayoutContext
) -> Iterator[Iterator]:
    """Lay out non-cell content, such as a caption, followed by the rows with their columns aligned."""
    non_cell_content = Element("div")

    def select_children(
        parent: Element, allowed_tags: frozenset[str]
    ) -> Iterator[Element]:
        for child in parent.children:
            if isinstance(child, Element) and child.tag in allowed_tags:
                yield child
            else:
                non_cell_content.children.append(child)

    groups = sorted(
        select_children(table, ROW_GROUPS | {"tr"}),
        key=lambda group: {"thead": 0, "tfoot": 2}.get(group.tag, 1),
    )
    rows = [
        row
        for group in groups
        for row in (
            [group] if group.tag == "tr" else select_children(group, tags("tr"))
        )
    ]
    rows = [list(select_children(row, CELLS)) for row in rows]
    yield _lay_out(non_cell_content, canvas, context)

    grid, rowspan_ends = [], {}
    for row_idx, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while column < _MAX_COLUMN_START and rowspan_ends.get(column, 0) > row_idx:
                column += 1
            cell_canvas = _Canvas()
            yield _lay_out(
                element,
                cell_canvas,
                _LayoutContext(context.keeps_space, tables=context.tables + 1),
            )
            colspan = min(
                max(_parse_int_attribute(element, "colspan", 1), 1),
                _MAX_SPAN if column < _MAX_COLUMN_START else 1,
            )
            cells.append(_Cell(column, colspan, cell_canvas.finish()))
            rowspan = _parse_int_attribute(element, "rowspan", 1) or len(rows)
            rowspan_ends |= dict.fromkeys(
                range(column, column + colspan), row_idx + rowspan
            )
            column += colspan
        grid.append(cells)

    for line in _render_table_lines(grid):
        canvas.separate(1 if line else 2)
        canvas.write(line, keeps_space=True)


def _render_table_lines(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield aligned table lines. A row with a wide multiline cell is treated as page layout and its cells are stacked."""

    def is_layout_row(cells: list[_Cell]) -> bool:
        return any(
            len(cell.lines) > 1 and max(map(len, cell.lines)) > _MAX_COLUMN_WIDTH
            for cell in cells
        )

    widths = defaultdict(int)
    data_cells = [cell for cells in grid if not is_layout_row(cells) for cell in cells]
    for column, colspan, lines in sorted(data_cells, key=lambda cell: cell.span):
        required_width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
            if lines
            else 0
        )
        widths[column + colspan - 1] += max(
            required_width
            - sum(widths[spanned] for spanned in range(column, column + colspan)),
            0,
        )
    column_starts = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0))),
    ]

    for cells in grid:
        if is_layout_row(cells):
            for cell in cells:
                yield from ["", *cell.lines, ""]
            continue
        lines = defaultdict(list)
        line_widths = defaultdict(int)
        for cell in cells:
            for line_idx, text in enumerate(filter(None, cell.lines)):
                start = min(column_starts[cell.column], _MAX_COLUMN_START)
                gap = max(
                    start - line_widths[line_idx],
                    _COLUMN_GAP if line_widths[line_idx] else 0,
                )
                lines[line_idx] += [" " * gap, text]
                line_widths[line_idx] += gap + _display_width(text)
        yield from map("".join, lines.values())


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting combining marks as zero and wide characters as two."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r"\s*([-+]?[0-9]{1,9})", element.attributes[attribute]
    )
    return int(match[1]) if match else default
