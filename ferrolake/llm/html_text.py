"""Visible text of web pages, laid out as a browser would show it.

A tolerant tree builder adds the tags that HTML lets authors leave out, drops what is not
shown, and writes blocks on lines of their own, list items with markers, and table cells in
aligned columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("audio canvas datalist head iframe noscript object script style svg template title video".split())
#: Blocks set off by a blank line, and blocks that only begin a new line.
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
BLOCKS = SPACED | frozenset("address article aside body caption dd details dialog div dt figcaption footer form header "
                            "html legend li main nav option section summary tbody tfoot thead tr".split())
#: An opening tag closes an open element of the first set, unless one of the second lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"caption", "tbody", "thead"}, {"table"}), "tbody": ({"thead", "tbody", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "caption"}, {"table"}), "body": ({"head"}, set()),
    "table": ({"table"}, {"td", "th", "caption"}),
}
_SECTIONS = frozenset(("table", "thead", "tbody", "tfoot"))
#: The elements that can hold each part of a table.
TABLE_PARTS = {
    "td": _SECTIONS | {"tr"}, "th": _SECTIONS | {"tr"}, "tr": _SECTIONS, "col": frozenset(("table", "colgroup")),
    **dict.fromkeys(("caption", "colgroup", "thead", "tbody", "tfoot"), frozenset(("table",))),
}
_ENDS_PARAGRAPH = SPACED | frozenset("address article aside details div footer form header main nav section".split())
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)


class Node:
    """An element with its tag, whether it is shown, and its children: nodes and strings."""

    __slots__ = ("tag", "shown", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []
        self.shown = not (tag in HIDDEN or "hidden" in attrs or _NOT_SHOWN.search(attrs.get("style") or "")
                          or tag == "input" or (tag == "dialog" and "open" not in attrs))


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, with implied tags added and stray end tags ignored.

    Rows and cells always lie directly in their table or section and row.  What a table holds
    outside its cells and caption goes before the table, as in browsers.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        #: Places of the open elements by tag, so that no search walks through all of them.
        self.places: dict[str, list[int]] = {}

    def _enter(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.open))
        self.open.append(node)

    def _leave(self, at: int) -> None:
        """Close the open element at ``at`` and all within it."""
        for node in self.open[at:]:
            self.places[node.tag].pop()
        del self.open[at:]

    def _innermost(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of the tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _close_implied(self, tag: str) -> None:
        ends, limits = IMPLIED_ENDS.get(tag, (set(), set()))
        if tag in _ENDS_PARAGRAPH:
            ends, limits = ends | {"p"}, limits | {"td", "th", "li", "div", "table", "button"}
        while ends and (at := self._innermost(ends)) and at >= self._innermost(limits):
            self._leave(at)

    def _enter_table_part(self, tag: str) -> None:
        """Close all that lies between a part of a table and its holder, and open a missing row."""
        at = self._innermost(TABLE_PARTS[tag])
        if at and at > self._innermost(HIDDEN):
            self._leave(at + 1)
            if tag in ("td", "th") and self.open[at].tag != "tr":
                row = Node("tr", {})
                self.open[at].children.append(row)
                self._enter(row)

    def _add(self, item: Node | str) -> None:
        fits = item.isspace() if isinstance(item, str) else item.tag in TABLE_PARTS or item.tag in HIDDEN
        if not fits:
            at = len(self.open) - 1
            while self.open[at].tag in ("tr", "thead", "tbody", "tfoot", "colgroup"):
                at -= 1
            if self.open[at].tag == "table":
                self.open[at - 1].children.insert(-1, item)  # an open table is the last child
                return
        self.open[-1].children.append(item)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in HIDDEN | VOID:
            self._leave(len(self.open) - 1)  # content that the head can't hold begins the body
        self._close_implied(tag)
        if tag in TABLE_PARTS:
            self._enter_table_part(tag)
        node = Node(tag, dict(attrs))
        self._add(node)
        if tag not in VOID:
            self._enter(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = self._innermost((tag,))
        within = () if tag in ("table", "tr", "tbody", "thead", "tfoot") else ("td", "th", "table")
        if at and at >= self._innermost(within):
            self._leave(at)

    def handle_data(self, data: str) -> None:
        self._add(data)


class Layout:
    """Collects words and breaks into lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False  # a blank line is due before the next text
        self.prefix = ""  # marker of the list item that begins here
        self.indent = ""

    def text(self, data: str) -> None:
        if not self.line:
            data = data.lstrip()
        if data:
            self.line.append(data)

    def end_line(self, blank: bool = False) -> None:
        text = re.sub(r"\s+", " ", "".join(self.line)).strip()
        self.line = []
        if text:
            self.raw(text)
        self.gap |= blank

    def raw(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(self.indent + self.prefix + text)
        self.prefix = ""


def _width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _table_rows(table: Node) -> list[list[Node]]:
    """Shown cells by row, of this table but not of tables within it."""
    rows, stack = [], [table]
    while stack:
        node = stack.pop()
        if node.tag == "tr":
            rows.append([c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and c.shown])
        else:
            stack += [c for c in reversed(node.children)
                      if isinstance(c, Node) and c.shown and c.tag in ("thead", "tbody", "tfoot", "tr")]
    return [row for row in rows if row]


def _span(cell: Node, name: str, most: int) -> int:
    """How many columns or rows a cell covers, within the limits of browsers."""
    value = (cell.attrs.get(name) or "").strip()
    return min(max(int(value), 1), most) if value.isascii() and value.isdigit() else 1


def _columns(rows: list[list[Node]]) -> list[list[int]]:
    """The column of every cell, counting those that cells to the left and above cover."""
    found, covered = [], {}  # columns covered from above, with the rows still to come
    for row in rows:
        places, below, at = [], {c: left - 1 for c, left in covered.items() if left > 1}, 0
        for cell in row:
            while covered.get(at):
                at += 1
            places.append(at)
            wide, high = _span(cell, "colspan", 1000), _span(cell, "rowspan", len(rows))
            if high > 1:
                below.update(dict.fromkeys(range(at, at + wide), high - 1))
            at += wide
        found.append(places)
        covered = below
    return found


def _put_table(rows: list[list[str]], out: Layout) -> None:
    widths = [max((_width(row[i]) for row in rows if i < len(row)), default=0) for i in range(max(map(len, rows)))]
    for row in rows:
        cells = [cell + " " * (widths[i] - _width(cell)) for i, cell in enumerate(row)]
        if any(row):
            out.raw(" | ".join(cells).rstrip())


def render(html: str | None) -> str:
    """The visible text of a page.  Null, empty and textless pages give an empty text."""
    if not html:
        return ""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"</?[a-zA-Z]", html[last:last + 3]):
        html = html[:last]  # a tag that the page breaks off in isn't text
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    out = Layout()
    tables: list[tuple[Layout, list[list[str]]]] = []
    # steps yet to be done, last first: text, a node to enter, or a function that ends one
    steps: list = [builder.root]
    counters: list[int | None] = []

    def enter(node: Node) -> None:
        nonlocal out
        tag = node.tag
        if tag == "br":
            out.end_line()
            return
        if tag == "img":
            out.text(node.attrs.get("alt") or "")
            return
        if tag in BLOCKS:
            out.end_line(tag in SPACED)
        if tag == "pre":
            text, inner = [], [node]
            while inner:
                item = inner.pop()
                if isinstance(item, str):
                    text.append(item)
                elif item.tag == "br":
                    text.append("\n")
                elif item.shown:
                    inner += reversed(item.children)
            for line in "".join(text).strip("\n").split("\n"):
                out.raw(line.rstrip())
            out.gap = True
            return
        if tag == "table" and (rows := _table_rows(node)):
            columns = _columns(rows)
            tables.append((out, [[""] * (own[-1] + 1) for own in columns]))
            steps.append(end_table)
            for r in range(len(rows) - 1, -1, -1):
                for c in range(len(rows[r]) - 1, -1, -1):
                    steps.extend([lambda r=r, c=columns[r][c]: end_cell(r, c), *reversed(rows[r][c].children), begin_cell])
            steps.extend(c for c in node.children if isinstance(c, Node) and c.tag == "caption" and c.shown)
            return
        if tag in ("ul", "ol"):
            counters.append(0 if tag == "ol" else None)
            out.gap = out.gap and len(counters) == 1
            if len(counters) > 1:
                out.indent += "  "
            steps.append(end_list)
        elif tag == "li":
            if counters and counters[-1] is not None:
                counters[-1] += 1
            out.prefix = f"{counters[-1]}. " if counters and counters[-1] is not None else "- "
            steps.append(out.end_line)
        elif tag in BLOCKS:
            steps.append(lambda: out.end_line(tag in SPACED))
        steps.extend(reversed(node.children))

    def end_list() -> None:
        out.end_line(len(counters) == 1)
        counters.pop()
        out.indent = out.indent[2:]

    def begin_cell() -> None:
        nonlocal out
        out = Layout()

    def end_cell(r: int, c: int) -> None:
        out.end_line()
        tables[-1][1][r][c] = " ".join(line.strip() for line in out.lines if line)

    def end_table() -> None:
        nonlocal out
        out, rows = tables.pop()
        _put_table(rows, out)
        out.gap = True

    while steps:
        step = steps.pop()
        if isinstance(step, str):
            out.text(step)
        elif isinstance(step, Node):
            if step.shown:
                enter(step)
        else:
            step()
    out.end_line()
    return "\n".join(out.lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row (page_id, text) per row of ``pages`` (page_id, html, ...); see :func:`render`."""
    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array([render(html.as_py()) for html in batch.column("html")], pa.string())],
                names=["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(rendered, f"page_id {dict(pages.dtypes)['page_id']}, text string")
