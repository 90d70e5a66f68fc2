"""Stored HTML pages as parsed pages: one row per page with its elements.

The only Python step of the page jobs. Pages are tokenized on the executors, inside
mapInArrow: plain ones many at once (fletch.sources.plain_html), others one by one
here, with the standard library's html.parser where markup is odd. A parsed page
keeps the columns of the stored one, without its markup, and has

* runs: the page's text, cut where elements begin and end;
* nodes: its elements and non-blank text runs in document order;
* links and cells: its anchors and table cells.

Text is stored once. An element holds the numbers of the runs inside it
(text_from, text_to), and the elements inside it are the nodes after it up to
last_node. So titles, blocks, links, tables and tiles are all read within the
page's own row, with array functions and without a shuffle.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Marker written into element text where a <br> appears: dropped by the
# usual text cleaning, turned into a newline where line breaks matter.
BR = "\x1e"

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT_TAGS = frozenset(("script", "style"))
# What a start tag ends, as browsers do: the innermost open element of the first tags,
# unless one of the second stands in between.
ENDS = dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main nav ol p pre section table ul".split(), (("p",), ("table", "td", "th", "div", "li")))
ENDS |= {"td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
         "li": (("li",), ("ul", "ol"))}
# Markup that every parser reads alike: an end tag, a start tag with its attributes
# (quoted, or bare up to a gap), a comment without '--' inside, a doctype.
_ATTRIBUTE = r"""[ \t\n\r\f]+({0}[a-zA-Z][a-zA-Z0-9_:.-]*)({0}="[^"]*"|='[^']*'|=[^\s"'<>=`/]+(?=[ \t\n\r\f>]|\Z))?"""
ATTRIBUTE = re.compile(_ATTRIBUTE.format(''))
PLAIN_MARKUP = re.compile(
    r"<(?:/([a-zA-Z][a-zA-Z0-9]*)>"
    rf"|([a-zA-Z][a-zA-Z0-9]*)((?:{_ATTRIBUTE.format('?:')})*)[ \t\n\r\f]*(/?)>"
    r"|!--(?!-?>)[^-]*(?:-(?!-)[^-]*)*-->|![dD][oO][cC][tT][yY][pP][eE][^>]*>)")
# The first end tag that may end a script or style; only a plain one has a group.
RAW_TEXT_END = re.compile(r"</(script|style)>|</\s*(?:script|style)", re.IGNORECASE)
NO_ATTRIBUTES: dict = {}
# The widest cell that browsers lay out.
WIDEST_CELL = 1000

NODE = ("node_ord int, last_node int, parent_ord int, tag string, element_id string, classes array<string>, "
        "text_from int, text_to int")
LINK = "node_ord int, href string, title string, text_from int, text_to int"
# row and col: the cell's first position; cols: all columns it holds; last_row: the table's last row with a cell
CELL = ("node_ord int, table_ord int, table_node int, cell_ord int, tag string, row int, col int, rowspan int, "
        "cols array<int>, last_row int, bold boolean, text_from int, text_to int, link_from int, link_to int")
PARSED = f"runs array<string>, nodes array<struct<{NODE}>>, links array<struct<{LINK}>>, cells array<struct<{CELL}>>"

# Markup that is parsed before its pages are handed on. Its elements take about 70
# times its size in memory.
BATCH_CHARS = 256 << 10
# Pages that a task parses at most, on average.
TASK_PAGES = 1000


@lru_cache(maxsize=4096)
def attributes(markup: str) -> dict:
    """The attributes of a plain start tag; one without a value has None."""
    return {name.lower(): unescape(value[2:-1] if value[1:2] in ("'", '"') else value[1:]) if value else None
            for name, value in ATTRIBUTE.findall(markup)}


def _span(value) -> int:
    """A span attribute as a count: missing, non-numeric or zero counts 1."""
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return n if n > 0 else 1


class Table:
    """Where the cells of an open table stand."""

    def __init__(self, node_ord: int, table_ord: int):
        self.node_ord, self.table_ord = node_ord, table_ord
        self.row = self.last_row = 0
        self.free = 1       # the columns before are held in the current row
        self.held = {}      # column -> last row held there
        self.cells = []

    def place(self, node_ord, tag, rowspan, colspan, text_from, link_from) -> list:
        """The cell (a CELL) takes the first columns of the current row that no
        earlier cell holds; a wide cell continues behind columns held from above. The
        table's last row ends all row spans, so long ones are cut to an int."""
        rows = min(_span(rowspan), 1 << 30) if rowspan else 1
        width = min(_span(colspan), WIDEST_CELL) if colspan else 1
        row, held = self.row, self.held
        if row != self.last_row:
            self.last_row, self.free = row, 1
        cols, col = [], self.free
        while len(cols) < width:
            if col not in held or held[col] < row:
                cols.append(col)
                held[col] = row + rows - 1
            col += 1
        self.free = col
        cell = [node_ord, self.table_ord, self.node_ord, len(self.cells) + 1, tag, row, cols[0], rows, cols, 0,
                False, text_from, 0, link_from, 0]
        self.cells.append(cell)
        return cell


class _Collector(HTMLParser):
    """Text runs, elements, links and cells of one page in document order. Each
    part is a list of its fields. An open element is (tag, node, the link or cell it
    is, the table around it, whether a row of that is open)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.runs, self.nodes, self.links = [], [], []
        self.tables = []
        self.stack: list[tuple] = []
        self.raw_depth = 0

    def read(self, html: str) -> None:
        """Collect a whole page. Plain markup is cut by one expression, several times
        faster than the standard parser; that takes over where anything else begins."""
        at, size, stack = 0, len(html), self.stack
        while at < size:
            start = html.find("<", at)
            if start != at:
                text = html[at:start] if start > 0 else html[at:]
                self.handle_data(unescape(text) if "&" in text else text)
                if start < 0:
                    return
            markup = PLAIN_MARKUP.match(html, start)
            if not markup:
                break
            at = markup.end()
            end_tag, tag, attrs, closed = markup.groups()
            if end_tag:
                end_tag = end_tag.lower()
                if stack and stack[-1][0] == end_tag:
                    self._pop_to(len(stack) - 1)
                else:
                    self.handle_endtag(end_tag)
            elif tag:
                tag = tag.lower()
                if tag in RAW_TEXT_TAGS and not closed:
                    end = RAW_TEXT_END.search(html, at)
                    if not end or not end[1] or end[1].lower() != tag:
                        break
                    at = end.end()
                    closed = True
                attrs = attributes(attrs) if attrs else NO_ATTRIBUTES
                self.start(tag, attrs)
                if closed and tag not in VOID_TAGS:
                    self.handle_endtag(tag)
        else:
            return
        self.feed(html[start:])
        self.close()

    def _pop_to(self, pos: int) -> None:
        nodes, runs = len(self.nodes), len(self.runs)
        for tag, node, link, cell, _, _ in self.stack[pos:]:
            node[1], node[7] = nodes, runs
            if cell:
                cell[12], cell[14] = runs, len(self.links)
            elif link:
                link[4] = runs
            elif tag in RAW_TEXT_TAGS:
                self.raw_depth -= 1
        del self.stack[pos:]

    def _close(self, tags: tuple, stop: tuple = ()) -> None:
        """Close the innermost open element with one of the tags, unless a stop
        tag stands in between."""
        pos = len(self.stack)
        for element in reversed(self.stack):
            pos -= 1
            if element[0] in tags:
                return self._pop_to(pos)
            if element[0] in stop:
                return

    def start(self, tag: str, attrs: dict) -> None:
        stack, nodes, runs = self.stack, self.nodes, len(self.runs)
        if tag in ENDS:
            self._close(*ENDS[tag])
        parent, table, in_row = 0, None, False
        if stack:
            _, around, _, _, table, in_row = stack[-1]
            parent = around[0]
        node_ord = len(nodes) + 1
        if attrs:
            node = [node_ord, node_ord, parent, tag, attrs.get("id"), (attrs.get("class") or "").split(), runs, runs]
        else:
            node = [node_ord, node_ord, parent, tag, None, [], runs, runs]
        nodes.append(node)
        link = cell = None
        if tag == "td" or tag == "th":
            if in_row:
                cell = table.place(node_ord, tag, attrs.get("rowspan"), attrs.get("colspan"), runs, len(self.links))
        elif tag == "tr":
            if table:
                table.row, in_row = table.row + 1, True
        elif tag == "a":
            link = [node_ord, attrs.get("href"), attrs.get("title"), runs, runs]
            self.links.append(link)
        elif tag == "table":
            table, in_row = Table(node_ord, len(self.tables) + 1), False
            self.tables.append(table)
        elif tag == "b" or tag == "strong":
            # also marks the cells around a nested table
            for element in stack:
                if element[3]:
                    element[3][10] = True
        elif tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
        elif tag in VOID_TAGS:
            if tag == "br":
                self.runs.append(BR)
            return
        stack.append((tag, node, link, cell, table, in_row))

    def handle_starttag(self, tag, attrs):
        self.start(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close((tag,))

    def handle_data(self, data):
        if self.raw_depth:
            return
        runs = len(self.runs)
        self.runs.append(data)
        if not data.isspace():
            node_ord = len(self.nodes) + 1
            parent = self.stack[-1][1][0] if self.stack else 0
            self.nodes.append([node_ord, node_ord, parent, "#text", None, None, runs, runs + 1])

    def parts(self) -> tuple:
        """The page's runs, nodes, links and cells, once it is read."""
        self._pop_to(0)
        for table in self.tables:
            for cell in table.cells:
                cell[9] = table.last_row
        return self.runs, self.nodes, self.links, [cell for table in self.tables for cell in table.cells]


def _page_parts(html: str | None) -> tuple:
    collector = _Collector()
    collector.read(html or "")
    return collector.parts()


def parse_page(html: str | None) -> dict:
    """The runs, nodes, links and cells of a page."""
    runs, *parts = _page_parts(html)
    named = ([dict(zip(_field_names(ddl), part)) for part in rows] for ddl, rows in zip((NODE, LINK, CELL), parts))
    return dict(zip(("runs", "nodes", "links", "cells"), (runs, *named)))


def _field_names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def _list_array(pages: list[list], kind: pa.DataType) -> pa.Array:
    """One list for each page, built column by column."""
    rows = list(chain.from_iterable(pages))
    item = kind.value_type
    if pa.types.is_struct(item):
        columns = zip(*rows) if rows else [()] * item.num_fields
        values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, item)], fields=list(item))
    else:
        values = pa.array(rows, item)
    return pa.ListArray.from_arrays(pa.array(accumulate(map(len, pages), initial=0), pa.int32()), values, type=kind)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every page with its markup (html) replaced by its parts.

    Tokenizing costs far more per byte than scanning, and a scan gives a task all
    pages of a file's row group. So the pages are dealt evenly over tasks, whose
    number grows with the pages: each worker holds few of them at any size.
    """
    from fletch.session import ship_package
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c != "html"]
    pages = pages.select(*kept, "html")
    parts = StructType.fromDDL(PARSED)
    schema = StructType(pages.select(*kept).schema.fields + parts.fields)
    made = list(to_arrow_schema(parts))

    def parse(batches):
        from fletch.sources.plain_html import plain_parts
        kinds = [f.type for f in made]
        for batch in batches:
            start = size = 0
            markup = []
            for at, html in enumerate(batch.column(len(kept))):
                markup.append(html.as_py() or "")
                size += len(markup[-1])
                if size >= BATCH_CHARS or at == len(batch) - 1:
                    rows = batch.slice(start, len(markup)).select(range(len(kept)))
                    plain, parts = plain_parts(markup, kinds)
                    yield pa.RecordBatch.from_arrays([*rows.take(pa.array(plain, pa.int32())).columns, *parts], names=schema.names)
                    odd = sorted(set(range(len(markup))) - set(plain))
                    if odd:
                        parts = map(_list_array, zip(*[_page_parts(markup[i]) for i in odd]), kinds)
                        yield pa.RecordBatch.from_arrays([*rows.take(pa.array(odd, pa.int32())).columns, *parts], names=schema.names)
                    start, size, markup = at + 1, 0, []

    cores = pages.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores * 2, -(-pages.count() // TASK_PAGES))
    return pages.repartition(tasks, "page_id").mapInArrow(parse, schema)


# Elements make wide rows; small row groups keep those that a task decodes at once few.
PAGE_TABLE_OPTIONS = {"parquet.block.size": str(16 << 20)}


# --- reading parsed pages --------------------------------------------------------

def joined_text(part: Column) -> Column:
    """All text inside an element, link or cell of the page."""
    return F.array_join(F.slice("runs", part["text_from"] + 1, part["text_to"] - part["text_from"]), "")


def clean(c: Column) -> Column:
    """Element text as shown: <br> marks dropped, Unicode white space
    collapsed, trimmed."""
    from fletch.functions.text import collapse_ws
    return collapse_ws(F.replace(c, F.lit(BR), F.lit("")))


def shown_text(part: Column) -> Column:
    return clean(joined_text(part))


def below(part: Column) -> Column:
    """The nodes inside an element, in document order."""
    return F.slice("nodes", part["node_ord"] + 1, part["last_node"] - part["node_ord"])


def children(part: Column) -> Column:
    """The elements directly inside an element."""
    return F.filter(below(part), lambda n: (n["parent_ord"] == part["node_ord"]) & (n["tag"] != "#text"))


def has_class(node: Column, *names: str) -> Column:
    """Whether the element has all of the classes."""
    return F.coalesce(reduce(Column.__and__, [F.array_contains(node["classes"], name) for name in names]), F.lit(False))


def first_of(nodes: Column, condition) -> Column:
    """The first node that meets the condition, or null."""
    return F.get(F.filter(nodes, condition), 0)
