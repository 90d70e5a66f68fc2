"""Page structure from parsed pages: titles, links, article blocks, section
outlines and profiles, section text and table grids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fletch.functions.text import collapse_ws
from fletch.sources.html import BR, below, children, clean, first_of, has_class, joined_text, shown_text

HEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
SKIPPED_BLOCK_TAGS = ("script", "style", "meta", "link")


def replaced_fetches(pages: DataFrame) -> DataFrame:
    """The page_id of every fetch that a later one of the same url replaces; the
    current fetch has the greatest fetched_at, then page_id. Reads the narrow key
    columns only, with a partial aggregate that is safe for a url fetched very
    often."""
    fetches = pages.select("url", "fetched_at", "page_id")
    last = fetches.groupBy(F.col("url").alias("_url")).agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("_last"))
    return fetches.join(last, F.col("url").eqNullSafe(F.col("_url")) & (F.col("page_id") != F.col("_last"))) \
        .select("page_id").distinct()


# --- titles and links -------------------------------------------------------

def with_title(pages: DataFrame) -> DataFrame:
    """Add the title of each page: #firstHeading (non-empty), else the first h1,
    else the title element, else 'Unknown title'."""
    # the few nodes that may give it are picked in one pass over the page
    named = F.filter("nodes", lambda n: n["tag"].isin("h1", "title") | F.coalesce(n["element_id"] == "firstHeading", F.lit(False)))
    heading = first_of(F.col("_named"), lambda n: (n["element_id"] == "firstHeading") & (shown_text(n) != ""))
    tagged = lambda tag: first_of(F.col("_named"), lambda n: n["tag"] == tag)
    title = F.coalesce(heading, tagged("h1"), tagged("title"))
    return pages.withColumn("_named", named).withColumn("title", title).drop("_named").withColumn(
        "title", F.when(F.col("title").isNull(), F.lit("Unknown title")).otherwise(shown_text(F.col("title"))))


def page_metadata(pages: DataFrame) -> DataFrame:
    """Title and base URL (the page's own) of each page that has its title."""
    return pages.select("page_id", "title", F.col("url").alias("base_url"))


@F.pandas_udf(StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """Resolve a reference against a base URL (RFC 3986 rules); null where
    the reference is malformed."""
    from urllib.parse import urljoin

    def resolved(b, h):
        try:
            return None if h is None else urljoin(b or "", h)
        except ValueError:
            return None

    return pd.Series([resolved(b, h) for b, h in zip(base, href)], dtype=object)


def page_links(pages: DataFrame) -> DataFrame:
    """Every anchor with its number on the page, text and absolute URL."""
    from fletch.session import ship_package
    ship_package(pages.sparkSession)
    link = lambda l: F.struct(l["href"], l["title"], shown_text(l).alias("text"), l["node_ord"])
    out = pages.select("page_id", "url", F.posexplode(F.transform("links", link)).alias("pos", "l"))
    return out.select("page_id", (F.col("pos") + 1).alias("link_ord"), "l.href", "l.title", "l.text",
                      F.when(F.col("l.href").isNotNull(), resolve_url(F.col("url"), F.col("l.href"))).alias("abs_url"),
                      "l.node_ord")


# --- article blocks ------------------------------------------------------------

def article_blocks(pages: DataFrame) -> DataFrame:
    """The elements directly below div.mw-parser-output, in document order, as
    an array column `blocks` of nodes."""
    roots = F.filter("nodes", lambda n: (n["tag"] == "div") & has_class(n, "mw-parser-output"))
    blocks = F.array_sort(F.flatten(F.transform(roots, children)))
    return pages.withColumn("blocks", blocks)


def page_blocks(pages: DataFrame) -> DataFrame:
    """Direct children of div.mw-parser-output with their heading details."""
    is_heading = lambda n: n["tag"].isin(*HEADING_TAGS)

    def heading(block: Column) -> Column:
        wrapper = (block["tag"] == "div") & F.exists(block["classes"], lambda c: c.startswith("mw-heading"))
        return F.when(is_heading(block), block).when(wrapper, first_of(below(block), is_heading))

    with_heading = F.transform("blocks", lambda b: F.struct(b.alias("b"), heading(b).alias("h")))
    with_headline = F.transform(with_heading, lambda x: F.struct(
        x["b"], x["h"], F.when(x["h"].isNotNull(), first_of(below(x["h"]), lambda n: has_class(n, "mw-headline"))).alias("l")))
    described = F.transform(with_headline, lambda x: F.struct(
        x["b"], x["h"], x["l"], joined_text(x["b"]).alias("text"),
        F.when(x["h"].isNotNull(), shown_text(F.coalesce(x["l"], x["h"]))).alias("heading_text")))
    out = article_blocks(pages).select("page_id", F.posexplode(described).alias("pos", "x"))
    return out.select(
        "page_id", (F.col("pos") + 1).alias("block_ord"), "x.b.node_ord", "x.b.last_node", "x.b.tag", "x.b.element_id",
        "x.b.classes", F.substring("x.h.tag", 2, 1).cast("int").alias("heading_level"),
        F.coalesce("x.h.element_id", "x.l.element_id").alias("heading_id"),
        collapse_ws(F.regexp_replace("x.heading_text", r"(?i)\[edit\]$", "")).alias("heading_text"),
        clean(F.col("x.text")).alias("text"), F.col("x.text").alias("raw_text"))


PAGE_BLOCK_COLUMNS = ["page_id", "block_ord", "tag", "element_id", "heading_level", "heading_id",
                      "heading_text", "text"]


def page_outline(blocks: DataFrame) -> DataFrame:
    """Headings with level and parent, and blocks with their section, plus a
    root row ('Lead', level 1) per page."""
    b = blocks.where(~F.col("tag").isin(*SKIPPED_BLOCK_TAGS))
    is_h = F.col("heading_level").isNotNull()
    w_before = Window.partitionBy("page_id").orderBy("block_ord").rowsBetween(Window.unboundedPreceding, -1)
    for k in range(2, 7):
        b = b.withColumn(f"_last{k}", F.max(F.when(is_h & (F.col("heading_level") == k), F.col("block_ord")))
                         .over(w_before))
    b = b.withColumn("_last_any", F.max(F.when(is_h, F.col("block_ord"))).over(w_before))
    parent = F.lit(None).cast("int")
    for k in range(2, 7):
        parent = F.when(F.col("heading_level") > k, F.greatest(parent, F.col(f"_last{k}"))).otherwise(parent)
    title = F.coalesce(F.col("heading_text"), F.lit(""))
    out = b.select(
        "page_id", "block_ord", "tag", is_h.alias("is_heading"),
        F.coalesce(F.col("heading_level"), F.lit(None)).alias("level"),
        F.when(is_h, F.when(title == "", F.lit("Untitled section")).otherwise(title)).alias("title"),
        F.coalesce(F.when(is_h, parent).otherwise(F.col("_last_any")), F.lit(0)).cast("int").alias("section_ord"))
    roots = blocks.select("page_id").distinct().select(
        "page_id", F.lit(0).alias("block_ord"), F.lit(None).cast("string").alias("tag"),
        F.lit(False).alias("is_heading"), F.lit(1).alias("level"), F.lit("Lead").alias("title"),
        F.lit(None).cast("int").alias("section_ord"))
    return out.unionByName(roots)


def _shorten(c: Column, limit: int = 90) -> Column:
    t = clean(c)
    return F.when(F.length(t) > limit, F.concat(F.rtrim(F.substring(t, 1, limit - 3)), F.lit("..."))).otherwise(t)


def block_profile(pages: DataFrame) -> DataFrame:
    """Tag, id, first classes, short text, list size, caption and child names of
    every article block that is shown."""
    profile = F.transform("blocks", lambda b: F.struct(
        b.alias("b"), joined_text(b).alias("text"), F.transform(children(b), lambda n: n["tag"]).alias("names"),
        joined_text(first_of(children(b), lambda n: n["tag"] == "caption")).alias("caption")))
    out = article_blocks(pages).select("page_id", F.posexplode(profile).alias("pos", "x"))
    tag, names = F.col("x.b.tag"), F.col("x.names")
    n = F.size(names)
    listed = F.array_join(F.slice(names, 1, 6), ", ")
    shown = F.when(n > 6, F.concat(listed, F.lit(", +"), (n - 6).cast("string"), F.lit(" more"))).otherwise(listed)
    return out.where(~tag.isin(*SKIPPED_BLOCK_TAGS)).select(
        "page_id", (F.col("pos") + 1).alias("block_ord"), "x.b.tag", "x.b.element_id",
        F.slice("x.b.classes", 1, 3).alias("classes"),
        F.when(tag.isin("p", "li", "blockquote"), _shorten(F.col("x.text"))).alias("preview"),
        F.when(tag.isin("ul", "ol"), F.size(F.filter(names, lambda t: t == "li"))).alias("items"),
        F.when(tag == "table", _shorten(F.col("x.caption"))).alias("caption"),
        F.when(~tag.isin("p", "li") & (n > 0), shown).alias("children"))


SECTION_HEADINGS = ("Section 1", "Section 2", "Section 3", "Section 4", "Finals", "Competition bracket")


def section_bounds(blocks: DataFrame, headings: DataFrame) -> DataFrame:
    """(page_id, heading, start_ord, end_ord) for each wanted heading text.

    The end of a section is the next heading of the same or a higher rank,
    found with one window per heading level over the page's headings.
    """
    h = blocks.where(F.col("heading_level").isNotNull())
    w_after = Window.partitionBy("page_id").orderBy("block_ord").rowsBetween(1, Window.unboundedFollowing)
    for k in range(2, 7):
        h = h.withColumn(f"_next{k}", F.min(F.when(F.col("heading_level") <= k, F.col("block_ord"))).over(w_after))
    end = F.lit(None).cast("int")
    for k in range(2, 7):
        end = F.when(F.col("heading_level") == k, F.col(f"_next{k}")).otherwise(end)
    h = h.withColumn("end_ord", end)
    starts = (h.join(F.broadcast(headings), h["heading_text"] == headings["heading"])
              .groupBy("page_id", "heading").agg(F.min(F.struct("block_ord", "end_ord")).alias("s")))
    return starts.select("page_id", "heading", F.col("s.block_ord").alias("start_ord"),
                         F.col("s.end_ord").alias("end_ord"))


def section_text(blocks: DataFrame, bounds: DataFrame) -> DataFrame:
    inside = blocks.join(bounds, "page_id").where(
        (F.col("block_ord") > F.col("start_ord"))
        & (F.col("end_ord").isNull() | (F.col("block_ord") < F.col("end_ord"))))
    lines = F.transform(F.split(F.col("raw_text"), BR), lambda p: collapse_ws(p))
    inside = inside.withColumn("t", F.array_join(lines, "\n"))
    agg = inside.groupBy("page_id", "heading").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(F.struct("block_ord", "t"))).alias("parts"))
    out = bounds.join(agg, ["page_id", "heading"], "left")
    return out.select("page_id", "heading", F.coalesce("n", F.lit(0)).cast("int").alias("block_count"),
                      F.coalesce(F.array_join(F.transform("parts", lambda p: p["t"]), "\n"), F.lit("")).alias("text"))


# --- tables ----------------------------------------------------------------------

def table_origin_cells(pages: DataFrame) -> DataFrame:
    """Source cells of every table, with the text and links of tables inside
    them."""
    link = lambda l: F.struct(l["node_ord"], l["href"], l["title"], shown_text(l).alias("text"))
    cell = lambda c: F.struct(c.alias("c"), joined_text(c).alias("text"), F.transform(
        F.slice("links", c["link_from"] + 1, c["link_to"] - c["link_from"]), link).alias("link_info"))
    return pages.select("page_id", F.explode(F.transform("cells", cell)).alias("x")) \
        .select("page_id", "x.c.*", "x.text", "x.link_info").drop("text_from", "text_to", "link_from", "link_to")


def table_cells(pages: DataFrame) -> DataFrame:
    """Every held (row, col) position of every table with its cell.

    The parser places each cell by the HTML table model (first column of its row
    not covered by an earlier span); here each cell is expanded over its row and
    column span with two generators, row spans stopping at the table's last row.
    """
    cells = table_origin_cells(pages).withColumn("text", clean(F.col("text")))
    rows = F.sequence(F.col("row"), F.least(F.col("row") + F.col("rowspan") - 1, F.col("last_row")))
    out = cells.withColumn("_r", F.explode(rows)).withColumn("_c", F.explode("cols"))
    return out.select("page_id", "table_ord", F.col("_r").alias("row"), F.col("_c").alias("col"),
                      "cell_ord", ((F.col("_r") == F.col("row")) & (F.col("_c") == F.col("col"))).alias("is_origin"),
                      (F.col("tag") == "th").alias("is_header"), "bold", "text",
                      F.transform("link_info", lambda l: l["href"]).alias("links"), "link_info", "node_ord",
                      "table_node")


def _with_header_row(cells: DataFrame) -> DataFrame:
    """Cells with their table's header row (hrow) and width."""
    table = Window.partitionBy("page_id", "table_ord")
    return cells.withColumn("hrow", F.min(F.when(F.col("is_header"), F.col("row"))).over(table)) \
        .withColumn("width", F.max("col").over(table))


def table_headers(cells: DataFrame, stacked: bool = False) -> DataFrame:
    """The unique header name of every column of every table, also of tables
    without data rows: page_id, table_ord, col, header.

    The header row is the first with a th. With `stacked`, the rows below it that
    hold nothing but th belong to it, and a column's header joins their different
    texts from top to bottom."""
    c = _with_header_row(cells)
    head = F.col("row") == F.col("hrow")
    if stacked:
        # the header block ends above the first row with a td
        row = Window.partitionBy("page_id", "table_ord", "row")
        c = c.withColumn("_td", F.max(F.when(~F.col("is_header"), F.col("row"))).over(row))
        c = c.withColumn("_end", F.min(F.when(F.col("_td") > F.col("hrow"), F.col("_td")))
                         .over(Window.partitionBy("page_id", "table_ord")))
        head = head | ((F.col("row") > F.col("hrow")) & (F.col("_end").isNull() | (F.col("row") < F.col("_end"))))
    parts = F.array_sort(F.collect_list(F.when(head & F.col("is_header"), F.struct("row", "text"))))
    names = c.groupBy("page_id", "table_ord", "col").agg(parts.alias("parts"), F.max("width").alias("width"))
    text = F.array_join(F.array_distinct(F.filter(F.transform("parts", lambda p: p["text"]), lambda t: t != "")), " ")
    per_table = names.groupBy("page_id", "table_ord").agg(
        F.max("width").alias("width"), F.map_from_entries(F.collect_list(F.struct("col", text.alias("text")))).alias("names"))
    # columns that no cell holds have headers too
    h = per_table.select("page_id", "table_ord", "names", F.explode(F.sequence(F.lit(1), F.col("width"))).alias("col"))
    name = F.coalesce(F.try_element_at("names", F.col("col")), F.lit(""))
    h = h.select("page_id", "table_ord", "col", F.when(name == "", F.concat(F.lit("column_"), F.col("col").cast("string")))
                 .otherwise(name).alias("header"))
    same = Window.partitionBy("page_id", "table_ord", "header").orderBy("col")
    # the second pass is for headers that equal one numbered in the first
    for _ in range(2):
        h = h.withColumn("_n", F.row_number().over(same)).withColumn(
            "header", F.when(F.col("_n") == 1, F.col("header"))
            .otherwise(F.concat(F.col("header"), F.lit("_"), F.col("_n").cast("string"))))
    return h.drop("_n")


def table_records(cells: DataFrame, stacked: bool = False) -> DataFrame:
    """Header-value records per data row (a row below the header row with a td),
    padded to the table's width; see table_headers for `stacked`."""
    row = Window.partitionBy("page_id", "table_ord", "row")
    c = _with_header_row(cells).withColumn("has_td", F.max(~F.col("is_header")).over(row))
    data = c.where((F.col("hrow").isNull() | (F.col("row") > F.col("hrow"))) & F.col("has_td"))
    rows = data.groupBy("page_id", "table_ord", "row").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "text"))).alias("vals"))
    rows = rows.withColumn("data_row", F.row_number().over(
        Window.partitionBy("page_id", "table_ord").orderBy("row")).cast("int"))
    return rows.join(table_headers(cells, stacked), ["page_id", "table_ord"]).select(
        "page_id", "table_ord", "data_row", "col", "header",
        F.try_element_at("vals", F.col("col")).alias("value"), "row")
