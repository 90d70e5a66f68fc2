"""Jobs over stored web pages (the stored_pages table).

Pages are filtered (site, current fetch) before the markup is tokenized,
because the optimizer cannot push filters through the Python tokenizer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.functions.text import slugify
from fletch.operators import page_structure as ps
from fletch.operators.joins import bounded_broadcast
from fletch.sources.html import PAGE_TABLE_OPTIONS, parsed_pages
from fletch.session import shared_table, table_path
from fletch.sources.tables import read_table

PAGE_COLUMNS = ["page_id", "url", "site", "fetched_at", "html"]
# The sites whose pages have jobs of their own.
SITES = ("wiki", "games")
EDITION = "2022 Asian Games"


def stored_pages(spark: SparkSession, base_dir: str, table: str = "stored_pages") -> DataFrame:
    """Pages of a table; event_pages holds wiki pages only and has no site."""
    if table != "event_pages":
        return read_table(spark, base_dir, table, PAGE_COLUMNS)
    return read_table(spark, base_dir, table, [c for c in PAGE_COLUMNS if c != "site"]).withColumn("site", F.lit("wiki"))


def site_pages(spark: SparkSession, base_dir: str, site: str | None = None, latest: bool = False,
               table: str = "stored_pages") -> DataFrame:
    """A site's stored pages (every fetch, or the current fetch per url) with
    their title and their markup parsed. Each fetch of a data folder is parsed once in an
    application, when a job first needs its site. The fetches that later ones
    replace are few, so they are sent to the pages rather than the pages
    shuffled."""
    source = [table_path(base_dir, table)]
    stored = stored_pages(spark, base_dir, table)
    known = F.coalesce(F.col("site").isin(*SITES), F.lit(False))

    def parsed(name: str | None) -> DataFrame:
        wanted = stored.where(F.col("site") == name if name else ~known)
        return shared_table(spark, f"parsed-pages-{name or 'other'}", source, lambda: ps.with_title(parsed_pages(wanted)),
                            **PAGE_TABLE_OPTIONS)

    pages = parsed(site) if site else reduce(DataFrame.unionByName, map(parsed, (*SITES, None)))
    if latest:
        replaced = shared_table(spark, "replaced-fetches", source,
                                lambda: ps.replaced_fetches(stored_pages(spark, base_dir, table)))
        pages = pages.join(bounded_broadcast(replaced), "page_id", "left_anti")
    return pages


def latest_addresses(spark: SparkSession, base_dir: str, site: str) -> DataFrame:
    """The current fetch of every url of a site, without its markup, for jobs that
    need nothing of it."""
    fetches = read_table(spark, base_dir, "stored_pages", [c for c in PAGE_COLUMNS if c != "html"])
    return fetches.where(F.col("site") == site).join(ps.replaced_fetches(fetches), "page_id", "left_anti")


def page_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and base URL of every stored fetch."""
    return ps.page_metadata(site_pages(spark, base_dir))


def page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hyperlink with its text, title and absolute URL."""
    return ps.page_links(site_pages(spark, base_dir)).drop("node_ord")


def page_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-level blocks of every wiki article with their headings."""
    return ps.page_blocks(site_pages(spark, base_dir, "wiki")).select(*ps.PAGE_BLOCK_COLUMNS)


def page_outline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headings with their parents, and blocks with the section they belong to."""
    return ps.page_outline(ps.page_blocks(site_pages(spark, base_dir, "wiki")))


def block_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every article block looks like, to survey page layouts."""
    return ps.block_profile(site_pages(spark, base_dir, "wiki"))


def section_text(spark: SparkSession, base_dir: str, headings=ps.SECTION_HEADINGS) -> DataFrame:
    """The text of the named sections of every wiki article."""
    blocks = ps.page_blocks(site_pages(spark, base_dir, "wiki"))
    wanted = spark.createDataFrame([(h,) for h in headings], "heading string")
    return ps.section_text(blocks, ps.section_bounds(blocks, wanted))


def table_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position of every table with its cell."""
    return ps.table_cells(site_pages(spark, base_dir)).drop("link_info", "node_ord", "table_node")


def table_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table as header-value records."""
    return ps.table_records(ps.table_cells(site_pages(spark, base_dir))).drop("row")


def add_slug(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-safe slug of every page from the last segment of its URL path."""
    pages = read_table(spark, base_dir, "stored_pages", ["page_id", "url"])
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    segment = F.substring_index(F.regexp_replace(path, "/+$", ""), "/", -1)
    return pages.select("page_id", segment.alias("segment"), slugify(segment, "page").alias("slug"))


def route_pages(spark: SparkSession, base_dir: str, edition: str = EDITION) -> DataFrame:
    """Route wiki pages by title: overview, individual, team or mixed team;
    other event pages go to rejects with a reason."""
    pages = site_pages(spark, base_dir, "wiki")
    knockout = pages.select("page_id", F.exists("nodes", lambda n: n["element_id"] == "Knockout_round").alias("has_knockout"))
    meta = ps.page_metadata(pages)
    t = F.lower(F.col("title"))
    route = (F.when(~F.col("title").contains(" – "), F.lit("overview"))
              .when(t.contains("mixed team"), F.lit("mixed_team"))
              .when(t.contains("team"), F.lit("team"))
              .when(t.contains("individual"), F.lit("individual"))
              .otherwise(F.lit("reject")))
    out = meta.join(knockout, "page_id")
    return out.select("page_id", "title", route.alias("route"),
                      F.when(route == "reject", F.lit("unknown event type")).alias("reason"),
                      (F.col("title").contains(edition) & F.coalesce("has_knockout", F.lit(False)))
                      .alias("last_score_cell"))


ADD_SLUG_SQL = r"""
WITH p AS (SELECT page_id, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path
           FROM stored_pages),
s AS (SELECT page_id, string_split(regexp_replace(path, '/+$', ''), '/')[-1] AS segment FROM p)
SELECT page_id, segment,
  coalesce(nullif(regexp_replace(regexp_replace(lower(segment), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''),
           'page') AS slug
FROM s"""
