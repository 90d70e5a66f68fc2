"""Athlete registry: athlete lists, name corrections and birth-date lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from fletch.functions.scores import digit_key
from fletch.functions.text import lookup_key, name_key, strip_parentheticals, strip_ws
from fletch.operators.joins import bounded_broadcast
from fletch.operators.matches import role_name_rows
from fletch.session import materialize

EVENT_PREFIXES = ("MEDAL TALLY - ", "Junior National Archery Championship -")

# Event headings of athlete-list documents, tested in this order.
DOCUMENT_EVENTS = ("RECURVE MEN", "RECURVE WOMEN", "COMPOUND MEN", "COMPOUND WOMEN",
                   "INDIAN ROUND MEN", "INDIAN ROUND WOMEN")


def clean_event(c: Column, prefixes=EVENT_PREFIXES) -> Column:
    """Remove each boilerplate prefix as literal text, then trim and upper-case."""
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return F.upper(strip_ws(c))


def normalize_labels(rows: DataFrame, prefixes=EVENT_PREFIXES) -> DataFrame:
    return rows.select("file_name", "row_no",
                       clean_event(F.col("event_name"), prefixes).alias("event_name"),
                       F.upper(strip_ws(F.col("name"))).alias("name"),
                       F.upper(strip_ws(F.col("state_unit"))).alias("state_unit"))


def invalid_dates_per_file(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy("file_name")
            .agg(F.count(F.when(F.col("status") == "invalid", 1)).alias("invalid"),
                 F.count(F.when(F.col("status") == "missing", 1)).alias("missing"),
                 F.count(F.lit(1)).alias("rows")))


def keep_first(rows: DataFrame) -> DataFrame:
    keyed = rows.select(name_key(F.col("name")).alias("key"), "priority", "file_name", "row_no",
                        "event_name", "dob", "state_unit").where(F.col("key") != "")
    best = keyed.groupBy("key").agg(
        F.min(F.struct("priority", "file_name", "row_no", "event_name", "dob", "state_unit")).alias("r"),
        F.count(F.lit(1)).alias("listings"))
    return best.select(F.col("key").alias("name"), "r.file_name", "r.row_no", "r.event_name", "r.dob",
                       "r.state_unit", "listings")


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """alias -> canonical, the row with the greatest fix_id winning."""
    return fixes.groupBy("alias").agg(F.max_by("canonical", "fix_id").alias("canonical"))


def correct(df: DataFrame, column: str, fixes: DataFrame) -> DataFrame:
    """Replace a cleaned name by its correction (one hop)."""
    fx = bounded_broadcast(latest_fixes(fixes).select(F.col("alias").alias(f"_{column}_alias"),
                                                      F.col("canonical").alias(f"_{column}_fix")))
    return (df.join(fx, F.col(column) == F.col(f"_{column}_alias"), "left")
              .withColumn(column, F.coalesce(f"_{column}_fix", column))
              .drop(f"_{column}_alias", f"_{column}_fix"))


def corrected_role_names(lines: DataFrame, fixes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(line, role, corrected name) rows of the match exports."""
    rows = role_name_rows(lines, extra)
    return correct(rows, "name", fixes)


def correct_names(lines: DataFrame, fixes: DataFrame) -> DataFrame:
    counts = role_name_rows(lines).groupBy("name").agg(F.count(F.lit(1)).alias("mentions"))
    fx = bounded_broadcast(latest_fixes(fixes))
    out = counts.join(fx, counts["name"] == fx["alias"], "left")
    return out.select("name", F.coalesce("canonical", "name").alias("corrected"),
                      F.col("canonical").isNotNull().alias("fixed"), "mentions")


def _pieces(length: Column, part) -> list[Column]:
    """A text's length cut into three: part(number, start, size) for each."""
    cuts = [F.lit(0), F.floor(length / 3), F.floor(length * 2 / 3), length]
    return [part(i, cuts[i].cast("int"), (cuts[i + 1] - cuts[i]).cast("int")) for i in range(3)]


def close_names(names: DataFrame, listed: DataFrame) -> DataFrame:
    """The listed names closest to each name, at most two edits away, ties
    included: name, suggestion, distance.

    Two edits leave at least one of three pieces of a listed name as it is,
    moved by at most two places. So only names that share a piece, for a fitting
    length, are compared, and a name has the same few keys however long it is."""
    piece = lambda text, start, size: F.substring(text, start + 1, size)
    keys = F.array(*_pieces(F.length("suggestion"), lambda i, start, size: F.struct(
        F.length("suggestion").alias("n"), F.lit(i).alias("i"), piece(F.col("suggestion"), start, size).alias("piece"))))
    listed = listed.select(F.col("name").alias("suggestion")).select("suggestion", F.explode(keys).alias("key"))
    lengths = F.explode(F.filter(F.sequence(F.length("name") - 2, F.length("name") + 2), lambda n: n > 0))
    moved = F.flatten(F.array(*_pieces(F.col("n"), lambda i, start, size: F.transform(
        F.filter(F.sequence(F.greatest(start - 2, F.lit(0)), start + 2), lambda at: at + size <= F.length("name")),
        lambda at: F.struct(F.col("n").alias("n"), F.lit(i).alias("i"), piece(F.col("name"), at, size).alias("piece"))))))
    wanted = names.select("name", lengths.alias("n")).select("name", F.explode(F.array_distinct(moved)).alias("key"))
    pairs = wanted.join(listed, "key").select("name", "suggestion", F.levenshtein("name", "suggestion", 2).alias("distance")) \
        .where("distance between 1 and 2").distinct()
    least = pairs.groupBy("name").agg(F.min("distance").alias("distance"))
    return pairs.join(least, ["name", "distance"]).select("name", "suggestion", "distance")


def name_fix_candidates(lines: DataFrame, rows: DataFrame, fixes: DataFrame) -> DataFrame:
    """Suggested corrections for match names that no athlete list contains, with
    the number of lines that mention them."""
    listed = rows.select(name_key(F.col("name")).alias("name")).where(F.col("name") != "").distinct()
    unknown = corrected_role_names(lines, fixes).join(listed, "name", "left_anti") \
        .select("name", "source_file", "line_no").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("mentions"))
    return close_names(unknown, listed).join(unknown, "name")


def compare_vocabularies(rows: DataFrame, lines: DataFrame) -> DataFrame:
    reg = (rows.select(clean_event(F.col("event_name")).alias("label"))
           .where(F.col("label").isNotNull() & (F.col("label") != ""))
           .groupBy("label").agg(F.count(F.lit(1)).alias("registry_rows")))
    mat = (lines.select(F.upper(strip_ws(F.col("event"))).alias("label"))
           .where(F.col("label").isNotNull() & (F.col("label") != ""))
           .groupBy("label").agg(F.count(F.lit(1)).alias("match_rows")))
    out = reg.join(mat, "label", "full_outer")
    side = (F.when(F.col("registry_rows").isNotNull() & F.col("match_rows").isNotNull(), F.lit("both"))
             .when(F.col("registry_rows").isNotNull(), F.lit("registry")).otherwise(F.lit("matches")))
    return out.select("label", side.alias("side"),
                      F.coalesce("registry_rows", F.lit(0)).cast("bigint").alias("registry_rows"),
                      F.coalesce("match_rows", F.lit(0)).cast("bigint").alias("match_rows"))


def _members(c: Column) -> Column:
    """Cleaned members of a side: parentheticals removed, split at ' / ',
    trimmed, collapsed and upper-cased; null gives one null member."""
    return F.transform(F.split(strip_parentheticals(c), " / "), lambda p: name_key(p))


def document_athletes(lines: DataFrame, events=DOCUMENT_EVENTS) -> DataFrame:
    """Athlete rows of document text lines with the current event heading.

    The heading is carried down in two steps: the last heading of each page
    is found by aggregation, carried across the pages of a document by a
    window over pages (far fewer rows than lines), then filled within each
    page by a window partitioned by (document, page).
    """
    marker = F.lit(None).cast("string")
    for e in reversed(events):
        marker = F.when(F.col("text").contains(e), F.lit(e)).otherwise(marker)
    marked = lines.withColumn("heading", marker)
    page_last = (marked.where(F.col("heading").isNotNull()).groupBy("doc_id", "page_no")
                 .agg(F.max_by("heading", "line_no").alias("page_heading")))
    pages = marked.select("doc_id", "page_no").distinct()
    w_prev = Window.partitionBy("doc_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    page_start = (pages.join(page_last, ["doc_id", "page_no"], "left")
                  .withColumn("start_heading", F.last("page_heading", ignorenulls=True).over(w_prev))
                  .select("doc_id", "page_no", "start_heading"))
    w_lines = (Window.partitionBy("doc_id", "page_no").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, 0))
    out = (marked.join(page_start, ["doc_id", "page_no"], "left")
           .withColumn("event_name", F.coalesce(F.last("heading", ignorenulls=True).over(w_lines),
                                                F.col("start_heading"))))
    tokens = F.split(strip_ws(F.col("text")), r"(?U)\s+")
    n = F.size(tokens)
    out = out.where((n > 5) & F.col("text").contains(".")).withColumn("_t", tokens)
    name = F.array_join(F.slice(F.col("_t"), 3, F.greatest(n - 7, F.lit(0))), " ")
    return out.select("doc_id", "page_no", "line_no", "event_name", name.alias("name"),
                      F.element_at(F.col("_t"), -5).alias("dob"),
                      F.element_at(F.col("_t"), -3).alias("state_unit"))


def state_lookup_keys(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("state_unit").isNotNull()).groupBy("state_unit")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("state_unit", lookup_key(F.col("state_unit")).alias("key"), "rows"))
