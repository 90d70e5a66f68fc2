"""Text column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the loop. Java regular expressions need
the (?U) flag for \\s to match the non-breaking space and other Unicode
white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"(?U)\s"
# All characters that (?U)\s matches. Trimming them looks at the ends of a text only.
WHITE_SPACE = "".join(map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                0x205F, 0x3000]))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP included)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_ws(c: Column) -> Column:
    """Replace each run of Unicode white space by one space and trim."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (strip_ws(c) == "")


def remove_footnotes(c: Column) -> Column:
    """Remove every '[...]' group (no nesting), e.g. '[a]' footnote marks."""
    return F.regexp_replace(c, r"\[[^\]]*\]", "")


def clean_name_text(c: Column) -> Column:
    """Footnotes removed, white space collapsed, trimmed; '' and 'nan' become null."""
    cleaned = collapse_ws(remove_footnotes(c))
    return F.when((cleaned == "") | (F.lower(cleaned) == "nan"), F.lit(None)).otherwise(cleaned)


def strip_parentheticals(c: Column) -> Column:
    """Drop every '(...)' group with the white space before it and write
    slashes as ' / ', then trim: 'A (X) / B (X)' -> 'A / B'."""
    no_parens = F.regexp_replace(c, r"(?U)\s*\([^)]*\)", "")
    return strip_ws(F.regexp_replace(no_parens, r"(?U)\s*/\s*", " / "))


def parentheticals(c: Column) -> Column:
    """All texts between '(' and the next ')', in order (untrimmed)."""
    return F.regexp_extract_all(c, F.lit(r"\(([^)]*)\)"), 1)


def name_key(c: Column) -> Column:
    """Name comparison form: trimmed, inner white space collapsed, upper-cased."""
    return F.upper(collapse_ws(c))


def lookup_key(c: Column) -> Column:
    """Key used to match state and team labels across sources.

    Lower-case, '&' read as 'and', runs outside a-z0-9 as one space, the word
    'and' removed, spaces collapsed and trimmed: 'North & South' and
    'north and  south' both give 'north south'.
    """
    k = F.regexp_replace(F.lower(c), "&", " and ")
    k = F.regexp_replace(k, "[^a-z0-9]+", " ")
    k = F.regexp_replace(k, r"\band\b", " ")
    return F.trim(F.regexp_replace(k, " +", " "))


def slugify(c: Column, default: str) -> Column:
    """Lower-case, runs outside a-z0-9 as '-', '-' stripped at both ends."""
    s = F.regexp_replace(F.lower(c), "[^a-z0-9]+", "-")
    s = F.regexp_replace(s, "^-+|-+$", "")
    return F.when(s == "", F.lit(default)).otherwise(s)


def split_members(c: Column, pattern: str = r"(?U)\s*[/,]\s*") -> Column:
    """Split a team label into trimmed, non-empty members.

    Null or blank text gives an empty array.
    """
    parts = F.transform(F.split(c, pattern), lambda p: strip_ws(p))
    return F.coalesce(F.filter(parts, lambda p: p != ""), F.array().cast("array<string>"))
