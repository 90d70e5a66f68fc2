"""Operators over raw match rows.

Every function takes and returns a DataFrame and uses only built-in
expressions, so Catalyst keeps them in one code-generated stage; the only
shuffles are the ones a result needs (one row per line, or an aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fletch.functions.scores import (digit_key, integer_score, normalized_score,
                                     shootoff_pair, starred_key)
from fletch.functions.text import (blank_to_null, clean_name_text, collapse_ws, is_blank,
                                   name_key, parentheticals, split_members, strip_parentheticals,
                                   strip_ws)

ROLE_COLUMNS = {"a": "player_a", "b": "player_b", "winner": "winner"}
WINNER_RULES = ("integer", "digits", "shootoff", "starred", "marked")


def _side_winner(a_wins: Column, b_wins: Column) -> Column:
    return F.when(a_wins, F.lit("a")).when(b_wins, F.lit("b"))


def winner_side(score_a: Column, score_b: Column, rule: str) -> Column:
    """'a', 'b' or null under one of the winner rules.

    integer  -- both scores must be whole numbers; the greater wins, ties none
    digits   -- all digit runs compared as a list; ties none
    shootoff -- (base, tiebreak) pair; ties and unreadable scores go to a
    starred  -- first number, then a starred or plus-marked tiebreak; ties a
    """
    if rule == "integer":
        ia, ib = integer_score(score_a), integer_score(score_b)
        return _side_winner(ia > ib, ib > ia)
    if rule == "digits":
        ka, kb = digit_key(score_a), digit_key(score_b)
        return _side_winner(ka > kb, kb > ka)
    if rule == "shootoff":
        pa, pb = shootoff_pair(score_a), shootoff_pair(score_b)
        return F.when(pb > pa, F.lit("b")).otherwise(F.lit("a"))
    if rule == "starred":
        ka, kb = starred_key(score_a), starred_key(score_b)
        return F.when(kb > ka, F.lit("b")).otherwise(F.lit("a"))
    if rule == "marked":
        raise ValueError("the marked rule needs bold flags: use marked_winner_side")
    raise ValueError(f"unknown winner rule {rule!r}; expected one of {WINNER_RULES}")


def marked_winner_side(bold_a: Column, bold_b: Column, score_a: Column, score_b: Column) -> Column:
    """Marked rule: when exactly one side is marked bold it wins whatever the
    scores; otherwise digit runs decide, any number beating an empty score,
    and equal keys give no winner."""
    a, b = F.coalesce(bold_a, F.lit(False)), F.coalesce(bold_b, F.lit(False))
    ka, kb = digit_key(score_a), digit_key(score_b)
    return (F.when(a & ~b, F.lit("a")).when(b & ~a, F.lit("b"))
             .when(ka > kb, F.lit("a")).when(kb > ka, F.lit("b")))


def decide_winner(df: DataFrame, rule: str, a: str = "player_a", b: str = "player_b",
                  score_a: str = "score_a", score_b: str = "score_b") -> DataFrame:
    """Add winner_side and winner (that side's text as stored)."""
    side = winner_side(F.col(score_a), F.col(score_b), rule)
    return (df.withColumn("winner_side", side)
              .withColumn("winner", F.when(F.col("winner_side") == "a", F.col(a))
                                     .when(F.col("winner_side") == "b", F.col(b))))


def score_keys(df: DataFrame) -> DataFrame:
    """One row per line and side with the score's clean text and rule keys."""
    sides = F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("score_a").alias("score")),
        F.struct(F.lit("b").alias("side"), F.col("score_b").alias("score"))))
    out = df.select("source_file", "line_no", sides.alias("s")).select("source_file", "line_no", "s.*")
    pair = shootoff_pair(F.col("score"))
    return out.select(
        "source_file", "line_no", "side", "score",
        collapse_ws(F.col("score")).alias("clean"),
        normalized_score(F.col("score")).alias("norm"),
        digit_key(F.col("score")).alias("digit_key"),
        pair["base"].alias("base"), pair["tiebreak"].alias("tiebreak"))


def drop_empty_matches(df: DataFrame) -> DataFrame:
    """Drop rows where both sides are blank; byes and one-sided rows stay."""
    return df.where(~(is_blank(F.col("player_a")) & is_blank(F.col("player_b"))))


def explode_members_cross(df: DataFrame) -> DataFrame:
    """Every combination of a member of side a, side b and the winner.

    Team size bounds the growth (3 v 3 with a winner gives 27 rows); a blank
    value contributes one null member.
    """
    out = df
    for col, member in (("player_a", "member_a"), ("player_b", "member_b"), ("winner", "member_winner")):
        out = out.withColumn(member, F.explode_outer(split_members(F.col(col))))
    return out.select("source_file", "line_no", "member_a", "member_b", "member_winner")


def explode_members_zip(df: DataFrame) -> DataFrame:
    """Members paired by position, padding the shorter lists with null."""
    zipped = F.arrays_zip(split_members(F.col("player_a")).alias("a"),
                          split_members(F.col("player_b")).alias("b"),
                          split_members(F.col("winner")).alias("w"))
    out = df.select("source_file", "line_no", F.posexplode_outer(zipped).alias("pos", "m"))
    return out.select("source_file", "line_no",
                      F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int").alias("member_ord"),
                      F.col("m.a").alias("member_a"), F.col("m.b").alias("member_b"),
                      F.col("m.w").alias("member_winner"))


def role_affiliations(c: Column) -> Column:
    """Distinct trimmed parenthesized texts of one value, in first-seen order."""
    return F.array_distinct(F.transform(parentheticals(c), lambda t: strip_ws(t)))


def explode_affiliations(df: DataFrame) -> DataFrame:
    """One row per line, role and distinct affiliation; none gives a null row."""
    roles = F.array(*[F.struct(F.lit(role).alias("role"), role_affiliations(F.col(col)).alias("affs"))
                      for role, col in ROLE_COLUMNS.items()])
    out = df.select("source_file", "line_no", F.explode(roles).alias("r"))
    return out.select("source_file", "line_no", F.col("r.role").alias("role"),
                      F.explode_outer("r.affs").alias("affiliation"))


def strip_affiliations(df: DataFrame) -> DataFrame:
    return df.select("source_file", "line_no",
                     *[strip_parentheticals(F.col(c)).alias(c) for c in ("player_a", "player_b", "winner")])


def split_affiliation(df: DataFrame) -> DataFrame:
    """'Name (Affiliation)' split into name and affiliation, per side."""
    sides = F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("player_a").alias("value")),
        F.struct(F.lit("b").alias("side"), F.col("player_b").alias("value"))))
    out = df.select("source_file", "line_no", sides.alias("s")).select("source_file", "line_no", "s.*")
    v = F.col("value")
    trimmed = strip_ws(v)
    return out.select(
        "source_file", "line_no", "side", "value",
        strip_ws(F.regexp_extract(v, r"^([^(]*)", 1)).alias("name"),
        F.when(v.rlike(r"\([^)]*\)"), strip_ws(F.regexp_extract(v, r"\(([^)]*)\)", 1))).alias("affiliation"),
        F.regexp_replace(trimmed, r"(?U)\s*\(.{3}\)$", "").alias("without_code"))


def clean_text(df: DataFrame) -> DataFrame:
    return df.select("source_file", "line_no",
                     *[clean_name_text(F.col(c)).alias(c) for c in ("player_a", "player_b", "winner")])


def role_names(c: Column) -> Column:
    """Athlete names of one role: parentheticals removed, split at ' / ',
    white space collapsed, upper-cased; empty names dropped, duplicates once."""
    parts = F.split(strip_parentheticals(c), " / ")
    names = F.transform(parts, lambda p: name_key(p))
    return F.array_distinct(F.coalesce(F.filter(names, lambda n: n != ""),
                                       F.array().cast("array<string>")))


def role_name_rows(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per line, role and distinct cleaned name."""
    keep = ["source_file", "line_no"] + (extra or [])
    roles = F.array(*[F.struct(F.lit(role).alias("role"), role_names(F.col(col)).alias("names"))
                      for role, col in ROLE_COLUMNS.items()])
    out = df.select(*keep, F.explode(roles).alias("r"))
    return out.select(*keep, F.col("r.role").alias("role"), F.explode("r.names").alias("name"))


def participants(df: DataFrame) -> DataFrame:
    return (role_name_rows(df).groupBy("role", "name")
            .agg(F.count(F.lit(1)).alias("matches")))


def distinct_values(df: DataFrame) -> DataFrame:
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value"))
                      for k, c in (("championship", "championship_name"), ("event", "event"),
                                   ("section", "round_name"), ("round", "round"))])
    out = df.select("source_file", F.explode(kinds).alias("k")).select("source_file", "k.*")
    return (out.where(F.col("value").isNotNull()).groupBy("kind", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")))


def take_last_per_group(df: DataFrame, k: int = 2) -> DataFrame:
    """Keep the last k lines of each (source_file, event) group; pos 1 is last.

    A row_number filter over a partitioned window is planned as a group
    limit, so each task keeps at most k rows per group before sorting.
    """
    w = Window.partitionBy("source_file", "event").orderBy(F.col("line_no").desc())
    return (df.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
              .select("source_file", "event", F.col("pos").cast("int").alias("pos"), "line_no", "round",
                      "player_a", "player_b", "score_a", "score_b", "winner"))


def athletes_per_championship(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct athletes per championship with exact mention counts.

    HyperLogLog sketches merge map-side, so a championship holding a large
    share of the rows never funnels its names through one task.
    """
    rows = role_name_rows(df.where(F.col("championship_name").isNotNull()), ["championship_name"])
    return (rows.groupBy("championship_name")
            .agg(F.approx_count_distinct("name", relative_error).cast("double").alias("athletes_est"),
                 F.count(F.lit(1)).alias("mentions")))


def member_country_rows(df: DataFrame) -> DataFrame:
    """Cleaning step: one row per combination of members and countries of
    side a, side b and the winner (null or no parenthetical gives one null)."""
    out = df
    for col in ("player_a", "player_b", "winner"):
        out = (out.withColumn(f"_{col}_countries", F.array_distinct(parentheticals(F.col(col))))
                  .withColumn(f"_{col}_members", F.split(strip_parentheticals(F.col(col)), " / ")))
    for col in ("player_a", "player_b", "winner"):
        out = (out.withColumn(f"{col}_member", F.explode_outer(f"_{col}_members"))
                  .withColumn(f"{col}_country_raw", F.explode_outer(f"_{col}_countries")))
    return out


def blank_score(c: Column) -> Column:
    return blank_to_null(strip_ws(c))
