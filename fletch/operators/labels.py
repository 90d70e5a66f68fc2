"""Standardizing labels and countries against alias vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletch.functions.text import strip_ws
from fletch.operators.joins import bounded_broadcast
from fletch.operators.matches import explode_affiliations, member_country_rows


def unambiguous_aliases(aliases: DataFrame) -> DataFrame:
    """(kind, raw) pairs that map to exactly one canonical label."""
    return (aliases.groupBy("kind", "raw")
            .agg(F.countDistinct("canonical").alias("n"), F.min("canonical").alias("canonical"))
            .where("n = 1").drop("n"))


def standardize_labels(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct raw event and round labels with lenient and strict mappings.

    The line table is aggregated to distinct labels first; only that small
    result meets the alias vocabulary.
    """
    kinds = F.array(F.struct(F.lit("event").alias("kind"), F.col("event").alias("raw")),
                    F.struct(F.lit("round").alias("kind"), F.col("round").alias("raw")))
    counts = (lines.select(F.explode(kinds).alias("k")).select("k.*")
              .where(F.col("raw").isNotNull())
              .groupBy("kind", "raw").agg(F.count(F.lit(1)).alias("rows")))
    mapped = counts.join(bounded_broadcast(unambiguous_aliases(aliases)), ["kind", "raw"], "left")
    return mapped.select("kind", "raw", F.coalesce("canonical", "raw").alias("lenient"),
                         F.col("canonical").alias("strict"), "rows")


def standardize_countries(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Every affiliation text with its code, whether it is known, and mentions."""
    counts = (explode_affiliations(lines).where(F.col("affiliation").isNotNull())
              .groupBy("affiliation").agg(F.count(F.lit(1)).alias("mentions")))
    dim = bounded_broadcast(countries.select(F.col("raw").alias("affiliation"), "code"))
    out = counts.join(dim, "affiliation", "left")
    return out.select("affiliation", F.coalesce("code", "affiliation").alias("code"),
                      F.col("code").isNotNull().alias("known"), "mentions")


def map_label(df: DataFrame, column: str, aliases: DataFrame, kind: str) -> DataFrame:
    """Replace a label column by its canonical value (exact trimmed match);
    unknown values and ambiguous raws stay unchanged."""
    dim = bounded_broadcast(unambiguous_aliases(aliases).where(F.col("kind") == kind)
                            .select(F.col("raw").alias("_raw"), F.col("canonical").alias("_canon")))
    out = df.join(dim, strip_ws(F.col(column)) == F.col("_raw"), "left")
    return out.withColumn(column, F.coalesce("_canon", column)).drop("_raw", "_canon")


def clean_matches(lines: DataFrame, aliases: DataFrame, countries: DataFrame) -> DataFrame:
    """Standardized rows per athlete combination with canonical labels and codes."""
    df = map_label(lines, "event", aliases, "event")
    df = map_label(df, "round", aliases, "round")
    df = member_country_rows(df)
    codes = bounded_broadcast(countries.select("raw", "code"))
    for col in ("player_a", "player_b", "winner"):
        c = codes.select(F.col("raw").alias(f"_{col}_raw"), F.col("code").alias(f"_{col}_code"))
        df = (df.join(c, F.col(f"{col}_country_raw") == F.col(f"_{col}_raw"), "left")
                .withColumn(f"{col}_country", F.coalesce(f"_{col}_code", f"{col}_country_raw")))
    return df.select(
        "source_file", "line_no", "championship_name", "event", F.col("round").alias("round_name"),
        F.col("player_a_member").alias("player_a"), "player_a_country", "score_a",
        F.col("player_b_member").alias("player_b"), "player_b_country", "score_b",
        F.col("winner_member").alias("winner"), "winner_country")
