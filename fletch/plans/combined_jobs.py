"""Matches of all sources in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.functions.text import is_blank, strip_ws
from fletch.operators.labels import map_label
from fletch.operators.matches import drop_empty_matches
from fletch.plans import api_jobs, games_jobs, wiki_jobs
from fletch.session import materialize
from fletch.sources.tables import distinct_match_rows, read_table

MATCH_COLUMNS = ["championship_name", "event", "round_name", "player_a", "score_a", "player_b", "score_b", "winner"]


def combine_matches(sources: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Union of match tables by source name, with standard event and round
    labels; blank text becomes null. A match in two sources stays twice."""
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("source"), *[F.col(c).cast("string").alias(c) for c in MATCH_COLUMNS])
        for name, df in sources.items()])
    for column, kind in (("event", "event"), ("round_name", "round")):
        rows = map_label(rows.withColumn(column, strip_ws(F.col(column))), column, aliases, kind)
    return rows.select("source", *[F.when(~is_blank(F.col(c)), F.col(c)).alias(c) for c in MATCH_COLUMNS])


def consolidated_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches of wiki pages, games-site pages, API payloads and raw exports,
    written as one table."""
    wiki = wiki_jobs.championship_matches(spark, base_dir).withColumn("round_name", F.col("round")) \
        .withColumn("event", F.substring_index("event_title", " – ", -1))
    exports = distinct_match_rows(spark, base_dir, ["source_file", "line_no", "championship_name", "event", "round",
                                                    "player_a", "score_a", "player_b", "score_b", "winner"])
    return materialize(combine_matches({
        "wiki": wiki,
        "games": games_jobs.tile_matches(spark, base_dir).withColumnRenamed("round", "round_name"),
        "api": api_jobs.api_match_results(spark, base_dir).withColumnRenamed("event_name", "event"),
        "export": drop_empty_matches(exports).withColumnRenamed("round", "round_name"),
    }, read_table(spark, base_dir, "label_aliases")), "consolidated-matches")
