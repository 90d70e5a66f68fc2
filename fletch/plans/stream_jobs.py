"""Incremental jobs run over the stored tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fletch.sources.tables import read_table
from fletch.streaming import incremental as inc


def _schema(spark, base_dir, name):
    return read_table(spark, base_dir, name).schema


def page_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current snapshot of every url, merged from the page fetches."""
    stream = inc.table_stream(spark, base_dir, "stored_pages", _schema(spark, base_dir, "stored_pages"))
    return inc.update_page_snapshots(spark, stream, inc.new_state_folder(spark, "page-snapshots"))


def api_matches_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The API match table maintained from response pages as they arrive."""
    stream = inc.table_stream(spark, base_dir, "api_responses", _schema(spark, base_dir, "api_responses"))
    aliases = read_table(spark, base_dir, "label_aliases")
    return inc.update_api_matches(spark, stream, aliases, inc.new_state_folder(spark, "api-matches"))


def leaderboards_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboard rows of the current fetch of every leaderboard page."""
    stream = inc.table_stream(spark, base_dir, "stored_pages", _schema(spark, base_dir, "stored_pages"))
    return inc.update_leaderboards(spark, stream, inc.new_state_folder(spark, "leaderboards"))
