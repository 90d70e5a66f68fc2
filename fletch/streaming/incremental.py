"""Incremental jobs for tables that keep receiving rows.

Each job reads its input table as a Structured Streaming source and keeps a
result folder current. Progress lives in a streaming checkpoint, so a
stopped job resumes where it left off; every micro-batch writes its output
into a folder named by the batch id, so a batch that is run again after a
failure replaces its own output instead of adding to it. The current result
is read from those folders (merge on read): repeated rows, late rows and
rows arriving in any order all lead to the same final table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fletch.operators import payloads as pl
from fletch.session import checkpoint_dir, path_status, table_path
from fletch.sources.payloads import with_parsed


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a streaming source: a folder of Parquet files, or
    the single file <name>.parquet inside base_dir."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_status(spark, path).get("folder"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)


def _write_batch(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, part, f"batch_id={batch_id}"))


def _read_parts(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    path = os.path.join(root, part)
    if not path_status(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).parquet(path)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, mode: str = "append"):
    """Process everything available now, then stop (resumable from checkpoint)."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def start_continuous(stream: DataFrame, handler, checkpoint: str, mode: str = "append",
                     every: str = "1 minute"):
    """Keep processing new rows at a fixed interval; returns the running
    query (stop it with query.stop(); a later start resumes from the
    checkpoint)."""
    return (stream.writeStream.outputMode(mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def continuous_jobs(spark: SparkSession, base_dir: str, root: str, every: str = "1 minute") -> dict:
    """Start the three incremental jobs over base_dir, keeping their state
    and results under root; read the current tables with current_snapshots,
    current_api_matches and current_leaderboards."""
    from fletch.sources.tables import read_table
    pages_schema = read_table(spark, base_dir, "stored_pages").schema
    api_schema = read_table(spark, base_dir, "api_responses").schema
    aliases = read_table(spark, base_dir, "label_aliases")
    snap, api, boards = (os.path.join(root, x) for x in ("page-snapshots", "api-matches", "leaderboards"))
    return {
        "page_snapshots": start_continuous(
            snapshot_updates(table_stream(spark, base_dir, "stored_pages", pages_schema)),
            snapshot_handler(snap), os.path.join(snap, "_progress"), "update", every),
        "api_matches": start_continuous(
            table_stream(spark, base_dir, "api_responses", api_schema), api_match_handler(api, aliases),
            os.path.join(api, "_progress"), "append", every),
        "leaderboards": start_continuous(
            table_stream(spark, base_dir, "stored_pages", pages_schema), leaderboard_handler(boards),
            os.path.join(boards, "_progress"), "append", every),
    }


def new_state_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for a job's state under the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


# --- current page snapshots -------------------------------------------------------

def snapshot_updates(pages: DataFrame) -> DataFrame:
    """Streaming aggregate of page fetches per url.

    Fetches are de-duplicated by page_id in streaming state, so a batch
    delivered twice counts once; max and min are indifferent to arrival
    order, so a late, older fetch never replaces the current one.
    """
    fetches = (pages.select("url", "page_id", "site", "fetched_at", F.length("html").cast("int").alias("html_length"))
               .dropDuplicates(["page_id"]))
    return fetches.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "site", "html_length")).alias("cur"),
        F.count(F.lit(1)).alias("fetch_count"), F.min("fetched_at").alias("first_fetched_at"))


def snapshot_handler(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("url", F.col("cur.page_id").alias("page_id"), F.col("cur.site").alias("site"),
                                  F.col("cur.fetched_at").alias("fetched_at"),
                                  F.col("cur.html_length").alias("html_length"), "fetch_count", "first_fetched_at"),
                     root, "updates", batch_id)
    return handle


SNAPSHOT_DDL = ("url string, page_id bigint, site string, fetched_at timestamp, html_length int, "
                "fetch_count bigint, first_fetched_at timestamp, batch_id int")


def current_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The current-pages table: the latest update of every url."""
    u = _read_parts(spark, root, "updates", SNAPSHOT_DDL)
    w = Window.partitionBy("url").orderBy(F.col("batch_id").desc())
    return (u.withColumn("_r", F.row_number().over(w)).where("_r = 1")
             .select("url", "page_id", "site", "fetched_at", "html_length", "fetch_count", "first_fetched_at"))


def update_page_snapshots(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    run_until_caught_up(snapshot_updates(stream), snapshot_handler(root), os.path.join(root, "_progress"), "update")
    return current_snapshots(spark, root)


# --- API match table -----------------------------------------------------------------

def api_match_handler(root: str, aliases: DataFrame):
    def handle(batch: DataFrame, batch_id: int) -> None:
        responses = batch.select("response_id", "file_name", "endpoint", "page_no", "body")
        _write_batch(pl.match_result_rows(responses, aliases), root, "rows", batch_id)
        seen = with_parsed(responses).select("response_id", "file_name", "page_no", "valid")
        _write_batch(seen, root, "responses", batch_id)
    return handle


def current_api_matches(spark: SparkSession, root: str) -> DataFrame:
    """Match rows of the first stored copy of every page, without files that
    hold any unparsable page, one row per key."""
    responses = _read_parts(spark, root, "responses",
                            "response_id bigint, file_name string, page_no int, valid boolean, batch_id int")
    rows = spark.read.option("basePath", os.path.join(root, "rows")).parquet(os.path.join(root, "rows"))
    first = responses.groupBy("file_name", "page_no").agg(F.min("response_id").alias("response_id"))
    bad = responses.where(~F.col("valid")).select("file_name").distinct()
    out = (rows.join(first.select("response_id"), "response_id", "left_semi")
               .join(bad, "file_name", "left_anti")
               .dropDuplicates(["file_name", "page_no", "item_ord", "match_ord"]))
    return out.select(*pl.MATCH_RESULT_COLUMNS)


def update_api_matches(spark: SparkSession, stream: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    run_until_caught_up(stream, api_match_handler(root, aliases), os.path.join(root, "_progress"))
    return current_api_matches(spark, root)


# --- leaderboards ------------------------------------------------------------------------

def leaderboard_handler(root: str):
    from fletch.plans.games_jobs import leaderboard_pages, leaderboard_table

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = leaderboard_pages(batch)
        fetches = pages.select("url", "page_id", "fetched_at")
        _write_batch(fetches, root, "fetches", batch_id)
        rows = leaderboard_table(pages).join(fetches, "page_id")
        _write_batch(rows, root, "rows", batch_id)
    return handle


def current_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the current fetch of every leaderboard url."""
    fetches = _read_parts(spark, root, "fetches", "url string, page_id bigint, fetched_at timestamp, batch_id int")
    current = (fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("c"))
               .select(F.col("c.page_id").alias("page_id")))
    rows = _read_parts(spark, root, "rows",
                       "page_id bigint, row_ord int, name_ord int, event_name string, state_name string, "
                       "player_name string, score string, url string, fetched_at timestamp, batch_id int")
    out = rows.join(current, "page_id", "left_semi").dropDuplicates(["url", "row_ord", "name_ord"])
    return out.select("url", "row_ord", "name_ord", "page_id", "event_name", "state_name", "player_name", "score")


def update_leaderboards(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    run_until_caught_up(stream, leaderboard_handler(root), os.path.join(root, "_progress"))
    return current_leaderboards(spark, root)
