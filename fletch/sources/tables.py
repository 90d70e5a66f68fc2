"""Readers for the stored tables.

Each reader selects only the columns a job needs so that the Parquet scan
reads nothing more (column pruning happens at the scan), and the dedup
helpers encode the promises the stored tables make about repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fletch.session import table_path

MATCH_COLUMNS = ["source_file", "line_no", "championship_name", "event", "round_name",
                 "round", "player_a", "player_b", "score_a", "score_b", "winner"]


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one stored Parquet table, optionally projecting columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def match_rows(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw match export lines, every stored row (repeated loads included)."""
    return read_table(spark, base_dir, "match_rows", columns or MATCH_COLUMNS)


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one row per (source_file, line_no).

    Rows sharing that key are identical copies from a file loaded twice, so
    any one of them represents the line. The shuffle is keyed on the file and
    line, which spreads evenly even when one championship dominates.
    """
    return df.dropDuplicates(["source_file", "line_no"])


def distinct_match_rows(spark: SparkSession, base_dir: str,
                        columns: list[str] | None = None) -> DataFrame:
    cols = columns or MATCH_COLUMNS
    for key in ("source_file", "line_no"):
        if key not in cols:
            cols = [key] + cols
    return distinct_lines(match_rows(spark, base_dir, cols))


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key under the given ordering (row_number == 1)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read exported CSV files with a header row, every column as text unless
    a schema is given. Quotes are doubled inside fields and surrounding
    white space is kept, as spreadsheet exports write them. A quoted empty field is
    an empty string, one without quotes is null."""
    # a null value other than "" keeps the two apart
    reader = (spark.read.option("header", True).option("nullValue", "\0").option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Stored JSON payload files as rows (file_name, body), one per file, for
    the payload jobs; files that do not parse are reported by them, not here."""
    df = spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))


def consolidate(frames: list[DataFrame]) -> DataFrame:
    """Append tables of several events or editions by column name, keeping
    duplicates; columns missing from a table are null there."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first n rows in a stated order (a limit is only meaningful with
    an order)."""
    return df.orderBy(*order).limit(n)
