"""Elo ratings over all decided individual matches in time order.

The update is sequential: a match needs the ratings of its two athletes after
their previous matches. The matches are therefore cut into slices of time, of
bounded size, that are rated one after the other. One slice is one Spark job: it
gets the ratings of its athletes from the slices before it, and hands each
athlete's new rating to the slice of the athlete's next match. So the number of
jobs grows with the number of matches, however often an athlete plays.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fletch.session import checkpoint_dir, materialize, materialize_path, path_status

START = 1500.0
K = 32.0
ORDER = ["time_stamp", "file_name", "page_no", "item_ord", "match_ord"]
# Matches of a slice, which one task rates.
SLICE_MATCHES = 100_000

STATE = "athlete_id string, rating double, rated_matches long, peak double"
NO_SLICE = -1


def match_sides(ind: DataFrame, slice_matches: int = SLICE_MATCHES) -> tuple[DataFrame, int]:
    """Both sides of every decided match between two different athletes, with the
    match's number in time order, its slice and the slice of the athlete's next
    match (NO_SLICE after the last); and the number of slices."""
    decided = materialize(ind.where(F.col("won_side").isNotNull() & (F.col("athlete_id_1") != F.col("athlete_id_2")))
                          .select(*ORDER, "won_side", "athlete_id_1", "athlete_id_2"), "decided-matches")
    slices = max(1, -(-decided.count() // slice_matches))
    placed = decided.repartitionByRange(slices, *ORDER).sortWithinPartitions(*ORDER) \
        .withColumn("match", F.monotonically_increasing_id()).withColumn("slice", F.spark_partition_id())
    sides = placed.select("match", "slice", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"athlete_id_{side}").alias("athlete_id"),
                 (F.col("won_side") == side).alias("won")) for side in (1, 2)])))
    career = Window.partitionBy("athlete_id").orderBy("match")
    return sides.withColumn("next", F.coalesce(F.lead("slice").over(career), F.lit(NO_SLICE))), slices


def slice_rater(k: float, start: float):
    """The function that rates the matches of a slice, given what is known of its
    athletes: each athlete's state after the slice."""
    def rate(sides: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        states = {a: (r, n, p) for a, r, n, p in zip(known.athlete_id, known.rating, known.rated_matches, known.peak)}
        sides = sides.sort_values(["match", "side"])
        first, second = sides.iloc[::2], sides.iloc[1::2]
        for a, b, won in zip(first.athlete_id, second.athlete_id, first.won):
            ra, na, pa = states.get(a, (start, 0, float("-inf")))
            rb, nb, pb = states.get(b, (start, 0, float("-inf")))
            gain = k * (won - 1 / (1 + 10 ** ((rb - ra) / 400)))
            ra, rb = ra + gain, rb - gain
            states[a], states[b] = (ra, na + 1, max(pa, ra)), (rb, nb + 1, max(pb, rb))
        last = sides.drop_duplicates("athlete_id", keep="last")
        rows = [(a, *states[a], n) for a, n in zip(last.athlete_id, last.next)]
        return pd.DataFrame(rows, columns=["athlete_id", "rating", "rated_matches", "peak", "next"])

    return rate


def elo_ratings(ind: DataFrame, k: float = K, start: float = START, slice_matches: int = SLICE_MATCHES) -> DataFrame:
    """Ratings after all rated matches: athlete_id, rating, rated_matches, peak."""
    spark = ind.sparkSession
    sides, slices = match_sides(ind, slice_matches)
    schema = sides.drop("slice").schema
    matches = materialize_path(sides.repartition("slice"), "elo-matches", partition_by="slice")
    ratings = f"{checkpoint_dir(spark)}/elo-ratings-{uuid.uuid4().hex[:12]}"

    def handed(to: int) -> DataFrame:
        folder = f"{ratings}/next={to}"
        return spark.read.schema(STATE).parquet(folder) if path_status(spark, folder) else spark.createDataFrame([], STATE)

    for at in range(slices):
        if path_status(spark, f"{matches}/slice={at}"):
            now = spark.read.schema(schema).parquet(f"{matches}/slice={at}")
            now.withColumn("slice", F.lit(at)).groupBy("slice").cogroup(handed(at).withColumn("slice", F.lit(at)).groupBy("slice")) \
                .applyInPandas(slice_rater(k, start), f"{STATE}, next int") \
                .write.mode("append").parquet(ratings, partitionBy="next")
    return handed(NO_SLICE)
