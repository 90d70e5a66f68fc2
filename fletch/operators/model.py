"""Predicting match winners from qualification ranks and earlier results."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fletch.operators.payloads import athlete_sides
from fletch.session import materialize

# 2026-01-01T00:00:00Z in epoch seconds: matches from then on are scored.
TEST_FROM = 1767225600
MATCH_KEYS = ["file_name", "page_no", "item_ord", "match_ord"]


def prior_form(ind: DataFrame) -> DataFrame:
    """Each athlete's decided record before every match (strictly earlier
    time stamps), from a window over the athlete's matches in time order."""
    s = athlete_sides(ind).where(F.col("won_side").isNotNull())
    w = (Window.partitionBy("athlete_id").orderBy("time_stamp")
         .rangeBetween(Window.unboundedPreceding, -1))
    s = (s.withColumn("prior_wins", F.coalesce(F.sum(F.col("won").cast("int")).over(w), F.lit(0)))
          .withColumn("prior_matches", F.coalesce(F.count(F.lit(1)).over(w), F.lit(0))))
    return s.select(*MATCH_KEYS, "side", "prior_wins", "prior_matches")


def match_features(ind: DataFrame) -> DataFrame:
    """Decided individual matches with the features the model may use."""
    decided = ind.where(F.col("won_side").isNotNull() & (F.col("athlete_id_1") != F.col("athlete_id_2")))
    form = prior_form(ind)
    out = decided
    for k in (1, 2):
        f = form.where(F.col("side") == k).select(*MATCH_KEYS, F.col("prior_wins").alias(f"pw_{k}"),
                                                  F.col("prior_matches").alias(f"pm_{k}"))
        out = out.join(f, MATCH_KEYS, "left")
    rate = lambda k: (F.coalesce(F.col(f"pw_{k}"), F.lit(0)) + 1) / (F.coalesce(F.col(f"pm_{k}"), F.lit(0)) + 2)
    rank = lambda k: F.coalesce(F.col(f"qual_rank_{k}"), F.lit(200)).cast("double")
    return out.select(
        *MATCH_KEYS, "time_stamp", F.coalesce(F.col("cat"), F.col("code"), F.lit("")).alias("cat"),
        F.coalesce(F.col("phase"), F.lit(-1)).cast("string").alias("phase_s"),
        (F.log(rank(2) + 1) - F.log(rank(1) + 1)).alias("log_rank_gap"),
        (rank(2) - rank(1)).alias("rank_gap"),
        F.col("qual_rank_1").isNull().cast("double").alias("rank_missing_1"),
        F.col("qual_rank_2").isNull().cast("double").alias("rank_missing_2"),
        (F.log(rate(1)) - F.log(1 - rate(1)) - F.log(rate(2)) + F.log(1 - rate(2))).alias("form_gap"),
        (F.col("won_side") == 1).cast("double").alias("label"))


def winner_model(ind: DataFrame, test_from: int = TEST_FROM) -> tuple[DataFrame, DataFrame]:
    """Fit a logistic regression on matches before test_from and score the
    matches from then on; returns (scores, labelled test rows)."""
    # Features are written once: fitting reads the training rows many times.
    feats = materialize(match_features(ind), "model-features")
    train = feats.where(F.col("time_stamp") < test_from)
    test = feats.where(F.col("time_stamp") >= test_from)
    stages = [
        StringIndexer(inputCols=["cat", "phase_s"], outputCols=["cat_i", "phase_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["cat_i", "phase_i"], outputCols=["cat_v", "phase_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["log_rank_gap", "rank_gap", "rank_missing_1", "rank_missing_2", "form_gap",
                                   "cat_v", "phase_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("p_win_1", vector_to_array("probability")[1])
    return scored.select(*MATCH_KEYS, "p_win_1"), scored.select(*MATCH_KEYS, "p_win_1", "label")
