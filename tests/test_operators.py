"""Operators on small rows built by the tests, including the edge cases of
each winner rule and of the cleaning steps (names are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fletch.functions.text import lookup_key
from fletch.operators import matches as mt
from fletch.sources.tables import consolidate, preview

# (score a, score b) -> expected side under integer, digits, shootoff
WINNER_CASES = [
    ("2", "6", "b", "b", "b"),
    ("5", "5", None, None, "a"),
    ("5 9", "6 10+", None, "b", "b"),
    ("4(18)", "4(19)", None, "b", "a"),
    ("5 10", "5 X", None, "a", "b"),
    ("229 29", "229 29*", None, None, "a"),
    ("5 9,9", "6 9,9+", None, "b", "a"),
    (None, "6", None, "b", "b"),
    (" 06 ", "6", None, None, "a"),
]


def test_winner_rules(spark):
    df = spark.createDataFrame([(a, b) for a, b, *_ in WINNER_CASES], "score_a string, score_b string")
    got = df.select(*[mt.winner_side(F.col("score_a"), F.col("score_b"), r).alias(r)
                      for r in ("integer", "digits", "shootoff")]).collect()
    for row, (a, b, i, d, s) in zip(got, WINNER_CASES):
        assert (row["integer"], row["digits"], row["shootoff"]) == (i, d, s), (a, b)


def test_starred_and_marked_rules(spark):
    df = spark.createDataFrame([("4 28", "4 28+", False, False), ("27", "27", False, True), ("6", "2", True, True)],
                               "score_a string, score_b string, bold_a boolean, bold_b boolean")
    got = df.select(mt.winner_side(F.col("score_a"), F.col("score_b"), "starred").alias("starred"),
                    mt.marked_winner_side(F.col("bold_a"), F.col("bold_b"), F.col("score_a"), F.col("score_b"))
                    .alias("marked")).collect()
    assert [(r.starred, r.marked) for r in got] == [("b", None), ("a", "b"), ("a", "a")]


def test_member_explodes(spark):
    df = spark.createDataFrame([("f", 1, "A / B / C", "D, E, F", "A / B / C"), ("f", 2, "A / B", "C", None)],
                               "source_file string, line_no int, player_a string, player_b string, winner string")
    cross = mt.explode_members_cross(df)
    assert cross.where("line_no = 1").count() == 27 and cross.where("line_no = 2").count() == 2
    zipped = sorted((r.member_ord, r.member_a, r.member_b, r.member_winner)
                    for r in mt.explode_members_zip(df).where("line_no = 2").collect())
    assert zipped == [(1, "A", "C", None), (2, "B", None, None)]


def test_affiliations_and_keys(spark):
    df = spark.createDataFrame([("f", 1, "A (X) / B (X)", "C", None)],
                               "source_file string, line_no int, player_a string, player_b string, winner string")
    got = sorted((r.role, r.affiliation or "") for r in mt.explode_affiliations(df).collect())
    assert got == [("a", "X"), ("b", ""), ("winner", "")]
    keys = spark.createDataFrame([("North & South",), ("north and  south",), ("Éast-Land",)], "s string")
    assert [r.k for r in keys.select(lookup_key(F.col("s")).alias("k")).collect()] == \
        ["north south", "north south", "ast land"]


def test_consolidate_and_preview(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, "y"), (2, "y")], "id int, b string")
    out = consolidate([a, b])
    assert out.count() == 3 and set(out.columns) == {"id", "a", "b"}
    assert [r.id for r in preview(out, ["id"], 1).collect()] == [1]
