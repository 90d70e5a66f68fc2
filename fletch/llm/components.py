"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletch.session import materialize


def _to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the least node it knows."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _join_parents(edges: DataFrame) -> DataFrame:
    """Hang every node's other parents on its least one."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    other = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(other)


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of integers, every node with the least node of its
    component, as (node, root). Each round writes the edges anew; their number
    never grows, and rounds grow with the logarithm of the longest chain."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = materialize(_join_parents(_to_least_neighbour(edges)).distinct(), "component-edges")
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select("b", "b")).distinct()
