"""Gapless row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fletch.llm.frames import free_name
from fletch.operators.joins import bounded_broadcast
from fletch.session import materialize


def numbered(rows: DataFrame, order: list, name: str, within: list[str] | None = None) -> DataFrame:
    """Add the position of each row, from 0, in the given order (columns), or
    within each group of equal `within` values.

    Rows are sorted in ranges, so a group may span many tasks. Only the number
    of rows of each group in each range is added up over the ranges before it.
    Rows that are equal in `order` are numbered in any order.
    """
    within = within or []
    at, part, before = (free_name(rows, n) for n in ("at", "part", "before"))
    groups = [free_name(rows, f"{w}_of_range") for w in within]
    order = [*(F.col(w) for w in within), *order]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn(at, F.monotonically_increasing_id())
    # the id holds the number of the range above 33 bits for the row
    placed = materialize(placed, "numbered")
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(F.shiftright(at, 33).alias(part), *(F.col(w).alias(g) for w, g in zip(within, groups))) \
        .agg(F.min(at).alias("first"), F.count("*").alias("n")) \
        .select(part, *groups, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias(before))
    same = [F.shiftright(at, 33) == F.col(part), *(F.col(w).eqNullSafe(F.col(g)) for w, g in zip(within, groups))]
    return placed.join(bounded_broadcast(ranges), same).select(*rows.columns, (F.col(at) + F.col(before)).alias(name))
