"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (vocabularies, alias lists) are broadcast only when their
# measured size stays under this many rows; larger ones fall back to a
# shuffle join chosen by the planner.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension side for broadcast after checking its row count."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
