"""Join helpers: broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``.

    Meant for dimension sides that are filtered or fixed-size (circuits,
    teams). The check is one cheap count over that side; beyond the limit
    the side is returned unmarked and Spark plans a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
