"""Removing rows the feed delivered twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_redelivered(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key (or per whole row when no key is given).

    The feed promises that rows equal in their key are exact copies, so any
    one serves. This is a hash-partitioned aggregate on the key with a
    map-side pre-aggregation: copies collapse before the shuffle, and keys
    are near-unique, so no single task receives a hot group.
    """
    if key:
        return df.dropDuplicates(list(key))
    return df.dropDuplicates()
