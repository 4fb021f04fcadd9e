"""Meeting the members of a bucket with each other without ever holding a large bucket whole."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 512


def tiled(rows: DataFrame, key: str, spread: Column, size: int = TILE) -> DataFrame:
    """Rows whose ``key`` others share, with their ``tile`` and each ``meet`` of two tiles.

    A bucket of up to ``size`` rows is one tile. A larger one is cut by the
    hash ``spread``, and each row is repeated once for each tile of its
    bucket, so that grouping by key and ``meet`` brings every two rows of a
    bucket together in groups of bounded size. Rows of one tile meet in the
    group where ``low`` equals ``high``, but also stand in others.

    There may be nearly as many keys as rows, and random ones, whose size in a
    shuffle says little of their size in memory: they are never broadcast.
    """
    crowded = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("tiles")).where("tiles > 1")
               .withColumn("tiles", F.ceil(F.col("tiles") / size).cast("int")))
    meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high")))
    return (rows.join(crowded.hint("merge"), key).withColumn("tile", F.pmod(spread, F.col("tiles")).cast("int"))
            .withColumn("meet", F.explode(meets)).drop("tiles"))


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same of ``n`` items: the smallest index each reaches, and each."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            moved = np.flatnonzero(label != np.arange(n))
            return label[moved], moved
