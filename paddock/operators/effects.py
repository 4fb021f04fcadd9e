"""Separating two sides of an observation, such as driver and car, by penalised least squares."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.scratch import ScratchTables


def additive_effects(observations: DataFrame, left: Sequence[str], right: Sequence[str], value: str,
                     tolerance: float = 1e-7, max_steps: int = 500) -> DataFrame:
    """One effect for each left and each right key, so that their sum explains ``value``.

    The effects minimise the sum of (value - mean - left effect - right effect)^2
    over all observations plus the sum of all squared effects. Returns the key
    columns (the other side's are NULL), ``entries``, its number of observations,
    and ``effect``. Observations with a NULL in a key or the value are ignored.

    Left effects follow from right ones, so only the latter are solved for, by
    conjugate gradients. A step multiplies through the table of links, one row
    for each pair of keys that ever met, and never through all observations;
    nothing but three sums reaches the driver. The penalty keeps the smallest
    eigenvalue at 1 or above, so the effects' joint error is at most the
    residual's length, which ends the loop when below ``tolerance``. Raises if
    ``max_steps`` are not enough.
    """
    left, right = list(left), list(right)
    scratch = ScratchTables(observations.sparkSession, "effects")
    pairs = scratch.keep(observations.dropna(subset=[*left, *right, value]).groupBy(*left, *right)
                         .agg(F.count(F.lit(1)).alias("_w"), F.sum(value).alias("_sum")), "pairs")
    n, total = pairs.agg(F.sum("_w"), F.sum("_sum")).first()
    mean = total / n if n else 0.0
    pairs = pairs.withColumn("_g", F.col("_sum") - F.col("_w") * F.lit(mean)).drop("_sum")
    lefts = pairs.groupBy(*left).agg(F.sum("_w").alias("_n"), F.sum("_g").alias("_left_g"))
    links = scratch.keep(pairs.join(lefts, left), "links")

    def through_left(values: DataFrame) -> DataFrame:
        """What each right key receives of all right values ``_u`` over the left keys they share."""
        shared = (links.join(values.select(*right, "_u"), right).groupBy(*left)
                  .agg((F.sum(F.col("_w") * F.col("_u")) / (F.first("_n") + 1)).alias("_v")))
        return links.join(shared, left).groupBy(*right).agg(F.sum(F.col("_w") * F.col("_v")).alias("_back"))

    def with_product(state: DataFrame) -> DataFrame:
        return scratch.replace(state.join(through_left(state), right).withColumn(
            "_au", (F.col("entries") + 1) * F.col("_u") - F.col("_back")).drop("_back"), "state")

    zero = F.lit(0.0)
    start = links.groupBy(*right).agg(
        F.sum("_w").alias("entries"),
        F.sum(F.col("_g") - F.col("_w") * F.col("_left_g") / (F.col("_n") + 1)).alias("_r"))
    state = with_product(start.select(*right, "entries", zero.alias("_x"), "_r", zero.alias("_p"), zero.alias("_ap"),
                                      (F.col("_r") / (F.col("entries") + 1)).alias("_u")))
    before, step = None, None
    for _ in range(max_steps):
        length, fit, bend = state.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), zero)
                                        for a, b in (("_r", "_r"), ("_r", "_u"), ("_au", "_u"))]).first()
        if math.sqrt(length) <= tolerance:
            break
        turn = fit / before if before else 0.0
        step = fit / (bend - (turn * fit / step if step else 0.0))
        before = fit
        moved = (state.withColumn("_p", F.col("_u") + turn * F.col("_p"))
                 .withColumn("_ap", F.col("_au") + turn * F.col("_ap"))
                 .withColumn("_x", F.col("_x") + step * F.col("_p"))
                 .withColumn("_r", F.col("_r") - step * F.col("_ap")))
        state = with_product(moved.withColumn("_u", F.col("_r") / (F.col("entries") + 1)).drop("_au"))
    else:
        raise RuntimeError(f"effects are still off by up to {math.sqrt(length):.3g} after {max_steps} steps")
    rights = state.select(*right, "entries", F.col("_x").alias("effect"))
    explained = links.join(rights.select(*right, "effect"), right).groupBy(*left).agg(
        F.first("_n").alias("entries"),
        ((F.first("_left_g") - F.sum(F.col("_w") * F.col("effect"))) / (F.first("_n") + 1)).alias("effect"))
    return scratch.finish(explained.unionByName(rights, allowMissingColumns=True))
