"""Values that hold over a span of steps, looked up at each step without listing them all there.

A span of steps splits into few blocks whose lengths are powers of two, and a
step lies in one block of each length. Facts summed up for each block therefore
reach every step of a span through one equi-join, where joining spans with
steps directly would pair each value with every step it holds at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _levels(steps: Column) -> Column:
    """The powers of two needed for this many steps: 0, 1, ... ."""
    return F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(steps, F.lit(1)))).cast("int"))


def blocks_of_span(first: Column, end: Column, steps: Column) -> Column:
    """The (level, block) pairs that make up the steps from ``first`` up to ``end``, exclusive."""
    def ends(level: Column) -> Column:
        # The blocks of this length that larger ones leave over at either end.
        size = F.pow(F.lit(2), level).cast("long")
        low, high = F.ceil(first / size).cast("long"), F.floor(end / size).cast("long")
        block = lambda at, odd: F.when((low < high) & (odd % 2 == 1), F.struct(level.alias("level"), at.alias("block")))
        return F.array(block(low, low), block(high - 1, high))
    return F.array_compact(F.flatten(F.transform(_levels(steps), ends)))


def blocks_at_step(step: Column, steps: Column) -> Column:
    """The (level, block) pairs that a step lies in, one of each length."""
    return F.transform(_levels(steps), lambda level: F.struct(
        level.alias("level"), F.floor(step / F.pow(F.lit(2), level)).cast("long").alias("block")))
