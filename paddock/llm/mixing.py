"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a weight that moves evenly from a start to an end value while
training runs. Its integral gives the source's share of all words, and its
running integral the words wanted by any moment. A document's place in the
cumulative words of its source, turned back through that demand, is its
training position between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.joins import broadcast_if_small
from paddock.scratch import ScratchTables

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 4096
MOST_COPIES = 3


def rising_weights(sources: DataFrame, source: str, swing: float = 0.5) -> DataFrame:
    """Mean weights 1, 2, 3, repeating, for sources by code point with NULL last.

    Over training, sources of weight 1 fade by ``swing``, those of weight 3
    grow by it, and those of weight 2 stay.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last(source))) - 1) % 3  # one row for each source
    return (sources.withColumn("_mean", (turn + 1).cast("double")).withColumn("_swing", turn.cast("double") - 1)
            .select(source, (F.col("_mean") * (1 - swing * F.col("_swing"))).alias("start_weight"),
                    (F.col("_mean") * (1 + swing * F.col("_swing"))).alias("end_weight")))


def _targets(sources: DataFrame) -> DataFrame:
    """Words wanted of each source: by weight, at most the copies allow, the excess reshared.

    Sources run full in order of capacity by weight. Going through them in that
    order, a source is full if its capacity is below its share of what the
    fuller ones leave.
    """
    order = Window.orderBy(F.col("most") / F.col("weight"), "_mix_source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rate = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0)))
            / F.sum("weight").over(onward))
    # The first source that is not full has the highest rate of those that seem not full.
    open_rate = F.max(F.when(F.col("most") > F.col("rate") * F.col("weight"), F.col("rate"))).over(Window.partitionBy())
    return (sources.withColumn("most", F.col("source_size") * MOST_COPIES).withColumn("rate", rate)
            .withColumn("open", open_rate)
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.coalesce(F.col("open") * F.col("weight"), F.col("most")))))


def _position(words: Column) -> Column:
    """The moment by which a source's demand reaches this many words.

    With a weight a + (b - a) t, demand up to t is its integral's share of the
    target; solving for t gives the positive root, in a form that also holds
    where a equals b.
    """
    a, b = F.col("_mix_start"), F.col("_mix_end")
    area = words / F.nullif("_mix_target", F.lit(0.0)) * (a + b) / 2
    return F.least(F.lit(1.0), 2 * area / (a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * area))))


def mix(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """The documents with their size, source_size, target, taken words and training positions.

    ``weights`` has one row per source with start_weight and end_weight, both
    positive; by default ``rising_weights``. The mix is as large as all
    documents together. Documents follow each other in an order fixed by a
    hash of their key and text, whole, up to three times, until the source's
    target is nearest; ``positions`` has one entry for each copy taken. NULL
    texts are empty: they take no words and enter at most once. A source without
    words has target 0, and none of its documents enter. NULL is a source of its own. Result columns replace those of the same names.
    """
    scratch = ScratchTables(docs.sparkSession, "mixing")
    results = ("size", "source_size", "target", "taken", "positions")
    hashed = F.xxhash64(F.col(key), F.col(text))
    sized = docs.select("*", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("_mix_size"),
                        F.col(source).alias("_mix_source"), hashed.alias("_mix_hash"))
    sized = sized.withColumn("_mix_cell", F.pmod("_mix_hash", F.lit(CELLS)))
    cells = scratch.keep(sized.groupBy("_mix_source", "_mix_cell").agg(F.sum("_mix_size").alias("words")), "cells")
    totals = cells.groupBy("_mix_source").agg(F.sum("words").alias("source_size"))
    if weights is None:
        weights = rising_weights(totals.select("_mix_source"), "_mix_source")
    else:
        weights = weights.select(F.col(source).alias("_mix_source"), "start_weight", "end_weight")
    given = weights.withColumnRenamed("_mix_source", "_given")
    sources = (totals.join(given, totals["_mix_source"].eqNullSafe(given["_given"])).drop("_given")
               .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2))
    sources = scratch.keep(_targets(sources), "sources")
    # Words before a cell, then words before a document within it: no source is summed in one task.
    earlier = Window.partitionBy("_mix_source").orderBy("_mix_cell").rowsBetween(Window.unboundedPreceding, -1)
    plan = cells.withColumn("_mix_offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    facts = sources.select(F.col("_mix_source").alias("_s"), F.col("source_size").alias("_mix_total"),
                           F.col("target").alias("_mix_target"), F.col("start_weight").alias("_mix_start"),
                           F.col("end_weight").alias("_mix_end"))
    plan = plan.join(broadcast_if_small(facts, 10_000), F.col("_mix_source").eqNullSafe(F.col("_s"))).select(
        F.coalesce("_mix_source", F.lit("")).alias("_mix_name"), F.col("_mix_source").isNull().alias("_mix_none"),
        "_mix_cell", "_mix_offset", "_mix_total", "_mix_target", "_mix_start", "_mix_end")
    sized = (sized.withColumn("_mix_name", F.coalesce("_mix_source", F.lit("")))
             .withColumn("_mix_none", F.col("_mix_source").isNull()))
    place = ["_mix_name", "_mix_none", "_mix_cell"]
    within = Window.partitionBy(*place).orderBy("_mix_hash", key).rowsBetween(Window.unboundedPreceding, -1)
    begun = F.col("_mix_offset") + F.coalesce(F.sum("_mix_size").over(within), F.lit(0))
    # A copy is taken if more than half of it lies before the target.
    middle = F.col("_mix_begin") + F.col("_mix_size") / 2
    copies = F.when(F.col("_mix_total") == 0, 0).otherwise(
        F.ceil((F.col("_mix_target") - middle) / F.nullif("_mix_total", F.lit(0))))
    most = F.when(F.col("_mix_size") == 0, 1).otherwise(MOST_COPIES)
    turns = F.filter(F.array(*map(F.lit, range(MOST_COPIES))), lambda turn: turn < F.col("_mix_copies"))
    kept = [F.col(c) for c in docs.columns if c.lower() not in results]
    return (sized.join(plan, place).withColumn("_mix_begin", begun)
            .withColumn("_mix_copies", F.greatest(F.lit(0), F.least(most, copies)))
            .select(*kept, F.col("_mix_size").alias("size"), F.col("_mix_total").alias("source_size"),
                    F.col("_mix_target").alias("target"),
                    (F.col("_mix_size") * F.col("_mix_copies")).cast("long").alias("taken"),
                    F.transform(turns, lambda turn: F.coalesce(
                        _position(F.col("_mix_begin") + turn * F.col("_mix_total")), F.lit(0.0))).alias("positions")))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each copy taken, with its ``position``, range-sorted by it."""
    return (mixed.withColumn("position", F.explode("positions")).drop("positions")
            .orderBy("position"))


def by_first_position(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document, range-sorted by its first position, those not taken last.

    The key orders documents of one position, so that the many without any do
    not fall into one range.
    """
    return mixed.orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), key)
