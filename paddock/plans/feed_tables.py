"""Processed views of the raw feed, optionally with redelivered rows removed.

The feed promises which rows are copies of one another: rows equal in the
key below are exact copies. Analyses that must count each fact once read a
table with ``once=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.dedup import drop_redelivered
from paddock.plans.datasets import without_lineage
from paddock.plans.marts import processed_view
from paddock.sources.feed import Feed

# Per dataset, the columns whose equality marks two rows as copies.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "drivers": ("driver_id",),
    "results": ("result_id",),
    "pit_stops": ("race_id", "driver_id", "stop"),
    "lap_times": ("race_id", "driver_id", "lap"),
    "qualifying": ("qualify_id",),
}


def feed_table(spark: SparkSession, feed_dir: str, name: str, once: bool = False) -> DataFrame:
    """A dataset in processed (snake-case) shape, without lineage columns."""
    df = without_lineage(processed_view(spark, feed_dir, name))
    if once and name in COPY_KEYS:
        df = drop_redelivered(df, COPY_KEYS[name])
    return df


def races_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Races with the raw race date kept (the processed table keeps only the
    start timestamp): race_id, race_year, race_name, circuit_id, race_date."""
    raw = Feed(spark, feed_dir).table("races")
    return raw.select(raw.raceId.alias("race_id"), raw.year.alias("race_year"),
                      raw.name.alias("race_name"), raw.circuitId.alias("circuit_id"),
                      raw.date.alias("race_date"))
