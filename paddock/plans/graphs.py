"""Graph views of results: teammate networks and a finished-ahead score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.graph import finished_ahead_scores, shared_group_components
from paddock.plans.feed_tables import feed_table


def teammate_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drivers grouped into networks linked by sharing a team in a race."""
    results = feed_table(spark, feed_dir, "results", once=True)
    members = results.select("driver_id", "race_id", "constructor_id")
    return shared_group_components(members, "driver_id", ["race_id", "constructor_id"])


def head_to_head_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Driver scores from whom they finished ahead of, race by race."""
    results = feed_table(spark, feed_dir, "results", once=True)
    classified = results.where(F.col("position").isNotNull())
    return finished_ahead_scores(classified)
