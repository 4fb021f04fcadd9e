"""Exploration over races and circuits: filters, the join family, group counts.

These are the building blocks an analyst uses interactively: filter races by
a SQL predicate or a season list, pair circuits with recent races under each
join type, and count races per season with a HAVING-style filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.joins import broadcast_if_small
from paddock.plans.datasets import without_lineage
from paddock.plans.marts import processed_view
from paddock.sources.feed import scan_csv_untyped

DEFAULT_PREDICATE = "race_year in (2019, 2017) and name = 'Austrian Grand Prix'"
DEFAULT_SEASONS = (2019, 2017)
DEFAULT_GRAND_PRIX = "Austrian Grand Prix"
JOIN_SEASONS = (2018, 2019, 2020)
CIRCUIT_BOUND = 70
# Upper bound on the filtered circuit side before it is broadcast.
CIRCUIT_BROADCAST_ROWS = 100_000


# --- DataFrame-level operators -----------------------------------------------

def filter_sql_expr(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate text is true (NULL counts as false)."""
    return df.where(predicate)


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.where(F.col(column).isin(list(values)))


def circuits_side(circuits: DataFrame, bound: int = CIRCUIT_BOUND) -> DataFrame:
    """Left side of the circuit/race joins: circuits with an id below ``bound``."""
    return circuits.where(F.col("circuit_id") < bound).select("circuit_id", "location", "country")


def races_side(races: DataFrame, seasons: Sequence[int] = JOIN_SEASONS) -> DataFrame:
    """Right side: races of the chosen seasons, the circuit id renamed apart."""
    return (races.where(F.col("race_year").isin(list(seasons)))
            .select("race_id", "round", F.col("circuit_id").alias("race_circuit_id"),
                    F.col("name").alias("race_name"), "race_timestamp", "race_year"))


def pair_circuits_races(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``circuit_id = race_circuit_id``; both ids survive, NULL never matches.

    An expression join (not a join by name) keeps the two id columns apart,
    so an unmatched side shows NULL in its own id only.
    """
    cond = left.circuit_id == right.race_circuit_id
    joined = left.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.select("circuit_id", "location", "country")
    if how == "full":
        return joined.select(left.circuit_id, "location", "country", "race_id", "round",
                             "race_year")
    return joined.select(left.circuit_id, "location", "country", "race_id", "round",
                         "race_circuit_id", "race_name", "race_timestamp", "race_year")


def cross_circuits_races(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every (circuit, race) pair. The circuit side is a filtered fixed-size
    dimension; it is broadcast only after its row count is checked, so the
    product streams over the race side with no shuffle."""
    return (broadcast_if_small(left, CIRCUIT_BROADCAST_ROWS).crossJoin(right)
            .select("circuit_id", "location", "country", "race_id", "round",
                    "race_circuit_id", "race_name", "race_timestamp", "race_year"))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "race_count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def having_more_than(df: DataFrame, column: str, threshold: int = 1) -> DataFrame:
    return df.where(F.col(column) > threshold)


def count_loaded_rows(df: DataFrame) -> DataFrame:
    """Rows read from a (possibly split) raw delivery, copies included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def untyped_scan(spark: SparkSession, path: str) -> DataFrame:
    """A CSV delivery read as text: ``_c0``.. with any header kept as a row."""
    return scan_csv_untyped(spark, path)


# --- jobs over a raw feed ------------------------------------------------------

def _races(spark: SparkSession, feed_dir: str) -> DataFrame:
    return without_lineage(processed_view(spark, feed_dir, "races"))


def _circuits(spark: SparkSession, feed_dir: str) -> DataFrame:
    return without_lineage(processed_view(spark, feed_dir, "circuits"))


def races_filter_sql(spark: SparkSession, feed_dir: str,
                     predicate: str = DEFAULT_PREDICATE) -> DataFrame:
    """Races matching a SQL predicate, newest season first."""
    return filter_sql_expr(_races(spark, feed_dir), predicate).orderBy(F.col("race_year").desc())


def races_filter_year_list(spark: SparkSession, feed_dir: str,
                           seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """Races of the listed seasons, earliest season first."""
    return (filter_in_list(_races(spark, feed_dir), "race_year", seasons)
            .orderBy(F.col("race_year").asc()))


def circuits_below_id(spark: SparkSession, feed_dir: str, bound: int = CIRCUIT_BOUND) -> DataFrame:
    """Circuits with an id below ``bound``, highest id first."""
    return circuits_side(_circuits(spark, feed_dir), bound).orderBy(F.col("circuit_id").desc())


def race_editions(spark: SparkSession, feed_dir: str, name: str = DEFAULT_GRAND_PRIX,
                  years: Sequence[int] = (2017, 2019)) -> DataFrame:
    """Editions of one Grand Prix in the chosen seasons, newest first."""
    return (_races(spark, feed_dir)
            .where((F.col("name") == name) & F.col("race_year").isin(list(years)))
            .select("race_year", "race_id", "name")
            .orderBy(F.col("race_year").desc()))


def _sides(spark: SparkSession, feed_dir: str) -> tuple[DataFrame, DataFrame]:
    return circuits_side(_circuits(spark, feed_dir)), races_side(_races(spark, feed_dir))


def circuit_race_inner(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pair_circuits_races(*_sides(spark, feed_dir), "inner")


def circuit_race_left(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pair_circuits_races(*_sides(spark, feed_dir), "left")


def circuit_race_right(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pair_circuits_races(*_sides(spark, feed_dir), "right")


def circuit_race_full(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pair_circuits_races(*_sides(spark, feed_dir), "full")


def circuit_race_semi(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pair_circuits_races(*_sides(spark, feed_dir), "left_semi")


def circuit_race_anti(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pair_circuits_races(*_sides(spark, feed_dir), "left_anti")


def circuit_race_cross(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cross_circuits_races(*_sides(spark, feed_dir))


def races_per_season(spark: SparkSession, feed_dir: str,
                     seasons: Sequence[int] = (2017, 2019)) -> DataFrame:
    """Race rows per listed season that has any."""
    return group_count(filter_in_list(_races(spark, feed_dir), "race_year", seasons),
                       ["race_year"])


def _grand_prix_in_seasons(spark: SparkSession, feed_dir: str, seasons: Sequence[int],
                           name: str) -> DataFrame:
    return (_races(spark, feed_dir)
            .where(F.col("race_year").isin(list(seasons)) & (F.col("name") == name)))


def grand_prix_repeated_seasons(spark: SparkSession, feed_dir: str,
                                seasons: Sequence[int] = (2017, 2019),
                                name: str = DEFAULT_GRAND_PRIX) -> DataFrame:
    """Seasons that held the named Grand Prix more than once."""
    races = _grand_prix_in_seasons(spark, feed_dir, seasons, name)
    return having_more_than(group_count(races, ["race_year"]), "race_count")


def season_race_id_sum_count(spark: SparkSession, feed_dir: str,
                             seasons: Sequence[int] = (2017, 2019),
                             name: str = DEFAULT_GRAND_PRIX) -> DataFrame:
    """Sum of race ids and race count per repeated season of one Grand Prix."""
    races = _grand_prix_in_seasons(spark, feed_dir, seasons, name)
    agg = races.groupBy("race_year").agg(F.sum("race_id").alias("total_race_id"),
                                         F.count(F.lit(1)).alias("race_count"))
    return having_more_than(agg, "race_count")


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

RACES_PROCESSED_SQL = """
SELECT raceId AS race_id, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN date + CAST(time AS TIME) END AS race_timestamp,
       year AS race_year
FROM races
"""

RACES_FILTER_SQL_SQL = f"""
SELECT * FROM ({RACES_PROCESSED_SQL}) r
WHERE race_year IN (2019, 2017) AND name = 'Austrian Grand Prix' ORDER BY race_year DESC
"""

RACES_FILTER_YEAR_LIST_SQL = f"""
SELECT * FROM ({RACES_PROCESSED_SQL}) r WHERE race_year IN (2019, 2017) ORDER BY race_year
"""

CIRCUITS_BELOW_ID_SQL = """
SELECT circuitId AS circuit_id, location, country FROM circuits WHERE circuitId < 70
ORDER BY circuit_id DESC
"""

RACE_EDITIONS_SQL = """
SELECT year AS race_year, raceId AS race_id, name FROM races
WHERE name = 'Austrian Grand Prix' AND year IN (2017, 2019) ORDER BY race_year DESC
"""

_LEFT = "(SELECT circuitId AS circuit_id, location, country FROM circuits WHERE circuitId < 70)"
_RIGHT = f"""(SELECT race_id, round, circuit_id AS race_circuit_id, name AS race_name,
                    race_timestamp, race_year
             FROM ({RACES_PROCESSED_SQL}) r WHERE race_year IN (2018, 2019, 2020))"""
_PAIR_COLS = ("l.circuit_id, l.location, l.country, r.race_id, r.round, r.race_circuit_id, "
              "r.race_name, r.race_timestamp, r.race_year")

CIRCUIT_RACE_INNER_SQL = f"""
SELECT {_PAIR_COLS} FROM {_LEFT} l JOIN {_RIGHT} r ON l.circuit_id = r.race_circuit_id
"""
CIRCUIT_RACE_LEFT_SQL = f"""
SELECT {_PAIR_COLS} FROM {_LEFT} l LEFT JOIN {_RIGHT} r ON l.circuit_id = r.race_circuit_id
"""
CIRCUIT_RACE_RIGHT_SQL = f"""
SELECT {_PAIR_COLS} FROM {_LEFT} l RIGHT JOIN {_RIGHT} r ON l.circuit_id = r.race_circuit_id
"""
CIRCUIT_RACE_FULL_SQL = f"""
SELECT l.circuit_id, l.location, l.country, r.race_id, r.round, r.race_year
FROM {_LEFT} l FULL JOIN {_RIGHT} r ON l.circuit_id = r.race_circuit_id
"""
CIRCUIT_RACE_SEMI_SQL = f"""
SELECT * FROM {_LEFT} l WHERE EXISTS (SELECT 1 FROM {_RIGHT} r WHERE r.race_circuit_id = l.circuit_id)
"""
CIRCUIT_RACE_ANTI_SQL = f"""
SELECT * FROM {_LEFT} l
WHERE NOT EXISTS (SELECT 1 FROM {_RIGHT} r WHERE r.race_circuit_id = l.circuit_id)
"""
CIRCUIT_RACE_CROSS_SQL = f"SELECT {_PAIR_COLS} FROM {_LEFT} l CROSS JOIN {_RIGHT} r"

RACES_PER_SEASON_SQL = """
SELECT year AS race_year, CAST(count(*) AS BIGINT) AS race_count FROM races
WHERE year IN (2017, 2019) GROUP BY year
"""

GRAND_PRIX_REPEATED_SEASONS_SQL = """
SELECT year AS race_year, CAST(count(*) AS BIGINT) AS race_count FROM races
WHERE year IN (2017, 2019) AND name = 'Austrian Grand Prix' GROUP BY year HAVING count(*) > 1
"""

SEASON_RACE_ID_SUM_COUNT_SQL = """
SELECT year AS race_year, CAST(sum(raceId) AS BIGINT) AS total_race_id,
       CAST(count(*) AS BIGINT) AS race_count FROM races
WHERE year IN (2017, 2019) AND name = 'Austrian Grand Prix' GROUP BY year HAVING count(*) > 1
"""

LAP_TIMES_LOADED_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM lap_times"
