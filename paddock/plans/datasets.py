"""How each raw dataset becomes its processed table.

One declarative spec per dataset replaces eight near-identical loaders:
the snake-case projection of the feed's fields, the lineage columns and
their order, and the partition key of the written table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import full_name, load_time_column, race_timestamp

_L, _I, _F, _D, _S, _DT, _TS = (T.LongType(), T.IntegerType(), T.FloatType(),
                                T.DoubleType(), T.StringType(), T.DateType(),
                                T.TimestampType())


@dataclass(frozen=True)
class DatasetSpec:
    """``columns`` maps each output column to a feed field name, or to a
    function building its expression (evaluated when a load is planned)."""

    name: str
    columns: tuple[tuple[str, str | Callable[[], Column]], ...]
    schema: T.StructType
    lineage_first: str = "ingestion_date"
    partition_by: tuple[str, ...] = ()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AUDIT = (("ingestion_date", _TS), ("data_source", _S))
_AUDIT_REVERSED = (("data_source", _S), ("ingestion_date", _TS))


SPECS: dict[str, DatasetSpec] = {
    "circuits": DatasetSpec(
        "circuits",
        (("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"),
         ("name", "name"), ("location", "location"), ("country", "country"),
         ("latitude", "lat"), ("longitude", "lng"), ("altitude", "alt")),
        _schema(("circuit_id", _L), ("circuit_ref", _S), ("name", _S), ("location", _S),
                ("country", _S), ("latitude", _D), ("longitude", _D), ("altitude", _I),
                *_AUDIT_REVERSED),
        lineage_first="data_source"),
    "races": DatasetSpec(
        "races",
        (("race_id", "raceId"), ("round", "round"), ("circuit_id", "circuitId"),
         ("name", "name"), ("race_timestamp", lambda: race_timestamp("date", "time")),
         ("race_year", "year")),
        _schema(("race_id", _L), ("round", _I), ("circuit_id", _L), ("name", _S),
                ("race_timestamp", _TS), *_AUDIT, ("race_year", _I)),
        partition_by=("race_year",)),
    "constructors": DatasetSpec(
        "constructors",
        (("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
         ("name", "name"), ("nationality", "nationality")),
        _schema(("constructor_id", _L), ("constructor_ref", _S), ("name", _S),
                ("nationality", _S), *_AUDIT)),
    "drivers": DatasetSpec(
        "drivers",
        (("driver_id", "driverId"), ("driver_ref", "driverRef"),
         ("number", "number"), ("code", "code"),
         ("name", lambda: full_name("name.forename", "name.surname")),
         ("dob", "dob"), ("nationality", "nationality")),
        _schema(("driver_id", _L), ("driver_ref", _S), ("number", _I), ("code", _S),
                ("name", _S), ("dob", _DT), ("nationality", _S), *_AUDIT)),
    "results": DatasetSpec(
        "results",
        (("result_id", "resultId"), ("driver_id", "driverId"),
         ("constructor_id", "constructorId"), ("number", "number"),
         ("grid", "grid"), ("position", "position"),
         ("position_text", "positionText"), ("position_order", "positionOrder"),
         ("points", "points"), ("laps", "laps"), ("time", "time"),
         ("milliseconds", lambda: F.coalesce(F.col("milliseconds"), F.col("miliseconds"))),
         ("fastest_lap", "fastestLap"),
         ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
         ("fastest_lap_speed", "fastestLapSpeed"), ("race_id", "raceId")),
        _schema(("result_id", _L), ("driver_id", _L), ("constructor_id", _L), ("number", _I),
                ("grid", _I), ("position", _I), ("position_text", _S), ("position_order", _I),
                ("points", _F), ("laps", _I), ("time", _S), ("milliseconds", _F),
                ("fastest_lap", _I), ("rank", _I), ("fastest_lap_time", _S),
                ("fastest_lap_speed", _F), *_AUDIT, ("race_id", _L)),
        partition_by=("race_id",)),
    "pit_stops": DatasetSpec(
        "pit_stops",
        (("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"),
         ("lap", "lap"), ("time", "time"), ("duration", "duration"),
         ("milliseconds", "milliseconds")),
        _schema(("race_id", _L), ("driver_id", _L), ("stop", _S), ("lap", _I), ("time", _S),
                ("duration", _S), ("milliseconds", _I), *_AUDIT)),
    "lap_times": DatasetSpec(
        "lap_times",
        (("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"),
         ("position", "position"), ("time", "time"),
         ("milliseconds", "milliseconds")),
        _schema(("race_id", _L), ("driver_id", _L), ("lap", _I), ("position", _I),
                ("time", _S), ("milliseconds", _I), *_AUDIT)),
    "qualifying": DatasetSpec(
        "qualifying",
        (("qualify_id", "qualifyId"), ("race_id", "raceId"),
         ("driver_id", "driverId"), ("constructor_id", "constructorId"),
         ("number", "number"), ("position", "position"), ("q1", "q1"),
         ("q2", "q2"), ("q3", "q3")),
        _schema(("qualify_id", _L), ("race_id", _L), ("driver_id", _L),
                ("constructor_id", _L), ("number", _I), ("position", _I), ("q1", _S),
                ("q2", _S), ("q3", _S), *_AUDIT)),
}


def to_processed(name: str, raw: DataFrame, data_source: str = "",
                 load_time: dt.datetime | None = None) -> DataFrame:
    """Project a raw dataset into its processed shape with lineage columns.

    One ``select``: every output column is a renamed or derived feed field,
    followed by the load time and source label, with the partition column
    last (the position it has when the table is read back). No row is
    dropped, merged or deduplicated.
    """
    spec = SPECS[name]
    exprs = {out: F.col(src) if isinstance(src, str) else src() for out, src in spec.columns}
    exprs["ingestion_date"] = load_time_column(load_time)
    exprs["data_source"] = F.lit(data_source)
    return raw.select(*[exprs[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def without_lineage(df: DataFrame) -> DataFrame:
    """Drop the lineage columns, for reports that do not show them."""
    return df.drop("ingestion_date", "data_source")
