"""Fixed schemas of the raw feed, one per dataset, in delivery field order.

Raw files are never type-inferred: CSV binds these fields by position and
JSON by exact key, and a value that does not fit its type reads as NULL
(PERMISSIVE mode). String fields keep the feed's null token ``\\N`` as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _F, _D, _S, _DT = (T.LongType(), T.IntegerType(), T.FloatType(),
                           T.DoubleType(), T.StringType(), T.DateType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "circuits": _struct(
        ("circuitId", _L), ("circuitRef", _S), ("name", _S), ("location", _S),
        ("country", _S), ("lat", _D), ("lng", _D), ("alt", _I), ("url", _S)),
    "races": _struct(
        ("raceId", _L), ("year", _I), ("round", _I), ("circuitId", _L), ("name", _S),
        ("date", _DT), ("time", _S), ("url", _S)),
    "constructors": _struct(
        ("constructorId", _L), ("constructorRef", _S), ("name", _S),
        ("nationality", _S), ("url", _S)),
    "drivers": _struct(
        ("driverId", _L), ("driverRef", _S), ("number", _I), ("code", _S),
        ("name", _struct(("forename", _S), ("surname", _S))),
        ("dob", _DT), ("nationality", _S), ("url", _S)),
    "results": _struct(
        ("resultId", _L), ("raceId", _L), ("driverId", _L), ("constructorId", _L),
        ("number", _I), ("grid", _I), ("position", _I), ("positionText", _S),
        ("positionOrder", _I), ("points", _F), ("laps", _I), ("time", _S),
        ("milliseconds", _F), ("fastestLap", _I), ("rank", _I),
        ("fastestLapTime", _S), ("fastestLapSpeed", _F), ("statusId", _L),
        # Some deliveries spell the race time key "miliseconds"; both are read
        # and the first non-NULL is kept.
        ("miliseconds", _F)),
    "pit_stops": _struct(
        ("raceId", _L), ("driverId", _L), ("stop", _S), ("lap", _I), ("time", _S),
        ("duration", _S), ("milliseconds", _I)),
    "lap_times": _struct(
        ("raceId", _L), ("driverId", _L), ("lap", _I), ("position", _I), ("time", _S),
        ("milliseconds", _I)),
    "qualifying": _struct(
        ("qualifyId", _L), ("raceId", _L), ("driverId", _L), ("constructorId", _L),
        ("number", _I), ("position", _I), ("q1", _S), ("q2", _S), ("q3", _S)),
}

DATASETS: tuple[str, ...] = ("circuits", "races", "constructors", "drivers", "results",
                             "pit_stops", "lap_times", "qualifying")
