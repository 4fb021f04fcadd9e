"""Column-level building blocks. Each returns a ``Column`` evaluated JVM-side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time of day written exactly as HH:mm:ss on a 24-hour clock.
_CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A lap time written m:ss.fff (minutes, two-digit seconds, milliseconds).
_LAP_TIME = r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z"
# A stop duration written s.fff or m:ss.fff.
_DURATION = r"^(?:([0-9]+):)?([0-9]+)\.([0-9]{3})\z"


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) is deliberate: a missing part must not
    silently produce half a name. Parts are not trimmed.
    """
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """The race start as a timestamp: the date's wall clock at ``time``, in UTC.

    NULL when the date or time is NULL, or the time is not exactly
    ``HH:mm:ss`` (the feed's ``\\N``, ``unknown``, ``14:10``); never an
    error and never a silent midnight. Built with ``make_timestamp`` in
    UTC, so the instant does not depend on the session time zone.
    """
    d, t = _col(date), _col(time)
    return F.when(
        t.rlike(_CLOCK_TIME) & d.isNotNull(),
        F.make_timestamp(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("decimal(8,6)"),
            F.lit("UTC")))


def lap_time_ms(text: Column | str) -> Column:
    """Milliseconds of a lap time written ``m:ss.fff``; NULL for anything else."""
    t = _col(text)
    ms = ((F.regexp_extract(t, _LAP_TIME, 1).try_cast("bigint") * 60
           + F.regexp_extract(t, _LAP_TIME, 2).try_cast("bigint")) * 1000
          + F.regexp_extract(t, _LAP_TIME, 3).try_cast("bigint"))
    return F.when(t.rlike(_LAP_TIME), ms.try_cast("int"))


def duration_ms(text: Column | str) -> Column:
    """Milliseconds of a stop duration written ``s.fff`` or ``m:ss.fff``."""
    t = _col(text)
    minutes = F.coalesce(F.nullif(F.regexp_extract(t, _DURATION, 1), F.lit("")).try_cast("bigint"),
                         F.lit(0).try_cast("bigint"))
    ms = ((minutes * 60 + F.regexp_extract(t, _DURATION, 2).try_cast("bigint")) * 1000
          + F.regexp_extract(t, _DURATION, 3).try_cast("bigint"))
    return F.when(t.rlike(_DURATION), ms.try_cast("int"))


def load_time_column(at: dt.datetime | None = None) -> Column:
    """The run's load time: fixed once per query, or a given instant.

    ``current_timestamp()`` is evaluated once per query, so every row of a
    load shares it. A naive ``datetime`` is taken as UTC.
    """
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    micros = int(at.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
