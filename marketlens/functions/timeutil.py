"""Time parameters of daily jobs.

Jobs never read the wall clock. A run is anchored at ``as_of``; when the caller
passes none, it is midnight UTC after the last day present in the data, which is
what a job run after the close of that session would use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import utc_midnight

AsOf = dt.datetime | str | Column | None


def day_after_last(df: DataFrame, column: str) -> Column:
    """Midnight UTC after the greatest date (or timestamp's UTC date) in ``column``, as a scalar."""
    col = F.col(column)
    if dict(df.dtypes)[column] == "date":
        as_date = col
    else:
        as_date = F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))
    last = df.select(F.max(as_date)).scalar()
    return utc_midnight(F.date_add(last, 1))


def as_of_column(as_of: AsOf, fallback: Column) -> Column:
    """Turn an ``as_of`` argument into a timestamp column; None uses ``fallback``."""
    if as_of is None:
        return fallback
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))
    return F.to_timestamp(F.lit(as_of))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant in ``zone``, whatever the session's time zone is."""
    since = F.make_dt_interval(secs=F.unix_seconds(ts))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01").cast("timestamp_ntz") + since))


def hours_before(ts: Column, hours: float) -> Column:
    return ts - F.expr(f"INTERVAL {int(round(hours * 3600))} SECONDS")


def as_of_date_column(as_of: AsOf) -> Column | None:
    """A date bound for panel jobs; None means no bound."""
    if as_of is None:
        return None
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of.date())
    if isinstance(as_of, dt.date):
        return F.lit(as_of)
    return F.to_date(F.lit(as_of))
