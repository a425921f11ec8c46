"""Numeric column helpers: NaN handling, NumPy-compatible rounding and clamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become null, so SQL null is the only missing marker."""
    col = _as_col(c)
    bad = F.isnan(col) | (col == F.lit(float("inf"))) | (col == F.lit(float("-inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(col)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round like NumPy: ``rint(x * 10**n) / 10**n`` (ties to even on the binary value)."""
    scale = float(10**places)
    return F.rint(_as_col(c) * F.lit(scale)) / F.lit(scale)


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi] keeping null as null (``greatest``/``least`` alone skip nulls)."""
    col = _as_col(c)
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(col, F.lit(float(lo))), F.lit(float(hi)))
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Timestamp of 00:00 UTC on a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_as_col(date_col)).cast("bigint") * F.lit(86400))


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_as_col(seconds) / F.lit(86400)).cast("int"))
