"""Column expressions that normalise raw ticker spellings.

Tickers land in many spellings (``ABCD``, ``ABCD.AX``, `` abcd``, ``ABCD.AU``).
Every join in the library is on one of these normalised forms, built from
JVM-side string functions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange suffixes that mark the same listing.
PANEL_SUFFIXES = ("AX", "ASX")
ALL_SUFFIXES = ("AX", "ASX", "AU")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _suffix_pattern(suffixes: Sequence[str]) -> str:
    return r"\.(" + "|".join(suffixes) + r")$"


def strict_ticker(c: Column | str, suffixes: Sequence[str] = PANEL_SUFFIXES) -> Column:
    """Upper-case, trim, drop one final exchange suffix, then drop every non-alphanumeric.

    Null stays null; an empty result is returned as ``""`` so callers can drop it.
    """
    up = F.upper(F.trim(_as_col(c)))
    no_suffix = F.regexp_replace(up, _suffix_pattern(suffixes), "")
    return F.regexp_replace(no_suffix, "[^A-Z0-9]", "")


def light_ticker(c: Column | str, suffixes: Sequence[str] = ("AX",)) -> Column:
    """Upper-case, trim and drop one final suffix, keeping other punctuation."""
    up = F.upper(F.trim(_as_col(c)))
    return F.regexp_replace(up, _suffix_pattern(suffixes), "")


def with_suffix(c: Column | str, suffix: str = "AX") -> Column:
    """Inverse of normalisation: append an exchange suffix unless one is present."""
    col = _as_col(c)
    return F.when(col.endswith("." + suffix), col).otherwise(F.concat(col, F.lit("." + suffix)))


def nonempty(c: Column | str) -> Column:
    """True where a normalised ticker is non-null and non-empty."""
    col = _as_col(c)
    return col.isNotNull() & (F.length(col) > 0)
