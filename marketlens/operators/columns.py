"""Lenient schema handling for landed files whose headers vary.

Both operators inspect only the schema or one aggregate over the data; the
choice of column is made from metadata, never by collecting rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header aliases tried in order for each conformed column (compared case-insensitively).
COLUMN_ALIASES: Mapping[str, Sequence[str]] = {
    "ticker": ("ticker", "code", "symbol", "asx code", "asx_code"),
    "market_cap_m": ("market_cap_m", "marketcap_m", "mktcapm", "market_cap", "marketcap"),
    "sector": ("sector", "gics_sector", "industry"),
}


def conform_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]] = COLUMN_ALIASES,
                    first_column_for: str | None = "ticker") -> DataFrame:
    """Select each target column from the first header in its alias list.

    A missing target is null, except ``first_column_for``, which falls back to
    the file's first column.
    """
    by_lower = {c.lower(): c for c in df.columns}
    picks = []
    for target, names in aliases.items():
        found = next((by_lower[n.lower()] for n in names if n.lower() in by_lower), None)
        if found is None and target == first_column_for and df.columns:
            found = df.columns[0]
        col = F.col(f"`{found}`") if found else F.lit(None)
        picks.append(col.try_cast("double" if target == "market_cap_m" else "string").alias(target))
    return df.select(*picks)


def detect_ticker_column(df: DataFrame, max_len: int = 5, share: float = 0.5) -> DataFrame:
    """The first column in which more than ``share`` of the non-null values have at most ``max_len`` characters.

    One aggregate computes the short-value share of every column; the pick is
    a filter over that one-row result. Returns (column, position, short_share);
    no row when no column qualifies.
    """
    stats = [
        F.struct(
            F.lit(name).alias("column"),
            F.lit(i).alias("position"),
            F.avg((F.length(F.col(f"`{name}`").cast("string")) <= max_len).cast("double")).alias("short_share"),
        )
        for i, name in enumerate(df.columns)
    ]
    row = df.agg(F.array(*stats).alias("cols"))
    first = F.filter(F.col("cols"), lambda s: s["short_share"] > share)
    return row.select(F.explode(F.slice(first, 1, 1)).alias("c")).select("c.column", "c.position", "c.short_share")
