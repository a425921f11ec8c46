"""Daily bar scans: landed vendor, cache and close-only files into one clean panel.

The panel is keyed by (ticker, date). Revisions and cache copies repeat a key;
the latest load wins. Deduplication is a grouped ``max`` of a struct whose
leading fields are the winner order, so repeated copies are combined map-side
before the shuffle and even a key with very many copies never lands whole in
one task. Per-ticker indicators then run on one row per session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import finite_or_null
from marketlens.functions.tickers import nonempty, strict_ticker

PANEL_COLUMNS = (
    "ticker", "date", "open", "high", "low", "close", "volume",
    "adjusted_close", "source_file", "loaded_at",
)

# Winner order within one (ticker, date), compared left to right, greatest wins:
# latest load, then higher close; among rows equal on both, a copy with more
# fields filled wins (null compares lowest), and the file name decides last.
WINNER_ORDER = ("loaded_at", "close", "high", "low", "open", "volume", "adjusted_close", "source_file")


def validity_reason(df: DataFrame) -> Column:
    """Why a raw bar row fails validation, or null when it is valid."""
    close = finite_or_null(F.col("close"))
    volume = finite_or_null(F.col("volume"))
    tick = strict_ticker(F.col("ticker"))
    return (
        F.when(F.col("date").isNull(), F.lit("null date"))
        .when(~nonempty(tick), F.lit("null or empty ticker"))
        .when(close.isNull(), F.lit("null or non-finite close"))
        .when(close <= 0, F.lit("non-positive close"))
        .when(volume.isNull(), F.lit("null volume"))
    )


def valid_bars(price_bars: DataFrame, require_volume: bool = True) -> DataFrame:
    """Raw rows that pass validation, with normalised ticker and NaN as null.

    ``require_volume=False`` keeps rows whose volume is missing, for close-only uses.
    """
    keep = (
        F.col("date").isNotNull()
        & nonempty(F.col("ticker"))
        & (F.col("close") > 0)
    )
    if require_volume:
        keep = keep & F.col("volume").isNotNull()
    return (
        price_bars
        .withColumn("ticker", strict_ticker(F.col("ticker")))
        .withColumn("close", finite_or_null(F.col("close")))
        .withColumn("volume", finite_or_null(F.col("volume")))
        .where(keep)
    )


def quarantined_bars(price_bars: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with the reason; kept for inspection, never dropped silently."""
    return price_bars.withColumn("reason", validity_reason(price_bars)).where(F.col("reason").isNotNull())


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per (ticker, date): latest loaded_at, ties by higher close (see ``WINNER_ORDER``)."""
    best = F.max(F.struct(*WINNER_ORDER)).alias("_best")
    return df.groupBy("ticker", "date").agg(best).select(
        "ticker", "date", *[F.col(f"_best.{c}").alias(c) for c in WINNER_ORDER]
    ).select(*PANEL_COLUMNS)


def clean_panel(price_bars: DataFrame, require_volume: bool = True) -> DataFrame:
    """The clean daily panel: validated, normalised, one row per (ticker, date)."""
    return latest_per_key(valid_bars(price_bars, require_volume).select(*PANEL_COLUMNS))


def panel_as_of(panel: DataFrame, as_of_date: Column | None) -> DataFrame:
    """Restrict a panel to dates on or before ``as_of_date`` (a date column expression)."""
    return panel if as_of_date is None else panel.where(F.col("date") <= as_of_date)


def scan_close_bars(price_bars: DataFrame) -> DataFrame:
    """Close-only daily files: ticker from the file name stem, valid positive closes, distinct rows."""
    close = finite_or_null(F.col("close"))
    return (
        price_bars
        .where(~F.col("source_file").contains("_ohlc"))
        .select(
            F.upper(F.regexp_extract(F.col("source_file"), r"^(.*)\.csv$", 1)).alias("ticker"),
            F.col("date"),
            close.alias("close"),
            finite_or_null(F.col("volume")).alias("volume"),
        )
        .where(F.col("date").isNotNull() & F.col("close").isNotNull() & (F.col("close") > 0))
        .distinct()
    )


def prefer_source(price_bars: DataFrame) -> DataFrame:
    """Per ticker, every row of its best source present (cache copies before vendor files).

    The best source is a per-ticker minimum, computed with a partial aggregate and
    joined back, so a heavily traded ticker never lands whole in one task.
    """
    rows = (
        price_bars
        .select(
            strict_ticker(F.col("ticker")).alias("ticker"),
            F.col("date"),
            F.col("close"),
            F.when(F.col("source_file").startswith("cache_"), F.lit("cache"))
            .otherwise(F.lit("vendor")).alias("source"),
        )
        .where(F.col("ticker").isNotNull())
    )
    rank = F.when(F.col("source") == "cache", 0).otherwise(1)
    best = rows.groupBy("ticker").agg(F.min(rank).alias("_best"))
    return (
        rows.join(best, "ticker")
        .where(rank == F.col("_best"))
        .select("ticker", "date", "close", "source")
    )
