"""Per-ticker screens over the clean panel: last-bar statistics, gaps and eligibility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.indicators import by_ticker, last_bar, trailing, with_bar_number


def daily_gap(panel: DataFrame) -> DataFrame:
    """Close-to-close gap between each ticker's last two dates (needs two dates, prev close > 0)."""
    df = with_bar_number(panel).withColumn("prev_close", F.lag("close", 1).over(by_ticker()))
    return (
        last_bar(df)
        .where(F.col("prev_close").isNotNull() & (F.col("prev_close") > 0))
        .select(
            "ticker", "date", "close", "prev_close",
            ((F.col("close") - F.col("prev_close")) / F.col("prev_close")).alias("gap"),
        )
    )


def last_bar_stats(panel: DataFrame, min_bars: int = 3) -> DataFrame:
    """Last-bar gap, relative volume over up to 20 bars, and dollar volume."""
    mean_vol = F.avg("volume").over(trailing(20))
    df = with_bar_number(panel).withColumns({
        "prev_close": F.lag("close", 1).over(by_ticker()),
        "_mean_vol": mean_vol,
    })
    gap = F.when(F.col("prev_close") <= 0, F.lit(0.0)).otherwise(F.col("close") / F.col("prev_close") - 1)
    rel_vol = F.when(
        F.col("_mean_vol").isNull() | (F.col("_mean_vol") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("volume") / F.col("_mean_vol"))
    dollar = F.col("close") * F.coalesce(F.col("volume"), F.lit(0.0))
    return (
        last_bar(df)
        .where(F.col("bar") >= min_bars)
        .select(
            "ticker", "date", "close",
            gap.alias("gap"), rel_vol.alias("rel_vol"), dollar.alias("dollar_vol"),
        )
    )


def eligible_tickers(panel: DataFrame, as_of_date: Column | None = None, min_rows: int = 150,
                     min_price: float = 0.20, min_vol: float = 10_000.0) -> DataFrame:
    """Tickers whose history to ``as_of_date`` passes the row-count, last-price and liquidity screen."""
    df = panel if as_of_date is None else panel.where(F.col("date") <= as_of_date)
    df = with_bar_number(df).withColumn(
        "avg_vol20",
        F.when(F.col("bar") >= 20, F.avg("volume").over(trailing(20))).otherwise(F.lit(None).cast("double")),
    )
    return (
        last_bar(df)
        .where(
            (F.col("bar") >= min_rows)
            & (F.col("close") >= min_price)
            & F.col("avg_vol20").isNotNull()
            & (F.col("avg_vol20") >= min_vol)
        )
        .select(
            "ticker",
            F.col("bar").cast("bigint").alias("bars"),
            F.col("date").alias("last_date"),
            F.col("close").alias("last_close"),
            "avg_vol20",
        )
    )


def keep_eligible(df: DataFrame, eligible: DataFrame) -> DataFrame:
    """Semi-join a per-ticker frame to an eligibility list (small: one row per ticker)."""
    return df.join(eligible.select("ticker"), "ticker", "left_semi")


def panel_max_date(panel: DataFrame) -> Column:
    """The panel's last date as a scalar subquery, evaluated once."""
    return panel.select(F.max("date")).scalar()


def latest_cross_section(panel: DataFrame) -> DataFrame:
    """Panel rows on the global last date; tickers without a bar that day are absent."""
    return panel.where(F.col("date") == panel_max_date(panel))


def time_split(panel: DataFrame, days: int = 35) -> DataFrame:
    """side = train for dates up to max date - ``days``, else test."""
    cutoff = F.date_sub(panel_max_date(panel), days)
    return panel.select(
        "ticker", "date",
        F.when(F.col("date") <= cutoff, F.lit("train")).otherwise(F.lit("test")).alias("side"),
    )


def panel_profile(panel: DataFrame) -> DataFrame:
    """Rows, distinct tickers and last date of a panel in one aggregate."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.max("date").alias("last_date"),
    )


def approx_panel_profile(panel: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per date: estimated distinct tickers (HyperLogLog++) and exact row count."""
    return panel.groupBy("date").agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers"),
        F.count(F.lit(1)).alias("rows"),
    )


def missing_sessions(panel: DataFrame) -> DataFrame:
    """Each run of sessions that a ticker misses between two of its bars, and how far its close moved over it.

    Sessions are numbered once in the small list of dates, so a run is a jump in these numbers.
    """
    near = Window.orderBy("date")
    sessions = panel.select("date").distinct().select(
        "date", F.row_number().over(near).alias("number"), F.lag("date").over(near).alias("before"), F.lead("date").over(near).alias("after"))
    w = Window.partitionBy("ticker").orderBy("date")
    rows = panel.select("ticker", "date", "close").join(sessions, "date")
    last = rows.select("ticker", "before", "close", "number", *[F.lag(c).over(w).alias(f"last_{c}") for c in ("after", "close", "number")])
    return last.where("number > last_number + 1").select(
        "ticker", F.col("last_after").alias("from_date"), F.col("before").alias("to_date"),
        (F.col("number") - F.col("last_number") - 1).cast("bigint").alias("sessions"), (F.col("close") / F.col("last_close") - 1).alias("move"))
