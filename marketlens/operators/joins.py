"""Lookups onto per-ticker frames: exit bars, stored sentiment and cap refresh work lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import clamp, finite_or_null
from marketlens.functions.tickers import light_ticker


def session_calendar(panel: DataFrame) -> DataFrame:
    """Each distinct panel date with the next distinct panel date.

    The distinct dates are a few hundred per year, so the ``lead`` runs on a
    tiny frame even though it needs one ordered partition.
    """
    dates = panel.select("date").distinct()
    return dates.withColumn("next_date", F.lead("date").over(Window.orderBy("date")))


def next_bar(panel: DataFrame, left: DataFrame | None = None, mode: str = "session",
             date_col: str = "date") -> DataFrame:
    """Attach the exit bar: the same ticker's bar on the next panel session (or next calendar day).

    A ticker with no bar on that date gets nulls; this is an equi-join on
    (ticker, next_date), not the ticker's own next row.
    """
    if left is None:
        return _next_bar_in_panel(panel, mode)
    if mode == "session":
        cal = session_calendar(panel).withColumnRenamed("date", "_d")
        left = left.join(cal, left[date_col] == cal["_d"], "left").drop("_d")
        # Dates after the panel's last date have no session row; their exit stays unknown.
    elif mode == "calendar":
        left = left.withColumn("next_date", F.date_add(F.col(date_col), 1))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    exits = panel.select(
        "ticker",
        F.col("date").alias("next_date"),
        F.col("close").alias("next_close"),
        F.col("high").alias("next_high"),
        F.col("low").alias("next_low"),
    )
    return left.join(exits, ["ticker", "next_date"], "left")


def _next_bar_in_panel(panel: DataFrame, mode: str) -> DataFrame:
    """``next_bar`` for the panel's own rows, without joining the panel to itself.

    next_date is the smallest panel date after a row's date, so a ticker has a
    bar on next_date exactly when its own next row falls on it: ``lead`` in the
    per-ticker window gives that row, and only the small session calendar is
    joined (broadcast by size).
    """
    w = Window.partitionBy("ticker").orderBy("date")
    df = panel.withColumns({
        "_lead_date": F.lead("date").over(w),
        "_lead_close": F.lead("close").over(w),
        "_lead_high": F.lead("high").over(w),
        "_lead_low": F.lead("low").over(w),
    })
    if mode == "session":
        df = df.join(session_calendar(panel), "date", "left")
    elif mode == "calendar":
        df = df.withColumn("next_date", F.date_add(F.col("date"), 1))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    hit = F.col("_lead_date") == F.col("next_date")
    return df.withColumns({
        "next_close": F.when(hit, F.col("_lead_close")),
        "next_high": F.when(hit, F.col("_lead_high")),
        "next_low": F.when(hit, F.col("_lead_low")),
    }).drop("_lead_date", "_lead_close", "_lead_high", "_lead_low")


def next_session_after(panel: DataFrame, left: DataFrame, date_col: str) -> DataFrame:
    """Attach ``next_date``: the first panel date strictly after ``date_col`` (any date).

    The distinct left dates and the distinct panel dates are merged into one
    small ordered list; a following-rows ``min`` gives each left date its next
    session. Only distinct dates pass through the single ordered partition.
    """
    cal = panel.select(F.col("date").alias("_d"), F.lit(0).alias("_is_key")).distinct()
    keys = left.select(F.col(date_col).alias("_d"), F.lit(1).alias("_is_key")).where(F.col("_d").isNotNull()).distinct()
    w = Window.orderBy("_d", "_is_key").rowsBetween(1, Window.unboundedFollowing)
    nxt = (
        cal.unionByName(keys)
        .withColumn("next_date", F.min(F.when(F.col("_is_key") == 0, F.col("_d"))).over(w))
        .where(F.col("_is_key") == 1)
        .select(F.col("_d").alias("_k"), "next_date")
    )
    return left.join(nxt, left[date_col] == nxt["_k"], "left").drop("_k")


def latest_sentiment(daily_sentiment: DataFrame) -> DataFrame:
    """Stored scores, one per (date, ticker): latest scored_at wins, ties by higher score (then model name).

    Ticker is upper-cased with a final .AX dropped; NaN is stored as null. A
    grouped ``max`` of a struct led by the order keys combines re-scores map-side.
    """
    df = daily_sentiment.withColumns({
        "ticker": light_ticker(F.col("ticker"), ("AX",)),
        "sentiment": finite_or_null(F.col("sentiment")),
    })
    best = F.max(F.struct("scored_at", "sentiment", "model")).alias("_best")
    return df.groupBy("date", "ticker").agg(best).select(
        "date", "ticker", "_best.sentiment", "_best.model", "_best.scored_at"
    )


def attach_sentiment(left: DataFrame, store: DataFrame, date_col: Column | str = "date",
                     default: float | None = 0.0, clamp_range: bool = True) -> DataFrame:
    """Look up the stored score for (ticker, date); missing gives ``default``; clamp to [-1, 1]."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    scores = store.select(F.col("date").alias("_sd"), F.col("ticker").alias("_st"), F.col("sentiment").alias("_s"))
    joined = left.join(scores, (F.col("ticker") == F.col("_st")) & (d == F.col("_sd")), "left")
    value = clamp(F.col("_s"), -1.0, 1.0) if clamp_range else F.col("_s")
    if default is not None:
        value = F.coalesce(value, F.lit(float(default)))
    return joined.withColumn("sentiment", value).drop("_sd", "_st", "_s")


def refresh_worklist(universe: DataFrame, caps: DataFrame, as_of: Column,
                     max_age_seconds: int = 86_400, limit: int | None = None) -> DataFrame:
    """Universe tickers whose cap needs fetching: 'absent', 'null' or 'stale'."""
    stale_before = as_of - F.expr(f"INTERVAL {int(max_age_seconds)} SECONDS")
    joined = universe.join(
        caps.select("ticker", "market_cap_m", "fetched_at").withColumn("_has", F.lit(True)), "ticker", "left"
    )
    reason = (
        F.when(F.col("_has").isNull(), F.lit("absent"))
        .when(F.col("market_cap_m").isNull(), F.lit("null"))
        .when(F.col("fetched_at") < stale_before, F.lit("stale"))
    )
    out = joined.select("ticker", reason.alias("reason")).where(F.col("reason").isNotNull())
    if limit:
        out = out.orderBy("ticker").limit(limit)
    return out


def stale_bar_tickers(panel: DataFrame, as_of: Column, max_age_days: int = 3) -> DataFrame:
    """Tickers whose last bar is more than ``max_age_days`` days before the ``as_of`` date, with that date.

    One grouped ``max`` per ticker, combined map-side.
    """
    last = panel.groupBy("ticker").agg(F.max("date").alias("last_date"))
    return last.where(F.col("last_date") < F.date_sub(F.to_date(as_of), max_age_days))
