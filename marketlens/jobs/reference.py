"""Reference-data and per-ticker lookup jobs: tickers, listings, universes, caps, sentiment, levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import utc_date_of_epoch
from marketlens.functions.tickers import ALL_SUFFIXES, light_ticker, strict_ticker
from marketlens.functions.timeutil import AsOf, as_of_column, day_after_last
from marketlens.jobs.bars import load_panel
from marketlens.operators import indicators as ind
from marketlens.operators import scoring, screens
from marketlens.operators.joins import attach_sentiment as lookup_sentiment
from marketlens.operators.joins import latest_sentiment, next_bar as attach_next_bar
from marketlens.operators.joins import refresh_worklist as worklist
from marketlens.session import cut_lineage
from marketlens.sources import caps as caps_src
from marketlens.sources import universe as uni
from marketlens.sources.tables import read_table


def normalize_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw ticker spelling across the tables, with its strict form."""
    spellings = [
        read_table(spark, base_dir, "price_bars").select(F.col("ticker").alias("raw")),
        read_table(spark, base_dir, "market_caps").select(F.col("ticker").alias("raw")),
        read_table(spark, base_dir, "news_items").select(F.col("ticker").alias("raw")),
        read_table(spark, base_dir, "listings").select(F.col("code").alias("raw")),
        read_table(spark, base_dir, "daily_sentiment").select(F.col("ticker").alias("raw")),
        read_table(spark, base_dir, "trade_ticks").select(F.col("symbol").alias("raw")),
    ]
    raw = spellings[0]
    for other in spellings[1:]:
        raw = raw.unionByName(other)
    raw = raw.where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", strict_ticker(F.col("raw"), ALL_SUFFIXES).alias("strict"))


def tradable_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed common stocks, ETFs, funds, REITs and closed-end funds, one row per ticker."""
    listings = read_table(spark, base_dir, "listings").select("code", "name", "type", F.lit(0).alias("priority"))
    return uni.tradable_symbols(listings)


def merge_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct union of listed (with ISIN) and user-listed tickers of length 1 to 10."""
    return uni.merge_universe(read_table(spark, base_dir, "listings"), read_table(spark, base_dir, "universe_lines"))


def universe_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day universe from lists, listings and landed bar files, with the first source of each ticker."""
    return uni.build_universe(
        read_table(spark, base_dir, "universe_lines"),
        read_table(spark, base_dir, "listings"),
        read_table(spark, base_dir, "price_bars"),
    )


def cap_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's latest cap banded into report tiers."""
    return caps_src.cap_bands(read_table(spark, base_dir, "market_caps"))


def attach_caps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest cross-section of the panel with cap and sector (null when unknown)."""
    panel = load_panel(spark, base_dir)
    caps = caps_src.latest_caps(read_table(spark, base_dir, "market_caps"))
    return caps_src.attach_caps(screens.latest_cross_section(panel), caps).select(
        "ticker", "close", "market_cap_m", "sector"
    )


def normalize_cap_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caps brought to millions when the column's median shows they are in dollars."""
    return caps_src.normalize_cap_units(read_table(spark, base_dir, "market_caps"))


def refresh_worklist(spark: SparkSession, base_dir: str, as_of: AsOf = None, limit: int | None = None) -> DataFrame:
    """Universe tickers whose cap is absent, null or older than a day."""
    caps_raw = read_table(spark, base_dir, "market_caps")
    universe = uni.list_universe(read_table(spark, base_dir, "universe_lines"))
    as_of_ts = as_of_column(as_of, day_after_last(caps_raw, "fetched_at"))
    return worklist(universe, caps_src.latest_caps(caps_raw), as_of_ts, limit=limit)


def stale_bar_worklist(spark: SparkSession, base_dir: str, as_of: AsOf = None, max_age_days: int = 3) -> DataFrame:
    """Tickers whose last clean bar is more than ``max_age_days`` days before as_of (default: the day
    after the panel's last date): halted, delisted or missing feeds that need a refetch."""
    from marketlens.operators.joins import stale_bar_tickers

    panel = load_panel(spark, base_dir)
    as_of_ts = as_of_column(as_of, day_after_last(panel, "date"))
    return stale_bar_tickers(panel, as_of_ts, max_age_days)


def attach_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored sentiment on the panel's last date for each ticker of that day, clamped, default 0."""
    panel = load_panel(spark, base_dir)
    rows = screens.latest_cross_section(panel).select("ticker", "date")
    store = latest_sentiment(read_table(spark, base_dir, "daily_sentiment"))
    return lookup_sentiment(rows, store).select("ticker", "date", "sentiment")


def upsert_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentiment store with one row per (date, ticker), newest score winning."""
    return latest_sentiment(read_table(spark, base_dir, "daily_sentiment"))


def next_bar(spark: SparkSession, base_dir: str, mode: str = "session") -> DataFrame:
    """Each bar's exit bar on the next panel session (or next calendar day)."""
    panel = load_panel(spark, base_dir)
    return attach_next_bar(panel, mode=mode).select(
        "ticker", "date", "next_date", "next_close", "next_high", "next_low"
    )


def volatility_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops and targets for the panel's last-date rows from the 20-bar deviation of close."""
    panel = load_panel(spark, base_dir)
    feats = ind.add_volatility(panel)
    picks = cut_lineage(screens.latest_cross_section(feats.select("ticker", "date", "close", "std20")))
    return scoring.volatility_levels(picks).select("ticker", "close", "v", "stop", "target1", "target2")


def _last_atr_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = load_panel(spark, base_dir)
    last = ind.last_bar(ind.add_atr(panel))
    return last.where(F.col("atr14").isNotNull())


def size_atr_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """ATR stop, target and 1%-risk size on each ticker's last bar."""
    return scoring.size_atr_risk(_last_atr_rows(spark, base_dir)).select(
        "ticker", "close", "atr14", "stop", "target", "size"
    )


def size_capped_risk(spark: SparkSession, base_dir: str, rating: str | None = None) -> DataFrame:
    """Half-percent-risk shares capped at 10% of a 50,000 account, with a 2R target."""
    rows = _last_atr_rows(spark, base_dir)
    rating_col = None if rating is None else F.lit(rating)
    return scoring.size_capped_risk(rows, rating=rating_col).select(
        "ticker", F.col("close").alias("price"), "stop", "target", "shares"
    )


def _ret5_cross_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's last 5-bar return, materialised once: the percentile pass and the scaling both read it."""
    panel = load_panel(spark, base_dir)
    return cut_lineage(ind.last_bar(ind.add_returns(panel)).select("ticker", "ret5"))


def robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's last 5-bar return scaled to [0, 1] between the 5th and 95th percentiles."""
    return scoring.robust_scale(_ret5_cross_section(spark, base_dir), "ret5", "scaled")


def approx_robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """As robust_scale, with sketch percentiles for very large cross-sections."""
    return scoring.robust_scale(_ret5_cross_section(spark, base_dir), "ret5", "scaled", approximate=True)


def factor_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted factor score and rating on each ticker's latest complete factor row."""
    snap = cut_lineage(ind.latest_snapshot(load_panel(spark, base_dir)))
    return scoring.factor_score(snap).select("ticker", "score", "rating")


def scan_intraday_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade ticks as time-stamped price and size rows; rows without a price drop."""
    ticks = read_table(spark, base_dir, "trade_ticks")
    return ticks.where(F.col("price").isNotNull() & F.col("ts").isNotNull()).select(
        "tick_id",
        light_ticker(F.col("symbol"), ("AU",)).alias("ticker"),
        F.timestamp_seconds(F.col("ts")).alias("ts"),
        F.col("price").alias("close"),
        F.col("shares").alias("volume"),
    )


def intraday_daily_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (ticker, UTC date): last valid price by ts then tick_id, volume and tick count."""
    return daily_close_from_ticks(read_table(spark, base_dir, "trade_ticks"))


def daily_close_from_ticks(ticks: DataFrame) -> DataFrame:
    """Collapse ticks to daily closes. Re-sent ticks (same tick_id) count once.

    Both steps are grouped aggregates with map-side combining: the distinct
    over re-sent rows and the per-day reduction. A very active symbol is thus spread over
    many tasks until the final merge of partial aggregates.
    """
    valid = ticks.where(F.col("price").isNotNull() & (F.col("price") > 0) & F.col("ts").isNotNull())
    # Re-sent ticks repeat the whole row, so a distinct over the used columns
    # (a hash aggregate on the key columns, combined map-side) removes them.
    distinct = valid.select("tick_id", "symbol", "ts", "price", "shares").distinct()
    day = distinct.select(
        light_ticker(F.col("symbol"), ("AU",)).alias("ticker"),
        utc_date_of_epoch(F.col("ts")).alias("date"),
        "ts", "tick_id", "price", "shares",
    )
    return day.groupBy("ticker", "date").agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("close"),
        F.sum("shares").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )


def sentiment_store_update(spark: SparkSession, base_dir: str, scorer=None, as_of: AsOf = None,
                           model_name: str = "keyword", replies: str | None = None) -> DataFrame:
    """The daily sentiment store after scoring days that have headlines but no stored score.

    ``replies`` names a folder that keeps the scorer's replies, for one that is costly to ask.
    """
    from marketlens.operators import sentiment as sent
    from marketlens.sources.news import with_strict_ticker

    news = with_strict_ticker(read_table(spark, base_dir, "news_items"))
    store = latest_sentiment(read_table(spark, base_dir, "daily_sentiment"))
    scored_at = as_of_column(as_of, day_after_last(news.where(F.col("ts").isNotNull()), "ts"))
    return sent.update_store(store, news, scored_at, scorer or sent.keyword_scorer, model_name, replies=replies)


def conform_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cap-like tables with differing headers conformed to (ticker, market_cap_m, sector, origin)."""
    from marketlens.operators.columns import conform_columns as conform

    caps = conform(read_table(spark, base_dir, "market_caps")).withColumn("origin", F.lit("market_caps"))
    listed = conform(read_table(spark, base_dir, "listings")).withColumn("origin", F.lit("listings"))
    return caps.unionByName(listed)


def detect_ticker_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticker column guessed for the listings and universe tables read without their headers."""
    from marketlens.operators.columns import detect_ticker_column as detect

    out = None
    for name in ("listings", "universe_lines", "market_caps"):
        df = read_table(spark, base_dir, name)
        headerless = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
        found = detect(headerless).withColumn("table", F.lit(name))
        out = found if out is None else out.unionByName(found)
    return out.select("table", "column", "position", "short_share")
