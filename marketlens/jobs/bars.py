"""Daily-bar jobs: each takes (spark, base_dir) and returns a DataFrame over the landed tables.

``base_dir`` holds one Parquet dataset per raw table (``price_bars.parquet`` ...).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.timeutil import AsOf, as_of_date_column
from marketlens.operators import indicators as ind
from marketlens.operators import screens
from marketlens.session import checkpoint_dir
from marketlens.sources import adjustments, bars, feature_store
from marketlens.sources.tables import read_table


def load_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean daily panel built from ``price_bars``."""
    return bars.clean_panel(read_table(spark, base_dir, "price_bars"))


def daily_bars_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bar files to one validated, deduplicated row per (ticker, date)."""
    return load_panel(spark, base_dir)


def adjusted_price_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exchange's daily bars restated for later splits and dividends, so that returns show real moves only."""
    return adjustments.adjust_prices(adjustments.exchange_panel(read_table(spark, base_dir, "exchange_bars")),
                                     adjustments.latest_actions(read_table(spark, base_dir, "corporate_actions")))


def panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct tickers and last date of the clean panel."""
    return screens.panel_profile(load_panel(spark, base_dir))


def approx_panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: approximate distinct tickers and exact rows, for monitoring very large panels."""
    return screens.approx_panel_profile(load_panel(spark, base_dir))


def scan_close_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-only files as (ticker, date, close, volume), junk and bad closes dropped."""
    return bars.scan_close_bars(read_table(spark, base_dir, "price_bars"))


def prefer_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, all rows of its best source: cache copies before vendor files."""
    return bars.prefer_source(read_table(spark, base_dir, "price_bars"))


def returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One- and five-bar returns of close."""
    return ind.add_returns(load_panel(spark, base_dir)).select("ticker", "date", "ret1", "ret5")


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """5/10/20/50-bar mean close, 20-bar mean volume and the ma20 > ma50 trend flag."""
    df = ind.add_moving_averages(load_panel(spark, base_dir))
    return df.select("ticker", "date", "ma5", "ma10", "ma20", "ma50", "avgvol20", "trend_up")


def volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-bar sample standard deviation of close and of the one-bar return."""
    return ind.add_volatility(load_panel(spark, base_dir)).select("ticker", "date", "std20", "vol20")


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    """14-bar RSI from simple means of gains and losses."""
    return ind.add_rsi(load_panel(spark, base_dir)).select("ticker", "date", "rsi14")


def atr(spark: SparkSession, base_dir: str) -> DataFrame:
    """14-bar simple average true range."""
    return ind.add_atr(load_panel(spark, base_dir)).select("ticker", "date", "atr14")


def distance_to_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of close below its trailing 252-bar high, from bar 60."""
    return ind.add_distance_to_high(load_panel(spark, base_dir)).select("ticker", "date", "dist_to_hh")


def volume_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume over its 20-bar mean."""
    return ind.add_volume_ratio(load_panel(spark, base_dir)).select("ticker", "date", "vratio")


def next_up_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next row's close and the strict-rise label (null on each ticker's last row)."""
    return ind.add_next_label(load_panel(spark, base_dir)).select("ticker", "date", "next_close", "y")


def swing_features(spark: SparkSession, base_dir: str, labelled_only: bool = False) -> DataFrame:
    """Swing model rows: returns, means, deviations, RSI and the next-day label."""
    return ind.swing_features(load_panel(spark, base_dir), labelled_only=labelled_only)


def atr_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """ATR plan model rows: close, returns, 20-bar mean, return volatility, ATR and label."""
    return ind.atr_features(load_panel(spark, base_dir))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's latest complete factor row, however old."""
    return ind.latest_snapshot(load_panel(spark, base_dir))


def last_bar_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-bar gap, relative volume and dollar volume per ticker."""
    return screens.last_bar_stats(load_panel(spark, base_dir))


def daily_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close gap between each ticker's last two dates, from every bar with a valid close."""
    closes = bars.clean_panel(read_table(spark, base_dir, "price_bars"), require_volume=False)
    return screens.daily_gap(closes)


def eligible_tickers(spark: SparkSession, base_dir: str, as_of: AsOf = None, min_rows: int = 150,
                     min_price: float = 0.20, min_vol: float = 10_000.0) -> DataFrame:
    """Tickers passing the history, price and liquidity screen as of a date (default: all history)."""
    return screens.eligible_tickers(load_panel(spark, base_dir), as_of_date_column(as_of),
                                    min_rows, min_price, min_vol)


def time_split(spark: SparkSession, base_dir: str, days: int = 35) -> DataFrame:
    """Train/test side of each panel row by a cutoff ``days`` before the last date."""
    return screens.time_split(load_panel(spark, base_dir), days)


def latest_cross_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows on the global last date."""
    return screens.latest_cross_section(load_panel(spark, base_dir)).select("ticker", "date", "close", "volume")


def quarantined_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw bar rows that fail validation, with the reason."""
    return bars.quarantined_bars(read_table(spark, base_dir, "price_bars"))


def feature_store_update(spark: SparkSession, base_dir: str, root: str | None = None, history_days: int = 7) -> DataFrame:
    """The store of swing feature rows after every landed batch, with the time from which each row was known.

    ``root`` names a store to go on with; without it a new one is built in the checkpoint folder.
    """
    root = (root or f"{checkpoint_dir(spark)}/features-{uuid.uuid4().hex}").rstrip("/")
    feature_store.update(spark, read_table(spark, base_dir, "price_bars"), root, history_days)
    return feature_store.read_features(spark, root)


def backfill_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges to fetch again: sessions that are missing inside a ticker's history."""
    return screens.missing_sessions(load_panel(spark, base_dir))


def adjustment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Splits and dividends that the vendor's adjusted closes contain but the list of actions lacks, and the reverse."""
    return adjustments.audit_adjustments(read_table(spark, base_dir, "adjusted_closes"),
                                         adjustments.latest_actions(read_table(spark, base_dir, "corporate_actions")))
