"""Readers for the landed raw tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "price_bars",
    "trade_ticks",
    "news_items",
    "market_caps",
    "listings",
    "ticker_aliases",
    "daily_sentiment",
    "trade_plans",
    "universe_lines",
    "vendor_payloads",
    "exchanges",
    "exchange_bars",
    "corporate_actions",
    "model_scores",
    "feed_items",
    "adjusted_closes",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filter pushdown are left to Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))
