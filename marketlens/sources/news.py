"""News rows: time windows, recent-news flags and newest-headline lookups.

Per-ticker news reductions are written as grouped aggregates (``max_by`` and
counts), which Spark combines map-side before the shuffle, so a ticker that
holds a large share of all headlines never arrives whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.tickers import nonempty, strict_ticker
from marketlens.functions.timeutil import hours_before


def with_strict_ticker(news: DataFrame) -> DataFrame:
    """News rows with the ticker in strict form; rows without a ticker drop."""
    return news.withColumn("ticker", strict_ticker(F.col("ticker"))).where(nonempty(F.col("ticker")))


def in_window(news: DataFrame, as_of: Column, hours: float, upper_bound: bool = True) -> DataFrame:
    """Rows with ts in [as_of - hours, as_of]; null ts never counts."""
    cond = F.col("ts").isNotNull() & (F.col("ts") >= hours_before(as_of, hours))
    if upper_bound:
        cond = cond & (F.col("ts") <= as_of)
    return news.where(cond)


def recent_events(news: DataFrame, as_of: Column, hours: float = 96.0) -> DataFrame:
    """Rows with ts >= as_of - hours, with no upper bound; repeated rows stay."""
    return in_window(news, as_of, hours, upper_bound=False)


def tickers_with_news(news: DataFrame, as_of: Column, hours: float) -> DataFrame:
    """Distinct strict tickers that have a headline in [as_of - hours, as_of]."""
    return in_window(with_strict_ticker(news), as_of, hours).select("ticker").distinct()


def flag_news(df: DataFrame, news: DataFrame, as_of: Column, hours: float,
              column: str = "has_news") -> DataFrame:
    """Add ``has_news`` (1/0) to a per-ticker frame."""
    flagged = tickers_with_news(news, as_of, hours).withColumn(column, F.lit(1))
    return df.join(flagged, "ticker", "left").withColumn(column, F.coalesce(F.col(column), F.lit(0)))


def newest_headline(news: DataFrame, nulls_last: bool = True) -> DataFrame:
    """Per ticker the newest headline by ts (null ts last), ties by greatest seq."""
    order = F.struct(
        F.col("ts").isNotNull().alias("has_ts") if nulls_last else F.lit(True).alias("has_ts"),
        F.col("ts"),
        F.col("seq"),
    )
    return news.groupBy("ticker").agg(F.max_by("headline", order).alias("headline"))


def explode_tagged_news(tagged: DataFrame, time_col: str = "ts_utc", title_col: str = "title",
                        tickers_col: str = "tickers") -> DataFrame:
    """News in the tagged layout (one headline with a JSON list of tickers) as one row per ticker.

    Bad or empty JSON gives no rows; tickers are put in strict form, and a
    ticker listed twice for one headline counts once.
    """
    listed = F.from_json(F.col(tickers_col), "array<string>")
    return (
        tagged.select(
            F.col(time_col).alias("ts"), F.col(title_col).alias("headline"),
            F.explode(F.array_distinct(F.transform(listed, lambda t: strict_ticker(t)))).alias("ticker"),
        )
        .where(nonempty(F.col("ticker")))
    )
