"""Repeated headlines folded into stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.tickers import ALL_SUFFIXES, nonempty, strict_ticker


def news_stories(news: DataFrame, pause_hours: int = 24) -> DataFrame:
    """One row per story: its first title, time span, tickers and number of copies.

    Headlines that differ only in case and white space belong to one story while
    each comes at most ``pause_hours`` after the one before. Rows are first
    combined per headline and stretch of that length, within which no pause can
    be too long, so a headline repeated without end reaches the ordered step as
    a few rows only.
    """
    pause = pause_hours * 3_600_000_000
    title = F.regexp_replace("headline", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    ticker = strict_ticker("ticker", ALL_SUFFIXES)
    rows = news.select(
        F.lower(F.regexp_replace(title, r"[ \t\r\n]+", " ")).alias("key"), title.alias("title"), "seq",
        F.coalesce("ts", "fetched_at").alias("time"), F.when(nonempty(ticker), ticker).alias("ticker"),
    ).where("key != ''")
    stretches = rows.groupBy("key", F.floor(F.unix_micros("time") / F.lit(pause)).alias("stretch")).agg(
        F.min(F.struct("seq", "title")).alias("first"), F.min("time").alias("begins"), F.max("time").alias("ends"),
        F.collect_set("ticker").alias("tickers"), F.count(F.lit(1)).alias("copies"),
    )
    in_order = Window.partitionBy("key").orderBy("stretch")
    since = F.unix_micros("begins") - F.unix_micros(F.lag("ends").over(in_order))
    return (
        stretches.withColumn("opens", F.when(since > pause, 1).otherwise(0))
        .withColumn("story", F.sum("opens").over(in_order))
        .groupBy("key", "story")
        .agg(F.min("first").alias("first"), F.min("begins").alias("ts_utc"), F.max("ends").alias("last_ts"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_list("tickers")))).alias("tickers"), F.sum("copies").alias("copies"))
        .select(F.col("first.seq").alias("story_id"), "first.title", "ts_utc", "last_ts", "tickers", "copies")
    )
