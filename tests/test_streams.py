"""Streaming jobs resume from their checkpoint without double counting and match the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.jobs.reference import daily_close_from_ticks
from marketlens.streaming import news as news_stream
from marketlens.streaming import ticks as tick_stream


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _arrival_split(df, column):
    """Two landing batches in arrival order, the second also re-sending some rows of the first."""
    mid = df.select(F.percentile_approx(F.unix_micros(column), 0.5)).first()[0]
    early = df.where(F.unix_micros(column) <= mid)
    late = df.where(F.unix_micros(column) > mid).unionByName(early.orderBy(column).limit(50))
    return early, late


def test_tick_stream_resumes_without_double_counting(spark, small_dir, scratch):
    ticks = spark.read.parquet(f"{small_dir}/trade_ticks.parquet")
    early, late = _arrival_split(ticks, "received_at")
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    early.write.parquet(landing)
    tick_stream.run_daily_close_stream(spark, landing, ticks.schema, table, checkpoint).awaitTermination()
    late.write.mode("append").parquet(landing)
    tick_stream.run_daily_close_stream(spark, landing, ticks.schema, table, checkpoint).awaitTermination()
    # A third start finds nothing new and must leave the table as it is.
    tick_stream.run_daily_close_stream(spark, landing, ticks.schema, table, checkpoint).awaitTermination()
    got = spark.read.parquet(table).select(*tick_stream.RESULT_COLUMNS)
    assert _same_rows(got, daily_close_from_ticks(ticks).select(*tick_stream.RESULT_COLUMNS))


def test_news_counter_resumes_and_counts_late_rows_in_their_hour(spark, small_dir, scratch):
    news = spark.read.parquet(f"{small_dir}/news_items.parquet")
    early, late = _arrival_split(news, "fetched_at")
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    early.write.parquet(landing)
    news_stream.run_news_counter(spark, landing, news.schema, table, checkpoint).awaitTermination()
    late.write.mode("append").parquet(landing)
    news_stream.run_news_counter(spark, landing, news.schema, table, checkpoint).awaitTermination()
    got = spark.read.parquet(table).select("ticker", "hour", F.col("n").cast("bigint").alias("n"))
    expected = news_stream.hourly_news_counts(news).select("ticker", "hour", F.col("n").cast("bigint").alias("n"))
    assert _same_rows(got, expected)
