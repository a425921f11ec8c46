"""Streaming recent-news counter: distinct headlines per ticker and UTC hour.

Each row's hour is its publish time truncated to the hour (event time), so a
row fetched days late still counts in the hour it was published, as long as it
arrives within the watermark delay. Headlines are deduplicated per
(ticker, hour) in state, then counted in update mode and upserted by a
``foreachBatch`` sink into an hour-partitioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.tickers import light_ticker
from marketlens.sources import sinks


def hourly_news_counts(news: DataFrame, late_delay: str = "14 days") -> DataFrame:
    """Streaming (or batch) news to (ticker, hour, n distinct trimmed headlines)."""
    rows = (
        news.where(F.col("ts").isNotNull() & F.col("ticker").isNotNull())
        .select(
            light_ticker(F.col("ticker"), ("AX",)).alias("ticker"),
            F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour"),
            F.trim(F.col("headline")).alias("headline"),
        )
        .where(F.length("ticker") > 0)
        .withWatermark("hour", late_delay)
        .dropDuplicates(["ticker", "hour", "headline"])
    )
    return rows.groupBy("ticker", "hour").agg(F.count(F.lit(1)).alias("n"))


def run_news_counter(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                     late_delay: str = "14 days", available_now: bool = True):
    """Start the news counter from ``source`` into ``table``; returns the StreamingQuery."""
    counts = hourly_news_counts(spark.readStream.schema(schema).parquet(source), late_delay)
    counts = counts.withColumn("day", F.to_date("hour"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_partitions(batch, table, ["ticker", "hour"], "day", f"{checkpoint}/staging/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/state")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
