"""Streaming daily closes from trade ticks.

Ticks are read as a file stream. Re-sent ticks repeat the whole row, so they
are dropped by (tick_id, event time) under a watermark; the survivors are
aggregated per symbol into one-day tumbling windows on event time (the UTC
trade date), never on arrival time. The query runs in update mode: every
micro-batch emits the complete aggregate of each touched (ticker, date), and a
``foreachBatch`` sink upserts those rows into a date-partitioned table. The
checkpoint folder holds offsets and state, so a restart resumes without double
counting, and a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.tickers import light_ticker
from marketlens.sources import sinks

RESULT_COLUMNS = ("ticker", "date", "close", "volume", "ticks")


def daily_close_stream(ticks: DataFrame, late_delay: str = "2 days") -> DataFrame:
    """Streaming (or batch) ticks to per-(ticker, UTC date) last price, volume and tick count."""
    valid = (
        ticks.where(F.col("price").isNotNull() & (F.col("price") > 0) & F.col("ts").isNotNull())
        .withColumn("event_time", F.timestamp_seconds(F.col("ts")))
        .withWatermark("event_time", late_delay)
        .dropDuplicates(["tick_id", "event_time"])
    )
    day = F.window(F.col("event_time"), "1 day")
    agg = valid.groupBy(light_ticker(F.col("symbol"), ("AU",)).alias("ticker"), day.alias("day")).agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("close"),
        F.sum("shares").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )
    date = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / F.lit(86400)).cast("int"))
    return agg.select("ticker", date.alias("date"), "close", "volume", "ticks")


def run_daily_close_stream(spark: SparkSession, source: str, schema: StructType, table: str,
                           checkpoint: str, late_delay: str = "2 days", available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Start the tick stream from ``source`` (a landing folder or glob) into ``table``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running. Returns the StreamingQuery.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    closes = daily_close_stream(reader.parquet(source), late_delay)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_partitions(batch, table, ["ticker", "date"], "date", f"{checkpoint}/staging/batch={batch_id}")

    writer = (
        closes.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/state")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
