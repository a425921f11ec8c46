"""Stream jobs over landed tables: run a stream to completion, then read its result table.

Each call runs in a new folder under the session's checkpoint directory
(``spark.checkpoint.dir``), so its checkpoint and result table are its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir
from marketlens.sources import sinks
from marketlens.sources.tables import read_table, table_path
from marketlens.streaming import news as news_stream
from marketlens.streaming import ticks as tick_stream


def stream_source(spark: SparkSession, base_dir: str, name: str) -> str:
    """A file-stream source path for a landed table: its folder, or a glob naming its single file."""
    path = table_path(base_dir, name)
    if sinks.is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/marketlens-streams/{name}-{uuid.uuid4().hex}"


def _read_result(spark: SparkSession, table: str, empty: DataFrame, columns) -> DataFrame:
    if not sinks.path_exists(spark, table):
        return empty.select(*columns)
    return spark.read.parquet(table).select(*columns)


def tick_stream_daily_close(spark: SparkSession, base_dir: str, late_delay: str = "2 days") -> DataFrame:
    """Daily closes computed by the tick stream over the whole landed tick table."""
    root = _run_folder(spark, "tick-close")
    schema = read_table(spark, base_dir, "trade_ticks").schema
    query = tick_stream.run_daily_close_stream(
        spark, stream_source(spark, base_dir, "trade_ticks"), schema, f"{root}/table", f"{root}/checkpoint",
        late_delay=late_delay,
    )
    query.awaitTermination()
    empty = tick_stream.daily_close_stream(spark.createDataFrame([], schema))
    return _read_result(spark, f"{root}/table", empty, tick_stream.RESULT_COLUMNS)


def news_stream_flags(spark: SparkSession, base_dir: str, late_delay: str = "14 days") -> DataFrame:
    """Distinct headlines per ticker and UTC hour, computed by the news stream over the whole table."""
    root = _run_folder(spark, "news-hours")
    schema = read_table(spark, base_dir, "news_items").schema
    query = news_stream.run_news_counter(
        spark, stream_source(spark, base_dir, "news_items"), schema, f"{root}/table", f"{root}/checkpoint",
        late_delay=late_delay,
    )
    query.awaitTermination()
    empty = news_stream.hourly_news_counts(spark.createDataFrame([], schema))
    return _read_result(spark, f"{root}/table", empty, ("ticker", "hour", "n")).withColumn(
        "n", F.col("n").cast("bigint")
    )
