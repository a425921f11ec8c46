"""Readers of landed raw files: per-ticker bar CSVs, intraday CSVs and RSS feed XML.

Each file layout is read with its own explicit schema (a CSV schema binds by
position, so reading a close-only file with the OHLCV schema would silently put
close into open). Numbers are read as text and converted with ``try_cast``, so
junk rows become nulls and are dropped or quarantined downstream instead of
failing the job. The file a row came from is taken from Spark's ``_metadata``
column, so one read covers a whole folder of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import finite_or_null

OHLCV_TEXT = "date string, open string, high string, low string, close string, volume string"
CLOSE_ONLY_TEXT = "date string, close string, volume string"
BAR_COLUMNS = ("source_file", "ticker", "date", "open", "high", "low", "close", "volume",
               "adjusted_close", "loaded_at")


def _number(c: Column) -> Column:
    """Text to double: commas and spaces stripped, unreadable or non-finite values null."""
    return finite_or_null(F.regexp_replace(F.trim(c), ",", "").try_cast("double"))


def _date(c: Column) -> Column:
    return F.try_to_date(F.substring(F.trim(c), 1, 10), "yyyy-MM-dd")


def _file_name() -> Column:
    return F.col("_metadata.file_name")


def read_ohlcv_files(spark: SparkSession, folder: str) -> DataFrame:
    """``<CODE>.AX_ohlc.csv`` and ``cache_<CODE>.AX_ohlc.csv`` files as raw bar rows."""
    raw = (
        spark.read.schema(OHLCV_TEXT).option("header", True).option("pathGlobFilter", "*_ohlc.csv")
        .csv(folder).select("*", "_metadata")
    )
    stem = F.regexp_extract(_file_name(), r"^(?:cache_)?(.+)_ohlc\.csv$", 1)
    return raw.select(
        _file_name().alias("source_file"),
        F.when(F.length(stem) > 0, stem).alias("ticker"),
        _date(F.col("date")).alias("date"),
        _number(F.col("open")).alias("open"),
        _number(F.col("high")).alias("high"),
        _number(F.col("low")).alias("low"),
        _number(F.col("close")).alias("close"),
        _number(F.col("volume")).alias("volume"),
        F.lit(None).cast("double").alias("adjusted_close"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_close_only_files(spark: SparkSession, folder: str) -> DataFrame:
    """``<CODE>.csv`` files (date, close, volume) as raw bar rows with null open, high and low.

    Their junk second header row (an empty date, then the ticker twice) parses
    to a null date and is dropped by validation like any other bad row.
    """
    raw = (
        spark.read.schema(CLOSE_ONLY_TEXT).option("header", True).option("pathGlobFilter", "*.csv")
        .csv(folder).select("*", "_metadata")
        .where(~_file_name().endswith("_ohlc.csv"))
    )
    return raw.select(
        _file_name().alias("source_file"),
        F.regexp_extract(_file_name(), r"^(.+)\.csv$", 1).alias("ticker"),
        _date(F.col("date")).alias("date"),
        F.lit(None).cast("double").alias("open"),
        F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"),
        _number(F.col("close")).alias("close"),
        _number(F.col("volume")).alias("volume"),
        F.lit(None).cast("double").alias("adjusted_close"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both daily layouts of a landing folder, each with its own schema, unioned by name."""
    return read_ohlcv_files(spark, folder).unionByName(read_close_only_files(spark, folder)).select(*BAR_COLUMNS)


def read_intraday_files(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday CSVs with lower-cased headers: time from ``timestamp`` else ``date`` (UTC), close and
    an optional volume; rows without a time or a close drop. The ticker is the file name stem."""
    raw = spark.read.option("header", True).csv(folder).select("*", "_metadata")
    cols = {c.lower(): c for c in raw.columns if c != "_metadata"}

    def pick(name: str) -> Column:
        return F.col(f"`{cols[name]}`") if name in cols else F.lit(None).cast("string")

    ts = F.coalesce(F.try_to_timestamp(pick("timestamp")), F.try_to_timestamp(pick("date")))
    out = raw.select(
        F.regexp_extract(_file_name(), r"^(.+?)(?:\.AX)?\.csv$", 1).alias("ticker"),
        ts.alias("ts"),
        _number(pick("close")).alias("close"),
        _number(pick("volume")).alias("volume"),
    )
    return out.where(F.col("ts").isNotNull() & F.col("close").isNotNull())


RSS_WEEKDAY = r"^\s*[A-Za-z]{3},\s*"
RSS_TIME_FORMATS = ("d MMM yyyy HH:mm:ss Z", "d MMM yyyy HH:mm:ss z", "d MMM yyyy HH:mm Z")


def _feed_time(c: Column) -> Column:
    """An RFC-822 feed time ('Tue, 2 Sep 2025 08:15:00 +1000') or ISO text as a UTC instant."""
    text = F.regexp_replace(F.trim(c), RSS_WEEKDAY, "")
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in RSS_TIME_FORMATS]
    return F.coalesce(*parsed, F.try_to_timestamp(F.trim(c)))


def read_feed_items(spark: SparkSession, path: str) -> DataFrame:
    """RSS ``<item>`` elements as rows of title, link, summary, tags and times (Spark's XML reader)."""
    schema = (
        "title string, link string, description string, pubDate string, updated string, "
        "category array<string>"
    )
    return spark.read.option("rowTag", "item").schema(schema).xml(path)


def feed_items_to_news(items: DataFrame) -> DataFrame:
    """Feed items as news rows: a titled item with a time, its match text, source and domain.

    Time is the published time, else the updated time. The match text is title,
    summary and tags. Source and domain are the link's host, else 'rss'.
    """
    host = F.lower(F.try_parse_url(F.col("link"), F.lit("HOST")))
    host = F.when(F.length(host) > 0, host)
    title = F.trim(F.col("title"))
    return (
        items.select(
            title.alias("headline"),
            F.coalesce(_feed_time(F.col("pubDate")), _feed_time(F.col("updated"))).alias("ts"),
            F.concat_ws(" ", title, F.col("description"), F.array_join(F.coalesce(F.col("category"),
                        F.array().cast("array<string>")), " ")).alias("match_text"),
            F.coalesce(host, F.lit("rss")).alias("source"),
            F.coalesce(host, F.lit("rss")).alias("domain"),
            F.col("link").alias("url"),
        )
        .where(F.col("headline").isNotNull() & (F.length("headline") > 0) & F.col("ts").isNotNull())
    )
