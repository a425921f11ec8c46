"""Reading inputs and storing intermediate tables for the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

#: ASCII white space: the characters that part words.
BLANK = " \t\n\u000b\f\r"
#: Spark's setting that ends shuffle files with their query.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed Parquet table of ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, free: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and
    later steps read only the columns they use. The folder goes when the session ends.
    With ``free``, the shuffle files behind ``df`` go as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    write(df, path, free)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored for the steps of a ``with`` block only."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        write(df, path, free=True)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write(df: DataFrame, path: str, free: bool) -> None:
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    try:
        conf.set(FREE_SHUFFLES, "true" if free else before)
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def with_columns(df: DataFrame, new: dict[str, Column], rows: DataFrame | None = None) -> DataFrame:
    """The columns of ``df`` and then ``new``, taken from ``rows`` (``df`` joined to others) if given.

    A column of ``df`` that bears a new one's name, in any case, gives way.
    """
    names = {name.lower() for name in new}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in names]
    return (df if rows is None else rows).select(*kept, *[value.alias(name) for name, value in new.items()])
