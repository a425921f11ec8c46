"""Writers that keep reruns safe: partition overwrite, versioned stores and keyed appends.

Plain Parquet has no transactions, so every writer is idempotent by
construction: a rerun after a stop rewrites the same partitions or the same
version folder, or appends only rows whose keys are not yet stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """A small report as one CSV file with a header, written even when the report is empty."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def list_versions(spark: SparkSession, store: str) -> list[str]:
    """Committed version labels of a versioned store, oldest first."""
    if not path_exists(spark, store):
        return []
    fs, p = _fs(spark, store)
    labels = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and fs.exists(
            status.getPath().suffix("/_SUCCESS")
        ):
            labels.append(name.split("=", 1)[1])
    return sorted(labels)


def write_version(df: DataFrame, store: str, label: str) -> str:
    """Write ``df`` as a new version folder; earlier versions stay readable, and none is ever replaced.

    The rows are written aside and the finished folder takes its name, so a run that was
    stopped leaves no half-written version and can be repeated under the same label.
    """
    spark = df.sparkSession
    target = f"{store.rstrip('/')}/version={label}"
    if path_exists(spark, target):
        raise FileExistsError(f"{target} exists; versions are not replaced")
    staged = f"{store.rstrip('/')}/_unfinished-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staged)
    fs, folder = _fs(spark, staged)
    if not fs.rename(folder, _fs(spark, target)[1]):
        raise OSError(f"could not name {staged} {target}")
    return target


def read_latest_version(spark: SparkSession, store: str) -> DataFrame | None:
    versions = list_versions(spark, store)
    if not versions:
        return None
    return spark.read.parquet(f"{store.rstrip('/')}/version={versions[-1]}")


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Append rows whose key is not stored yet; a rerun appends nothing twice.

    Returns the number of rows appended. The new rows are materialised to a
    staging folder beside the table before the append, so the anti-join never
    reads files that the same job is writing.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(keys))
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        # Keys may hold nulls (a story without url or time), so they match null-safely.
        same = None
        for k in keys:
            cond = F.col(k).eqNullSafe(F.col(f"_stored_{k}"))
            same = cond if same is None else same & cond
        fresh = fresh.join(stored, same, "left_anti")
    staging = new_staging_folder(path.rstrip("/") + "_staging")
    fresh.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    count = staged.count()
    if count:
        staged.write.mode("append").parquet(path)
    return count


def upsert_latest(existing: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                  order: Sequence) -> DataFrame:
    """Union old and new rows and keep, per key, the first row by ``order`` (newest first)."""
    rows = updates if existing is None else existing.unionByName(updates, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_staging_folder(parent: str) -> str:
    """A folder name under ``parent`` that no earlier run has used."""
    return f"{parent.rstrip('/')}/run={uuid.uuid4().hex}"


def upsert_partitions(batch: DataFrame, table: str, keys: Sequence[str], partition: str,
                      staging: str) -> None:
    """Replace rows of ``batch``'s keys in a partitioned table, rewriting only touched partitions.

    Rows of the touched partitions whose keys are not in the batch are kept.
    The merged partitions are staged first, in a new folder under ``staging``,
    so the overwrite never reads the files it replaces. Replaying the same
    batch gives the same table.
    """
    spark = batch.sparkSession
    touched = batch.select(partition).distinct()
    if path_exists(spark, table):
        current = spark.read.parquet(table).join(touched, partition, "left_semi")
        kept = current.join(batch.select(*keys), list(keys), "left_anti")
        rows = kept.unionByName(batch.select(*current.columns))
    else:
        rows = batch
    staged = new_staging_folder(staging)
    rows.write.mode("errorifexists").parquet(staged)
    write_partitioned(spark.read.parquet(staged), table, [partition])


def upsert_buckets(updates: DataFrame, table: str, keys: Sequence[str], order: Sequence, staging: str, buckets: int = 256) -> list[int]:
    """Merge rows into a table dealt out by the hash of its keys, and rewrite only the buckets that they fall in.

    Per key the first row by ``order`` stays, of stored and new ones alike, so replaying a batch
    changes nothing. The other buckets are neither read nor written. Returns the rewritten
    buckets, of which there are at most ``buckets``. The table's folders name that number, and a
    batch with another one is refused.
    """
    spark = updates.sparkSession
    column = f"bucket_of_{buckets}"
    batch = updates.withColumn(column, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    touched = sorted(row[0] for row in batch.select(column).distinct().collect())
    existing = None
    if path_exists(spark, table):
        stored = spark.read.parquet(table)
        if column not in stored.columns:
            raise ValueError(f"{table} is not dealt out over {buckets} buckets")
        existing = stored.where(F.col(column).isin(touched))
    staged = new_staging_folder(staging)
    upsert_latest(existing, batch, keys, order).repartition(column).write.mode("errorifexists").parquet(staged)
    write_partitioned(spark.read.parquet(staged).repartition(column), table, [column])
    return touched
