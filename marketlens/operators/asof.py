"""Lookups of what was known at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(left: DataFrame, right: DataFrame, key: str, at: str, since: str, values: Sequence[str], span_days: int = 30) -> DataFrame:
    """``left`` with ``values`` of the ``right`` row of its ``key`` that came last up to ``at``; null without one.

    ``since`` is when a right row became known; among rows of one time the greatest
    ``values`` win, compared in their order, nulls lowest. Time is cut into spans of
    ``span_days``: rows are looked up within their span, and only the last row of each span is
    carried on, so that a key with very many rows is spread over many tasks.
    """
    span = lambda time: F.floor(F.unix_seconds(time) / (86400 * span_days))
    none = F.lit(None)
    row = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    seen = F.struct(F.col(since).alias("since"), *values)
    known = right.where(F.col(since).isNotNull()).select(F.col(key).alias("_key"), F.col(since).alias("_at"), seen.alias("_seen"))
    asked = left.select(F.col(key).alias("_key"), F.col(at).alias("_at"), row.alias("_row"))
    rows = known.withColumn("_row", none.cast(asked.schema["_row"].dataType)).unionByName(
        asked.withColumn("_seen", none.cast(known.schema["_seen"].dataType))).withColumn("_span", span("_at"))
    carried = rows.groupBy("_key", "_span").agg(F.max("_seen").alias("_last")).withColumn(
        "_before", F.max("_last").over(Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)))
    upto = Window.partitionBy("_key", "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_within", F.max("_seen").over(upto)).where("_row IS NOT NULL").join(
        carried.select(F.col("_key").alias("_k"), F.col("_span").alias("_s"), "_before"),
        F.col("_key").eqNullSafe(F.col("_k")) & F.col("_span").eqNullSafe(F.col("_s")), "left")
    last = F.coalesce("_within", "_before")
    return found.select("_row.*", *[last[v].alias(v) for v in values])
