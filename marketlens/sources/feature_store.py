"""A store of swing feature rows that follows the landed bars, batch by batch.

Each batch adds two versions: the bars that it changed and the feature rows that these bars
touch. Nothing is rewritten. A batch that is already there is skipped, and one that stopped
halfway goes on from the bars it had written, so no batch counts twice. Readers take the
newest version of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import utc_date_of_epoch
from marketlens.operators.indicators import by_ticker, swing_features, trailing
from marketlens.sources.bars import WINNER_ORDER, clean_panel, latest_per_key
from marketlens.sources.sinks import list_versions, write_version

#: Bars before a row that its features read, and the days in which nearly every ticker has so many.
REACH, SPAN = 20, 60
#: The version of the bars that were there before the first batch; it sorts before all days.
HISTORY = "0000-history"


def versions_until(spark: SparkSession, store: str, label: str) -> DataFrame | None:
    """All rows of the versions of ``store`` up to ``label``; null if there are none."""
    labels = [v for v in list_versions(spark, store) if v <= label]
    return spark.read.parquet(*[f"{store}/version={v}" for v in labels]) if labels else None


def changed_bars(bars: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Clean bars of ``batch`` that are new or win over the stored bar of their ticker and date."""
    fresh = clean_panel(batch)
    if bars is None:
        return fresh
    order = F.struct(*WINNER_ORDER)
    first = fresh.select(F.min("date")).scalar()
    stored = bars.where(F.col("date") >= first).groupBy("ticker", "date").agg(F.max(order).alias("stored"))
    joined = fresh.join(stored, ["ticker", "date"], "left")
    return joined.where(F.col("stored").isNull() | (order > F.col("stored"))).select(fresh.columns)


def touched_features(bars: DataFrame, changed: DataFrame) -> DataFrame:
    """Feature rows of the bars that ``changed`` touches: from the one before a changed bar to the 20th after it.

    Tickers are read from `SPAN` days before the earliest change on. Those with too few bars in
    that time, such as new or long suspended ones, are read whole.
    """
    start = F.date_sub(changed.select(F.min("date")).scalar(), SPAN)
    firsts = changed.groupBy("ticker").agg(F.min("date").alias("first"))
    near = bars.where(F.col("date") >= start).join(firsts, "ticker")
    known = near.where("date < first").groupBy("ticker").agg(F.count_distinct("date").alias("n")).where(F.col("n") > REACH + 1)
    older = bars.where(F.col("date") < start).join(firsts.join(known, "ticker", "left_anti"), "ticker", "left_semi")
    panel = latest_per_key(near.select(bars.columns).unionByName(older))
    marked = panel.join(changed.select("ticker", "date", F.lit(1).alias("is_changed")), ["ticker", "date"], "left")
    known_at = F.max("loaded_at").over(trailing(REACH + 1))
    later = F.lead("loaded_at").over(by_ticker())
    marked = marked.withColumns({
        "touched": F.max("is_changed").over(by_ticker().rowsBetween(-REACH, 1)), "known_at": known_at,
        "label_known_at": F.when(later.isNotNull(), F.greatest(known_at, later))})
    return swing_features(marked, keep=("known_at", "label_known_at", "touched")).where("touched = 1").drop("touched")


def merge_batch(spark: SparkSession, root: str, label: str, batch: DataFrame) -> None:
    """Bring the store at ``root`` up to date with the raw bar rows of ``batch``, unless ``label`` is done."""
    bars, features = f"{root}/bars", f"{root}/features"
    if label in list_versions(spark, features):
        return
    if label not in list_versions(spark, bars):
        write_version(changed_bars(versions_until(spark, bars, label), batch), bars, label)
    changed = spark.read.parquet(f"{bars}/version={label}")
    rows = touched_features(versions_until(spark, bars, label), changed)
    write_version(rows.withColumn("batch", F.lit(label)), features, label)


def update(spark: SparkSession, price_bars: DataFrame, root: str, history_days: int = 7) -> None:
    """Merge what has landed: first all rows up to ``history_days`` before the last load, then one batch per UTC day."""
    day = utc_date_of_epoch(F.unix_seconds("loaded_at"))
    cutoff = price_bars.select((F.max("loaded_at") - F.make_dt_interval(days=F.lit(history_days))).alias("cutoff")).scalar()
    later = price_bars.where(F.col("loaded_at") > cutoff)
    merge_batch(spark, root, HISTORY, price_bars.where(F.col("loaded_at") <= cutoff))
    for row in later.select(day.alias("day")).distinct().orderBy("day").collect():
        merge_batch(spark, root, row["day"].isoformat(), later.where(day == F.lit(row["day"])))


def read_features(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every feature row."""
    rows = versions_until(spark, f"{root}/features", "9999")
    values = [c for c in rows.columns if c not in ("ticker", "date", "batch")]
    newest = rows.groupBy("ticker", "date").agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return newest.select("ticker", "date", "row.*")
