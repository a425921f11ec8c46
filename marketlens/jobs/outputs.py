"""Writers a scheduled daily run calls: dated reports and plans, versioned stores, tables.

Layouts keep reruns safe on plain Parquet:

* dated outputs (reports, plan files, summaries) are named by their session
  date, so a rerun of the same day rewrites the same folder;
* small stores (universe, sentiment, caps, trade ledger) are written as new
  ``version=<label>`` folders, never over an earlier version, and readers take
  the latest committed one;
* large tables (the bar panel, picks history) are partitioned by date and a
  write replaces only the partitions present in its rows.

The only values brought to the driver are single dates used to name outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import utc_date_of_epoch
from marketlens.jobs import bars as bar_jobs
from marketlens.jobs import ingest, models, news, plans, reference, scans, studies
from marketlens.operators.evaluation import trade_summary
from marketlens.operators.joins import latest_sentiment
from marketlens.operators.model import save_direction_model
from marketlens.plans import model_plans as mp
from marketlens.plans.factor_backtest import picks_of, scored_sessions, summarise_picks
from marketlens.plans.studies import compare_models
from marketlens.sources import payloads, sinks
from marketlens.sources.tables import read_table


def _day(df: DataFrame, column: str) -> str:
    """The greatest value of a date column as ISO text (one value on the driver)."""
    value = df.select(F.max(column)).first()[0]
    return value.isoformat() if value is not None else "empty"


def write_eod_bars(spark: SparkSession, base_dir: str, table: str, quarantine_store: str, label: str) -> None:
    """Vendor end-of-day bars partitioned by date, and unparseable payloads kept by id in a new version."""
    sinks.write_partitioned(ingest.vendor_eod_ingest(spark, base_dir), table, ["date"])
    bad = payloads.unparseable_payloads(read_table(spark, base_dir, "vendor_payloads"), ("eod",))
    sinks.write_version(bad, quarantine_store, label)


def write_gap_report(spark: SparkSession, base_dir: str, report_root: str, **params) -> str:
    """The gap candidates as a CSV report with a header, written even when no ticker qualifies."""
    day = _day(bar_jobs.load_panel(spark, base_dir), "date")
    path = f"{report_root.rstrip('/')}/gap_candidates_{day}"
    sinks.write_report_csv(scans.gap_scanner(spark, base_dir, **params), path)
    return path


def write_swing_plan(spark: SparkSession, base_dir: str, plans_root: str, metrics_root: str,
                     model_dir: str | None = None, n_trees: int = models.PLAN_TREES) -> str:
    """Fit the direction model once; write the dated plan file, its holdout metrics and optionally the model."""
    panel = bar_jobs.load_panel(spark, base_dir).cache()
    model = mp.fit_swing_model(panel, settings=models.settings_for(n_trees))
    store = models.latest_sentiment(read_table(spark, base_dir, "daily_sentiment"))
    plan = mp.swing_plan(panel, store, model=model)
    day = _day(panel, "date")
    path = f"{plans_root.rstrip('/')}/trade_plan_{day}"
    sinks.write_report_csv(plan, path)
    mp.swing_holdout_metrics(panel, model).write.mode("overwrite").parquet(
        f"{metrics_root.rstrip('/')}/holdout_{day}"
    )
    if model_dir:
        save_direction_model(spark, model, f"{model_dir.rstrip('/')}/direction_model_{day}")
    panel.unpersist()
    return path


def append_picks_history(spark: SparkSession, base_dir: str, history_table: str,
                         n_trees: int = models.PLAN_TREES) -> None:
    """Record (ticker, close, prob) of tomorrow's picks under their pick date; a rerun replaces that date."""
    picks = models.tomorrow_picks(spark, base_dir, n_trees=n_trees).select(
        "date", "ticker", "close", F.col("ml_prob").alias("prob")
    )
    sinks.write_partitioned(picks, history_table, ["date"])


def write_universe(spark: SparkSession, base_dir: str, store: str, label: str) -> str:
    """The next-day universe as a new store version."""
    return sinks.write_version(reference.universe_build(spark, base_dir), store, label)


def write_sentiment_version(spark: SparkSession, base_dir: str, store: str, label: str) -> str:
    """The upserted daily sentiment store as a new version; earlier versions stay readable."""
    return sinks.write_version(reference.upsert_sentiment(spark, base_dir), store, label)


def write_enriched_plan(spark: SparkSession, base_dir: str, plans_root: str) -> str:
    """The latest plan with its news summary, next to the plan as ``trade_plan_<date>_enriched``."""
    day = _day(plans.scan_latest_plan(spark, base_dir), "plan_date")
    path = f"{plans_root.rstrip('/')}/trade_plan_{day}_enriched"
    sinks.write_report_csv(plans.enrich_plan(spark, base_dir), path)
    return path


def write_news_summary(spark: SparkSession, base_dir: str, out_root: str) -> str:
    """The per-ticker news summary of the last 96 hours as a dated file."""
    stamped = read_table(spark, base_dir, "news_items").where(F.col("ts").isNotNull())
    day = _day(stamped.select(F.to_date("ts").alias("day")), "day")
    path = f"{out_root.rstrip('/')}/news_summary_{day}"
    sinks.write_report_csv(news.daily_news_summary(spark, base_dir), path)
    return path


def upsert_ledger(spark: SparkSession, base_dir: str, ledger_store: str, label: str) -> str:
    """Upsert priced plan trades into the ledger by (trade_date, ticker) and write a new ledger version.

    The newly priced rows replace stored ones of the same key, so a rerun after
    later bars have landed fills exits that were null before.
    """
    fresh = plans.realized_pnl_ledger(spark, base_dir).withColumn("_new", F.lit(1))
    stored = sinks.read_latest_version(spark, ledger_store)
    if stored is not None:
        stored = stored.withColumn("_new", F.lit(0))
    merged = sinks.upsert_latest(stored, fresh, ["trade_date", "ticker"], [F.col("_new").desc()]).drop("_new")
    return sinks.write_version(merged, ledger_store, label)


def write_fixed_model_backtest(spark: SparkSession, base_dir: str, store: str, label: str, n_trees: int = models.PLAN_TREES) -> tuple[str, str]:
    """One run of the fixed-model backtest as new versions: its picks, and trades, win rate, mean return and null count."""
    picks = sinks.write_version(models.fixed_model_backtest(spark, base_dir, n_trees=n_trees), f"{store.rstrip('/')}/picks", label)
    summary = models.fixed_model_summary(spark.read.parquet(picks)).drop("total_pnl")
    return picks, sinks.write_version(summary, f"{store.rstrip('/')}/summary", label)


def write_gap_scan_history(spark: SparkSession, base_dir: str, table: str, **limits) -> None:
    """The gap candidates of every session, by date."""
    sinks.write_partitioned(scans.gap_scan_history(spark, base_dir, **limits), table, ["date"])


def write_feed_news(spark: SparkSession, base_dir: str, table: str) -> int:
    """News rows linked from raw feed items; stories that are stored already are not added again."""
    return sinks.append_new_rows(news.feed_name_links(spark, base_dir), table, ["ticker", "headline", "source", "ts", "url"])


def write_walk_forward(spark: SparkSession, base_dir: str, out_root: str, n_trees: int = models.PLAN_TREES) -> tuple[str, str]:
    """The walk-forward picks and their summary (trades, win rate, mean return, total P&L, nulls)."""
    picks = models.walk_forward_backtest(spark, base_dir, n_trees=n_trees)
    root = out_root.rstrip("/")
    picks.write.mode("overwrite").parquet(f"{root}/picks")
    stored = spark.read.parquet(f"{root}/picks")
    trade_summary(stored, by=None).write.mode("overwrite").parquet(f"{root}/summary")
    return f"{root}/picks", f"{root}/summary"


def write_adjusted_panel(spark: SparkSession, base_dir: str, table: str) -> None:
    """The split- and dividend-adjusted panel by date. A new action restates all earlier dates, which are all rewritten."""
    sinks.write_partitioned(bar_jobs.adjusted_price_panel(spark, base_dir), table, ["date"])


def write_news_stories(spark: SparkSession, base_dir: str, store: str, label: str) -> str:
    """The story table as a new version: late copies can join stories that an earlier version kept apart."""
    return sinks.write_version(news.news_stories(spark, base_dir), store, label)


def write_hourly_spikes(spark: SparkSession, base_dir: str, bars_table: str, report_root: str, **limits) -> str:
    """The hourly bars by UTC date, and the spike candidates of the last hours as a CSV report, written even when empty."""
    bars = scans.hourly_bars(spark, base_dir).withColumn("date", utc_date_of_epoch(F.unix_seconds("hour")))
    sinks.write_partitioned(bars, bars_table, ["date"])
    path = f"{report_root.rstrip('/')}/hourly_spikes_{_day(spark.read.parquet(bars_table), 'date')}"
    sinks.write_report_csv(scans.hourly_spike_scanner(spark, base_dir, **limits), path)
    return path


def write_model_comparison(spark: SparkSession, base_dir: str, picks_table: str, summary_store: str, label: str) -> str:
    """Every stored model's picks with their returns, by date, and the summary read from them."""
    sinks.write_partitioned(studies.stored_model_picks(spark, base_dir), picks_table, ["date"])
    return sinks.write_version(compare_models(spark.read.parquet(picks_table)), summary_store, label)


def upsert_sentiment_table(spark: SparkSession, scores: DataFrame, table: str, staging: str, buckets: int = 256) -> list[int]:
    """Merge newly landed ``daily_sentiment`` rows into a large table of them; the newest score of a day wins."""
    order = [F.desc_nulls_last(c) for c in ("scored_at", "sentiment", "model")]
    return sinks.upsert_buckets(latest_sentiment(scores), table, ["date", "ticker"], order, staging, buckets)


def write_factor_backtest(spark: SparkSession, base_dir: str, picks_table: str, summary_store: str, label: str) -> str:
    """The factor score's past picks by date, with fixed and learned directions, and a summary of each."""
    sinks.write_partitioned(picks_of(scored_sessions(bar_jobs.load_panel(spark, base_dir))), picks_table, ["date"])
    return sinks.write_version(summarise_picks(spark.read.parquet(picks_table)), summary_store, label)


def write_account_trades(spark: SparkSession, base_dir: str, store: str, label: str, model: str = "swing-a") -> str:
    """The log of a simulated account's trades, with entry, exit and profit."""
    return sinks.write_version(studies.account_trades(spark, base_dir, model), store, label)


def write_scored_sentiment(spark: SparkSession, base_dir: str, store: str, label: str, replies: str, scorer=None, model_name: str = "keyword") -> str:
    """The sentiment store after scoring new days, as a new version. A run that was stopped goes on from its kept ``replies``."""
    return sinks.write_version(reference.sentiment_store_update(spark, base_dir, scorer, model_name=model_name, replies=replies), store, label)
