"""Scheduled-run writers: outputs land where expected and reruns are safe."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import outputs, plans, reference
from marketlens.sources import sinks


def test_gap_report_has_header_even_when_empty(spark, small_dir, scratch):
    # No ticker can pass a 10,000% gap floor, so the report is empty.
    path = outputs.write_gap_report(spark, small_dir, scratch, min_gap=100.0)
    text = "".join(
        open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv")
    )
    assert text.splitlines()[0].split(",")[:3] == ["ticker", "date", "close"]
    assert len(text.splitlines()) == 1


def test_ledger_rerun_fills_missing_exits(spark, small_dir, scratch):
    store = f"{scratch}/ledger"
    fresh = plans.realized_pnl_ledger(spark, small_dir)
    # An earlier run that saw no exit bars yet: same keys, exits unknown.
    early = fresh.select(
        "trade_date", "ticker", "buy", "qty", "capital",
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("exit_date", "date"), ("exit_price", "double"), ("ret", "double"), ("pnl", "double"))],
    )
    sinks.write_version(early, store, "1")
    outputs.upsert_ledger(spark, small_dir, store, "2")
    latest = sinks.read_latest_version(spark, store)
    assert latest.count() == fresh.count()
    assert latest.where("exit_price IS NOT NULL").count() == fresh.where("exit_price IS NOT NULL").count()
    assert latest.groupBy("trade_date", "ticker").count().where("count > 1").count() == 0


def test_swing_plan_files_metrics_and_model(spark, small_dir, scratch):
    path = outputs.write_swing_plan(spark, small_dir, f"{scratch}/plans", f"{scratch}/metrics",
                                    model_dir=f"{scratch}/models", n_trees=4)
    day = path.rsplit("trade_plan_", 1)[1]
    plan = spark.read.option("header", True).csv(path)
    assert 0 < plan.count() <= 12 and "ml_prob" in plan.columns
    metrics = spark.read.parquet(f"{scratch}/metrics/holdout_{day}").first()
    assert metrics["n_train"] > 0 and metrics["n_test"] > 0
    assert os.path.isdir(f"{scratch}/models/direction_model_{day}")


def test_picks_history_replaces_its_date_on_rerun(spark, small_dir, scratch):
    table = f"{scratch}/picks"
    outputs.append_picks_history(spark, small_dir, table, n_trees=4)
    first = spark.read.parquet(table)
    n = first.count()
    assert 0 < n <= 12 and set(first.columns) == {"ticker", "close", "prob", "date"}
    outputs.append_picks_history(spark, small_dir, table, n_trees=4)
    assert spark.read.parquet(table).count() == n


def test_enriched_plan_and_news_summary_files(spark, small_dir, scratch):
    enriched = outputs.write_enriched_plan(spark, small_dir, scratch)
    assert enriched.endswith("_enriched")
    assert spark.read.option("header", True).csv(enriched).count() == plans.scan_latest_plan(spark, small_dir).count()
    summary = outputs.write_news_summary(spark, small_dir, scratch)
    assert spark.read.option("header", True).csv(summary).count() > 0


def test_walk_forward_records_and_summary(spark, tiny_dir, scratch):
    picks, summary = outputs.write_walk_forward(spark, tiny_dir, scratch, n_trees=2)
    row = spark.read.parquet(summary).first()
    n = spark.read.parquet(picks).count()
    assert row["trades"] + row["null_returns"] == n


def test_model_comparison_is_summarised_from_the_written_picks(spark, small_dir, scratch):
    outputs.write_model_comparison(spark, small_dir, f"{scratch}/picks", f"{scratch}/summary", "2025-08-29")
    picks = spark.read.parquet(f"{scratch}/picks")
    assert picks.groupBy("model", "date").count().where("count > 10").count() == 0
    summary = sinks.read_latest_version(spark, f"{scratch}/summary").collect()
    assert sum(r.trades + r.null_returns for r in summary) == picks.count() > 0


def test_adjusted_panel_and_stories_are_written_whole(spark, small_dir, scratch):
    outputs.write_adjusted_panel(spark, small_dir, f"{scratch}/adjusted")
    panel = spark.read.parquet(f"{scratch}/adjusted")
    last = panel.groupBy("ticker").agg(F.max_by("factor", "date").alias("factor"))
    assert last.where("factor != 1").count() == 0 and panel.where("factor != 1").count() > 0
    outputs.write_news_stories(spark, small_dir, f"{scratch}/stories", "a")
    copies = sinks.read_latest_version(spark, f"{scratch}/stories").agg(F.sum("copies")).first()[0]
    assert copies == spark.read.parquet(f"{small_dir}/news_items.parquet").where("trim(headline) != ''").count()


def test_fixed_model_runs_are_summarised(spark, small_dir, scratch):
    picks, summary = outputs.write_fixed_model_backtest(spark, small_dir, scratch, "run-1", n_trees=3)
    rows = spark.read.parquet(picks)
    found = spark.read.parquet(summary).first()
    assert found["trades"] == rows.where("ret1d IS NOT NULL").count() > 0 and 0 <= found["win_rate"] <= 1


def test_feed_news_is_added_once(spark, tiny_dir, scratch):
    assert outputs.write_feed_news(spark, tiny_dir, f"{scratch}/news") > 0
    assert outputs.write_feed_news(spark, tiny_dir, f"{scratch}/news") == 0


def test_backtests_write_picks_summary_and_trades(spark, tiny_dir, scratch):
    summary = outputs.write_factor_backtest(spark, tiny_dir, f"{scratch}/picks", f"{scratch}/summary", "a")
    picks = spark.read.parquet(f"{scratch}/picks")
    assert picks.groupBy("mode", "date").count().where("count > 10").count() == 0
    assert {r["mode"]: r["trades"] for r in spark.read.parquet(summary).collect()} == {
        r["mode"]: r["count"] for r in picks.where("fwd IS NOT NULL").groupBy("mode").count().collect()}
    trades = spark.read.parquet(outputs.write_account_trades(spark, tiny_dir, f"{scratch}/trades", "a"))
    assert trades.count() > 0 and trades.where("exit_date <= entry_date OR (exit IS NULL) <> (profit IS NULL)").count() == 0


def test_an_upsert_leaves_the_buckets_of_other_keys_alone(spark, small_dir, scratch):
    table, staging = f"{scratch}/scores", f"{scratch}/staging"
    landed = spark.read.parquet(f"{small_dir}/daily_sentiment.parquet")
    assert len(outputs.upsert_sentiment_table(spark, landed, table, staging, 16)) == 16
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before, rows = files(), spark.read.parquet(table)
    stored = lambda: sorted(map(str, spark.read.parquet(table).select("date", "ticker", "sentiment", "model", "scored_at").collect()))
    whole = reference.upsert_sentiment(spark, small_dir)
    assert stored() == sorted(map(str, whole.collect()))
    key = rows.where("ticker IS NOT NULL").orderBy("date", "ticker").first()
    newer = spark.createDataFrame([(key["date"], key["ticker"], 0.125, "m", dt.datetime(2100, 1, 1))], whole.schema)
    for _ in range(2):
        touched = outputs.upsert_sentiment_table(spark, newer, table, staging, 16)
        assert touched == [key["bucket_of_16"]]
    changed = {f.split("bucket_of_16=")[1].split("/")[0] for f in before ^ files()}
    assert changed == {str(touched[0])}
    assert stored() == sorted(map(str, whole.where((F.col("date") != key["date"]) | (F.col("ticker") != key["ticker"])).union(newer).collect()))
    with pytest.raises(ValueError):
        outputs.upsert_sentiment_table(spark, newer, table, staging, 32)


def test_versions_are_never_replaced(spark, scratch):
    sinks.write_version(spark.range(3), scratch, "a")
    with pytest.raises(FileExistsError):
        sinks.write_version(spark.range(5), scratch, "a")
    assert sinks.list_versions(spark, scratch) == ["a"] and sinks.read_latest_version(spark, scratch).count() == 3
