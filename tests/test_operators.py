"""Operators on small rows built here, including odd ones: nulls, NaN, repeats, flat prices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.numeric import clamp, finite_or_null, round_half_even
from marketlens.functions.tickers import ALL_SUFFIXES, strict_ticker
from marketlens.jobs import bars, plans, reference
from marketlens.operators import indicators as ind
from marketlens.operators import sentiment as sent
from marketlens.operators.columns import conform_columns, detect_ticker_column
from marketlens.operators.joins import latest_sentiment
from marketlens.sources import bars as bar_src
from marketlens.sources.news import with_strict_ticker

D0 = dt.date(2025, 1, 1)
TS = dt.datetime(2025, 1, 2, 8, 0, 0)


def _bars(spark, rows):
    cols = "source_file string, ticker string, date date, open double, high double, low double, close double, " \
           "volume double, adjusted_close double, loaded_at timestamp"
    return spark.createDataFrame(rows, cols)


def _flat(n, close=1.0, ticker="AAA"):
    return [("AAA.AX_ohlc.csv", ticker, D0 + dt.timedelta(days=i), close, close, close, close, 100.0, None, TS)
            for i in range(n)]


def test_strict_ticker_spellings(spark):
    raw = ["ABCD", "ABCD.AX", "abcd.ax", " abcd", "ABCD.ASX", "BHP.AU", "A.B-C", None, "360"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(strict_ticker("raw", ALL_SUFFIXES)).collect()]
    assert got == ["ABCD", "ABCD", "ABCD", "ABCD", "ABCD", "BHP", "ABC", None, "360"]


def test_clamp_keeps_null_and_nan_is_missing(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (3.0,), (-5.0,), (0.25,)], "x double")
    got = [r[0] for r in df.select(clamp(finite_or_null("x"), -1.0, 1.0)).collect()]
    assert got == [None, None, 1.0, -1.0, 0.25]


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    values = [0.125, 0.375, 2.675, 1.005, -0.125, 12.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_flat_prices_give_zero_rsi_and_guarded_warmup(spark):
    panel = bar_src.clean_panel(_bars(spark, _flat(30)))
    rows = ind.add_rsi(panel).orderBy("date").select("rsi14").collect()
    assert [r[0] for r in rows[:14]] == [None] * 14
    assert all(r[0] == 0.0 for r in rows[14:])


def test_null_low_blanks_atr_windows_that_contain_it(spark):
    rows = _flat(20)
    rows[15] = rows[15][:5] + (None,) + rows[15][6:]
    atr = [r[0] for r in ind.add_atr(bar_src.clean_panel(_bars(spark, rows))).orderBy("date").select("atr14").collect()]
    assert atr[13] == 0.0 and atr[14] == 0.0
    assert atr[15:] == [None] * 5


def test_latest_load_wins_and_fuller_copy_breaks_ties(spark):
    later = dt.datetime(2025, 1, 3)
    rows = [
        ("X.AX_ohlc.csv", "X.AX", D0, 1.0, 1.2, 0.9, 1.0, 10.0, None, TS),
        ("X.AX_ohlc.csv", "x.ax", D0, 1.0, 1.2, 0.9, 1.1, 10.0, None, later),   # revised close
        ("X.AX_ohlc.csv", "X", D0, 1.0, 1.2, None, 1.1, 10.0, None, later),     # same load, low missing
        ("X.csv", "X", D0 + dt.timedelta(days=1), None, None, None, float("nan"), 5.0, None, TS),  # NaN close
        ("X.csv", None, None, None, None, None, None, None, None, TS),           # junk row
    ]
    panel = bar_src.clean_panel(_bars(spark, rows)).collect()
    assert len(panel) == 1
    assert (panel[0]["ticker"], panel[0]["close"], panel[0]["low"]) == ("X", 1.1, 0.9)
    reasons = {r["reason"] for r in bar_src.quarantined_bars(_bars(spark, rows)).collect()}
    assert reasons == {"null or non-finite close", "null date"}


def test_future_bars_do_not_change_past_features(spark, small_dir):
    panel = bars.load_panel(spark, small_dir)
    cut = dt.date(2025, 6, 30)
    full = ind.swing_features(panel).where(F.col("date") < F.lit(cut)).drop("next_close", "y")
    past = ind.swing_features(panel.where(F.col("date") < F.lit(cut))).drop("next_close", "y")
    assert full.exceptAll(past).count() == 0 and past.exceptAll(full).count() == 0


def test_results_ignore_input_order_and_partitioning(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/price_bars.parquet")
    shuffled = raw.repartition(13, "loaded_at").orderBy(F.rand(3))
    a = ind.swing_features(bar_src.clean_panel(raw))
    b = ind.swing_features(bar_src.clean_panel(shuffled))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sentiment_upsert_is_idempotent(spark, small_dir):
    store = spark.read.parquet(f"{small_dir}/daily_sentiment.parquet")
    once = latest_sentiment(store)
    twice = latest_sentiment(once)
    assert once.exceptAll(twice).count() == 0 and once.groupBy("date", "ticker").count().where("count > 1").count() == 0


def test_sentiment_store_scores_only_missing_days(spark, small_dir):
    # Stand-in scorers made up for the test: one replies with a fixed score, one always fails.
    def steady_scorer(headlines):
        return "0.4 because reasons"

    def broken_scorer(headlines):
        raise RuntimeError("scorer down")

    before = latest_sentiment(spark.read.parquet(f"{small_dir}/daily_sentiment.parquet")).where("sentiment is not null")
    after = reference.sentiment_store_update(spark, small_dir, scorer=steady_scorer)
    assert after.groupBy("date", "ticker").count().where("count > 1").count() == 0
    kept = after.join(before.select("date", "ticker"), ["date", "ticker"], "left_semi")
    assert kept.exceptAll(before.select(*after.columns)).count() == 0
    added = after.join(before.select("date", "ticker"), ["date", "ticker"], "left_anti")
    assert added.count() > 0 and {r[0] for r in added.select("sentiment").distinct().collect()} == {0.4}
    failed = reference.sentiment_store_update(spark, small_dir, scorer=broken_scorer)
    new = failed.join(before.select("date", "ticker"), ["date", "ticker"], "left_anti")
    assert {r[0] for r in new.select("sentiment").distinct().collect()} == {None}


def test_sentiment_store_recovers_and_reads_whole_days(spark):
    # Headlines and replies made up for the test: 30 on one Sydney morning, which is the day before in UTC.
    from datetime import date, datetime, timezone
    news = spark.createDataFrame([("ABC", f"story {i}", datetime(2025, 3, 3, 22, i, tzinfo=timezone.utc), i) for i in range(30)],
                                 "ticker string, headline string, ts timestamp, seq long")
    store = spark.createDataFrame([(date(2025, 3, 4), "ABC", None, "m", None)],
                                  "date date, ticker string, sentiment double, model string, scored_at timestamp")
    sizes = lambda heads: str(0.5 if "story 29" in heads else 0.0)

    def down(heads):
        raise RuntimeError("scorer down")

    at = F.timestamp_seconds(F.lit(0))
    outage = sent.update_store(store, news, at, down)
    assert [(r["date"], r["sentiment"]) for r in outage.collect()] == [(date(2025, 3, 4), None)]
    after = sent.update_store(outage, news, at, sizes).collect()
    assert [(r["date"], round(r["sentiment"], 6)) for r in after] == [(date(2025, 3, 4), round(0.5 * 6 / 30, 6))]


def test_reply_parsing():
    assert sent.parse_reply("0.7 bullish") == 0.7
    assert sent.parse_reply("  -3 very bad") == -1.0
    assert sent.parse_reply("nan") == 0.0 and sent.parse_reply("") == 0.0 and sent.parse_reply(None) == 0.0


def test_conform_columns_by_alias_and_first_column(spark):
    df = spark.createDataFrame([("ABC", "n/a", "Energy")], "`ASX Code` string, MarketCap string, Industry string")
    row = conform_columns(df).first()
    assert (row["ticker"], row["market_cap_m"], row["sector"]) == ("ABC", None, "Energy")
    bare = spark.createDataFrame([("XYZ", 1.5)], "first string, value double")
    row = conform_columns(bare).first()
    assert (row["ticker"], row["market_cap_m"], row["sector"]) == ("XYZ", None, None)


def test_detect_ticker_column(spark):
    df = spark.createDataFrame(
        [("Some Company Ltd", "BHP", "x"), ("Another One Pty", "CBA", "y"), ("Third Corp", "LONGCODE", "z")],
        "a string, b string, c string",
    )
    row = detect_ticker_column(df).first()
    assert (row["column"], row["position"]) == ("b", 1)
    none = spark.createDataFrame([("long text here",)], "a string")
    assert detect_ticker_column(none).count() == 0


def test_combined_report_laws(spark, small_dir):
    rows = plans.combined_report(spark, small_dir).collect()
    tracks = {r["track"] for r in rows}
    panel_end = F.lit(max(r["date"] for r in rows if r["track"] == "spike")) if "spike" in tracks else F.current_date()
    news = with_strict_ticker(spark.read.parquet(f"{small_dir}/news_items.parquet")).where(F.col("headline").isNotNull())
    recent = {r[0] for r in news.where(F.unix_seconds("ts") >= (F.unix_date(panel_end) + 1 - 4) * 86400).select("ticker").distinct().collect()}
    assert tracks <= {"swing", "spike"} and "swing" in tracks
    for r in rows:
        assert r["action"] in {"STRONG BUY", "WATCH", "IGNORE"}
        assert r["cap_band"] in {"Large-cap", "Mid-cap", "Micro-cap", "Unclassified"}
        if r["track"] == "spike":
            assert r["action"] == "IGNORE" and r["prob_pct"] is None
            assert r["has_news"] == (r["ticker"] in recent)
        assert r["has_news"] == (r["headline"] is not None and r["headline"] != "no recent headline")
    latest = plans.scan_latest_plan(spark, small_dir).count()
    assert sum(1 for r in rows if r["track"] == "swing") == latest


def test_tagged_news_layout(spark):
    from marketlens.sources.news import explode_tagged_news
    # Made-up tagged headlines for the test, one with a deliberately truncated ticker list.
    tagged = spark.createDataFrame([
        (TS, "Two names", '["QX1.AX", "abc", "QX1"]'),
        (TS, "Broken list", '["QX1", '),        # truncated JSON: no rows
        (TS, "No names", "[]"),
        (TS, "Null list", None),
    ], "ts_utc timestamp, title string, tickers string")
    got = sorted((r["headline"], r["ticker"]) for r in explode_tagged_news(tagged).collect())
    assert got == [("Two names", "ABC"), ("Two names", "QX1")]


def test_ledger_exit_modes(spark, small_dir):
    session = {(r["trade_date"], r["ticker"]): r for r in plans.realized_pnl_ledger(spark, small_dir).collect()}
    same = {(r["trade_date"], r["ticker"]): r for r in plans.realized_pnl_ledger(spark, small_dir, "same_day").collect()}
    calendar = plans.realized_pnl_ledger(spark, small_dir, "calendar").collect()
    assert set(same) == set(session) and len(calendar) == len(session)
    for key, r in same.items():
        assert r["exit_date"] in (None, key[0])
    for r in calendar:
        assert r["exit_date"] in (None, r["trade_date"] + dt.timedelta(days=1))
    with pytest.raises(ValueError):
        plans.realized_pnl_ledger(spark, small_dir, "someday")


def strict_name(code):
    return "".join(c for c in code.upper().strip().removesuffix(".AU") if c.isalnum())
