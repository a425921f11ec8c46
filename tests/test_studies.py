"""Stories, adjusted prices and studies on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from marketlens.operators.stories import news_stories
from marketlens.plans import factor_backtest

UTC = dt.timezone.utc
NEWS = "seq long, ticker string, headline string, ts timestamp, fetched_at timestamp"


def test_a_story_goes_on_over_a_pause_of_exactly_a_day(spark):
    t = dt.datetime(2025, 3, 1, 9, tzinfo=UTC)
    at = [t, t + dt.timedelta(hours=24), t + dt.timedelta(hours=48, microseconds=1)]
    # Made-up headlines.
    rows = [(1, "ABC.AX", " Big  Win ", at[0], at[0]), (2, "XYZ", "big win", at[1], at[1]), (3, None, "BIG\tWIN", None, at[2]), (4, "ABC", " ", t, t)]
    got = {r.story_id: r for r in news_stories(spark.createDataFrame(rows, NEWS)).collect()}
    assert {k: (r.title, r.tickers, r.copies) for k, r in got.items()} == {1: ("Big  Win", ["ABC", "XYZ"], 2), 3: ("BIG\tWIN", [], 1)}


def test_more_bars_give_more_tasks(spark, monkeypatch, capsys):
    rows = [(t, dt.date(2024, 1, 1) + dt.timedelta(days=d), 10.0 + (d * k) % 7, 100.0 + d % k) for k, t in enumerate("ABC", 3) for d in range(90)]
    panel = spark.createDataFrame([(t, d, c, c, c, c, v) for t, d, c, v in rows], "ticker string, date date, open double, high double, low double, close double, volume double")
    few = factor_backtest.scored_sessions(panel)
    monkeypatch.setattr(factor_backtest, "BARS_PER_TASK", 30)
    many = factor_backtest.scored_sessions(panel)
    many.explain()
    assert set(re.findall(r"hashpartitioning\(date#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)) == {str(1 + 3 * 90 // 30)}
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect())) and few.count() == 3 * 31
