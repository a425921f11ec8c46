"""Simulated accounts equal a plain day-by-day replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlens.plans.accounts import Rules, equity_curve, trade_log

PANEL = "ticker string, date date, high double, low double, close double"


def replay(bars: list[tuple], scores: list[tuple], rules: Rules) -> list[tuple]:
    """(date, buys, sells, open trades, cash, equity, drawdown), one session after the other."""
    start = min(s[1] for s in scores)
    cash, best, held, latest, out = rules.cash, 0.0, {}, {}, []
    for day in sorted({b[1] for b in bars}):
        today = {b[0]: b for b in bars if b[1] == day}
        latest |= {t: b[4] for t, b in today.items()}
        if day < start:
            continue
        buys = sells = 0
        for ticker, (shares, entry) in list(held.items()):
            if ticker in today:
                _, _, high, low, close = today[ticker]
                low, high = close if low is None else low, close if high is None else high
                price = entry * rules.stop if low <= entry * rules.stop else entry * rules.target if high >= entry * rules.target else None
                if price is not None:
                    cash, sells = cash + shares * price, sells + 1
                    del held[ticker]
        ranked = sorted((-prob, ticker) for _, date, ticker, prob in scores if date == day and ticker in today)
        for _, ticker in ranked[:rules.top]:
            close = today[ticker][4]
            shares = max(1, int(rules.per_trade // close))
            if ticker not in held and len(held) < rules.most_open and shares * close <= cash:
                cash, buys = cash - shares * close, buys + 1
                held[ticker] = (shares, close)
        equity = cash + sum(shares * latest[ticker] for ticker, (shares, _) in held.items())
        best = max(best, equity)
        out.append((day, buys, sells, len(held), cash, equity, equity / best - 1))
    return out


@pytest.mark.parametrize("rules", [Rules(), Rules(cash=700.0, top=4, most_open=3)])
def test_accounts_equal_a_daily_replay(spark, rules):
    # Made-up prices and scores: bars are missing here and there, some lows and highs too, one share costs more than a trade's cash.
    draw = random.Random(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(60)]
    bars, scores = [], []
    for n, ticker in enumerate("ABCDEFGHIJKLMNOPQR"):
        price = 300.0 if n == 0 else draw.uniform(1, 40)
        for day in days:
            price *= draw.uniform(0.96, 1.045)
            if draw.random() < 0.85:
                bars.append((ticker, day, None if draw.random() < 0.1 else price * 1.01, None if draw.random() < 0.1 else price * 0.99, price))
            if day > days[3] and draw.random() < 0.9:
                scores.append(("m", day, ticker, draw.choice([0.4, 0.5, 0.6, 0.7])))
    panel, probs = spark.createDataFrame(bars, PANEL), spark.createDataFrame(scores, "model string, date date, ticker string, prob double")
    trades = trade_log(panel, probs, rules).cache()
    got = sorted(tuple(r)[1:] for r in equity_curve(panel, probs, trades, rules).collect())
    expected = replay(bars, scores, rules)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert [x for g in got for x in g[4:]] == pytest.approx([x for e in expected for x in e[4:]])
    assert sum(g[2] for g in got) == trades.where("profit IS NOT NULL").count() > 10


def test_a_model_without_scores_has_no_account(spark):
    panel = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0, 1.0, 1.0)], PANEL)
    none = spark.createDataFrame([], "model string, date date, ticker string, prob double")
    assert equity_curve(panel, none, trade_log(panel, none)).count() == 0
