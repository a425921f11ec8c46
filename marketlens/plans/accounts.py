"""Cash accounts run through stored models' past picks: trades, equity curve and drawdown.

What a trade would bring depends on its ticker's bars alone, so Spark finds every candidate's
exit first. Only the order of buys and sells depends on the cash at hand; that part walks
through at most ``top`` candidates a session, one account to a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRADES = ("model string, ticker string, entry_date date, entry double, shares long, exit_date date, exit double")


@dataclass(frozen=True)
class Rules:
    """How an account trades."""

    cash: float = 3_000.0
    per_trade: float = 250.0  # cash for a trade, which buys at least one share
    top: int = 12  # likeliest risers looked at each session
    most_open: int = 12
    stop: float = 0.98  # times the entry
    target: float = 1.06


def candidates(panel: DataFrame, scores: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Each model's likeliest risers per session, with shares and the bar that would end the trade, if any.

    A bar that reaches both stop and target ends it at the stop. A missing low or high counts as the close.
    """
    best = Window.partitionBy("model", "date").orderBy(F.desc("prob"), "ticker")
    picks = scores.join(panel.select("date", "ticker", "close"), ["date", "ticker"]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= rules.top)
    picks = picks.select("model", "ticker", F.col("date").alias("entry_date"), "rank", F.col("close").alias("entry"),
                         F.greatest(F.lit(1), F.floor(rules.per_trade / F.col("close"))).cast("long").alias("shares"))
    bars = panel.select("ticker", "date", F.coalesce("low", "close").alias("low"), F.coalesce("high", "close").alias("high"))
    stop, target = F.col("entry") * rules.stop, F.col("entry") * rules.target
    price = F.when(F.col("low") <= stop, stop).when(F.col("high") >= target, target)
    # Models often pick the same ticker on the same day, and its exit is sought once.
    entries = picks.select("ticker", "entry_date", "entry").distinct()
    exits = entries.join(bars, "ticker").where(F.col("date") > F.col("entry_date")).withColumn("exit", price).where("exit IS NOT NULL")
    first = exits.groupBy("ticker", "entry_date").agg(F.min(F.struct(F.col("date").alias("exit_date"), "exit")).alias("first"))
    return picks.join(first.select("ticker", "entry_date", "first.*"), ["ticker", "entry_date"], "left")


def walk(rules: Rules) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The trades that one account makes of its candidates."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["entry_date", "rank"])
        cash, taken = rules.cash, []
        held: set[str] = set()
        ends: list[tuple] = []  # (exit date, ticker, proceeds) of open trades that end some day
        for at, row in enumerate(rows.itertuples(index=False)):
            while ends and ends[0][0] <= row.entry_date:
                _, ticker, proceeds = heapq.heappop(ends)
                held.remove(ticker)
                cash += proceeds
            cost = row.shares * row.entry
            if row.ticker in held or len(held) >= rules.most_open or cost > cash:
                continue
            cash -= cost
            held.add(row.ticker)
            taken.append(at)
            if not pd.isna(row.exit):
                heapq.heappush(ends, (row.exit_date, row.ticker, row.shares * row.exit))
        return rows.iloc[taken][[c.split()[0] for c in TRADES.split(", ")]]

    return run


def trade_log(panel: DataFrame, scores: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every trade of each model's account with entry, exit and profit; an open trade has neither of the last two."""
    trades = candidates(panel, scores, rules).groupBy("model").applyInPandas(walk(rules), TRADES)
    return trades.withColumn("exit", F.when(F.col("exit_date").isNotNull(), F.col("exit"))).withColumn(
        "profit", F.col("shares") * (F.col("exit") - F.col("entry")))


def equity_curve(panel: DataFrame, scores: DataFrame, trades: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Each account on each session from its model's first score on: trades, cash, equity and drawdown.

    Open trades count at their tickers' latest closes. There are at most ``most_open`` of them a session.
    """
    dates = panel.select("date").distinct()
    sessions = scores.groupBy("model").agg(F.min("date").alias("start")).join(dates, F.col("date") >= F.col("start")).select("model", "date")
    cost, proceeds = F.col("shares") * F.col("entry"), F.col("shares") * F.col("exit")
    moves = trades.select("model", F.inline(F.array(
        F.struct(F.col("entry_date").alias("date"), F.lit(1).alias("buys"), F.lit(0).alias("sells"), (-cost).alias("flow")),
        F.struct(F.col("exit_date").alias("date"), F.lit(0).alias("buys"), F.lit(1).alias("sells"), proceeds.alias("flow"))))).where("date IS NOT NULL")
    daily = moves.groupBy("model", "date").agg(*[F.sum(c).alias(c) for c in ("buys", "sells", "flow")])

    held = trades.select("model", "ticker", "entry_date", "exit_date", "shares").join(sessions, "model").where(
        "date >= entry_date AND (exit_date IS NULL OR date < exit_date)")
    latest = F.last("close", ignorenulls=True).over(Window.partitionBy("model", "ticker", "entry_date").orderBy("date"))
    worth = held.join(panel.select("ticker", "date", "close"), ["ticker", "date"], "left").withColumn("worth", F.col("shares") * latest)
    worth = worth.groupBy("model", "date").agg(F.count("*").alias("open_trades"), F.sum("worth").alias("worth"))

    so_far = Window.partitionBy("model").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sessions.join(daily, ["model", "date"], "left").join(worth, ["model", "date"], "left").fillna(0, ["buys", "sells", "flow", "open_trades", "worth"])
    rows = rows.withColumn("cash", rules.cash + F.sum("flow").over(so_far)).withColumn("equity", F.col("cash") + F.col("worth"))
    return rows.select("model", "date", "buys", "sells", "open_trades", "cash", "equity", (F.col("equity") / F.max("equity").over(so_far) - 1).alias("drawdown"))
