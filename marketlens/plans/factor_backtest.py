"""The factor score's picks on every past session, with fixed and with learned factor directions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import clamp, round_half_even
from marketlens.operators import indicators as ind
from marketlens.plans.studies import REWARDED, daily_correlations
from marketlens.session import store_rows

#: The factor score's weights, by name.
WEIGHTS = {"dist_to_hh": 0.35, "trend_up": 0.25, "vratio": 0.20, "ret5": 0.20}
MODES = ("fixed", "learned")
#: About as many bars of whole days are scored in one task.
BARS_PER_TASK = 200_000


def numbered_sessions(panel: DataFrame) -> DataFrame:
    """Each panel date with its place in the calendar. Only dates are ordered, never bars."""
    return panel.select("date").distinct().withColumn("session", F.row_number().over(Window.orderBy("date")))


def rows_with_outcome(panel: DataFrame, calendar: DataFrame, horizon: int) -> DataFrame:
    """Factors of every bar, and ``fwd``: the return to the ``horizon``-th session after, null without a bar then."""
    on_session = Window.partitionBy("ticker").orderBy("session").rangeBetween(horizon, horizon)
    ahead = panel.join(calendar, "date").select("ticker", "date", (F.first("close").over(on_session) / F.col("close") - 1).alias("fwd"))
    return ind.factor_rows(panel, trend_places=9).select("ticker", "date", *REWARDED).join(ahead, ["ticker", "date"])


def learned_signs(rows: DataFrame, calendar: DataFrame, horizon: int) -> DataFrame:
    """Per session, the sign of each factor's mean correlation over the sessions whose outcome was known by then.

    Without any, or with a mean of 0, the sign is the one that the factor score rewards.
    """
    ics = daily_correlations(rows).groupBy("date").agg(*[F.max(F.when(F.col("factor") == name, F.col("ic"))).alias(name) for name in REWARDED])
    known = Window.orderBy("session").rangeBetween(Window.unboundedPreceding, -horizon)

    def sign(name: str, rewarded: int) -> Column:
        found = F.signum(round_half_even(F.avg(name).over(known), 9)).cast("int")
        return F.when(found != 0, found).otherwise(rewarded).alias(f"sign_{name}")

    return calendar.join(ics, "date", "left").select("date", *[sign(*item) for item in REWARDED.items()])


def scored_sessions(panel: DataFrame, horizon: int = 5) -> DataFrame:
    """Every ticker with all factors on every session: its score and rank in both modes, and its later return.

    Factors are scaled over the tickers of their day, so all steps of a day share one shuffle by date.
    A longer or broader history gives more tasks, not larger ones.
    """
    calendar = numbered_sessions(panel)
    rows = store_rows(rows_with_outcome(panel, calendar, horizon), "date")
    rows = rows.repartition(1 + rows.count() // BARS_PER_TASK, "date")
    day = Window.partitionBy("date")
    complete = rows.where(" AND ".join(f"{name} IS NOT NULL" for name in REWARDED)).join(learned_signs(rows, calendar, horizon), "date")
    scaled = {"trend_up": F.col("trend_up").cast("double")}
    for name in WEIGHTS.keys() - scaled.keys():
        complete = complete.withColumn(f"q_{name}", F.percentile(name, F.array(F.lit(0.05), F.lit(0.95))).over(day))
        low, high = F.col(f"q_{name}")[0], F.col(f"q_{name}")[1]
        scaled[name] = clamp((F.col(name) - low) / F.greatest(F.lit(1e-9), high - low), 0.0, 1.0)

    def score(signs: dict[str, Column]) -> Column:
        return round_half_even(reduce(add, [weight * F.when(signs[name] < 0, 1 - scaled[name]).otherwise(scaled[name]) for name, weight in WEIGHTS.items()]), 9)

    fixed = {name: F.lit(rewarded) for name, rewarded in REWARDED.items()}
    learned = {name: F.col(f"sign_{name}") for name in REWARDED}
    turned = F.array_compact(F.array(*[F.when(learned[name] != fixed[name], F.lit(name)) for name in sorted(REWARDED)]))
    found = complete.withColumns({"fixed": score(fixed), "learned": score(learned), "turned": turned})
    return found.select("date", "ticker", "fwd", "turned", *MODES, *[
        F.row_number().over(day.orderBy(F.desc(mode), "ticker")).alias(f"rank_{mode}") for mode in MODES])


def picks_of(scored: DataFrame, top: int = 10) -> DataFrame:
    """(mode, date, rank, ticker, score, fwd) of each session's ``top`` scores in each mode."""
    modes = F.array(*[F.struct(F.lit(mode).alias("mode"), F.col(f"rank_{mode}").alias("rank"), F.col(mode).alias("score")) for mode in MODES])
    return scored.select("date", "ticker", "fwd", F.inline(modes)).where(F.col("rank") <= top).select("mode", "date", "rank", "ticker", "score", "fwd")


def backtest_sessions(scored: DataFrame, top: int = 10) -> DataFrame:
    """One row per mode and session: turned factors, tickers scored, and the mean later return of the picks and of all."""
    mean = lambda mode: F.avg(F.when(F.col(f"rank_{mode}") <= top, F.col("fwd"))).alias(mode)
    daily = scored.groupBy("date").agg(F.first("turned").alias("turned"), F.count("*").alias("scored"), F.avg("fwd").alias("market_fwd"), *map(mean, MODES))
    none = F.array().cast("array<string>")
    rows = F.array(*[F.struct(F.lit(mode).alias("mode"), (F.col("turned") if mode == "learned" else none).alias("turned_factors"), F.col(mode).alias("mean_fwd"))
                     for mode in MODES])
    return daily.select("date", "scored", "market_fwd", F.inline(rows)).select(
        "mode", "date", F.col("turned_factors").alias("turned"), "scored", "mean_fwd", "market_fwd")


def summarise_picks(picks: DataFrame) -> DataFrame:
    """Sessions, trades with a return, win rate and mean return of each mode's picks."""
    return picks.groupBy("mode").agg(F.count_distinct("date").alias("sessions"), F.count("fwd").alias("trades"),
                                     F.avg((F.col("fwd") > 0).cast("int")).alias("win_rate"), F.avg("fwd").alias("mean_fwd"))
