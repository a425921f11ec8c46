"""The boosted trees against a plain booster, and backtests that must not depend on the cluster or on later bars."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.jobs.bars import load_panel
from marketlens.operators import indicators as ind
from marketlens.operators import model as mdl
from marketlens.operators.boosting import TreeSettings, collect_trees, fit_models, fit_trees
from marketlens.plans import model_plans as mp

SMALL = TreeSettings(n_trees=5, max_depth=3, row_share=1.0, feature_share=1.0, max_bins=64)


def plain_boosting(x, y, settings):
    """Every cut between two values tried for every node, row by row; each row's log odds."""
    mean = sum(y) / len(y)
    total = [math.log(mean / (1 - mean))] * len(y)

    def score(rows, grads, weights):
        return sum(grads[i] for i in rows) ** 2 / (sum(weights[i] for i in rows) + settings.leaf_penalty)

    def leaves(rows, depth, grads, weights):
        best, sides = 1e-9, None
        for f in range(len(x[0])) if depth else ():
            for cut in sorted({x[i][f] for i in rows})[:-1]:
                left, right = [i for i in rows if x[i][f] <= cut], [i for i in rows if x[i][f] > cut]
                if min(sum(weights[i] for i in side) for side in (left, right)) >= 1:
                    gain = score(left, grads, weights) + score(right, grads, weights) - score(rows, grads, weights)
                    if gain > best + 1e-12:
                        best, sides = gain, (left, right)
        return [rows] if sides is None else [leaf for side in sides for leaf in leaves(side, depth - 1, grads, weights)]

    for _ in range(settings.n_trees):
        chance = [1 / (1 + math.exp(-t)) for t in total]
        grads, weights = [p - label for p, label in zip(chance, y, strict=True)], [p * (1 - p) for p in chance]
        for leaf in leaves(list(range(len(y))), settings.max_depth, grads, weights):
            step = settings.step_size * sum(grads[i] for i in leaf) / (sum(weights[i] for i in leaf) + settings.leaf_penalty)
            for i in leaf:
                total[i] -= step
    return total


def test_trees_equal_a_plain_booster():
    rng = np.random.default_rng(8)
    # Few distinct values, so that every one of them is a bin of its own.
    x = rng.integers(0, 12, (150, 3)).astype("float64")
    y = (x[:, 0] + x[:, 1] * (x[:, 2] > 5) + rng.normal(0, 3, 150) > 9).astype(int)
    assert fit_trees(x, y, SMALL).log_odds(x) == pytest.approx(plain_boosting(x.tolist(), y.tolist(), SMALL))


def test_groups_are_fitted_by_themselves_and_large_ones_on_a_sample(spark):
    rng = np.random.default_rng(1)
    rows = [(name, float(a), float(b), int(a > b)) for name, n in (("one", 300), ("two", 900)) for a, b in rng.normal(size=(n, 2))]
    rows += [("one", None, 1.0, 1), ("one", 1.0, 1.0, None)]
    table = spark.createDataFrame(rows, "fit string, a double, b double, y int")
    both = collect_trees(fit_models(table, ("a", "b"), SMALL))
    x = np.array([row[1:3] for row in rows[:300]])
    assert both["one"].log_odds(x) == pytest.approx(fit_trees(x, np.array([row[3] for row in rows[:300]]), SMALL).log_odds(x))
    sampled = collect_trees(fit_models(table, ("a", "b"), TreeSettings(n_trees=5, max_rows=400)))
    assert set(sampled) == {"one", "two"} and (sampled["two"].probabilities(np.array([[2.0, -2.0], [-2.0, 2.0]])).round() == [1, 0]).all()


def test_models_do_not_depend_on_partitions(spark, small_dir):
    rows = ind.swing_features(load_panel(spark, small_dir))
    settings = TreeSettings(n_trees=10)
    chances = []
    for parts in (1, 7):
        model = mdl.fit_direction_model(rows.repartition(parts, "close"), settings=settings)
        chances.append({(r["ticker"], r["date"]): r["prob"] for r in mdl.predict_up_probability(model, rows.where("y IS NULL")).collect()})
    assert chances[0] == chances[1] and chances[0]


def test_saved_models_score_alike(spark, small_dir, scratch):
    rows = ind.swing_features(load_panel(spark, small_dir))
    for n_trees in (2, 4):
        model = mdl.fit_direction_model(rows, settings=TreeSettings(n_trees=n_trees))
        mdl.save_direction_model(spark, model, f"{scratch}/model")
    again = mdl.load_direction_model(spark, f"{scratch}/model")
    last = rows.where("y IS NULL")
    score = lambda m: sorted((r["ticker"], r["prob"]) for r in mdl.predict_up_probability(m, last).collect())
    assert again.features == model.features and score(again) == score(model)


def test_later_bars_change_no_earlier_pick(spark, small_dir):
    panel = load_panel(spark, small_dir)
    last = panel.select(F.max("date")).first()[0]
    settings = TreeSettings(n_trees=6)
    picks = lambda bars, days: {(r["date"], r["ticker"]): r["prob"] for r in mp.walk_forward_backtest(bars, days=days, settings=settings).collect()}
    whole = picks(panel, 6)
    days = sorted({day for day, _ in whole})
    shorter = picks(panel.where(F.col("date") <= F.lit(days[3])), 3)
    assert shorter and shorter == {key: prob for key, prob in whole.items() if key[0] in days[:3]} and last - days[3] > dt.timedelta(0)
