"""Boosted trees for many training sets at once, one model per group of rows.

Spark deals the training rows out by group and fits the groups side by side, so thirty
refits of a backtest take about as long as the slowest few. Within a group the trees grow on
histograms: each pass sums gradients per node, feature and bin. A group is fitted in one
task, which `TreeSettings.max_rows` bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_SCHEMA = "fit string, base double, features array<int>, thresholds array<double>, values array<double>"


@dataclass(frozen=True)
class TreeSettings:
    """Number and depth of trees, learning rate, shares of rows and features drawn per tree, and the leaf penalty.

    A fit uses all its rows up to ``max_rows`` and about so many of them beyond, chosen by
    a hash of their values. With nine features, more rows hardly move a model of this depth.
    """

    n_trees: int = 400
    max_depth: int = 5
    step_size: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    leaf_penalty: float = 1.0
    max_bins: int = 64
    seed: int = 42
    max_rows: int = 200_000


@dataclass(frozen=True)
class Trees:
    """Complete trees as arrays [tree, node], nodes numbered level by level; a row goes right if it exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values, strict=True):
            node = np.zeros(len(x), "int64")
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def best_splits(grads: np.ndarray, weights: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gain, feature, bin) of each node's best cut, from sums [feature, node, bin]; earlier ones win ties."""
    left, left_weight = grads.cumsum(axis=2), weights.cumsum(axis=2)
    total, weight = left[:, :, -1:], left_weight[:, :, -1:]
    score = left**2 / (left_weight + penalty) + (total - left) ** 2 / (weight - left_weight + penalty) - total**2 / (weight + penalty)
    # Each side must carry a weight of one, or the cut would follow single rows.
    score[(left_weight < 1) | (weight - left_weight < 1)] = 0
    score = score.transpose(1, 0, 2).reshape(grads.shape[1], -1)
    at = score.argmax(axis=1)
    return score[np.arange(len(score)), at], *np.divmod(at, grads.shape[2])


def grow(bins: np.ndarray, n_bins: int, grads: np.ndarray, weights: np.ndarray, columns: np.ndarray,
         settings: TreeSettings) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(feature and highest left bin per node, leaf values, each row's leaf) of one tree; ``bins`` is [feature, row].

    A node without a useful cut sends every row left.
    """
    node, rows = np.zeros(bins.shape[1], "int64"), np.arange(bins.shape[1])
    features, cuts = [], []
    for level in range(settings.max_depth):
        keys = [node * n_bins + bins[column] for column in columns]
        sums = [np.stack([np.bincount(key, w, n_bins << level) for key in keys]).reshape(len(columns), -1, n_bins) for w in (grads, weights)]
        gain, column, cut = best_splits(*sums, settings.leaf_penalty)
        features.append(columns[column])
        cuts.append(np.where(gain > 1e-9, cut, n_bins))
        node = 2 * node + (bins.ravel()[features[-1][node] * len(rows) + rows] > cuts[-1][node])
    sums = [np.bincount(node, w, 1 << settings.max_depth) for w in (grads, weights)]
    return np.concatenate(features), np.concatenate(cuts), -settings.step_size * sums[0] / (sums[1] + settings.leaf_penalty), node


def fit_trees(x: np.ndarray, y: np.ndarray, settings: TreeSettings) -> Trees:
    """Trees for the chance that ``y`` is 1. The order of the rows makes no difference."""
    order = np.lexsort((y, *x.T))
    x, y = x[order], y[order].astype("float64")
    places = np.arange(1, settings.max_bins) / settings.max_bins
    edges = [np.unique(np.quantile(column, places, method="lower")) for column in x.T]
    bins = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, x.T, strict=True)])
    limits = np.array([np.r_[edge, np.full(settings.max_bins + 1 - len(edge), np.inf)] for edge in edges])
    mean = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    base, rng = float(np.log(mean / (1 - mean))), np.random.default_rng(settings.seed)
    total, trees = np.full(len(y), base), []
    for _ in range(settings.n_trees):
        drawn = rng.random(len(y)) < settings.row_share
        columns = np.sort(rng.permutation(len(edges))[:max(1, round(settings.feature_share * len(edges)))])
        p = 1 / (1 + np.exp(-total))
        features, cuts, values, leaf = grow(bins, settings.max_bins, (p - y) * drawn, p * (1 - p) * drawn, columns, settings)
        total += values[leaf]
        trees.append((features, limits[features, cuts], values))
    return Trees(base, *(np.stack(part) for part in zip(*trees, strict=True)))


def fit_group(features: Sequence[str], settings: TreeSettings) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Fits the rows of one group and returns the model as a row of `MODEL_SCHEMA`."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        trees = fit_trees(rows[list(features)].to_numpy("float64"), rows["y"].to_numpy(), settings)
        return pd.DataFrame({"fit": [rows["fit"].iat[0]], "base": [trees.base], "features": [trees.features.ravel()],
                             "thresholds": [trees.thresholds.ravel()], "values": [trees.values.ravel()]})
    return fit


def fit_models(rows: DataFrame, features: Sequence[str], settings: TreeSettings = TreeSettings()) -> DataFrame:
    """One model per value of ``fit``, see `MODEL_SCHEMA`, from rows with ``fit``, the features and a 0/1 label ``y``.

    Rows are counted and then read again, so pass a stored table. Rows with a null among
    these columns are left out. Only the count of each group reaches the driver.
    """
    rows = rows.select(F.col("fit").cast("string").alias("fit"), *features, F.col("y").cast("int").alias("y")).dropna()
    sizes = {r["fit"]: r["count"] for r in rows.groupBy("fit").count().collect()}
    shares = {name: settings.max_rows / n for name, n in sizes.items() if n > settings.max_rows}
    if shares:
        place = F.shiftrightunsigned(F.xxhash64(*features, "y"), 11) / F.lit(float(2**53))
        share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        rows = rows.where(place < F.coalesce(F.try_element_at(share, "fit"), F.lit(1.0)))
    # Many more parts than groups, so that few tasks get more than one.
    return rows.repartition(8 * max(1, len(sizes)), "fit").groupBy("fit").applyInPandas(fit_group(features, settings), MODEL_SCHEMA)


def collect_trees(models: DataFrame) -> dict[str, Trees]:
    """The models of `fit_models` by group; one has about 300 kB."""
    found = {}
    for r in models.collect():
        # A tree has one leaf more than it has inner nodes.
        n = len(r["values"]) - len(r["features"])
        found[r["fit"]] = Trees(r["base"], *(np.array(r[c]).reshape(n, -1) for c in ("features", "thresholds", "values")))
    return found


def probability(models: Mapping[str, Trees], fit: Column, features: Sequence[str]) -> Column:
    """The probability that the model named by ``fit`` gives a row; null without such a model."""
    @F.pandas_udf("double")
    def score(names: pd.Series, values: pd.DataFrame) -> pd.Series:
        x, out = values.to_numpy("float64"), np.full(len(names), np.nan)
        for name in set(names) & set(models):
            at = np.flatnonzero(names == name)
            out[at] = models[name].probabilities(x[at])
        return pd.Series(out).astype(object).where(~np.isnan(out), None)
    return score(fit.cast("string"), F.struct(*features))
