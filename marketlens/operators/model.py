"""Next-day direction model: one boosted-tree classifier for all tickers.

Fits of different dates run side by side (see `boosting`); scoring is a narrow map over
the feature rows in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.boosting import MODEL_SCHEMA, Trees, TreeSettings, collect_trees, fit_models, probability
from marketlens.operators.evaluation import roc_auc, threshold_metrics
from marketlens.operators.indicators import SWING_FEATURES

ONE_FIT = "all"


@dataclass(frozen=True)
class DirectionModel:
    """Fitted trees by the name of their fit, and the features they read."""

    features: tuple[str, ...]
    fits: Mapping[str, Trees]


def fit_direction_model(train: DataFrame, features: Sequence[str] = SWING_FEATURES, settings: TreeSettings = TreeSettings(),
                        fit: Column | None = None) -> DirectionModel:
    """A model per value of ``fit`` (one for all rows by default) from the rows that have a label ``y``.

    ``train`` is read twice: pass a stored table.
    """
    return DirectionModel(tuple(features), collect_trees(fit_models(train.withColumn("fit", F.lit(ONE_FIT) if fit is None else fit), features, settings)))


def predict_up_probability(model: DirectionModel, rows: DataFrame, out: str = "prob", fit: Column | None = None) -> DataFrame:
    """Rows that have all features, with the probability of a rise by the model that ``fit`` names."""
    complete = rows.dropna(subset=list(model.features))
    return complete.withColumn(out, probability(model.fits, F.lit(ONE_FIT) if fit is None else fit, model.features))


def save_direction_model(spark: SparkSession, model: DirectionModel, path: str) -> None:
    """Add the model to the Parquet table at ``path``; models saved before stay."""
    rows = [(name, t.base, t.features.ravel().tolist(), t.thresholds.ravel().tolist(), t.values.ravel().tolist()) for name, t in model.fits.items()]
    table = spark.createDataFrame(rows, MODEL_SCHEMA).withColumns({
        "columns": F.array(*map(F.lit, model.features)), "saved_at": F.current_timestamp()})
    table.write.mode("append").parquet(path)


def load_direction_model(spark: SparkSession, path: str) -> DirectionModel:
    """The model saved last at ``path``."""
    table = spark.read.parquet(path)
    latest = table.where(F.col("saved_at") == table.select(F.max("saved_at")).scalar())
    return DirectionModel(tuple(latest.first()["columns"]), collect_trees(latest))


def holdout_metrics(train: DataFrame, scored_test: DataFrame) -> DataFrame:
    """n_train, n_test, exact AUC, accuracy at 0.5, coverage and hit rate at 0.55, in one row."""
    labelled = scored_test.where(F.col("y").isNotNull())
    auc = roc_auc(labelled, "prob", "y").select("auc").scalar()
    n_train = train.where(F.col("y").isNotNull()).select(F.count(F.lit(1))).scalar()
    return threshold_metrics(labelled, "prob", "y").select(
        n_train.cast("bigint").alias("n_train"),
        F.col("rows").cast("bigint").alias("n_test"),
        auc.alias("auc"),
        "accuracy", "coverage", "hit_rate",
    )
