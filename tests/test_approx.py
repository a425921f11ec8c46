"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marketlens.jobs import bars, reference


def test_approx_distinct_within_five_percent(spark, small_dir):
    approx = {r["date"]: (r["tickers"], r["rows"]) for r in bars.approx_panel_profile(spark, small_dir).collect()}
    exact = bars.load_panel(spark, small_dir).groupBy("date").agg(
        F.count_distinct("ticker").alias("tickers"), F.count(F.lit(1)).alias("rows")
    ).collect()
    assert len(approx) == len(exact)
    for r in exact:
        tickers, rows = approx[r["date"]]
        assert rows == r["rows"]
        assert abs(tickers - r["tickers"]) <= 0.05 * r["tickers"]


def test_approx_percentiles_within_one_point(spark, data_root):
    base = str(data_root / "sf0.1")
    rows = reference.approx_robust_scale(spark, base).collect()
    exact = {r["ticker"]: r["ret5"] for r in reference.robust_scale(spark, base).collect()}
    assert {r["ticker"]: r["ret5"] for r in rows} == exact
    values = np.array([v for v in exact.values() if v is not None])
    p4, p6, p94, p96 = np.percentile(values, [4, 6, 94, 96])
    inner = [(r["ret5"], r["scaled"]) for r in rows if r["scaled"] is not None and 0 < r["scaled"] < 1]
    (x1, s1), (x2, s2) = min(inner), max(inner)
    width = (x2 - x1) / (s2 - s1)
    q5 = x1 - s1 * width
    assert p4 - 1e-12 <= q5 <= p6 + 1e-12
    assert p94 - 1e-12 <= q5 + width <= p96 + 1e-12
