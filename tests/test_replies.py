"""Replies of a costly scorer are kept as tasks end, so that a stopped job asks for few of them again."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlens.operators.sentiment import ask_missing, keyword_scorer, score_from_replies, score_headlines, stored_replies

GROUPS = "ticker string, date date, headlines array<string>"


def noting(folder: str, dies_at: str | None = None):
    """A scorer that notes each request as a file in ``folder`` and takes its worker down at one headline."""
    def score(headlines):
        if dies_at in headlines:
            os._exit(1)
        Path(folder, f"{uuid.uuid4().hex}").write_text("\n".join(headlines))
        return "0.5" if "up" in headlines[0] else "-0.25 or so"

    return score


def test_kept_replies_score_as_direct_ones(spark, scratch):
    # Made-up headlines: one list serves two tickers, one request of a day fails, and one day's only request does.
    def fails(headlines):
        if "broken" in headlines:
            raise TimeoutError
        return keyword_scorer(headlines)

    a, b = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    groups = spark.createDataFrame([("A", a, ["profit upgrade", "loss"]), ("B", a, ["profit upgrade", "loss"]), ("A", a, ["broken"]), ("A", b, ["broken"]), ("B", b, ["upgrade"])], GROUPS)
    ask_missing(groups, f"{scratch}/replies", fails, "m")
    assert stored_replies(spark, f"{scratch}/replies").where(F.col("score").isNotNull()).count() == 2
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(score_from_replies(groups, f"{scratch}/replies", "m")) == rows(score_headlines(groups, fails))
