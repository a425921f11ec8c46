"""The stages that choose documents, on rows with null and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(key, text, "en", None, len(text)) for key, text in rows], SCHEMA)


def texts(n):
    rnd = random.Random(7)
    return [" ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(60)) for _ in range(n)]


def test_quality_is_judged_by_row(spark):
    good = [*zip([None, None, 1, 1, 2], texts(5), strict=True)]
    bad = [(None, "too short"), (1, "short as well"), (3, "short")]
    kept = corpus_pipeline.keep_good(spark, table(spark, [*good, good[2], *bad]), "")
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([*good, good[2]])


def test_one_row_stays_of_each_group_of_copies(spark):
    a, b, c, d = texts(4)
    rows = [(None, a), (5, b), (5, b), (5, c), (None, c), (7, d), (6, d), (None, d), (None, d)]
    kept = corpus_pipeline.keep_first_copies(spark, table(spark, rows), "")
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted([(a, None), (b, 5), (c, 5), (d, 6)])
