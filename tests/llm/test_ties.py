"""Ties between vectors, language changes within a text, and documents that share an id."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import language, mixing, vptree


def test_scaled_copies_are_ranked_by_id(spark):
    rng = np.random.default_rng(3)
    one = rng.normal(size=16)
    rows = [(i, (one * rng.uniform(0.1, 9)).tolist()) for i in range(900)] + [(1000 + i, rng.normal(size=16).tolist()) for i in range(900)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = vptree.nearest_vectors(table, F.col("vec_id").isin(2, 700), relax=1.0)
    ranked = {q: [r["vec_id"] for r in found.where(f"query_id = {q}").orderBy("rank").collect()] for q in (2, 700)}
    assert ranked == {2: [0, 1, 3, 4, 5], 700: [0, 1, 2, 3, 4]}


def test_labels_of_words_match_an_exhaustive_search():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.choice([0.0, 1.0, 4.0, 6.0, 11.0], size=(rng.integers(1, 6), 3)) + rng.uniform(size=3) * 1e-3
        worth = lambda labels: sum(scores[i, x] for i, x in enumerate(labels)) - language.SWITCH * sum(a != b for a, b in itertools.pairwise(labels))
        assert np.isclose(worth(language.viterbi(scores)), max(map(worth, itertools.product(range(3), repeat=len(scores)))))


def test_documents_that_share_an_id_are_drawn_by_themselves(spark):
    rows = [(None if i % 2 else 7, f"text {i}", "one") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mixing.mix_sources(docs).groupBy("text").count().groupBy("count").count().collect()
    times = {r["count"]: r[1] / len(rows) for r in copies}
    # A Poisson variable of mean one is 1, 2 or 3 with these odds.
    assert all(abs(times[k] - odds) < 0.04 for k, odds in ((1, 0.368), (2, 0.184), (3, 0.061)))
