"""Stores and scans over history: late data changes what it touches and nothing before it was known."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.asof import join_as_of
from marketlens.operators.name_links import link_names
from marketlens.sources import feature_store
from marketlens.sources.sinks import list_versions
from marketlens.sources.tables import read_table

UTC = dt.timezone.utc
START = dt.datetime(2025, 1, 1, tzinfo=UTC)


def test_as_of_matches_brute_force(spark):
    rnd = random.Random(2)
    at = lambda: START + dt.timedelta(hours=rnd.randrange(4000))
    facts = [(rnd.choice("ab"), at(), rnd.choice([None, 1.0, 2.0])) for _ in range(60)] + [("a", None, 5.0), (None, START, 6.0)]
    asked = [(i, rnd.choice("abc"), at()) for i in range(200)] + [(900, None, at()), (901, "a", facts[0][1])]
    got = join_as_of(spark.createDataFrame(asked, "id int, k string, t timestamp"), spark.createDataFrame(facts, "k string, since timestamp, v double"),
                     "k", "t", "since", ["v"], span_days=20)
    rank = lambda fact: (fact[1], fact[2] is not None, fact[2] or 0)
    want = {i: max((f for f in facts if f[0] == k and f[1] is not None and f[1] <= t), key=rank, default=(0, 0, None))[2] for i, k, t in asked if k}
    assert {r["id"]: r["v"] for r in got.collect() if r["k"]} == want and got.count() == len(asked)


def raw_bars(spark, rows):
    return spark.createDataFrame([(f"{t}.csv", t, day, c, c, c, c, 10.0, None, at) for t, day, c, at in rows],
                                 "source_file string, ticker string, date date, open double, high double, low double, close double, "
                                 "volume double, adjusted_close double, loaded_at timestamp")


@pytest.fixture()
def landed(spark):
    """Bars of 150 days for three tickers, the last five loaded day by day, with a late and a revised one among them."""
    first = dt.date(2025, 1, 1)
    rows = [(t, first + dt.timedelta(days=d), 10 + (d * k) % 9 + d / 100, START + dt.timedelta(days=max(d, 140), hours=20))
            for k, t in enumerate("ABC", 4) for d in range(150) if (t, d) != ("B", 100)]
    late = START + dt.timedelta(days=147, hours=22)
    return raw_bars(spark, [*rows, ("B", first + dt.timedelta(days=100), 12.0, late), ("C", first + dt.timedelta(days=60), 13.0, late)])


def test_only_touched_features_are_redone(spark, landed, scratch):
    feature_store.update(spark, landed, f"{scratch}/a", history_days=5)
    labels = list_versions(spark, f"{scratch}/a/features")
    sizes = {v: spark.read.parquet(f"{scratch}/a/features/version={v}").count() for v in labels}
    # A new bar gives a row and labels the one before. A late or revised one adds itself, the row before and 20 after.
    assert sizes["2025-05-27"] == 6 and sizes["2025-05-28"] == 6 + 2 * 22 and len(labels) == 6
    feature_store.update(spark, landed, f"{scratch}/b", history_days=100)
    rows = lambda root: sorted(map(str, feature_store.read_features(spark, f"{scratch}/{root}").collect()))
    assert rows("a") == rows("b") and len(rows("a")) == 3 * 130


def test_a_stopped_update_goes_on_where_it_was(spark, landed, scratch, monkeypatch):
    write, calls = feature_store.write_version, itertools.count()

    def stop(*args):
        if next(calls) == 5:
            raise RuntimeError("stopped")
        return write(*args)

    monkeypatch.setattr(feature_store, "write_version", stop)
    with pytest.raises(RuntimeError):
        feature_store.update(spark, landed, f"{scratch}/a", history_days=5)
    assert len(list_versions(spark, f"{scratch}/a/bars")) == 3 and len(list_versions(spark, f"{scratch}/a/features")) == 2
    feature_store.update(spark, landed, f"{scratch}/a", history_days=5)
    feature_store.update(spark, landed, f"{scratch}/b", history_days=5)
    read = lambda root: feature_store.read_features(spark, f"{scratch}/{root}")
    assert read("a").exceptAll(read("b")).isEmpty() and read("a").count() == read("b").count()


def test_names_with_one_error_are_found(spark):
    aliases = [("QUANTUM EXPRESS", "QXP"), ("QUANTUM EXPRES", "QXS"), ("Zorbex", "ZBX.AX"), ("ABC", "ABC"), ("Zorbex", "ZB2"), ("LONGNAME", "")]
    # Made-up texts: whole, replaced, dropped, inserted, swapped, short, joined, and another name's spelling.
    texts = {1: "quantum, EXPRESS up", 2: "Quantam Express", 3: "Zorbx falls", 4: "Zoorbex", 5: "Zobrex", 6: "ABD rises", 7: "Quantumexpress", 8: "Quantum Expres!", 9: "longname"}
    got = link_names(spark.createDataFrame(list(texts.items()), "item_id int, text string"), spark.createDataFrame(aliases, "alias string, ticker string"))
    assert {tuple(r) for r in got.collect()} == {(1, "QXP", True), (2, "QXP", False), (3, "ZBX", False), (3, "ZB2", False), (4, "ZBX", False), (4, "ZB2", False), (8, "QXS", True)}


def test_phrases_are_never_gathered_on_the_driver(spark, scratch, capsys):
    # Small files, such as the planner would broadcast.
    spark.sql("SELECT 1 AS item_id, 'Zorbx falls' AS text").write.parquet(f"{scratch}/texts")
    spark.sql("SELECT 'ZORBEX' AS alias, 'ZBX' AS ticker").write.parquet(f"{scratch}/aliases")
    links = link_names(spark.read.parquet(f"{scratch}/texts"), spark.read.parquet(f"{scratch}/aliases"))
    assert [tuple(r) for r in links.collect()] == [(1, "ZBX", False)]
    links.explain()
    plan = [(len(line) - len(line.lstrip(" :+-")), line) for line in capsys.readouterr().out.splitlines()]
    for at, (depth, line) in enumerate(plan):
        if "BroadcastExchange" in line:
            below = [x for _, x in itertools.takewhile(lambda x: x[0] > depth, plan[at + 1:])]
            assert below and not any("Generate" in x for x in below)
