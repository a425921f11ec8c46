"""How filters interact: what each removes in every order of application, and its fair share of all removals.

A document is described by the set of filters it fails. From the counts of these sets follows
how many documents each coalition of filters removes, and from those removals everything
else: a step of an order removes the difference of two coalitions, and the Shapley values
solve a weighted least-squares problem over all coalitions, in exact rationals.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters of marked-up or broken text.
SYMBOLS = b"#$%&*|"
#: The filters in the order of their bits: short, repetitive, shouting, symbols, copy of an earlier text.
FILTERS = "ABCDE"
COPY = 16
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failures_of_text(text: str | None) -> int:
    """Bits of the filters that a text fails by itself.

    1: under 100 words; 2: under 80 % of its words differ; 4: over 10 % capitals; 8: any of `SYMBOLS`.
    """
    data = (text or "").encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text or ""),
              len(data.translate(None, SYMBOLS)) < len(data))
    return sum(1 << bit for bit, fails in enumerate(failed) if fails)


@F.pandas_udf(IntegerType())
def text_failures(text: pd.Series) -> pd.Series:
    """`failures_of_text` of each text."""
    return text.map(failures_of_text).astype("int32")


def failure_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(part, fails, documents, good, toxic): numbers of documents by part and set of failed filters.

    A document fails `COPY` if one with a smaller id has the same text. A null text is an
    empty one and a null part an empty string; null ids come last and are equal. A document
    is good (toxic) if any label row of its id has quality (toxic) 1. Copies of a text are
    counted before they meet, so a text may have any number of them.
    """
    marks = labels.groupBy(F.col(key).alias("key"), F.lit(0).alias("deal")).agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic"))
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"), text_failures(F.col(text)).alias("fails"))
    # Documents without an id have no labels; their text deals them out.
    rows = rows.withColumn("deal", F.when(F.col("key").isNull(), F.hash("digest")).otherwise(0))
    rows = rows.join(marks, ["key", "deal"], "left").fillna(False, ["good", "toxic"])
    alike = ["digest", "part", "fails", "good", "toxic"]
    place = F.struct(F.col("key").isNull().alias("last"), "key")
    groups = rows.groupBy("key", "deal", *alike).agg(F.count("*").alias("n")).groupBy(*alike).agg(
        F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    # A text has one row per part and labels here, not one per copy.
    is_first = F.col("first.place") == F.min("first.place").over(Window.partitionBy("digest"))
    groups = groups.withColumn("new", F.when(is_first, F.col("first.n")).otherwise(0))
    outcomes = F.array(F.struct("fails", F.col("new").alias("n")), F.struct((F.col("fails") + COPY).alias("fails"), (F.col("n") - F.col("new")).alias("n")))
    return groups.select("part", "good", "toxic", F.inline(outcomes)).groupBy("part", "fails").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def coalition_removals(counts: DataFrame, filters: int = len(FILTERS)) -> DataFrame:
    """(part, coalition, total, documents, good, toxic): what each set of filters removes together, of ``total`` documents."""
    hit = (F.col("fails").bitwiseAND(F.col("coalition"))) != 0
    return counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2**filters - 1)))).groupBy("part", "coalition").agg(
        F.sum("documents").alias("total"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("documents", "good", "toxic")])


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """Solution of the linear equations ``rows``, whose last column is the right-hand side."""
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for r, row in enumerate(rows):
            if r != i and row[i]:
                rows[r] = [a - row[i] * b for a, b in zip(row, rows[i], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(removed: Sequence[int]) -> list[Fraction]:
    """Shapley value of each filter, from the removals of every coalition in the order of their bits.

    They are the values whose sums over coalitions come closest to the removals, in squares
    weighted by the Shapley kernel, while all together sum to what all filters remove. The
    last unknown is the multiplier of that condition.
    """
    n = (len(removed) - 1).bit_length()
    weights = {s: Fraction(n - 1, math.comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, len(removed) - 1)}
    rows = []
    for i in range(n):
        inside = [s for s in weights if s >> i & 1]
        left = [sum((weights[s] for s in inside if s >> j & 1), Fraction(0)) for j in range(n)]
        rows.append([*left, Fraction(1), sum((weights[s] * removed[s] for s in inside), Fraction(0))])
    rows.append([*[Fraction(1)] * n, Fraction(0), Fraction(removed[-1])])
    return solve(rows)[:n]


def steps_of_part(table: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders of one part's filters, from its table of coalitions."""
    table = table.sort_values("coalition")
    removed, good, toxic = (table[c].tolist() for c in ("documents", "good", "toxic"))
    part, total, every = table["part"].iat[0], int(table["total"].iat[0]), len(table) - 1
    n = every.bit_length()
    shares = [int(value * math.factorial(n)) for value in shapley_values(removed)]
    steps = []
    for order in itertools.permutations(range(n)):
        before, name = 0, "".join(FILTERS[f] for f in order)
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            gone = removed[after] - removed[before]
            steps.append((part, name, step, total - removed[after], gone, removed[1 << f] - gone, removed[every] - removed[every ^ 1 << f],
                          good[after] - good[before], toxic[after] - toxic[before], shares[f]))
            before = after
    return pd.DataFrame(steps, columns=[column.split()[0] for column in STEPS.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per part, order of the five filters and step; see `failure_counts` for odd rows.

    ``kept`` documents are left after the step, which has ``removed`` some; ``redundant`` ones
    fail its filter but had gone before; ``unique_fails`` fail no other filter. ``good_lost``
    and ``toxic_lost`` are the labelled ones among the removed. ``shapley`` is the sum of what
    the filter removes over all orders. A table without documents has no rows.
    """
    removals = coalition_removals(failure_counts(docs, labels, key, text, part))
    return removals.groupBy("part").applyInPandas(steps_of_part, STEPS)
