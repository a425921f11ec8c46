"""Mixing sources to target weights by Poisson replication.

Each document is repeated k times, where k follows a Poisson distribution whose mean is
its source's target repetition rate. k comes from inverting the distribution at a uniform
number hashed from the document's key and text, so reruns and lost executors give the same mix, and
no task needs to know what another has drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import store, with_columns

#: A Poisson variable is drawn as a sum of independent ones of at most this mean, as exp(-mean) must not vanish.
LARGEST_MEAN = 32.0


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5,
                 source: str = "source", text: str = "text", total: float = 1.0) -> DataFrame:
    """(mix_source, rate): how often each source's documents are to occur, on average.

    ``weights`` gives each source's share of the characters mixed (scaled to sum to 1;
    sources it leaves out get none). Without it, shares go with size ** ``power``, which
    lifts small sources. ``total`` is the mix's size as a multiple of the input's. A source
    that holds no characters counts as one, so it has a finite rate.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("mix_source")).agg(
        F.greatest(F.sum(F.coalesce(F.length(text), F.lit(0))), F.lit(1)).cast("double").alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(power))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("mix_source").eqNullSafe(F.lit(name)), float(weight)).otherwise(share)
    sizes = sizes.withColumn("share", share)
    sums = sizes.agg(F.sum("size").alias("sizes"), F.sum("share").alias("shares"))
    return sizes.crossJoin(F.broadcast(sums)).select(
        "mix_source", (F.try_divide(F.col("share"), F.col("shares")) * F.col("sizes") * total / F.col("size")).alias("rate"))


def poisson_count(key: Column, rate: Column, steps: Column, seed: int) -> Column:
    """Inverse Poisson of mean ``rate`` at uniform numbers hashed from ``key``.

    ``steps`` holds the cumulative probabilities of mean rate / draws, from 0 upwards.
    """
    draws = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")
    drawn = F.transform(F.sequence(F.lit(1), draws), lambda i: F.size(F.filter(steps, lambda p: p <= uniform(key, i, F.lit(seed)))))
    return F.aggregate(drawn, F.lit(0), lambda total, count: total + count)


def cumulative(rate: Column) -> Column:
    """Cumulative Poisson probabilities up to where doubles reach 1, for the mean of one draw."""
    mean = rate / F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1))
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"), F.array_append(state["all"], state["sum"] + p).alias("all"))

    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["all"])


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5, total: float = 1.0,
                key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` in the target mix and in random order, with ``copy`` numbering a document's repetitions from 0.

    See `source_rates` for the weights. The rates are written first, so that the planner knows
    their size and sends them to the documents while they are few. Documents drawn zero times are absent. A null source
    is a source of its own; null texts have no characters; rows with equal keys and texts are
    repeated alike. A column named ``copy`` is replaced. The order is that of hashed keys:
    rows are dealt over all partitions by it and sorted within each, so the files of the
    result, read one after another, are a global shuffle.
    """
    rates = source_rates(docs, weights, power, source, text, total).where("rate > 0")
    rates = store(rates.select("mix_source", "rate", cumulative(F.col("rate")).alias("steps")))
    rows = docs.join(rates, docs[source].cast("string").eqNullSafe(rates["mix_source"]))
    # Null and repeated ids are told apart by their texts.
    count = poisson_count(F.xxhash64(docs[key], docs[text]), rates["rate"], rates["steps"], seed)
    copies = with_columns(docs, {"copy": F.explode(F.sequence(F.lit(0), count - 1))}, rows.where(count > 0))
    order = F.xxhash64(F.col(key), F.col(text), F.col("copy"), F.lit(seed + 1))
    return copies.repartition(order).sortWithinPartitions(order)
