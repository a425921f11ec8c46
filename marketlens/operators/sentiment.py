"""Per-ticker daily sentiment store: stored scores win, missing days are scored, results upserted.

Scoring is the one step that needs Python: a caller-supplied scorer (any
function from a list of headlines to a text reply) runs inside ``mapInPandas``
on Arrow batches of (ticker, date, headlines) rows. Spark decides which keys
need scoring (an anti-join against the store), cuts long days into requests,
and performs the upsert.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import lexicon as lx
from marketlens.functions.timeutil import local_date
from marketlens.session import store_rows
from marketlens.sources.sinks import path_exists

Scorer = Callable[[Sequence[str]], str]
REPLIES = "key string, reply string, score double"


def make_keyword_scorer(positive: Sequence[str] = lx.SUMMARY_POSITIVE,
                        negative: Sequence[str] = lx.SUMMARY_NEGATIVE) -> Scorer:
    """A lexicon scorer replying like a model: '(pos - neg) / max(1, pos + neg)' as text.

    The word lists are captured as plain tuples, so the scorer ships to Python
    workers by value and needs nothing from this package there.
    """
    pos_terms, neg_terms = tuple(positive), tuple(negative)

    def score(headlines: Sequence[str]) -> str:
        pos = neg = 0
        for h in headlines:
            text = (h or "").lower()
            pos += any(t in text for t in pos_terms)
            neg += any(t in text for t in neg_terms)
        return f"{(pos - neg) / max(1, pos + neg):.3f}"

    return score


keyword_scorer = make_keyword_scorer()


def parse_reply(reply: str | None) -> float:
    """First token of a reply as a number clamped to [-1, 1]; anything unreadable gives 0."""
    try:
        value = float(str(reply).strip().split()[0])
    except (ValueError, IndexError):
        return 0.0
    if value != value:
        return 0.0
    return max(-1.0, min(1.0, value))


def headlines_to_score(news: DataFrame, store: DataFrame, per_request: int = 8,
                       zone: str = "Australia/Sydney") -> DataFrame:
    """Headlines of every (ticker, day) that has no stored score, in requests of up to ``per_request``.

    A day is the exchange's own, in ``zone``. A day stored with a null score, as after a
    scorer's outage, counts as not scored.
    """
    day = local_date("ts", zone)
    rows = news.where(F.col("ts").isNotNull() & F.col("headline").isNotNull()).withColumn("date", day)
    scored = store.where(F.col("sentiment").isNotNull()).select("date", "ticker")
    missing = rows.join(scored, ["date", "ticker"], "left_anti")
    w = Window.partitionBy("ticker", "date").orderBy("ts", "seq")
    numbered = missing.withColumn("_rn", F.row_number().over(w))
    return numbered.groupBy("ticker", "date", F.floor((F.col("_rn") - 1) / per_request).alias("request")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rn", "headline"))), lambda s: s["headline"]
        ).alias("headlines")
    )


def ask(scorer: Scorer, headlines: Sequence[str]) -> tuple[str | None, float | None]:
    """A scorer's reply and its value; both are None if the request fails."""
    try:
        reply = scorer(list(headlines))
        return str(reply), parse_reply(reply)
    except Exception:
        return None, None


def mean_scores(replies: DataFrame) -> DataFrame:
    """(ticker, date, sentiment) from the ``score`` of each request and the number ``n`` of its headlines."""
    mean = F.try_divide(F.sum(F.col("score") * F.col("n")), F.sum(F.when(F.col("score").isNotNull(), F.col("n"))))
    return replies.groupBy("ticker", "date").agg(F.round(mean, 6).alias("sentiment"))


def score_headlines(groups: DataFrame, scorer: Scorer = keyword_scorer) -> DataFrame:
    """(ticker, date, sentiment): the mean of a day's replies, weighted by their headlines.

    ``scorer`` runs on each group's list inside Arrow-batched Python workers. A request
    that fails has no part in the mean; a day of which all fail has a null score.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            scores = [ask(scorer, heads)[1] for heads in pdf["headlines"]]
            yield pd.DataFrame({"ticker": pdf["ticker"], "date": pdf["date"], "n": pdf["headlines"].map(len),
                                "score": pd.Series(scores, dtype="float64")})

    replies = groups.select("ticker", "date", "headlines").mapInPandas(run, "ticker string, date date, n int, score double")
    return mean_scores(replies.withColumn("score", F.when(~F.isnan("score"), F.col("score"))))


def with_request_key(groups: DataFrame, model_name: str) -> DataFrame:
    """``groups`` with ``key``, the hash of the model's name and the headlines in their order."""
    return groups.withColumn("key", F.sha2(F.to_json(F.struct(F.lit(model_name).alias("model"), "headlines")), 256))


def stored_replies(spark: SparkSession, path: str) -> DataFrame:
    """(key, reply, score) of every reply kept at ``path``, each key once."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], REPLIES)
    return spark.read.schema(REPLIES).parquet(path).dropDuplicates(["key"])


def ask_missing(groups: DataFrame, path: str, scorer: Scorer, model_name: str, per_task: int = 100) -> None:
    """Ask for each reply that ``path`` does not hold yet, and keep it there.

    Every task's replies are in the store as soon as that task ends, not when the job does.
    So a job that is stopped and started again asks only for what its unfinished tasks, of
    about ``per_task`` requests each, had asked for. Equal requests are asked once; failed
    ones are not kept and are asked again by the next run.
    """
    spark = groups.sparkSession
    requests = with_request_key(groups, model_name).select("key", "headlines").dropDuplicates(["key"])
    missing = store_rows(requests.join(stored_replies(spark, path), "key", "left_anti"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(key, *ask(scorer, heads)) for key, heads in zip(pdf["key"], pdf["headlines"], strict=True)]
            yield pd.DataFrame([row for row in rows if row[1] is not None], columns=["key", "reply", "score"])

    tasks = -(-missing.count() // per_task)
    if tasks:
        replies = missing.repartition(tasks, "key").mapInPandas(run, REPLIES)
        replies.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def score_from_replies(groups: DataFrame, path: str, model_name: str) -> DataFrame:
    """(ticker, date, sentiment) as `score_headlines` gives, from the replies kept at ``path``."""
    keyed = with_request_key(groups, model_name).select("ticker", "date", "key", F.size("headlines").alias("n"))
    return mean_scores(keyed.join(stored_replies(groups.sparkSession, path), "key", "left"))


def update_store(store: DataFrame, news: DataFrame, scored_at: Column, scorer: Scorer = keyword_scorer,
                 model_name: str = "keyword", per_request: int = 8, replies: str | None = None) -> DataFrame:
    """The store after scoring every (ticker, day) with headlines but no stored score.

    With a folder for ``replies``, the scorer's replies are asked for at once and kept there,
    so that a costly model is never paid twice for the same headlines.
    """
    todo = headlines_to_score(news, store, per_request)
    if replies:
        ask_missing(todo, replies, scorer, model_name)
    scores = score_from_replies(todo, replies, model_name) if replies else score_headlines(todo, scorer)
    fresh = scores.select(
        "date", "ticker", "sentiment", F.lit(model_name).alias("model"), scored_at.alias("scored_at")
    )
    kept = store.join(todo.select("date", "ticker").distinct(), ["date", "ticker"], "left_anti")
    return kept.select("date", "ticker", "sentiment", "model", "scored_at").unionByName(fresh)
