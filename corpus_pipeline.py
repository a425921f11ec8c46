"""From raw documents to packed training sequences.

`run` applies five stages in turn. Each takes (spark, docs, base_dir), works on all documents
the stage before has kept, and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import linededup, mixing, packing, quality, simhash
from marketlens.llm.queries import tokenizer_path
from marketlens.llm.tables import read, store


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row`` that only rows alike in every column share.

    Keys sort by doc_id, null ids last.
    """
    nulls = [F.col(f"`{c}`").isNull() for c in docs.columns]
    content = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns], *nulls)
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", content.alias("content")))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = with_row_key(docs)
    bad = quality.judge_quality(rows, key="_row").where("not kept").select("_row")
    return rows.join(bad, "_row", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the text."""
    kept = linededup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, and of repeated rows one."""
    rows = with_row_key(docs)
    first = simhash.near_duplicates(rows, key="_row").where("_row = component_id").select("_row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces with the training sequence and offset of each."""
    return packing.pack_texts(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_first_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table in ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
