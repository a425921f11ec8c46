"""The text operators applied to a folder of landed tables, each `(spark, base_dir) -> DataFrame`."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    filteraudit,
    katz,
    language,
    linededup,
    mixing,
    packing,
    phraseindex,
    productcodes,
    quality,
    simhash,
    tokenfile,
    urlrules,
    vptree,
)
from marketlens.llm.tables import read
from marketlens.session import checkpoint_dir


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, parts: int) -> F.Column:
    """The part of the documents, 0 to ``parts`` - 1, that a document's id puts it in."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth one."""
    return vptree.nearest_vectors(read(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, predicted by a model that has not seen the held-out third."""
    docs = read(spark, base_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    found = language.identify(language.train(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", found(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it is fit to keep."""
    return quality.judge_quality(read(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_texts(read(spark, base_dir, "documents"), tokenizer_path())


def token_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, as read back from a token file of all documents."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenfile.write_tokens(read(spark, base_dir, "documents"), path, tokenizer_path())
    return tokenfile.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"))


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each text under a model that has not seen the held-out seventh."""
    docs = read(spark, base_dir, "documents").withColumn("held_out", fold("doc_id", 7) == 2)
    model = katz.train(docs.where("not held_out"))
    return katz.score(docs, model).select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                                          F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    rules = [spark.createDataFrame(rows, urlrules.RULE_SCHEMA) for rows in (urlrules.HOST_RULES, urlrules.PATTERN_RULES)]
    return urlrules.judge_urls(read(spark, base_dir, "pages").select("page_id", "url"), *rules).select("page_id", "host", "path", "rule", "verdict", "pattern")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps once lines that many documents share are dropped."""
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = linededup.drop_repeated_lines(docs.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated so that sources get shares by the root of their size, in random order."""
    return mixing.mix_sources(read(spark, base_dir, "documents"))


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove per language in each of their 120 orders, and each one's share."""
    return filteraudit.audit_filters(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with passages of ten words or more of any benchmark item."""
    return phraseindex.contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 16-byte code of every vector, with its error and a hash of the codebooks."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = productcodes.fit_codebooks(vectors)
    return productcodes.encode(vectors, codebooks).select(
        "vec_id", "code", "error", "label_error", F.lit(productcodes.codebook_digest(codebooks)).alias("codebooks_sha256"))
