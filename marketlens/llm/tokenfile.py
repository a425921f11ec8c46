"""Token files: the ids of whole texts in document order, in checksummed blocks.

A token file is a Parquet folder. Each row is a segment of consecutive documents: their keys
and lengths, and the `rangecoder` model and blocks of their ids. Segments are read alone, and
blocks within one too, so damage is found where it is and stays there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import rangecoder
from marketlens.llm.tokens import load, word_ids

#: Ids after which a segment ends with its document.
SEGMENT = 4_000_000
SEGMENTS = "first long, segment int, n long, docs binary, lengths binary, model binary, blocks array<binary>"
NO_KEY = -(2**63)


def encode_documents(definition: str, end: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Segments of a stream of (doc, text) in order."""
    def segment(number: int, docs: list[int], texts: list[bytes]) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        model, blocks = rangecoder.pack(ids)
        lengths = np.array([len(text) // 4 for text in texts], dtype="<i8").tobytes()
        return pd.DataFrame([(docs[0], number, len(ids), np.array(docs, dtype="<i8").tobytes(), lengths, model, blocks)],
                            columns=["first", "segment", "n", "docs", "lengths", "model", "blocks"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, tail = word_ids(definition), end.to_bytes(4, "little")
        number, size, docs, texts = 0, 0, [], []
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                docs.append(doc)
                texts.append(words.of(text) + tail)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield segment(number, docs, texts)
                    number, size, docs, texts = number + 1, 0, [], []
        if docs:
            yield segment(number, docs, texts)

    return encode


def decode_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(doc, start, ids) of every document in a stream of segments."""
    for batch in batches:
        for row in batch.itertuples():
            ids = rangecoder.unpack(row.model, list(row.blocks), row.n)
            ends = np.cumsum(np.frombuffer(row.lengths, dtype="<i8"))
            starts = np.r_[0, ends[:-1]]
            docs = np.frombuffer(row.docs, dtype="<i8")
            for at in range(0, len(docs), 1000):
                part = slice(at, at + 1000)
                yield pd.DataFrame({"doc": docs[part], "start": row.before + starts[part],
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part], strict=True)]})


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 1) -> None:
    """Write the ids of all texts, each followed by the id ``end``, in ascending order of ``key``.

    ``tokenizer`` is a path. Null and empty texts are the id ``end`` alone; rows with a null
    key come first; the order among equal keys is that of their texts.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc", "text")
    ordered.mapInPandas(encode_documents(load(tokenizer), end), SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(``key``, start, ids) of each document in a token file; ids are little-endian 32-bit integers.

    ``start`` counts the ids of all documents before. Only the sizes of segments are summed in
    one task.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    order = Window.orderBy("first", "segment").rowsBetween(Window.unboundedPreceding, -1)
    before = segments.select("first", "segment", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    read = segments.join(before, ["first", "segment"]).mapInPandas(decode_documents, "doc long, start long, ids binary")
    return read.select(F.nullif("doc", F.lit(NO_KEY)).alias(key), "start", "ids")
