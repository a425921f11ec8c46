"""Finding benchmark passages in a corpus through a positional inverted index.

The index lists, for each block of documents and each word, the places where the word
stands. A phrase is found by shifting the lists of its words by their places in the phrase
and intersecting them, from the rarest word on; with some slack, the same search finds
phrases whose words were moved about. Only blocks that hold a phrase's rarest word are searched.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from marketlens.llm.tables import ascii_lower, store

#: Words per block of the index, but for the last document's; a block is searched in one task.
BLOCK_WORDS = 4_000_000
#: Free places between documents, so that no match spans two of them.
GAP = 64
#: Phrases searched in one task at most, and candidate places looked at together.
PHRASES = 500_000
CANDIDATES = 4_000_000
#: ASCII letters and digits and everything beyond ASCII make up words; A-Z counts as a-z.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

MATCH = "block long, doc int, start long, length int, id long, exact boolean"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: none if it is null."""
    return (text or "").encode().translate(LETTERS).split()


class Block:
    """Documents under construction: the number of each new word, and what has been read so far."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.words, self.starts, self.keys, self.end = [], [], [], GAP

    def add(self, key: object, text: str | None) -> None:
        """Place a document's words after the last one's."""
        words = words_of(text)
        self.words.append(np.fromiter(map(self.numbers.__getitem__, words), "int32", len(words)))
        self.starts.append(self.end)
        self.keys.append(key)
        self.end += len(words) + GAP

    def rows(self, number: int, schema: pa.Schema) -> pa.Table:
        """One row per word with its places, one under the empty word with the documents' first places, and one per document."""
        sizes = np.array([len(words) for words in self.words])
        ids = np.concatenate(self.words)
        places = np.arange(len(ids)) + np.repeat(np.array(self.starts) - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        # The empty word comes after all others.
        ids = np.r_[ids, np.full(len(sizes), len(self.numbers), "int32")]
        places = np.r_[places, self.starts].astype("int32")[np.argsort(ids, kind="stable")]
        counts = np.bincount(ids)
        ends = np.r_[0, np.cumsum(counts)].astype("int32") * 4
        lists = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(places.tobytes())])
        words = pa.array([*self.numbers, b""], pa.binary()).cast(pa.string())
        parts = [{"word": words, "n": pa.array(counts), "places": lists},
                 {"doc": pa.array(range(len(sizes)), pa.int32()), "n": pa.array(sizes), "key": pa.array(self.keys, schema.field("key").type)}]
        tables = []
        for part in parts:
            length = len(part["n"])
            part["block"] = pa.array(np.full(length, number))
            tables.append(pa.table([part.get(f.name, pa.nulls(length, f.type)) for f in schema], schema=schema))
        return pa.concat_tables(tables)


def index_blocks(schema: StructType, most_places: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of (key, text) into the rows of `Block`, with a new block after ``most_places``."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        block = Block()
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                block.add(key, text)
                if block.end >= most_places:
                    yield from block.rows(number, arrow).to_batches()
                    number, block = number + 1, Block()
        if block.keys:
            yield from block.rows(number, arrow).to_batches()

    return run


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of all words of ``docs``, see `Block.rows`. Every row is a document of its own, whatever its key."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = StructType([StructField("block", LongType()), StructField("word", StringType()), StructField("n", LongType()),
                         StructField("places", BinaryType()), StructField("doc", IntegerType()), StructField("key", rows.schema["key"].dataType)])
    return store(rows.mapInArrow(index_blocks(schema, BLOCK_WORDS), schema))


def phrases_of(items: DataFrame, key: str = "item_id", text: str = "text", length: int = 10) -> DataFrame:
    """(item, phrase): the runs of ``length`` words of each text, joined by spaces; all words of a shorter text, if any."""
    words = F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    rows = items.select(F.col(key).alias("item"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return rows.select("item", F.explode(F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice("words", i, length), " ")))).alias("phrase"))


def meet(keys: np.ndarray, table: np.ndarray, order: np.ndarray, row: np.ndarray, start: np.ndarray, slack: int) -> np.ndarray:
    """Which candidates (phrase ``row`` beginning at ``start``) have all words within ``slack`` places of their own.

    ``keys`` holds all lists in one: word number, then place. Each further word, from rare to
    frequent, is looked for only where the ones before it were found.
    """
    left = np.arange(len(row))
    for column in order.T[1:]:
        at = column[row[left]]
        want = (table[row[left], at] << 32) + start[left] + at
        found = keys[np.minimum(np.searchsorted(keys, want - slack), len(keys) - 1)]
        left = left[abs(found - want) <= slack]
    return left


def search_block(slack: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Searches the phrases (id, phrase) in one block's lists (word, places), see `find_phrases`."""
    def search(phrases: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        matches = []
        if len(phrases) and len(lists):
            numbers = {word: i for i, word in enumerate(lists["word"])}
            places = [np.frombuffer(data, "int32") for data in lists["places"]]
            starts = places[numbers[""]]
            sizes = np.array([len(p) for p in places])
            firsts = np.r_[0, np.cumsum(sizes)]
            keys = np.concatenate(places) + (np.repeat(np.arange(len(sizes)), sizes) << 32)
            split = phrases["phrase"].str.split(" ")
            for length, group in split.groupby(split.str.len()):
                table = np.array([[numbers.get(word, -1) for word in words] for words in group])
                ids = phrases["id"].to_numpy()[group.index][(table >= 0).all(axis=1)]
                table = table[(table >= 0).all(axis=1)]
                order = np.argsort(sizes[table], axis=1, kind="stable")
                rarest = table[np.arange(len(table)), order[:, 0]]
                batches = np.cumsum(sizes[rarest]) // CANDIDATES
                for batch in np.unique(batches):
                    chosen = np.flatnonzero(batches == batch)
                    n = sizes[rarest[chosen]]
                    row = np.repeat(chosen, n)
                    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                    place = keys[firsts[rarest[row]] + within] & 0xFFFFFFFF
                    start = place - order[row, 0]
                    near = meet(keys, table, order, row, start, slack)
                    row, start, place = row[near], start[near], place[near]
                    exact = np.isin(np.arange(len(row)), meet(keys, table, order, row, start, 0))
                    doc = np.searchsorted(starts, place, "right") - 1
                    matches.append(pd.DataFrame({"doc": doc, "start": start - starts[doc], "length": length, "id": ids[row], "exact": exact}))
        found = pd.concat(matches) if matches else pd.DataFrame(columns=["doc", "start", "length", "id", "exact"])
        return found.assign(block=lists["block"].iat[0] if matches else None)[["block", "doc", "start", "length", "id", "exact"]]
    return search


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 2) -> DataFrame:
    """Every place where a row of ``phrases`` (id, phrase) occurs: (block, doc, start, length, id, exact).

    ``start`` counts the document's words from 0. An exact match has the phrase's words in
    order and side by side. In a near match (``exact`` is false) each word is at most
    ``slack`` places away from where the phrase's rarest word would have it; ``start`` may then
    lie a little before the document. Phrases are sent only to blocks that hold their rarest word.
    The words asked for are written first: the planner then knows their size, and while they
    are few it sends them to the index instead of dealing the whole index out by word.
    """
    if not 0 <= 2 * slack < GAP:
        raise ValueError(f"slack must be from 0 to {GAP // 2 - 1}, so that matches stay within a document")
    groups = max(1, -(-phrases.count() // PHRASES))
    parts = phrases.select("id", "phrase", F.explode(F.split("phrase", " ")).alias("word"))
    no_word = phrases.sparkSession.createDataFrame([("",)], "word string")
    asked = store(parts.select("word").distinct().unionByName(no_word))
    lists = index.where("word is not null").join(asked, "word", "left_semi")
    frequency = lists.groupBy("word").agg(F.sum("n").alias("total"))
    whole = F.count("*") == F.size(F.split("phrase", " "))
    rarest = store(parts.join(frequency, "word").groupBy("id", "phrase").agg(whole.alias("whole"), F.min(F.struct("total", "word")).alias("rarest")).where(
        "whole").select("id", "phrase", F.pmod("id", F.lit(groups)).alias("part"), "rarest.word"))
    searched = index.select(F.col("block").alias("at"), "word").join(rarest, "word").select("at", "part", "id", "phrase")
    every = F.explode(F.array(*[F.lit(i).cast("long") for i in range(groups)]))
    places = lists.select("block", "word", "places", every.alias("group"))
    return searched.groupBy("at", "part").cogroup(places.groupBy("block", "group")).applyInPandas(search_block(slack), MATCH)


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  length: int = 10, slack: int = 2) -> DataFrame:
    """What each document shares with the texts of ``items``: one row per row of ``docs``.

    (key, n_words, n_hit, n_items, n_near, items_sha256, contaminated): its words, those
    within a phrase of ``length`` words (see `phrases_of`) of any item, the number of such
    items, the number of items with at least a near match, and a hash of the former's sorted,
    comma-joined ids. Null and empty texts have no words. Items without an id mark words but
    are not counted; items with equal ids count once.
    """
    index = build_index(docs, key, text)
    owned = store(phrases_of(items, item, "text", length))
    phrases = store(owned.select("phrase").distinct().withColumn("id", F.monotonically_increasing_id()))
    matches = store(find_phrases(index, phrases, slack))
    place = Window.partitionBy("block", "doc").orderBy("start")
    end = F.col("start") + F.col("length")
    covered = F.max(end).over(place.rowsBetween(Window.unboundedPreceding, -1))
    new = end - F.greatest("start", F.coalesce(covered, F.lit(0)))
    hits = matches.where("exact").select("block", "doc", F.greatest(new, F.lit(0)).alias("new")).groupBy("block", "doc").agg(F.sum("new").alias("n_hit"))
    owners = matches.groupBy("block", "doc", "id").agg(F.max("exact").alias("exact")).join(phrases, "id").join(owned, "phrase")
    named = owners.groupBy("block", "doc").agg(
        F.collect_set(F.when(F.col("exact"), F.col("item").cast("string"))).alias("items"), F.size(F.collect_set("item")).cast("long").alias("n_near"))
    rows = index.where("word is null").select("block", "doc", "key", F.col("n").alias("n_words"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, ["block", "doc"], "left").join(named, ["block", "doc"], "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.sha2(F.array_join(F.array_sort(ids), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
