"""Best-fit packing of token sequences, planned on the counts of lengths.

The plan needs only how many pieces there are of each length, at most ``capacity`` numbers.
Large lengths are put in groups of equal cardinality and rounded up to the longest of their
group, which leaves few sizes; the fullest configurations of these are chosen one after
another and used as often as the counts allow. Actual lengths then take the places of rounded
ones, and small pieces go where they fit best. A plan is a table of runs, "so many pieces of
this length, from this rank on, go to that many sequences in turn", and each piece finds its
place by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import store
from marketlens.llm.tokens import load, word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_texts(definition: str, capacity: int, end: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Tokenise (doc_id, text), append ``end`` and cut what is longer than ``capacity``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, tail, width = word_ids(definition), end.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.of(text) + tail
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


class Plan:
    """Places for pieces of counted lengths in as few sequences as the method finds."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 256, small: int = 4) -> None:
        self.capacity, self.sequences = capacity, 0
        self.rank: dict[int, int] = defaultdict(int)
        self.placed: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
        large = sorted(((x, n) for x, n in counts.items() if x > capacity // small), reverse=True)
        self.fill_configurations(self.grouped(large, groups))
        for length in sorted((x for x in counts if x <= capacity // small), reverse=True):
            self.best_fit(length, counts[length])

    @staticmethod
    def grouped(lengths: list[tuple[int, int]], groups: int) -> list[tuple[int, list[list[int]]]]:
        """(rounded length, its [length, count] in falling order) for groups of equal cardinality."""
        share = -(-sum(n for _, n in lengths) // groups)
        found, room = [], 0
        for length, n in lengths:
            while n:
                if not room:
                    found.append((length, []))
                    room = share
                taken = min(n, room)
                found[-1][1].append([length, taken])
                n, room = n - taken, room - taken
        return found

    def fill_configurations(self, groups: list[tuple[int, list[list[int]]]]) -> None:
        """Take the fullest configuration that has the longest size left, as often as counts allow, until all is placed."""
        left = [sum(n for _, n in members) for _, members in groups]
        for first in range(len(groups)):
            while left[first]:
                uses = self.fullest([size for size, _ in groups], left, first)
                times = min(left[g] // n for g, n in uses.items())
                runs = [(self.sequences, times, self.capacity)]
                self.sequences += times
                for g in (g for g, n in uses.items() for _ in range(n)):
                    runs = self.substitute(runs, groups[g][1])
                    left[g] -= times
                for start, n, free in runs:
                    self.room[free].append((start, n))

    def fullest(self, sizes: list[int], left: list[int], first: int) -> dict[int, int]:
        """Uses of each size in the fullest sequence with at least one of ``first``, by sums kept as bits of an integer."""
        free, steps = self.capacity - sizes[first], []
        sums, limit = 1, (1 << free + 1) - 1
        for g in range(first, len(sizes)):
            for _ in range(min(left[g] - (g == first), free // sizes[g])):
                steps.append((g, sums))
                sums |= sums << sizes[g] & limit
        total, uses = sums.bit_length() - 1, defaultdict(int, {first: 1})
        for g, before in reversed(steps):
            if not before >> total & 1:
                uses[g] += 1
                total -= sizes[g]
        return uses

    def substitute(self, runs: list[tuple[int, int, int]], members: list[list[int]]) -> list[tuple[int, int, int]]:
        """Put the next actual pieces of a group into the sequences of ``runs``, one in each."""
        after = []
        for start, n, free in runs:
            while n:
                length, there = members[0]
                taken = min(n, there)
                self.place(length, start, taken, free)
                after.append((start, taken, free - length))
                start, n = start + taken, n - taken
                members[0][1] -= taken
                if not members[0][1]:
                    members.pop(0)
        return after

    def place(self, length: int, start: int, n: int, free: int) -> None:
        self.placed.append((length, self.rank[length], start, self.capacity - free))
        self.rank[length] += n

    def best_fit(self, length: int, n: int) -> None:
        """Put ``n`` pieces where the least room is left that holds them, opening sequences when there is none."""
        while n:
            free = min((f for f, runs in self.room.items() if f >= length and runs), default=None)
            if free is None:
                opened = -(-n // (self.capacity // length))
                self.room[self.capacity].append((self.sequences, opened))
                self.sequences += opened
                continue
            start, there = self.room[free].pop()
            taken = min(n, there)
            self.place(length, start, taken, free)
            self.room[free - length].append((start, taken))
            if taken < there:
                self.room[free].append((start + taken, there - taken))
            n -= taken

    def lookup(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks among their lengths."""
        table = np.array(sorted(self.placed), dtype=np.int64).reshape(-1, 4)
        at = np.searchsorted(table[:, 0] << 48 | table[:, 1], length << 48 | rank, "right") - 1
        return table[at, 2] + rank - table[at, 1], table[at, 3]


def ranked(pieces: DataFrame, per_group: int = 200_000) -> DataFrame:
    """``pieces`` with each one's rank from 0 among those of its length.

    A length that many pieces have is ranked in parts, whose sizes then shift the ranks.
    """
    parts = -(-pieces.count() // per_group) or 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return pieces.withColumn("own", own).join(sizes, ["length", "part"]).withColumn("rank", F.col("before") + F.col("own") - 1).drop("part", "own", "before")


def pack_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048, end: int = 0) -> DataFrame:
    """Pieces of all texts with the sequence and offset where each lies.

    ``tokenizer`` is a path. Every text gets the id ``end`` appended; a null or empty one is
    that id alone. Only texts longer than ``capacity`` are cut. Rows with equal keys are packed one
    by one. Returns doc_id (``key`` as a long), piece, start, length, ids_crc32, sequence_id and offset.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = store(texts.mapInPandas(cut_texts(load(tokenizer), capacity, end), PIECES))
    plan = Plan({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = plan.lookup(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    columns = [name.split()[0] for name in PIECES.split(", ")]
    return ranked(pieces).select(*columns, "rank").mapInPandas(put, f"{PIECES}, sequence_id long, offset long")
