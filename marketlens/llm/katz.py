"""Language-model scores by Katz backoff over words.

Counts are discounted after Good and Turing, and what the discounts free goes to unseen
words through backoff weights that make every distribution sum to one exactly. Every word
and every pair of neighbours of the training texts is counted.

Words are numbered by falling frequency, so that a number tells its word's count. Texts are
gathered in chunks, and each chunk asks once for the number of each of its words and once for
the count of each of its pairs. Pairs travel and are kept as packed, sorted blocks of numbers,
which take a fraction of the room that rows of hashes would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import store, stored

#: A word's pairs are dealt out once more for each such share of all tokens that it makes up.
LEAST_SHARE = 2**-10
#: The token after a text's last word, and before its first. No word holds white space.
END = b"\n"
#: Tokens whose texts are gathered in one chunk.
CHUNK = 1 << 21
#: Tokens whose pairs share a block of the model, and the fewest blocks.
BLOCK, BLOCKS = 1 << 23, 64
#: No pair is greater.
LAST = np.iinfo(np.int64).max
#: The bits of a pair that number its second word.
NOW = (1 << 32) - 1
#: Counts above this one are not discounted.
RELIABLE = 5


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case, and `END`."""
    return [*(text or "").encode().lower().split(), END]


def key_of(token: bytes) -> int:
    """A token's 64-bit hash, signed as Spark's longs are."""
    digest = xxhash.xxh64_intdigest(token)
    return digest - (digest >> 63 << 64)


class Places(dict):
    """Numbers tokens in the order in which they are first met."""

    def __missing__(self, token: bytes) -> int:
        self[token] = place = len(self)
        return place


def pair_keys(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each pair of tokens, from theirs."""
    bits = before.view(np.uint64)
    return (bits << np.uint64(17) | bits >> np.uint64(47)).view(np.int64) ^ now


def pair_key(before: Column, now: Column) -> Column:
    """`pair_keys` of columns."""
    return F.shiftleft(before, 17).bitwiseOR(F.shiftrightunsigned(before, 47)).bitwiseXOR(now)


def pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next, so that equal bytes stand together."""
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(chunk, names, sizes, words, n, places): texts as places in the list of their chunk's different words."""
    words, names, texts, size, chunk = Places(), [], [], 0, None

    def gathered() -> pd.DataFrame:
        places = np.concatenate(texts)
        n = np.bincount(places)
        order = np.argsort(-n, kind="stable")  # frequent words get small places, which pack well
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return pd.DataFrame({
            "chunk": [chunk], "names": [names], "sizes": [[len(x) for x in texts]],
            "words": [np.fromiter(map(key_of, words), dtype=np.int64)[order]], "n": [n[order]], "places": [pack(place[places])]})

    for batch in batches:
        for row, name, text in zip(batch["row"], batch["name"], batch["text"], strict=True):
            chunk = row if chunk is None else chunk
            names.append(name)
            texts.append(np.fromiter(map(words.__getitem__, tokens(text)), dtype=np.int64))
            size += len(texts[-1])
            if size >= CHUNK:
                yield gathered()
                words, names, texts, size, chunk = Places(), [], [], 0, None
    if texts:
        yield gathered()


def chunks(texts: Column, names: Column, docs: DataFrame) -> DataFrame:
    rows = docs.select(F.monotonically_increasing_id().alias("row"), names.cast("string").alias("name"), texts.alias("text"))
    return rows.mapInPandas(gather, "chunk long, names array<string>, sizes array<long>, words array<long>, n array<long>, places binary")


def discounts(having: dict[int, int]) -> np.ndarray:
    """Katz's factor for each count from 0 to `RELIABLE` + 1, from how many types have each count.

    Where the numbers are too few to give factors between 0 and 1, half a count is taken off instead.
    """
    found = np.ones(RELIABLE + 2)
    beyond = (RELIABLE + 1) * having.get(RELIABLE + 1, 0) / max(having.get(1, 0), 1)
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * having.get(r + 1, 0) / (r * max(having.get(r, 0), 1))
        factor = (turing - beyond) / (1 - beyond) if beyond < 1 else 0
        found[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return found


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts times their factors."""
    return n * factors[np.minimum(n, RELIABLE + 1)]


@dataclass
class Numbers:
    """What words' numbers tell. The one after the last word's stands for all unknown words."""

    first: np.ndarray  # the first number of each count, from the highest count to 0
    n: np.ndarray  # these counts
    total: int
    share: float

    def __post_init__(self) -> None:
        self.types = int(self.first[-1])
        having = dict(zip(self.n[:-1].tolist(), np.diff(self.first).tolist(), strict=True))
        self.discount = discounts(having)
        self.freed = sum(r * having.get(r, 0) * (1 - self.discount[r]) for r in range(1, RELIABLE + 1))

    def count(self, numbers: np.ndarray) -> np.ndarray:
        return self.n[np.searchsorted(self.first, numbers, side="right") - 1]

    def unigram(self, n: np.ndarray) -> np.ndarray:
        """Probability of tokens that occurred n > 0 times."""
        return discounted(n, self.discount) / (self.total + 1)

    def unseen(self) -> float:
        """Probability of any token that never occurred: what all others leave, which is never nothing."""
        return (1 + self.freed) / (self.total + 1)

    def blocks(self, pairs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The model's blocks that hold the pairs, and where each one's pairs stand.

        A word's pairs share a block, but those of frequent words are dealt to several.
        """
        before, now = (pairs >> 32).astype(np.uint64), (pairs & NOW).astype(np.uint64)
        several = (self.count(pairs >> 32) / max(self.total * self.share, 1)).astype(np.uint64) + np.uint64(1)
        mixed = before * np.uint64(0x9E3779B97F4A7C15) + (now * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)) % several * np.uint64(0x165667B19E3779F9)
        block = (mixed >> np.uint64(32)) % np.uint64(max(BLOCKS, self.total // BLOCK))
        order = np.argsort(block, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(block[order]) != 0])
        return block[order][first].astype(np.int64), np.split(order, first[1:])


@dataclass
class Katz:
    """A trained model. ``words`` has (key, number, n, share, backoff), the last two as log10 and for the word as a history."""

    numbers: Numbers
    words: DataFrame
    pairs: DataFrame  # (block, pairs, n), packed
    cut: np.ndarray  # the discounts of pairs

    @property
    def total(self) -> int:
        return self.numbers.total

    @property
    def types(self) -> int:
        return self.numbers.types

    def unigram(self, n: np.ndarray) -> np.ndarray:
        return self.numbers.unigram(n)

    def unseen(self) -> float:
        return self.numbers.unseen()

    @property
    def terms(self) -> DataFrame:
        """(key, n, value) of every token and pair.

        The values of a text's tokens and seen pairs, which are log10, add up to its score.
        """
        numbers, cut = self.numbers, self.cut

        def of_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"key": batch["key"], "n": batch["n"], "value": np.log10(numbers.unigram(batch["n"].to_numpy())) + batch["backoff"]})

        def of_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for packed, counts in zip(batch["pairs"], batch["n"], strict=True):
                    pairs, n = np.cumsum(unpack(packed)), unpack(counts)
                    own = np.log10(discounted(n, cut)) - np.log10(numbers.unigram(numbers.count(pairs & NOW)))
                    yield pd.DataFrame({"before": pairs >> 32, "now": pairs & NOW, "n": n, "own": own})

        before = self.words.select(F.col("number").alias("before"), F.col("key").alias("first"), (F.col("share") - F.col("backoff")).alias("more"))
        now = self.words.select(F.col("number").alias("now"), F.col("key").alias("second"))
        pairs = self.pairs.mapInPandas(of_pairs, "before long, now long, n long, own double").join(before, "before").join(now, "now")
        return self.words.mapInPandas(of_words, "key long, n long, value double").unionByName(
            pairs.select(pair_key(F.col("first"), F.col("second")).alias("key"), "n", (F.col("own") + F.col("more")).alias("value")))


def rank_words(texts: DataFrame) -> DataFrame:
    """(key, n, at) of every word. By falling n, ``at`` has the sorted part in its upper bits and the place there in the lower 33."""
    counts = texts.select(F.explode(F.arrays_zip("words", "n")).alias("w")).groupBy(F.col("w.words").alias("key")).agg(F.sum("w.n").alias("n"))
    return counts.repartitionByRange(F.desc("n"), "key").sortWithinPartitions(F.desc("n"), "key").withColumn("at", F.monotonically_increasing_id())


def number_words(ranked: DataFrame) -> tuple[DataFrame, Numbers]:
    """(key, n, number) of every word, by falling n."""
    part = F.shiftright("at", 33).cast("int")
    sizes = {r["part"]: r["count"] for r in ranked.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))]).tolist()
    number = F.element_at(F.array(*map(F.lit, before)), part + 1) + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    having = ranked.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    n, types = having["n"].to_numpy(dtype=np.int64), having["count"].to_numpy(dtype=np.int64)
    if types.sum() > NOW >> 1:
        raise ValueError(f"at most {NOW >> 1} different words can be numbered")
    return ranked.select("key", "n", number.cast("long").alias("number")), Numbers(np.r_[0, np.cumsum(types)], np.r_[n, 0], int((n * types).sum()), LEAST_SHARE)


def pairs_of(texts: pd.DataFrame, replies: pd.DataFrame, numbers: Numbers) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word of a chunk, and the pairs of its texts: the first word's number, then 32 bits of the second's."""
    number = np.full(texts["n_words"].iloc[0], numbers.types)
    number[replies["place"]] = replies["number"]
    now = number[unpack(texts["places"].iloc[0])]
    # Every text ends with the token that stands before the next one's first.
    return number, np.roll(now, 1) << 32 | now


def ask(numbers: Numbers) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A chunk's different pairs and their counts, by the model's block."""
    def asked(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        pairs, n = np.unique(pairs_of(texts, replies, numbers)[1], return_counts=True)
        blocks, places = numbers.blocks(pairs)
        return pd.DataFrame({"chunk": texts["chunk"].iloc[0], "block": blocks, "pairs": [pack(np.diff(pairs[at], prepend=0)) for at in places], "n": [pack(n[at]) for at in places]})

    return asked


def asked_pairs(texts: DataFrame, words: DataFrame, numbers: Numbers) -> DataFrame:
    return texts.select("chunk", F.size("words").alias("n_words"), "places").groupBy("chunk").cogroup(words.groupBy("of")).applyInPandas(ask(numbers), "chunk long, block long, pairs binary, n binary")


def asked_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """What ``words`` tells of each chunk's words, by their place in its list."""
    return texts.select(F.col("chunk").alias("of"), F.posexplode("words").alias("place", "key")).join(words, "key").drop("key")


def merge(blocks: pd.DataFrame) -> pd.DataFrame:
    """One block of all chunks' pairs, and how many have each count that discounts depend on."""
    pairs, n = np.concatenate([np.cumsum(unpack(x)) for x in blocks["pairs"]]), np.concatenate([unpack(x) for x in blocks["n"]])
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    n = np.add.reduceat(n[order], first)
    having = np.bincount(np.minimum(n, RELIABLE + 2), minlength=RELIABLE + 3)
    return pd.DataFrame({"block": blocks["block"].iloc[:1], "pairs": [pack(np.diff(pairs[first], prepend=0))], "n": [pack(n)], "having": [having]})


def sum_histories(numbers: Numbers, cut: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per block and first word: its pairs' counts, these discounted, and the probabilities of their second words alone."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed, counts in zip(batch["pairs"], batch["n"], strict=True):
                pairs, n = np.cumsum(unpack(packed)), unpack(counts)
                first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
                sums = (np.add.reduceat(x, first) for x in (n, discounted(n, cut), numbers.unigram(numbers.count(pairs & NOW))))
                yield pd.DataFrame(dict(zip(["number", "all", "given", "lower"], [pairs[first] >> 32, *sums], strict=True)))

    return summed


def train(docs: DataFrame, text: str = "text") -> Katz:
    """Fit the model to all texts of ``docs``; null and empty ones are an `END` alone."""
    with stored(chunks(F.col(text), F.lit(None), docs)) as texts, stored(rank_words(texts)) as ranked:
        words, numbers = number_words(ranked)
        blocks = asked_pairs(texts, asked_words(texts, words.select("key", "number")), numbers)
        pairs = store(blocks.groupBy("block").applyInPandas(merge, "block long, pairs binary, n binary, having array<long>"), free=True)
        cut = discounts({r["n"]: r["types"] for r in pairs.select(F.posexplode("having").alias("n", "types")).groupBy("n").agg(F.sum("types").alias("types")).collect()})
        sums = pairs.select("pairs", "n").mapInPandas(sum_histories(numbers, cut), "number long, all long, given double, lower double")
        histories = sums.groupBy("number").agg(*(F.sum(c).alias(c) for c in ("all", "given", "lower")))
        # A history never gives all it has to what has followed it.
        share = F.least(1 / F.col("all"), F.col("all") / (F.col("all") + 1) / F.col("given"))
        backoff = (1 - F.col("share") * F.col("given")) / (1 - F.col("lower"))
        words = words.join(histories.withColumn("share", share), "number").select("key", "number", "n", F.log10("share").alias("share"), F.log10(backoff).alias("backoff"))
        return Katz(numbers, store(words, free=True), pairs.select("block", "pairs", "n"), cut)


def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The model's counts of the pairs that chunks ask for, in their order."""
    pairs, n = np.array([LAST]), np.array([0])
    if len(known):
        pairs, n = np.r_[np.cumsum(unpack(known["pairs"].iloc[0])), pairs], np.r_[unpack(known["n"].iloc[0]), n]

    def count(packed: bytes) -> bytes:
        wanted = np.cumsum(unpack(packed))
        at = np.searchsorted(pairs, wanted)
        return pack(np.where(pairs[at] == wanted, n[at], 0))

    return pd.DataFrame({"of": asked["chunk"], "place": asked["block"], "counts": [count(x) for x in asked["pairs"]]})


def add_up(numbers: Numbers, cut: np.ndarray) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The scores of a chunk's texts, from what was replied on its words and, with ``counts``, on its pairs."""
    def added(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        of_words = replies["counts"].isna()
        words, counted = replies[of_words], replies[~of_words].set_index("place")["counts"]
        number, pairs = pairs_of(texts, words, numbers)
        share, backoff = np.zeros((2, len(number)))
        share[words["place"]], backoff[words["place"]] = words["share"], words["backoff"]
        pairs, at = np.unique(pairs, return_inverse=True)
        count = np.zeros(len(pairs), dtype=np.int64)
        for block, places in zip(*numbers.blocks(pairs), strict=True):
            count[places] = unpack(counted[block])
        count, now = count[at], unpack(texts["places"].iloc[0])
        before, n = np.roll(now, 1), numbers.count(number)
        alone = np.log10(np.where(n > 0, numbers.unigram(n), numbers.unseen()))
        value = np.where(count > 0, np.log10(discounted(np.maximum(count, 1), cut)) + share[before], backoff[before] + alone[now])
        sizes = texts["sizes"].iloc[0]
        sums = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
        base = sums(np.log10(n + 1)[now]) - sizes * np.log10(float(numbers.total + numbers.types + 1))
        return pd.DataFrame({"name": texts["names"].iloc[0], "n_tokens": sizes, "n_known": sums((n > 0)[now].astype(np.int64)), "base_score": base, "score": sums(value)})

    return added


def score(docs: DataFrame, model: Katz, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_tokens, n_known, base_score, score) of every text.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of add-one
    unigrams with one unseen type. Rows with equal or null keys get a score each.
    """
    texts = store(chunks(F.col(text), F.col(key), docs), free=True)
    words = store(asked_words(texts, model.words.select("key", "number", "share", "backoff")), free=True)
    # Where far more texts are scored than were learnt from, each block is asked in several copies.
    size = texts.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    copies = 1 + size // max(2 * model.total, BLOCKS * BLOCK)
    asked = asked_pairs(texts, words.select("of", "place", "number"), model.numbers).drop("n").withColumn("copy", F.pmod(F.hash("chunk"), F.lit(copies)).cast("long"))
    known = model.pairs.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    counted = store(asked.groupBy("block", "copy").cogroup(known.groupBy("block", "copy")).applyInPandas(answer, "of long, place int, counts binary"), free=True)
    replies = words.unionByName(counted, allowMissingColumns=True).withColumn("number", F.coalesce("number", F.lit(0)))
    scores = texts.select("chunk", "names", "sizes", F.size("words").alias("n_words"), "places").groupBy("chunk").cogroup(replies.groupBy("of")).applyInPandas(
        add_up(model.numbers, model.cut), "name string, n_tokens long, n_known long, base_score double, score double")
    return scores.select(F.col("name").cast(docs.schema[key].dataType).alias(key), "n_tokens", "n_known", "base_score", "score")
