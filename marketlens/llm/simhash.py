"""SimHash near-duplicates, found through Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The binary Golay code
covers all 23-bit words with balls of radius three around 4,096 codewords, so a segment
decodes to a codeword, and it and the segments one bit away decode to a handful. Two
fingerprints that differ in three bits or fewer have two segments with at most one error
each; the codewords of one are then among those of the other. Fingerprints meet under each
such pair of codewords, and their distance is checked there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import store

MAX_BITS = 3
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the [23, 12] Golay code.
GENERATOR = 0b101011100011
#: Shingles hashed before their bits are counted.
CHUNK = 1 << 20


def remainder(words: np.ndarray) -> np.ndarray:
    """23-bit words modulo the generator polynomial."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ GENERATOR << (bit - 11), words)
    return words


def error_patterns() -> np.ndarray:
    """The error of at most three bits that leaves each remainder; the code is perfect, so there is exactly one."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, dtype=np.int64)
    table[remainder(errors)] = errors
    return table


ERRORS = error_patterns()
#: Remainders of the low 12 and the high 11 bits; that of a word is their exclusive or.
LOW, HIGH = remainder(np.arange(1 << 12)), remainder(np.arange(1 << 11) << 12)


def decode(words: np.ndarray) -> np.ndarray:
    """The index, 0 to 4,095, of the codeword nearest each 23-bit word."""
    return (words ^ ERRORS[LOW[words & 0xFFF] ^ HIGH[words >> 12]]) >> 11


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included: each bit is set if most shingles' hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts, ends = [0, *ends][:n], [end - 1 for end in ends[min(shingle, len(words)) - 1:]]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at:at + CHUNK], ends[at:at + CHUNK], strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8").view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            ones[8 * byte:8 * byte + 8] += np.bincount(hashes[:, byte], minlength=256) @ BITS_OF_BYTE
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """`fingerprint` of a column, as a signed long with the same bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], dtype=np.uint64).view(np.int64))
    return of(text)


def codewords(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, codeword) for each different codeword that a row's segment or one a bit away decodes to."""
    flips = np.r_[0, 1 << np.arange(width)]
    found = np.sort(decode(segment[:, None] ^ flips), axis=1)
    new = np.c_[np.ones(len(found), dtype=bool), found[:, 1:] != found[:, :-1]]
    row, column = np.nonzero(new)
    return row, found[row, column]


def fuzzy_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, print) for every pair of segments and every pair of their codewords."""
    for batch in batches:
        prints = batch["print"].to_numpy()
        parts = [codewords((prints >> at) & ((1 << width) - 1), width) for at, width in SEGMENTS]
        for pair, (a, b) in enumerate(combinations(parts, 2)):
            left, right = pd.DataFrame({"row": a[0], "a": a[1]}), pd.DataFrame({"row": b[0], "b": b[1]})
            both = left.merge(right, on="row")
            yield pd.DataFrame({"key": pair * 2**24 + both["a"] * 2**12 + both["b"], "print": prints[both["row"]]})


def near(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS


def forest(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join up everything linked in one bucket, fewer than it has members.

    Whatever is near a member is taken out at once, so a dense family of near copies costs
    a pass or two, not all its pairs.
    """
    left = np.unique(prints)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = near(left, at)
            if close.any():
                yield np.full(close.sum(), at), left[close]
                reached.extend(left[close])
                left = left[~close]


def bucket_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (a, b) within the buckets of a stream of (key, print) sorted by key.

    A bucket that spans batches is held until it ends; it has 8 bytes for each of its
    different fingerprints.
    """
    held_key, held = None, []

    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pd.DataFrame]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        pairs = pairs[near(prints[pairs], prints[pairs + 1])]
        found = [(prints[pairs], prints[pairs + 1])]
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            found += forest(prints[at:at + size])
        yield pd.DataFrame({"a": np.concatenate([x[0] for x in found]), "b": np.concatenate([x[1] for x in found])})

    for batch in batches:
        keys, prints = batch["key"].to_numpy(), batch["print"].to_numpy()
        if not len(keys):
            continue
        if held_key is not None and keys[0] != held_key:
            yield from links(np.full(sum(map(len, held)), held_key), np.concatenate(held))
            held = []
        last = np.searchsorted(keys, keys[-1])
        first = np.searchsorted(keys, keys[0], "right")
        if held and last:
            held.append(prints[:first])
            yield from links(np.full(sum(map(len, held)), held_key), np.concatenate(held))
            held = []
            yield from links(keys[first:last], prints[first:last]) if last > first else ()
        elif last:
            yield from links(keys[:last], prints[:last])
        held_key = keys[-1]
        held.append(prints[last:])
    if held:
        yield from links(np.full(sum(map(len, held)), held_key), np.concatenate(held))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, fingerprint, component_id) per row of ``docs``.

    Texts whose fingerprints differ in at most three bits are linked; component_id is the
    least key that links reach, the row's own included. Texts are lower-cased (A-Z) and cut
    into word shingles; one shorter than a shingle counts whole. Null, empty and blank texts have
    the fingerprint zero and are linked like any other. Each different fingerprint is
    compared once, however many documents share it.
    """
    rows = store(docs.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle).alias("print")))
    prints = rows.groupBy("print").agg(F.min("key").alias("least"))
    keys = prints.select("print").mapInPandas(fuzzy_keys, "key long, print long")
    links = keys.repartition("key").sortWithinPartitions("key").mapInPandas(bucket_links, "a long, b long")
    parts = connected_components(links)
    named = prints.join(parts, prints["print"] == parts["node"], "left").select("print", "least", F.coalesce("component", "print").alias("component"))
    named = store(named)
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.join(least, "component").select("print", "component_id")
    return rows.join(found, "print").select(F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
