"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is exact. Components are scaled to integers, and dot products with the
codebook are matrix products of limbs: pieces of the integers so short that every sum stays
below 2^53 and float64 BLAS cannot round it. Results therefore do not depend on how rows
are dealt out, and equal distances are seen as equal.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlens.llm.tables import store

#: Distances below this are exact in 64-bit integers.
LARGEST_DISTANCE = 2**62


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """``numbers`` as floats of ``bits`` bits each, least significant first; the last carries the sign."""
    pieces = []
    while numbers.size and (numbers.min() < -(1 << bits) or numbers.max() >= 1 << bits):
        pieces.append((numbers & ((1 << bits) - 1)).astype("float64"))
        numbers = numbers >> bits
    return [*pieces, numbers.astype("float64")]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integers, exact as long as the result fits them."""
    bits = (53 - max(1, a.shape[-1]).bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), "int64")
    for i, left in enumerate(limbs(a, bits)):
        for j, right in enumerate(limbs(b, bits)):
            total += (left @ right).astype("int64") << bits * (i + j)
    return total


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of each row's nearest row in ``codebook``; ties go to the lower index."""
    reach = int(max(abs(parts).max(initial=0), abs(codebook).max(initial=0)))
    if 4 * reach * reach * max(1, parts.shape[1]) >= LARGEST_DISTANCE:
        raise ValueError(f"components up to {reach} give distances beyond 64-bit integers; scale the vectors down")
    distances = (codebook * codebook).sum(axis=1) - 2 * exact_product(parts, codebook.T)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(parts)), best] + (parts * parts).sum(axis=1)


def to_integers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of integers floor(scale * x)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("float64")
    return np.floor(flat * scale).astype("int64").reshape(len(vectors), width)


def sums_of_entries(codebooks: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: for each part's codebook entry the number and the component sums of the parts nearest to it."""
    n_parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * size, width), "int64")
        counts = np.zeros(n_parts * size, "int64")
        for batch in batches:
            rows = to_integers(batch.column(0), n_parts * width, scale)
            for p in range(n_parts):
                part = rows[:, p * width:(p + 1) * width]
                at = nearest_entries(part, codebooks[p])[0] + p * size
                np.add.at(sums, at, part)
                counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        values = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype="int32") * width, sums[used].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), values], names=["entry", "n", "sums"])

    return run


def codes_of_vectors(codebooks: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the first column of each batch, the vectors, by codes and their errors."""
    n_parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_integers(batch.column(0), n_parts * width, scale)
            found = [nearest_entries(rows[:, p * width:(p + 1) * width], codebooks[p]) for p in range(n_parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype("uint8")
            errors = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(errors, pa.int64()), *batch.columns[1:]],
                names=["code", "error", *batch.schema.names[1:]])

    return run


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def aligned(vectors: DataFrame, vector: str, parts: int) -> tuple[DataFrame, int]:
    """(usable rows with ``_vector`` first, components per part): vectors end in zeros until all parts are equally long."""
    kept = vectors.where(usable(F.col(vector)))
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, math.ceil(longest / parts))
    doubles = F.col(vector).cast("array<double>")
    missing = F.lit(width * parts) - F.size(vector)
    padded = F.when(missing == 0, doubles).otherwise(F.concat(doubles, F.array_repeat(F.lit(0.0), missing)))
    return kept.select(padded.alias("_vector"), *[F.col(f"`{c}`") for c in kept.columns if c.lower() != vector.lower()]), width


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64,
                  rounds: int = 2, scale: int = 256) -> np.ndarray:
    """Codebooks [part, entry, component], started from the ``entries`` vectors with the smallest ``key``.

    Each round deals every part of every vector to its nearest entry and replaces entries by
    the means of their parts, rounded down; an entry without parts stays. Null keys come last
    and equal keys are ordered by their vectors. With fewer vectors there are fewer entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, for 1 to 256 entries")
    rows, width = aligned(vectors, vector, parts)
    first = rows.orderBy(F.col(key).asc_nulls_last(), "_vector").select("_vector").limit(entries).toArrow()["_vector"].combine_chunks()
    codebooks = np.ascontiguousarray(to_integers(first, width * parts, scale).reshape(-1, parts, width).transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        sums = rows.select("_vector").mapInArrow(sums_of_entries(codebooks, scale), "entry long, n long, sums array<long>")
        totals = sums.select("entry", "n", F.posexplode("sums").alias("position", "value")).groupBy("entry", "position").agg(
            F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
        flat = codebooks.reshape(-1, width)
        for row in totals.collect():
            flat[row["entry"], row["position"]] = int(row["total"]) // row["n"]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """``vectors`` with a ``code`` in place of each vector, its ``error`` and ``label_error``.

    A code has two hex digits per part. ``error`` is the squared distance between a vector and
    what its code stands for, in scaled integers; ``label_error`` sums it over equal labels,
    nulls together. Vectors that are null or hold null or non-finite components are left out;
    shorter vectors count as ending in zeros. Columns that bear a new one's name are replaced.
    """
    rows, _ = aligned(vectors, vector, len(codebooks))
    rows = rows.select("_vector", *[F.col(f"`{c}`") for c in rows.columns[1:] if c.lower() not in ("code", "error", "label_error")])
    schema = StructType([StructField("code", StringType()), StructField("error", LongType()), *rows.schema.fields[1:]])
    coded = store(rows.mapInArrow(codes_of_vectors(codebooks, scale), schema))
    totals = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    others = [coded[f"`{c}`"] for c in coded.columns[2:]]
    return coded.join(totals, coded[label].eqNullSafe(totals["_label"])).select(*others, "code", "error", "label_error")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as comma-joined decimals, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
