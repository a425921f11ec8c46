"""Line dedup: lines that many documents share stay in one document only.

Hashes of lines are dealt out by range and sorted within each range by document, so that a
stream over each range meets a line's documents in order and can tell the first from the
rest. What comes back is not text but one compressed bitmap per document that lost lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from marketlens.llm.tables import BLANK, ascii_lower, store, with_columns

ROW = "h long, doc long, version long, line int, docs long"


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANK)))


def later_lines(min_docs: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A stream over one range of (h, doc, version, line), sorted by h and falling doc, that yields lines to drop.

    The rows of one hash are a run. Inside the range a run is settled at once: with
    ``min_docs`` documents, all lines but those of the first document go. The first and the
    last run may go on in the neighbouring ranges. Their open rows are yielded with their h,
    and so is a row with the run's first document and number of documents.
    """
    def rows(part: pd.DataFrame, is_open: bool) -> pd.DataFrame:
        return part.assign(h=part["h"].astype("Int64") if is_open else pd.array([pd.NA] * len(part), "Int64"), docs=pd.array([pd.NA] * len(part), "Int64"))

    def end(run: dict) -> pd.DataFrame:
        return pd.DataFrame({"h": [run["h"]], "doc": [run["first"]], "version": [0], "line": [-1], "docs": [run["docs"]]})

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = None
        for batch in batches:
            if batch.empty:
                continue
            h, doc = batch["h"].to_numpy(), batch["doc"].to_numpy()
            starts = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
            begins = np.r_[True, (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])]
            if len(starts) > 2:
                sizes = np.diff(np.r_[starts, len(h)])
                docs = np.repeat(np.add.reduceat(begins.astype("int64"), starts), sizes)
                gone = (docs >= min_docs) & (doc != np.repeat(doc[starts], sizes))
                gone[:starts[1]] = gone[starts[-1]:] = False
                yield rows(batch[gone], False)
            for start in dict.fromkeys((starts[0], starts[-1])):
                part = batch[start:starts[1]] if start == 0 and len(starts) > 1 else batch[start:]
                if run is None or run["h"] != h[start]:
                    if run is not None and run["opens"]:
                        yield end(run)
                    run = {"h": h[start], "first": doc[start], "last": None, "docs": 0, "opens": run is None, "waiting": []}
                run["docs"] += int(begins[start:start + len(part)].sum()) - int(run["last"] == doc[start])
                run["last"] = part["doc"].iat[-1]
                if run["opens"]:
                    yield rows(part, True)
                    continue
                run["waiting"].append(part[part["doc"] != run["first"]])
                if run["docs"] >= min_docs:
                    yield from (rows(x, False) for x in run["waiting"])
                    run["waiting"] = []
        if run is not None:
            yield from (rows(x, True) for x in run["waiting"])
            yield end(run)

    return stream


@F.pandas_udf(BinaryType())
def bitmap(dropped: pd.Series) -> pd.Series:
    """One bit per line up to the last dropped one, set if the line stays; deflated."""
    def pack(lines: np.ndarray) -> bytes:
        bits = np.ones(-(-(int(lines.max()) + 1) // 8) * 8, dtype=bool)
        bits[lines] = False
        return zlib.compress(np.packbits(bits).tobytes())
    return dropped.map(pack)


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of each text whose bit is set, and all beyond the bitmap; null without a bitmap."""
    def apply(value: str | None, bits: bytes | None) -> str | None:
        if value is None or bits is None:
            return None
        lines = value.split("\n")
        flags = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))[:len(lines)]
        return "\n".join([line for line, flag in zip(lines, flags, strict=False) if flag] + lines[len(flags):])
    return pd.Series([apply(*pair) for pair in zip(text, keep, strict=True)], dtype=object)


def version(text: Column) -> Column:
    """Tells rows apart that share a document id but not a text."""
    return F.xxhash64(text)


def line_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc, version, keep, n_dropped) for each document that loses lines.

    Lines whose key (see `line_key`) has ``min_chars`` characters and occurs in ``min_docs``
    documents stay in the one with the largest id only, there in all their places. Rows with
    equal ids count as one document. Rows with a null id keep their lines and don't count.
    """
    lines = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), version(F.col(text)).alias("version"), F.posexplode(F.split(text, "\n")).alias("line", "value"))
    lines = lines.select("doc", "version", "line", line_key(F.col("value")).alias("key")).where(F.length("key") >= min_chars)
    lines = store(lines.select(F.xxhash64("key").alias("h"), "doc", "version", "line"))
    order = [F.col("h"), F.col("doc").desc()]
    found = store(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(later_lines(min_docs), ROW))
    # At most two runs per range are open, so their totals are small whatever the input.
    totals = found.where("docs is not null").groupBy("h").agg(F.sum("docs").alias("all"), F.max("doc").alias("first")).where(F.col("all") >= min_docs)
    opened = found.where("h is not null and docs is null").join(F.broadcast(totals), "h").where("doc != first")
    dropped = found.where("h is null").select("doc", "version", "line").unionByName(opened.select("doc", "version", "line"))
    return dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines")).select(
        "doc", "version", bitmap("lines").alias("keep"), F.size("lines").cast("long").alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with its texts reduced as `line_bitmaps` says, and ``n_dropped``. A null text stays null."""
    marks = line_bitmaps(docs, key, text, min_chars, min_docs)
    rows = docs.join(marks, (docs[key].cast("long") == marks["doc"]) & (version(docs[text]) == marks["version"]), "left")
    shorter = kept_lines(F.when(marks["keep"].isNotNull(), docs[text]), marks["keep"])
    reduced = with_columns(docs, {"_shorter": shorter, "n_dropped": F.coalesce(marks["n_dropped"], F.lit(0))}, rows)
    return reduced.select(*[F.coalesce("_shorter", text).alias(c) if c == text else F.col(f"`{c}`") for c in reduced.columns if c != "_shorter"])
