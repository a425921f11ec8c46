"""Language identification of whole texts, down to spans of mixed ones.

The script of a word narrows the languages it can be in. Each of these scores the word by
its letter trigrams, and the Viterbi algorithm finds the labelling of all words with the best
sum of scores, less a penalty for every switch of language.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Hashed trigrams per language, and scripts.
BUCKETS = 1 << 16
#: First code points of blocks whose letters tell scripts apart; a script runs up to the next one.
SCRIPT_STARTS = [0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xA00, 0xB80, 0xE00, 0x10A0, 0x1100,
                 0x1200, 0x1E00, 0x1F00, 0x2E80, 0x3040, 0x3100, 0xAC00, 0xD7B0]
#: Greek and Latin letters with more marks lie in blocks apart from the first ones.
SCRIPT_OF = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 0, 1, 15, 16, 15, 13, 17])
SCRIPTS = int(SCRIPT_OF.max()) + 1
#: Loss for a change of language, in natural logarithms.
SWITCH = 12.0
#: A script is a language's own if it writes at least this share of the language's words.
LEAST_SHARE = 0.001


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all letters; where each word's begin; each word's script; its first character's place."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = np.r_[False, letters()[points], False]
    starts = np.flatnonzero(is_letter[1:-1] & ~is_letter[:-2])
    if not len(starts):
        return starts, starts, starts, starts
    points = np.where(is_letter[1:-1], points | 0x20 * (points < 0x80), 32).astype(np.uint64)
    around = np.r_[np.uint64(32), points, np.uint64(32)]
    grams = (around[:-2] * np.uint64(0x9E3779B1) + around[1:-1] * np.uint64(0x85EBCA77) + around[2:] * np.uint64(0xC2B2AE3D)) >> np.uint64(7)
    at = np.flatnonzero(is_letter[1:-1])
    script = SCRIPT_OF[np.searchsorted(SCRIPT_STARTS, points[starts], "right") - 1]
    return (grams[at] % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(at, starts), script, starts


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, kind, bucket, n): trigrams (kind 0) and words by script (kind 1) of (lang, text) rows, summed per task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            grams, _, script, _ = words(text)
            total = sums.setdefault(lang, np.zeros(BUCKETS + SCRIPTS, dtype=np.int64))
            total[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
            total[BUCKETS:] += np.bincount(script, minlength=SCRIPTS)
    for lang, total in sums.items():
        at = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})


class Model:
    """Log probabilities of trigram buckets, and the scripts of each language."""

    def __init__(self, counts: pd.DataFrame) -> None:
        self.langs = sorted(counts["lang"].unique())
        table = np.zeros((BUCKETS + SCRIPTS, len(self.langs)))
        table[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(self.langs)})] = counts["n"]
        grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
        self.log = np.log(grams / grams.sum(axis=0)).astype(np.float32) if self.langs else grams
        allowed = scripts >= np.maximum(LEAST_SHARE * scripts.sum(axis=0), 1)
        # A script that no language owns leaves them all as candidates.
        self.barred = np.where(allowed | ~allowed.any(axis=1, keepdims=True), 0, -1e6).astype(np.float32)

    def label(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's language by number, its scores, and where it begins."""
        grams, begins, script, starts = words(text)
        if not len(starts) or not self.langs:
            return np.zeros(0, dtype=np.int64), np.zeros((0, len(self.langs))), starts
        scores = np.add.reduceat(self.log[grams], begins, axis=0).astype(np.float64) + self.barred[script]
        return viterbi(scores), scores, starts


def viterbi(scores: np.ndarray) -> np.ndarray:
    """The labels of the rows with the largest sum of scores less `SWITCH` per change."""
    totals = scores.sum(axis=0)
    best = int(totals.argmax())
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], axis=0)])
    first, last = gains.max(), (gains[-1] - gains.min(axis=0)).max()
    # Labels with s switches gain at most ``first`` and ``last`` at the ends and s - 1 times what
    # any stretch gains. When that never makes up for the switches, one label throughout is best.
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= SWITCH and first + last <= SWITCH:
        return np.full(len(scores), best)
    value, came = scores[0], np.empty(scores.shape, dtype=np.int64)
    stay = np.arange(scores.shape[1])
    for step in range(1, len(scores)):
        top = value.argmax()
        switched = value[top] - SWITCH > value
        came[step] = np.where(switched, top, stay)
        value = np.where(switched, value[top] - SWITCH, value) + scores[step]
    labels = np.empty(len(scores), dtype=np.int64)
    labels[-1] = value.argmax()
    for step in range(len(scores) - 1, 0, -1):
        labels[step - 1] = came[step, labels[step]]
    return labels


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """A model of every language in ``docs``, from all its texts; rows with a null text or language are left out.

    What reaches the driver is one count per language and bucket, whatever the input's size.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    counts = rows.mapInPandas(count_grams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    return Model(counts.toPandas())


def identify(model: Model) -> Callable[[Column], Column]:
    """A function of a text column: struct of lang, score and spans.

    ``lang`` is the language of most words, `UNKNOWN` if a text is null or has no letter;
    ``score`` the share of words in it. ``spans`` lists (start, lang) for each stretch of one
    language, start in characters.
    """
    @F.pandas_udf("lang string, score double, spans array<struct<start: int, lang: string>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            labels, _, starts = model.label(text or "")
            if not len(labels):
                rows.append((UNKNOWN, 0.0, []))
                continue
            counts = np.bincount(labels)
            changes = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
            spans = [{"start": int(starts[i]), "lang": model.langs[labels[i]]} for i in changes]
            rows.append((model.langs[counts.argmax()], counts.max() / len(labels), spans))
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])
    return of
