"""Quality rules: plain text statistics, and outliers among them by a robust fit.

For each language and source, the minimum-covariance-determinant method finds the half of
the documents whose statistics lie closest together, and from them a centre and spread that
junk cannot pull. Documents that lie too many of these spreads away are rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import BLANK, store

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8
#: The cell of all documents; others are named by JSON arrays that aren't empty.
ALL = "[]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; none if it is null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, f"[{BLANK}]+")))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text.

    A window's hash is built by doubling: from those of words to those of 2, 4 and 8 words.
    """
    def doubled(span: int) -> Callable[[Column], Column]:
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + span)))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for span in (1, 2, 4):
        hashes = let(hashes, doubled(span))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        twice = lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
        starts = F.sort_array(F.transform(let(ordered, twice), lambda x: x["i"]))
        gaps = lambda s: F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(let(starts, gaps), F.lit(0), lambda total, gap: total + gap)

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(text: Column) -> Column:
    """A struct of `STATISTICS` and the number of lines that hold a word (``n_lines``)."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BLANK)) != "")
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]"))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    counts = let(text_words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    return let(F.struct(counts.alias("w"), of_lines.alias("l")), lambda s: F.struct(
        s["w"]["n_words"].cast("long").alias("n_words"), s["w"]["word_chars"].cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), s["l"]["again"].cast("long").alias("n_dup_lines"),
        s["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"), s["l"]["n"].cast("long").alias("n_lines")))


#: The statistics the fit looks at, and the least spread of each that counts as one unit. Pseudo-words
#: of five letters keep short texts, whose shares vary by chance, from looking unusual.
FEATURES = {
    "word_length": (lambda: F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)), 0.03),
    "symbols": (lambda: F.log1p(100 * F.col("n_symbols") / (F.col("word_chars") + 50)), 0.2),
    "repeated_lines": (lambda: F.col("n_dup_lines") / (F.col("n_lines") + 5), 0.1),
    "repeated_words": (lambda: F.col("n_repeat_words") / (F.col("n_words") + 50), 0.1),
}
#: Half of a four-variate normal sample, the half nearest its centre, spreads this much less than the whole.
HALF_SPREAD = 2.11


def share_cut(rows: DataFrame, value: Column, by: list[str], share: float = 0.5) -> DataFrame:
    """Per group, the least ``value`` (to three decimals) that ``share`` of its rows don't exceed, as ``cut``.

    It works on counts of rounded values, so a group of any size is combined before the
    shuffle, and equal inputs give equal cuts.
    """
    counts = rows.groupBy(*by, F.round(value, 3).alias("cut")).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*by)
    ranked = counts.withColumn("upto", F.sum("n").over(group.orderBy("cut"))).withColumn("all", F.sum("n").over(group))
    return ranked.where(F.col("upto") >= share * F.col("all")).groupBy(*by).agg(F.min("cut").alias("cut"))


def whitening(fit: DataFrame, names: list[str]) -> DataFrame:
    """Replace the covariances ``c_i_j`` of ``fit`` by ``w_i_j``, the inverse of their Cholesky factor."""
    size = range(len(names))
    factor = lambda i, j: F.col(f"l_{i}_{j}")
    for j in size:
        for i in size[j:]:
            rest = F.col(f"c_{i}_{j}") - reduce(lambda a, k: a + factor(i, k) * factor(j, k), range(j), F.lit(0.0))
            fit = fit.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / factor(j, j))
    for j in size:
        for i in size[j:]:
            rest = reduce(lambda a, k: a - factor(i, k) * F.col(f"w_{k}_{j}"), range(j, i), F.lit(float(i == j)))
            fit = fit.withColumn(f"w_{i}_{j}", rest / factor(i, i))
    return fit.select("cell", *[f"m_{i}" for i in size], *[f"w_{i}_{j}" for j in size for i in size[j:]])


def distance(names: list[str]) -> Column:
    """Mahalanobis distance of a row joined to its cell's fit."""
    size = range(len(names))
    parts = [reduce(lambda a, j: a + F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}")), range(i + 1), F.lit(0.0)) for i in size]
    return F.sqrt(reduce(lambda a, b: a + b * b, parts, F.lit(0.0)))


def fit_cells(rows: DataFrame, steps: int = 3) -> DataFrame:
    """Centre and whitening matrix per ``cell``, by minimum covariance determinant.

    From the medians on, each concentration step keeps the half of a cell's rows that lie
    nearest the last fit and fits mean and covariance to them, which never widens the
    covariance's determinant. Fits and cuts are written, so the planner knows how few they are
    and sends them to the rows, whatever one cell's share of these. The least spreads of `FEATURES` are added to the diagonal, so
    statistics that hardly vary don't make tiny deviations outliers.
    """
    names, size = list(FEATURES), range(len(FEATURES))
    long = rows.select("cell", F.posexplode(F.array(*names)).alias("i", "x"))
    medians = share_cut(long, F.col("x"), ["cell", "i"]).groupBy("cell").agg(
        *[F.max(F.when(F.col("i") == i, F.col("cut"))).alias(f"m_{i}") for i in size])
    floors = [floor for _, floor in FEATURES.values()]
    fit = store(medians.select("*", *[F.lit(1 / floors[i] if i == j else 0.0).alias(f"w_{i}_{j}") for j in size for i in size[j:]]))
    for _ in range(steps):
        near = rows.join(fit, "cell").select("cell", *names, distance(names).alias("d"))
        half = near.join(store(share_cut(near, F.col("d"), ["cell"])), "cell").where(F.round("d", 3) <= F.col("cut"))
        covariance = lambda i, j: HALF_SPREAD * F.covar_pop(names[i], names[j]) + (floors[i] ** 2 if i == j else 0.0)
        moments = half.groupBy("cell").agg(*[F.avg(names[i]).alias(f"m_{i}") for i in size],
                                           *[covariance(i, j).alias(f"c_{i}_{j}") for j in size for i in size[j:]])
        fit = store(whitening(moments, names))
    return fit


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source",
                  min_words: int = 20, max_repeated: int = 30, max_distance: float = 6.0, min_cell: int = 200) -> DataFrame:
    """Per row of ``docs``: ``key``, `STATISTICS`, base_failed, distance (null if that is true) and kept.

    A text fails the base rules with fewer than ``min_words`` words or over ``max_repeated``
    per cent of them in repeated windows. Others are kept unless they lie over
    ``max_distance`` spreads from their language and source. Where these have under ``min_cell`` such
    documents, the fit is over the whole language, and where that has fewer too, over all
    documents. Null languages and sources are values of their own; a null or empty text
    has no words and fails.
    """
    rows = docs.select(F.col(key).alias("key"), F.to_json(F.array(F.col(lang).cast("string"), F.col(source).cast("string"))).alias("fine"),
                       F.to_json(F.array(F.col(lang).cast("string"))).alias("coarse"), text_statistics(F.col(text)).alias("s"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = store(rows.select("key", "fine", "coarse", "s.*").withColumn("base_failed", failed)
                 .withColumns({name: feature().cast("double") for name, (feature, _) in FEATURES.items()}))
    passed = rows.where("not base_failed")
    sizes = passed.groupBy("fine", "coarse").count()
    languages = sizes.groupBy("coarse").agg(F.sum("count").alias("of_language"))
    cells = store(sizes.join(languages, "coarse").select("fine", "coarse", F.when(F.col("count") >= min_cell, F.col("fine")).when(
        F.col("of_language") >= min_cell, F.col("coarse")).otherwise(ALL).alias("cell")))
    # A document is in the fit of its source, and in the wider ones that any small source needs.
    members = cells.select("fine", F.explode(F.array("fine", "coarse", F.lit(ALL))).alias("cell")).join(cells.select("cell").distinct(), "cell", "left_semi")
    fit = fit_cells(passed.join(store(members), "fine"))
    cells = cells.select("fine", "cell")
    judged = rows.join(cells, "fine", "left").join(fit, "cell", "left").withColumn("distance", F.when(~F.col("base_failed"), distance(list(FEATURES))))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)
    return judged.select(F.col("key").alias(key), *STATISTICS, "base_failed", "distance", kept.alias("kept"))
