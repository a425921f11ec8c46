"""Links texts to tickers by company names, with one spelling error allowed.

Two phrases that differ by one character share a form: themselves or what is left when one
character is dropped. Phrases and names therefore meet in an equi-join on their forms, and
only pairs that do are compared. Each distinct phrase is looked up once, however often it occurs.

A small file of items can hold very many phrases and forms, which the planner does not foresee.
Joins of these are merge joins, so that neither side is ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.tickers import ALL_SUFFIXES, nonempty, strict_ticker

#: Shortest names that are matched as they are, and with an error.
EXACT_CHARS, MISSPELT_CHARS = 3, 6


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters and digits, in upper case."""
    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0)), F.upper)


def runs(words: Column, n: int) -> Column:
    """All runs of ``n`` neighbouring words, joined by spaces."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))


def forms(phrase: Column) -> Column:
    """The phrase and what is left of it without each of its characters."""
    dropped = F.transform(F.sequence(F.lit(1), F.length(phrase)), lambda i: F.concat(F.substr(phrase, F.lit(1), i - 1), F.substr(phrase, i + 1)))
    return F.array_distinct(F.array_append(dropped, phrase))


def n_words(phrase: Column) -> Column:
    return F.size(F.split(phrase, " "))


def link_names(texts: DataFrame, aliases: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """(``key``, ticker, is_exact) for each ticker one of whose aliases a text of ``key`` holds.

    An alias of n words is compared with every n neighbouring words. From `MISSPELT_CHARS`
    characters on, one may be inserted, dropped or replaced, unless the words are an alias
    themselves. An alias of several tickers links to all of them.
    """
    names = aliases.select(F.array_join(plain_words(F.col("alias")), " ").alias("name"), strict_ticker("ticker", ALL_SUFFIXES).alias("ticker")).where("name != ''")
    known = names.select("name").distinct()
    lengths = sorted(r[0] for r in known.select(n_words(F.col("name"))).distinct().collect()) or [1]
    words = plain_words(F.col(text))
    found = texts.select(key, F.explode(F.array_distinct(F.flatten(F.array(*[runs(words, n) for n in lengths])))).alias("phrase")).where(F.length("phrase") >= EXACT_CHARS)
    distinct = found.select("phrase").distinct()
    exact = known.where(F.length("name") >= EXACT_CHARS).select("name", F.col("name").alias("phrase"), F.lit(True).alias("is_exact"))
    wrong = distinct.join(known, distinct["phrase"] == known["name"], "left_anti")
    left = wrong.where(F.length("phrase") >= MISSPELT_CHARS - 1).select("phrase", n_words(F.col("phrase")).alias("n"), F.explode(forms(F.col("phrase"))).alias("form"))
    right = known.where(F.length("name") >= MISSPELT_CHARS).select("name", n_words(F.col("name")).alias("n"), F.explode(forms(F.col("name"))).alias("form"))
    near = left.hint("merge").join(right, ["n", "form"]).where(F.levenshtein("phrase", "name") == 1).select("name", "phrase", F.lit(False).alias("is_exact")).distinct()
    links = exact.unionByName(near).join(names.where(nonempty("ticker")), "name").groupBy("phrase", "ticker").agg(F.max("is_exact").alias("is_exact"))
    return found.hint("merge").join(links, "phrase").groupBy(key, "ticker").agg(F.max("is_exact").alias("is_exact"))


def news_from_feeds(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """News rows of raw feed items, one per ticker and story however often it was polled.

    Items without a title or a time give none. Source is the feed's host, 'rss' if it has none.
    """
    title = F.regexp_replace("title", r"^\s+|\s+$", "")
    rows = items.select("item_id", "summary", "tags", title.alias("headline"), F.coalesce("published", "updated").alias("ts"),
                        F.coalesce(F.lower(F.try_parse_url("feed_url", F.lit("HOST"))), F.lit("rss")).alias("source"),
                        F.coalesce("link", F.lit("")).alias("url")).where("headline != '' AND ts IS NOT NULL")
    tags = F.coalesce("tags", F.array().cast("array<string>"))
    texts = rows.select("item_id", F.explode(F.concat(F.array("headline", "summary"), tags)).alias("text")).where("text IS NOT NULL")
    story = ["ticker", "headline", "source", "ts", "url"]
    return rows.hint("merge").join(link_names(texts, aliases), "item_id").groupBy(*story).agg(
        F.when(F.max("is_exact"), F.lit("exact")).otherwise(F.lit("misspelt")).alias("match"))
