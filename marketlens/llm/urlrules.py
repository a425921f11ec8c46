"""URL filters: host rules first, then pattern rules found through their rarest token.

Pattern rules use the syntax of public filter lists: ``*`` stands for any characters,
``^`` for a separator or the end, ``|`` at either end anchors the pattern, and ``||`` ties its
beginning to that of a word in the host, after a dot or hyphen. Each rule is
filed under the rarest of the whole words that any matching URL must hold. A URL's words
then fetch the few rules that can match it, and only those run as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import ascii_lower, with_columns

RULE_SCHEMA = "rule string, verdict string"

#: Domain rules: the longest that fits a URL's host and path decides.
HOST_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Words in the names of hosts that sell, spam, gamble or show adult content.
BLOCKED_HOSTS = """
    ads adserver adult affiliate banner bet bets betting bingo bonus casino clicks dating escort gamble gambling jackpot
    loans lottery nude payday pharmacy pills poker porn pornstar replica sex slots spam sportsbook track tracker tracking
    viagra webcams xxx
""".split()
#: Pages that carry no text of their own: advertising, accounts, shops and search results.
PATTERN_RULES = [(pattern, "block") for pattern in (
    "^ads^", "^adserver^", "^doubleclick^", "^banner^*^click^", "^login^", "^signin^", "^logout^", "^register^", "^cart^", "^checkout^",
    "^wp-admin^", "^cgi-bin^", "^search^q=", "^sessionid=", "^print=1^", "|ftp:",
    *[f"||{word}{end}" for word in BLOCKED_HOSTS for end in ".-"])]

SEPARATOR = r"(?:[^a-z0-9_.%-]|$)"
HOST_WORD = r"^[^:/?#]*://(?:[^/?#]*[.-])?"


def read_filter_list(spark: SparkSession, path: str) -> DataFrame:
    """The pattern rules of a filter-list file: one a line, ``@@`` before those that allow, ``!`` before comments."""
    line = F.trim("value")
    allows = line.startswith("@@")
    return spark.read.text(path).where((line != "") & ~line.startswith("!") & ~line.startswith("[")).select(
        F.when(allows, F.substr(line, F.lit(3))).otherwise(line).alias("rule"), F.when(allows, "allow").otherwise("block").alias("verdict"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty where it is null or has no ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, shape, n), F.lit(""))
    return ascii_lower(part(1)), part(2)


def pattern_regex(rule: Column) -> Column:
    """The regular expression of a pattern rule, for lower-cased URLs."""
    text = F.lower(rule)
    body = F.regexp_replace(F.regexp_replace(text, r"^\|+", ""), r"\|$", "")
    body = F.regexp_replace(body, r"([\\.+?$(){}\[\]|])", r"\\$1")
    body = F.replace(F.replace(body, F.lit("^"), F.lit(SEPARATOR)), F.lit("*"), F.lit(".*?"))
    return F.concat(F.lit("(?s)"), F.when(text.startswith("||"), HOST_WORD).when(text.startswith("|"), "^").otherwise(""), body,
                    F.when(F.length(text).__gt__(1) & text.endswith("|"), "$").otherwise(""))


def whole_words(rule: Column) -> Column:
    """Words of a pattern that stand whole in every URL it matches (none next to ``*`` or an open end)."""
    text = F.lower(rule)
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?:^\||[^a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])"), 1))


def url_words(url: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(url), "[^a-z0-9]+"), lambda word: word != ""))


def host_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of the longest rule that fits each URL; others have no row.

    ``urls`` has distinct ``url``, ``host`` and ``path``. A rule such as ``example.net/en/``
    fits its host, all subdomains and every path that begins with ``/en/``.
    """
    rules = rules.select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("rule_host"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("rule_path"),
    ).where("rule is not null")
    deepest = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 0
    ends = [F.substring_index("host", ".", -labels) for labels in range(1, deepest + 1)]
    if not ends:
        return urls.select("url", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).limit(0)
    fits = (urls.select("url", "path", F.explode(F.array_distinct(F.array(*ends))).alias("rule_host"))
            .join(rules, "rule_host").where(F.expr("startswith(path, rule_path)")))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def pattern_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, pattern, pattern_verdict) of the longest pattern rule that matches each distinct ``url``.

    Rules without a whole word are tried on every URL, as nothing narrows them.
    """
    rules = rules.where("rule is not null").select("rule", "verdict", pattern_regex(F.col("rule")).alias("regex"),
                                                   whole_words(F.col("rule")).alias("words")).distinct()
    words = urls.select("url", F.explode(F.array_append(url_words(F.col("url")), F.lit(""))).alias("word"))
    by_word = rules.select("rule", F.explode_outer("words").alias("word")).fillna("", ["word"])
    seen = words.join(by_word.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("urls"))
    rarest = (by_word.join(seen, "word", "left").groupBy("rule")
              .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word")).alias("key")).select("rule", "key.word"))
    index = rules.select("rule", "verdict", "regex").join(rarest, "rule")
    hits = words.join(index, "word").where(F.expr("lower(url) rlike regex"))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best")
    return hits.groupBy("url").agg(best).select("url", F.col("best.rule").alias("pattern"), F.col("best.verdict").alias("pattern_verdict"))


def judge_urls(pages: DataFrame, host_rules: DataFrame, pattern_rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with host, path, rule, pattern and verdict (allow or block).

    The longest fitting host rule decides (``rule``), else the longest matching pattern
    rule (``pattern``), else ``default``. Each distinct URL is judged once, however often it
    occurs. Null URLs, and URLs without ``://``, have an empty host and path; null ones get
    ``default``. Columns of ``pages`` that bear an output's name are replaced.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(url).alias("url")).where("url is not null").distinct().select("url", host.alias("host"), path.alias("path"))
    found = host_verdicts(urls, host_rules).join(pattern_verdicts(urls, pattern_rules), "url", "full_outer")
    host, path = url_parts(pages[url])
    return with_columns(pages, {
        "host": host, "path": path, "rule": found["rule"], "pattern": found["pattern"],
        "verdict": F.coalesce(found["verdict"], found["pattern_verdict"], F.lit(default)),
    }, pages.join(found, pages[url] == found["url"], "left"))
