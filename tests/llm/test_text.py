"""The text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import katz, language, linededup, mixing, packing, quality, rangecoder, simhash, tables, tokenfile, tokens, urlrules, vptree
from marketlens.llm.components import connected_components
from marketlens.session import checkpoint_dir


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_statistics_match_brute_force(docs):
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.text_statistics(F.col("text")).alias("s")).collect()}
    for row in docs.collect():
        found, own = words(row["text"]), got[row["doc_id"]]
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        counts, again = Counter(windows), set()
        for i, window in enumerate(windows):
            again |= set(range(i, i + 8)) if counts[window] > 1 else set()
        lines = [line for line in (row["text"] or "").split("\n") if words(line)]
        assert (own["n_words"], own["word_chars"], own["n_repeat_words"]) == (len(found), sum(map(len, found)), len(again))
        assert own["n_dup_lines"] == len(lines) - len(set(lines))
        assert own["n_symbols"] == len(re.findall(r"[#*$%&|<>]", row["text"] or ""))


def test_quality_rejects_outliers_only(spark):
    rnd = random.Random(3)
    word = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    clean = [(i, " ".join(word(rnd.randint(2, 8)) for _ in range(60)), "en", "s") for i in range(300)]
    junk = [(1000 + i, " ".join(word(4) + "&&&" for _ in range(60)), "en", "s") for i in range(20)]
    short = [(2000, None, "en", "s"), (2001, "few words", None, None)]
    rows = quality.judge_quality(spark.createDataFrame(clean + junk + short, "doc_id long, text string, lang string, source string"), min_cell=100)
    assert {r["doc_id"] for r in rows.where("kept").collect()} == {row[0] for row in clean}


@pytest.mark.parametrize("n", [30, 300])
def test_quality_judges_small_sources(spark, n):
    rnd = random.Random(5)
    text = lambda end="": " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) + end for _ in range(60))
    clean = [(i, text(), "en", "large") for i in range(n)] + [(1000 + i, text(), "en", "small") for i in range(10)] + [(2000, text(), "fr", None)]
    junk = [(3000, text("&&&"), "en", "small"), (3001, text("&&&"), "fr", None), (3002, text("&&&"), None, "large")]
    rows = quality.judge_quality(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string"))
    got = {r["doc_id"]: r for r in rows.collect()}
    assert all(r["distance"] is not None for r in got.values()) and {i for i, r in got.items() if r["kept"]} == {row[0] for row in clean}


def test_lines_match_brute_force(docs):
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    where = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    for doc, text in rows.items():
        for line in (text or "").split("\n"):
            where[key(line)].add(doc)
    got = {r["doc_id"]: r for r in linededup.drop_repeated_lines(docs).collect()}
    for doc, text in rows.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 40 or len(where[key(line)]) < 5 or doc == max(where[key(line)])]
        assert got[doc]["text"] == (None if text is None else "\n".join(kept)) and got[doc]["n_dropped"] == len(lines) - len(kept)


def test_a_line_that_spans_ranges(spark):
    # One line in every document, over more ranges than it would fill, and rarer ones around it.
    line = "a line of forty characters or more that all share"
    docs = spark.createDataFrame([(i, f"{line}\n{line} {i // 3}") for i in range(400)], "doc_id long, text string")
    got = {r["doc_id"]: r["n_dropped"] for r in linededup.drop_repeated_lines(docs).collect()}
    assert got == {i: int(i < 399) for i in range(400)}


def test_fingerprints_and_links_match_brute_force(spark):
    rnd = random.Random(5)
    base = [[f"w{rnd.randrange(5000)}" for _ in range(300)] for _ in range(12)]
    texts = [None, "", "One", "one"]
    for text in base:
        texts.append(" ".join(text))
        for _ in range(5):
            changed = list(text)
            changed[rnd.randrange(300)] = "new"
            texts.append(" ".join(changed))
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {}
    for doc, text in enumerate(texts):
        found = words(lower(text or ""))
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = dict.fromkeys(prints)
    for doc in prints:
        if least[doc] is None:
            todo = [doc]
            while todo:
                at = todo.pop()
                least[at] = doc
                todo += [x for x in prints if least[x] is None and (prints[x] ^ prints[at]).bit_count() <= 3]
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {d: (f"{prints[d]:016x}", least[d]) for d in prints}


def test_golay_keys_meet_within_three_bits():
    rnd = random.Random(1)
    for _ in range(50):
        a = rnd.getrandbits(63)
        b = a
        for bit in rnd.sample(range(63), 3):
            b ^= 1 << bit
        keys = pd.concat(simhash.fuzzy_keys(iter([pd.DataFrame({"print": np.array([a, b])})])))
        assert set(keys["key"][keys["print"] == a]) & set(keys["key"][keys["print"] == b])


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 120), 100)}


def test_word_cache_gives_the_tokenizers_ids(docs, tokenizer):
    whole, cache = Tokenizer.from_file(tokenizer), tokens.word_ids(tokens.load(tokenizer))
    for row in docs.collect():
        assert np.frombuffer(cache.of(row["text"]), "<u4").tolist() == whole.encode(row["text"] or "", add_special_tokens=False).ids


def test_packing_loses_nothing(docs, tokenizer):
    whole, rows = Tokenizer.from_file(tokenizer), packing.pack_texts(docs, tokenizer, capacity=64).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for doc in docs.collect():
        ids = whole.encode(doc["text"] or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 64)):
            own, part = pieces.pop((doc["doc_id"], piece)), ids[at:at + 64]
            assert (own["start"], own["length"], own["ids_crc32"]) == (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert not pieces
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64


def test_plan_is_close_to_the_least_number_of_sequences():
    rnd = random.Random(2)
    counts = Counter(min(2048, int(rnd.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    plan = packing.Plan(counts, 2048)
    assert plan.sequences <= 1.01 * -(-sum(x * n for x, n in counts.items()) // 2048)
    assert packing.Plan({}, 2048).sequences == 0


@pytest.mark.parametrize("n", [0, 1, 5, 4096, 9000])
def test_range_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 49_408, n), rng.zipf(1.3, n) % 1000, np.full(n, 7)):
        ranking, blocks = rangecoder.pack(ids.astype(np.uint32))
        assert rangecoder.unpack(ranking, blocks, n).tolist() == ids.tolist()
        if n:
            with pytest.raises(ValueError):
                rangecoder.unpack(ranking, [bytes([blocks[0][0] ^ 1]) + blocks[0][1:], *blocks[1:]], n)


@pytest.mark.parametrize("n", [65_535, 65_536, 131_072, 300_000, rangecoder.MOST_IDS])
def test_range_coder_with_many_different_ids(n):
    ids = np.random.default_rng(n).permutation(n).astype(np.uint32)
    ranking, blocks = rangecoder.pack(ids)
    assert np.array_equal(rangecoder.unpack(ranking, blocks, n), ids)


def test_blocks_share_what_their_ids_have_in_common():
    # The ids come in one order that takes longer than a block to repeat.
    ids = np.tile(np.random.default_rng(1).permutation(rangecoder.BLOCK + 1000).astype(np.uint32), 20)
    model, blocks = rangecoder.pack(ids)
    assert np.array_equal(rangecoder.unpack(model, blocks, len(ids)), ids)
    assert sum(map(len, blocks)) < len(ids) / 4


def test_token_file_round_trip(spark, docs, tokenizer, scratch):
    tokenfile.write_tokens(docs, f"{scratch}/tokens", tokenizer)
    whole, at = Tokenizer.from_file(tokenizer), 0
    for row in sorted(tokenfile.read_tokens(spark, f"{scratch}/tokens").collect()):
        text = next(r["text"] for r in docs.where(F.col("doc_id") == row["doc_id"]).collect())
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_neighbours_are_exact_at_factor_one(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 8)).astype("float32")
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in vptree.nearest_vectors(table, F.col("vec_id") % 50 == 0, relax=1.0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    assert set(got) == set(range(0, 1500, 50))
    for query, found in got.items():
        cosines = np.round(unit @ unit[query], 12)
        best = [i for i in np.lexsort((np.arange(1500), -cosines)) if i != query][:5]
        assert [i for i, _ in found] == best and np.allclose([s for _, s in found], cosines[best])


def test_languages_of_unseen_and_mixed_texts(spark):
    rnd = random.Random(6)
    parts = {"aa": ["lo", "mi", "ta", "re"], "bb": ["sch", "ung", "ker", "zo"], "ru": ["при", "вет", "мо", "ст"]}
    text = lambda lang, n: " ".join("".join(rnd.choices(parts[lang], k=3)) for _ in range(n))
    train = [(text(lang, 40), lang) for lang in parts for _ in range(20)] + [(None, "aa"), ("lo mi", None)]
    model = language.train(spark.createDataFrame(train, "text string, lang string"))
    tests = [(text(lang, 15), lang) for lang in parts for _ in range(5)] + [(None, "und"), ("", "und"), ("12 3!", "und")]
    mixed = text("aa", 30) + " " + text("bb", 20)
    rows = spark.createDataFrame([*tests, (mixed, "aa")], "text string, lang string")
    got = rows.select("text", "lang", language.identify(model)(F.col("text")).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] and 0 <= r["f"]["score"] <= 1 for r in got)
    assert [s["lang"] for s in next(r["f"]["spans"] for r in got if r["text"] == mixed)] == ["aa", "bb"]


@pytest.mark.parametrize("share", [katz.LEAST_SHARE, 0.05, 2])
def test_katz_sums_to_one_and_counts_match(docs, monkeypatch, share):
    # However many terms every task knows, all pairs of the texts are in the model.
    monkeypatch.setattr(katz, "LEAST_SHARE", share)
    model = katz.train(docs)
    texts = {row["doc_id"]: katz.tokens(row["text"]) for row in docs.collect()}
    counts = Counter(token for own in texts.values() for token in own)
    pairs = Counter(pair for own in texts.values() for pair in zip([katz.END, *own], own, strict=False))
    assert (model.total, model.types) == (sum(counts.values()), len(counts))
    assert math.isclose(model.unigram(np.array(list(counts.values()))).sum() + model.unseen(), 1)
    alone = {token: float(model.unigram(np.array([n]))[0]) for token, n in counts.items()}
    terms = {r["key"]: (r["n"], r["value"]) for r in model.terms.collect()}
    key = lambda *pair: int(katz.pair_keys(*(np.array([katz.key_of(token)]) for token in pair))[0])
    assert len(terms) == len(counts) + len(pairs) and all(terms[key(*pair)][0] == n for pair, n in pairs.items())
    backoff = {token: 10 ** terms[katz.key_of(token)][1] / alone[token] for token in counts}
    given = {(a, b): 10 ** terms[key(a, b)][1] * backoff[a] * alone[b] for a, b in pairs}
    for history in counts:
        seen = [b for a, b in pairs if a == history]
        assert math.isclose(sum(given[history, b] for b in seen) + backoff[history] * (1 - sum(alone[b] for b in seen)), 1)
    for row in katz.score(docs, model).collect():
        own = texts[row["doc_id"]]
        base = sum(math.log10((counts[t] + 1) / (model.total + model.types + 1)) for t in own)
        assert (row["n_tokens"], row["n_known"]) == (len(own), len(own)) and math.isclose(row["base_score"], base)
        assert math.isclose(row["score"], sum(math.log10(given[pair]) for pair in zip([katz.END, *own], own, strict=False)))


def test_katz_knows_pairs_of_rare_words(spark):
    common = " ".join(["common"] * 5000)
    model = katz.train(spark.createDataFrame([(common,), ("rare words",), ("other pair",)], "text string"))
    rows = spark.createDataFrame([(1, "rare words"), (2, "rare pair"), (3, "new words")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in katz.score(rows, model).collect()}
    assert got[1]["score"] > got[2]["score"] + 1 and got[3]["n_known"] == 2


def test_katz_scores_every_row(spark, monkeypatch):
    monkeypatch.setattr(katz, "LEAST_SHARE", 2)
    rows = [(2**60 + 1, "one two"), (2**60 + 1, "three"), (None, "one"), (None, "one two three four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = katz.score(docs, katz.train(docs)).collect()
    assert Counter((r["doc_id"], r["n_tokens"]) for r in got) == Counter((key, len(katz.tokens(text))) for key, text in rows)


def test_katz_takes_little_disk(spark):
    # Made-up words, with next to no pair twice.
    rnd = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(20_000 * rnd.random() ** 2)}" for _ in range(500))) for i in range(400)], "doc_id long, text string").coalesce(1)
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    assert katz.score(docs, katz.train(docs)).count() == 400
    assert size() - before < 20 * 400 * 501


def test_katz_asks_several_copies_of_a_small_model(spark, monkeypatch):
    learnt = spark.createDataFrame([("one two three",), ("two three four",)], "text string")
    model = katz.train(learnt)
    rows = spark.createDataFrame([(i, ["one two", "three four five", "two three"][i % 3]) for i in range(60)], "doc_id long, text string").repartition(4)
    scores = lambda: {tuple(r) for r in katz.score(rows, model).select("doc_id", "n_known", F.round("score", 9)).collect()}
    expected = scores()
    monkeypatch.setattr(katz, "BLOCK", 0)
    assert scores() == expected and len(expected) == 60


def test_stored_tables_and_their_shuffles_go(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = files()
    with tables.stored(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()) as table:
        assert files() <= before and table.count() == 7
        folder = Path(urlparse(table.inputFiles()[0]).path).parent
    assert not folder.exists()


def test_url_verdicts(spark):
    urls = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "HTTP://B.NET/x?y": ("b.net", "/x", "net/", "block"),
        "https://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"), "https://x.org/ads/1": ("x.org", "/ads/1", None, "block"),
        "https://x.org/roads/1": ("x.org", "/roads/1", None, "allow"), "https://xnet/": ("xnet", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in [*urls, "https://x.org/ads/1"]], "url string, Verdict string")
    rules = [spark.createDataFrame(r, urlrules.RULE_SCHEMA) for r in (urlrules.HOST_RULES, urlrules.PATTERN_RULES)]
    got = urlrules.judge_urls(pages, *rules)
    assert got.count() == len(urls) + 1 and got.columns == ["url", "host", "path", "rule", "pattern", "verdict"]
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()} == urls


def test_mix_follows_its_rates(spark, docs):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"), F.lit("text").alias("text"))
    mixed = mixing.mix_sources(rows, {"big": 0.5, "small": 0.5})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 20_000) < 600 for n in counts.values())
    assert mixed.exceptAll(mixing.mix_sources(rows, {"big": 0.5, "small": 0.5})).isEmpty()
    often = mixing.mix_sources(rows.where("source = 'small'"), total=50.0).count() / rows.where("source = 'small'").count()
    assert abs(often - 50) < 0.5
    assert mixing.mix_sources(docs).columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]


def test_empty_tables(spark, docs, tokenizer, scratch):
    none = docs.limit(0)
    assert quality.judge_quality(none).isEmpty() and linededup.drop_repeated_lines(none).isEmpty()
    assert simhash.near_duplicates(none).isEmpty() and mixing.mix_sources(none).isEmpty()
    assert packing.pack_texts(none, tokenizer).isEmpty() and katz.score(none, katz.train(none)).isEmpty()
    tokenfile.write_tokens(none, f"{scratch}/none", tokenizer)
    assert tokenfile.read_tokens(spark, f"{scratch}/none").isEmpty()
    found = docs.select(language.identify(language.train(none))(F.col("text")).alias("f")).select("f.lang").distinct().collect()
    assert [r["lang"] for r in found] == ["und"]
    assert vptree.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()


def test_kept_text_hash_is_of_whole_text(docs):
    row = linededup.drop_repeated_lines(docs.where("doc_id = 3")).select(F.sha2("text", 256).alias("h")).first()
    assert row["h"] == hashlib.sha256(b"one").hexdigest()
