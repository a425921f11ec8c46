"""Filter interactions, benchmark passages and vector codes against brute force."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from marketlens.llm import filteraudit, phraseindex, productcodes

WORDS = ["ab", "cd", "the", "of", "été", "x1", "7", "Long", "word", "end"]


def filters_of(docs):
    """The set of failed filters of each (doc_id, text, lang)."""
    failed = []
    for key, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
               "D": bool(re.search(r"[#$%&*|]", text)), "E": any(k is not None and (key is None or k < key) and (t or "") == text for k, t, _ in docs)}
        failed.append({name for name, fails in own.items() if fails})
    return failed


def audit(docs, labels):
    """Every order applied filter by filter."""
    failed, steps, shares = filters_of(docs), {}, {}
    for part in {lang or "" for *_, lang in docs}:
        rows = [i for i, row in enumerate(docs) if (row[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = set(rows)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                redundant = sum(f in failed[i] for i in rows) - len(gone)
                left -= gone
                lost = [sum((docs[i][0], c) in labels for i in gone) for c in ("good", "toxic")]
                steps[part, "".join(order), step] = (len(left), len(gone), redundant, sum(failed[i] == {f} for i in rows), *lost)
                shares[part, f] = shares.get((part, f), 0) + len(gone)
    return {at: (*values, shares[at[0], at[1][at[2] - 1]]) for at, values in steps.items()}


def test_filter_steps_match_brute_force(spark):
    rnd = random.Random(4)
    long = lambda: " ".join(f"w{rnd.randrange(400)}" for _ in range(120))
    shared = long()
    texts = [None, "", "", shared, shared, shared, shared.upper(), "SAME " * 150, "same " * 150, long() + " #", "a | b", *[long() for _ in range(6)]]
    docs = [(i, text, [None, "", "en", "fr"][rnd.randrange(4)]) for i, text in enumerate(texts)] + [(None, shared, "en"), (None, shared, "en"), (None, "alone", "en")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(12)] + [(3, 1, 0), (None, 1, 1)]
    good = {(i, name) for i, quality, toxic in labels if i is not None for name, on in (("good", quality), ("toxic", toxic)) if on == 1}
    found = filteraudit.audit_filters(spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, lang string, part int"),
                                      spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()} == audit(docs, good)
    assert filteraudit.audit_filters(spark.createDataFrame([], "doc_id long, text string, lang string"),
                                     spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_shapley_values_are_mean_contributions():
    rnd = random.Random(2)
    for n in (1, 2, 3, 4):
        removed = [0] + [rnd.randrange(1000) for _ in range(2**n - 1)]
        sums = [0] * n
        for order in itertools.permutations(range(n)):
            before = 0
            for f in order:
                sums[f] += removed[before | 1 << f] - removed[before]
                before |= 1 << f
        assert filteraudit.shapley_values(removed) == [pytest.approx(s / math.factorial(n)) for s in sums]


def overlap(docs, items, length, slack):
    """Every phrase tried at every word."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    result = []
    for key, text in docs:
        words, hit, exact, near = split(text), set(), set(), set()
        for item, passage in items:
            own = split(passage)
            for i in range(max(1, len(own) - length + 1) if own else 0):
                phrase = own[i:i + length]
                for start in range(len(words) - len(phrase) + 1):
                    if words[start:start + len(phrase)] == phrase:
                        hit |= set(range(start, start + len(phrase)))
                        exact.add(item)
                rarest = lambda start: all(any(0 <= at < len(words) and words[at] == w for at in range(start + k - slack, start + k + slack + 1)) for k, w in enumerate(phrase))
                if any(rarest(start) for start in range(-slack, len(words))):
                    near.add(item)
        names = ",".join(sorted(str(i) for i in exact - {None}))
        result.append((key, len(words), len(hit), len(exact - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit), near))
    return result


def test_passages_match_brute_force(spark):
    rnd = random.Random(6)
    text = lambda n: " ".join(rnd.choice(WORDS) + rnd.choice(["", ",", "--"]) for _ in range(n))
    items = [(i, text(rnd.randint(1, 12))) for i in range(12)] + [(12, None), (13, " .,"), (None, "of été of"), (3, text(4)), (14, "absent words only")]
    docs = [(i, text(rnd.randint(0, 60))) for i in range(30)] + [(7, text(30)), (None, text(30)), (None, None), (40, items[0][1].upper()), (41, text(3000))]
    docs[5:5] = [(50, docs[4][1])] * 4
    tables = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    order = lambda rows: sorted(rows, key=str)
    for length, slack in ((4, 0), (4, 1)):
        got = phraseindex.contamination(*tables, length=length, slack=slack).collect()
        want = overlap(docs, items, length, slack)
        assert order((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in got) == order(row[:6] for row in want)
        near = order((r["doc_id"], r["n_words"], r["n_near"]) for r in got)
        most = order((row[0], row[1], len(row[6] - {None})) for row in want)
        assert near == most if slack == 0 else all(a[2] <= b[2] for a, b in zip(near, most, strict=True))


def test_passages_over_many_blocks_and_phrase_groups(spark, monkeypatch):
    monkeypatch.setattr(phraseindex, "PHRASES", 3)
    monkeypatch.setattr(phraseindex, "BLOCK_WORDS", 100_000)
    passage = [f"p{i}" for i in range(20)]
    filler = " ".join(f"f{i % 977}" for i in range(60_000))
    docs = [(1, f"{filler} {' '.join(passage)} {filler}"), (2, " ".join(passage[:12])), (3, filler), (4, " ".join(passage[5:]))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    got = phraseindex.contamination(frame, spark.createDataFrame([(9, " ".join(passage))], "item_id long, text string"))
    assert {r["doc_id"]: (r["n_hit"], r["n_items"]) for r in got.collect()} == {1: (20, 1), 2: (12, 1), 3: (0, 0), 4: (15, 1)}


def test_no_passages_without_items_or_documents(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in phraseindex.contamination(docs, none).collect()] == [(1, 2, 0, 0)]
    assert phraseindex.contamination(docs.where("false"), none).count() == 0


def codes(rows, parts, entries, rounds):
    """Plain integer arithmetic, one part and one entry at a time."""
    usable = [(k, v, label) for k, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = len(usable[0][1]) // parts
    cut = [[[math.floor(256 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for _, v, _ in usable]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    best = lambda part, book: min(range(len(book)), key=lambda j: (far(part, book[j]), j))
    for _ in range(rounds):
        for p, book in enumerate(books):
            at = [best(row[p], book) for row in cut]
            books[p] = [[sum(col) // at.count(j) for col in zip(*[row[p] for row, a in zip(cut, at, strict=True) if a == j], strict=True)] if j in at else entry
                        for j, entry in enumerate(book)]
    found = [[best(row[p], book) for p, book in enumerate(books)] for row in cut]
    errors = [sum(far(row[p], books[p][j]) for p, j in enumerate(code)) for row, code in zip(cut, found, strict=True)]
    sums = {label: sum(e for e, (*_, other) in zip(errors, usable, strict=True) if other == label) for *_, label in usable}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return sorted(((k, bytes(c).hex(), e, sums[label]) for (k, _, label), c, e in zip(usable, found, errors, strict=True)), key=str), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [3, 200])
def test_vector_codes_match_plain_arithmetic(spark, n):
    rnd = random.Random(n)
    rows = [(i, [rnd.choice([-1.5, 0.25, rnd.uniform(-3, 3), rnd.uniform(-3e4, 3e4)]) for _ in range(8)], rnd.choice([None, 1, 2])) for i in range(n)]
    rows += [(900, rows[0][1], 1), (901, None, 1), (902, [None] * 8, 1), (903, [math.nan] * 8, None), (904, [math.inf] + [0.0] * 7, 2), (None, [1.0] * 8, 2), (1, [2.0] * 8, 2)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, Code string")
    books = productcodes.fit_codebooks(table, parts=4, entries=16)
    got = productcodes.encode(table, books).select("vec_id", "code", "error", "label_error")
    assert (sorted((tuple(r) for r in got.collect()), key=str), productcodes.codebook_digest(books)) == codes(rows, 4, 16, 2)


def test_odd_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0], None), (2, [], None), (3, [1.0, 2.0], 5)], "vec_id long, embedding array<float>, label int")
    books = productcodes.fit_codebooks(table, parts=2)
    assert books.tolist() == [[[256, 512], [0, 0], [256, 512]], [[768, 0], [0, 0], [0, 0]]]
    assert {r["vec_id"]: (r["code"], r["error"]) for r in productcodes.encode(table, books).collect()} == {1: ("0000", 0), 2: ("0101", 0), 3: ("0001", 0)}
    none = table.where("false")
    assert productcodes.encode(none, productcodes.fit_codebooks(none)).count() == 0


def test_products_of_long_integers_are_exact():
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(-2**29, 2**29, (50, 6)), rnd.integers(-2**29, 2**29, (6, 7))
    assert (productcodes.exact_product(a, b) == (a.astype(object) @ b.astype(object))).all()
    with pytest.raises(ValueError):
        productcodes.nearest_entries(np.full((1, 4), 2**31), np.zeros((1, 4), "int64"))
