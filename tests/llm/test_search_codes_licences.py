"""Ranked search, vector codes and licence scans against plain versions on small made-up tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import codes, licences, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_search(docs, items):
    texts = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    total, size = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    holds = Counter(t for _, c in texts for t in c)
    for item, text in items:
        scores = []
        for i, c in texts:
            m = 100 - 75 + 75 * c.total() * total // size
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holds[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in TERM.findall(lower(text)) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:10], 1):
            yield item, rank, i, -score


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    words = [w + rng.choice(["", "é", "ß", "İ"]) for w in (f"Word{k}" for k in range(300))]
    text = lambda n: rng.choice([" ", ", ", "\n", "_"]).join(rng.choice(words[: rng.choice([5, 60, 300])]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(3000)]
    docs += [(3000, None), (3001, ""), (3002, " . "), (3003, "Word1 " * 30_000), (None, "Word7 Word8"), (3004, docs[5][1]), (3004, docs[5][1])]
    items = [(i, text(rng.randint(1, 40))) for i in range(40)] + [(40, None), (41, "nowhere"), (42, docs[5][1]), (42, "Word1 Word1 Word2"), (43, "!")]
    table = spark.createDataFrame([(i, t, 1, 2.0) for i, t in docs], "doc_id long, text string, n long, length double").repartition(7)
    found = search.search(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items))
    assert search.search(table.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search.search(table, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_search_in_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_CHARS", 20)
    docs = [(1, "red green"), (2, "green blue blue"), (3, "blue")]
    items = [(7, "green red"), (8, "blue"), (9, "blue green green"), (10, "red red red")]
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items))


def plain_codes(vectors, entries, rounds):
    """K-means over each part, comparing every part with every entry."""
    rows = np.floor(1024 * np.array([v for _, v, _ in sorted(vectors, key=lambda r: r[0])], np.float64)).astype(np.int64)
    size, out, errors, books = rows.shape[1] // 4, [], 0, []
    for p in range(4):
        part = rows[:, p * size : (p + 1) * size]
        book = part[:entries].copy()
        for k in range(rounds + 1):
            distances = ((part[:, None] - book[None]) ** 2).sum(2)
            nearest = distances.argmin(1)
            if k < rounds:
                for e in set(nearest.tolist()):
                    book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        out.append(nearest)
        books.append(book)
        errors = errors + distances.min(1)
    return ["".join(f"{int(x):02x}" for x in row) for row in zip(*out)], errors.tolist(), books


@pytest.mark.parametrize("count,entries,rounds", [(3000, 256, 4), (900, 20, 9), (5, 256, 2), (1, 256, 1)])
def test_codes_equal_plain_k_means(spark, count, entries, rounds):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(40, 16))
    values = (centres[rng.integers(0, 40, count)] + 0.2 * rng.normal(size=(count, 16))).astype(np.float32)
    values[count // 2 :: 7] = values[0]  # copies, so that distances tie
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(values)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [float("nan")] * 16, 1), (-4, [None] + [1.0] * 15, 1), (-5, [float("inf")] * 16, None)]
    table = spark.createDataFrame([(*r, b"x") for r in rows + odd], "vec_id long, embedding array<float>, label int, near binary").repartition(5)
    coded = codes.encode_vectors(table, entries=entries, rounds=rounds)
    found = {r.vec_id: (r.code.hex(), r.error) for r in coded.codes.collect()}
    expected, errors, books = plain_codes(rows, entries, rounds)
    assert found == {i: x for i, x in enumerate(zip(expected, errors))}
    assert all((a == b).all() for a, b in zip(coded.codebooks, books))


def test_codes_of_empty_table(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert codes.encode_vectors(table).codes.count() == 0


def test_bounds_decide_most_parts():
    rng = np.random.default_rng(1)
    rows = codes.whole_numbers(rng.normal(size=(5000, 8)), 8)
    book = rows[:64].astype(np.int64)
    near, bounds, _ = codes.nearest_entries(rows, book, 8)
    new = book + rng.integers(-20, 20, book.shape)
    near, bounds, error, depth = codes.moved_entries(rows, new, np.sqrt(((new - book) ** 2).sum(1)), near, bounds)
    full = codes.nearest_entries(rows, new, 8)
    assert (near[:, 0] == full[0][:, 0]).all() and (error == full[2]).all()
    assert (depth == 0).mean() > 0.5 and (depth > 8).mean() < 0.2
    assert codes.adapted(8, np.array([90, 5, 4, 1, 0, 0, 0, 0, 0, 0, 0])) == 4
    assert codes.adapted(8, np.array([50, 0, 0, 0, 0, 0, 0, 0, 0, 50, 0])) == 16


@pytest.mark.parametrize(
    "text,postfix,labels,value",
    [
        ("mit", "mit", ["mit"], 0.2),
        (" mit or gpl-2.0-only */", "mit gpl-2.0-only or", ["mit", "gpl-2"], 0.2),
        ("mit and gpl-3.0+ or isc", "mit gpl-3.0+ and isc or", ["mit", "gpl-3", "isc"], 0.2),
        ("mit and (gpl-3.0 or isc)", "mit gpl-3.0 isc or and", ["gpl-3", "isc", "mit"], 0.2),
        ("gpl-2.0 with classpath-exception-2.0 and mit", "gpl-2.0 classpath-exception-2.0 with mit and", ["gpl-2", "mit"], 0.4),
        ("apache-2.0 or", "apache-2.0", ["apache-2"], 0.2),
        ("(mit and (isc or", "mit isc and", ["mit", "isc"], 0.2),
        ("mit see the licence file", "mit", ["mit"], 0.2),
        ("mit) and isc", "mit", ["mit"], 0.2),
        ("or mit", "", [], 0.0),
        ("", "", [], 0.0),
        ("cc-by-nc-4.0 and own-terms", "cc-by-nc-4.0 own-terms and", ["cc-by-nc", "own-terms"], 0.9),
    ],
)
def test_licence_expressions(text, postfix, labels, value):
    found = licences.parse_expression(text)
    assert " ".join(found) == postfix
    named, restriction = licences.weigh_expression(found)
    assert sorted(named) == sorted(labels) and restriction == pytest.approx(value)


def test_licence_scan_equals_plain_look_up(spark, tmp_path):
    pieces = ["Under the MIT License", "under, the: mit_license", "Apache License, Version 2.0", "apache license version 20", "CC BY-NC 4.0", "cc by nc by nc", "words", "ünder the mit license", "\n", "The MIT license", "GNU General Public License"]
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))) for i in range(400)]
    docs += [(400, None), (None, "under the mit license"), (401, "a " * 50_000 + "cc by nc"), (402, "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nx"), (402, "")]
    spark.createDataFrame([(*d, 9, "z") for d in docs], "doc_id long, text string, n_words int, labels string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {}
    for r in licences.document_licences(spark, str(tmp_path)).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert sum(map(len, found.values())) == len(docs)
    for i, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        match = [r for r in found[i] if (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected]
        assert match and set(r for r in expected[4].split(",") if r) <= set(match[0].labels.split(",")) and 0 <= match[0].score <= 1
    assert [r.labels for r in found[402] if r.n_words] == ["apache-2,mit"]
