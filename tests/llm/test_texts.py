"""Mixing, packing, languages, quality, toxicity, personal data and URL lists on small made-up tables."""

import datetime as dt
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import language_id, mixing, packing, pii, toxicity, url_filters
from tallyhouse.llm.corpus import read_corpus

ODD = [(900, None, None, None), (901, "", "en", "a"), (902, " \n\t ", None, None), (903, "x" * 50_000, "en", "a"), (904, "word " * 20_000, "en", "b"), (904, "word " * 20_000, "en", "b")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")


def test_targets_stop_at_three_epochs(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, None: 0, "d": 90}
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    capped = set()
    while True:  # brute force: cap, share again, until none is above
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = {s: left * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items() if s not in capped}
        over = {s for s, t in free.items() if t > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    assert found == pytest.approx({s: free.get(s, 3 * sizes[s]) for s in sizes})


def test_mix_meets_its_targets(spark, odd_docs):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randint(1, 40), "src%d" % min(3, rng.randrange(8)), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix_sizes(docs).collect()
    source = {i: s for i, _, s, _ in rows}
    taken = Counter()
    for r in found:
        taken[source[r.doc_id]] += r.taken
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
    for r in found:
        assert abs(taken[source[r.doc_id]] - r.target) <= 40
    assert sorted(found) == sorted(mixing.mix_sizes(docs).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.taken // r.size for r in found if r.taken})
    assert mixing.mix_sizes(odd_docs).count() == len(ODD) and mixing.mix_sizes(odd_docs.limit(0)).count() == 0


def test_packing_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["Größe, it's 12 o'clock!!  'Sound' we'll see...", "été à l'École ß", "中文 mixed\nwith lines; İ.", "don''t ''s", "a" * 5000, "x y " * 3000, "end <|endoftext|> start", "é\n<|startoftext|>\nplain<|endoftext|>中"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", packing.F.lit("clash"))
    pieces = defaultdict(list)
    filled = defaultdict(list)
    for p in packing.pack_documents(docs, path).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        pieces[p.doc_id].append((p.start, ids))
        filled[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        whole = [x for _, ids in sorted(pieces[i]) for x in ids]
        assert whole == plain.encode(text, add_special_tokens=False).ids + [1]
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert sum(p.length for p in packing.pack_documents(odd_docs.filter("text is null or text = ''"), path).collect()) == 2
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_hilbert_neighbours_touch():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_language_on_held_out_documents(spark, data_dir, odd_docs):
    docs = read_corpus(spark, os.path.join(data_dir, "sf0.01"))
    model = language_id.fit_centroids(docs)
    lang = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = language_id.identify_languages(docs, model).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r.lang_pred == lang[r.doc_id] for r in rows if r.held_out]
    assert sum(held) >= 0.97 * len(held) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.rejected for r in rows) <= 0.005 * len(rows)
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_docs, model).collect()}
    assert odd[900].lang_pred == odd[901].lang_pred == odd[902].lang_pred == "und" and odd[904].lang_pred != "und"
    assert model.predict(["Η γρήγορη αλεπού πηδάει πάνω από το σκυλί " * 20])[0][2]
    assert language_id.keep_identified(docs, model).columns == docs.columns
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def test_trie_automaton_equals_edit_distance():
    from test_duplicates import edit_distance

    rng, terms = random.Random(5), ["idiot", "scum", "lowei*", "moron"]
    automaton = toxicity.TrieAutomaton(terms)
    for _ in range(4000):
        word = list(rng.choice(terms).rstrip("*") + rng.choice(["", "", "x", "chaft"]))
        if rng.random() < 0.7:
            p = rng.randrange(len(word))
            word[p : p + rng.randint(0, 1)] = rng.choice(["", "a", "o"])
        word = "".join(word)
        near = [edit_distance(word, t) if t[-1] != "*" else min(edit_distance(word[:n], t[:-1]) for n in range(len(word) + 1)) for t in terms]
        match = automaton.match(word)
        assert (match is not None and match[1] == min(near)) if min(near) <= 1 else match is None, word


def test_toxicity_learns_terms_not_copies(spark, odd_docs):
    # Invented insult and texts; one toxic text is repeated many times.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    clean = [" ".join(word() for _ in range(30)) for _ in range(300)]
    toxic = [" ".join([*(word() for _ in range(15)), "Zumpelt,", *(word() for _ in range(15))]) for _ in range(60)]
    toxic += [toxic[0]] * 40
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(clean + toxic)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(400)], "doc_id long, toxic int")
    lexicon = toxicity.fit_lexicon(docs, labels)
    assert {t.rstrip("*") for t, _ in lexicon.weights} <= {"zumpelt"[:n] for n in range(4, 8)}
    rows = toxicity.score_toxicity(docs, lexicon).collect()
    assert all(r.predicted == (r.doc_id >= 300) for r in rows)
    score = toxicity.Scorer(lexicon).score
    assert score("you zumpeltt you") >= toxicity.THRESHOLD > score("a quiet day") and score("you zumpelt") > score('he said "zumpelt" to me')
    assert {r.predicted for r in toxicity.score_toxicity(odd_docs, lexicon).collect()} == {0}


def brute_formats(text):
    """The fixed formats as plain regular expressions."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m.group() if c.isdigit()][::-1]
        if 13 <= len(d) <= 19 and sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(d)) % 10 == 0:
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


def test_fixed_formats_equal_plain_expressions(spark):
    # Invented identifiers and random mixtures of their characters.
    rng = random.Random(8)
    parts = ["a@b.co", "@", ".", "x.y@z", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4539 1488 0343 6467", "4539148803436467", "+1 (555) 010-9999", "+", "+49", "-", " ", "\n", "é", "7", "12345", "(", ")", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(20_000)]
    assert all(pii.fixed_formats(t) == sorted(brute_formats(t)) for t in texts)


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Invented identifiers.
    texts = ["a@b.co, c@d.org, +1 555 010 9999", "+1 555 010 9999 or +1 555 010 8888", "10.0.0.1 or 4539148803436467 or 10.0.0.2 e@f.net", None, "nothing"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in rows.items()} == {0: (2, 0, 0, 1), 1: (0, 0, 0, 2), 2: (1, 2, 1, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}
    for i, r in rows.items():
        listed = ",".join(f"{pii.KINDS[k]}:{s}:{e}" for k, s, e in sorted(brute_formats(texts[i] or "")))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans == listed


def test_context_finds_unusual_identifiers(spark, odd_docs):
    # Invented numbers: one is written in a format of its own, after words that usually introduce phone numbers.
    rows = [(i, f"w{i} please ring me on +1 555 010 {1000 + i} soon") for i in range(12)] + [(50, "or ring me on 555/010/77 now"), (51, "paid 555/010/88 coins")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert [(s.kind, rows[12][1][s.start : s.end]) for s in found[50].found] == [(3, "555/010/77")]
    assert not found[51].found and all(len(found[i].fixed) == 1 and not found[i].found for i in range(12))
    assert all(not r.fixed and not r.found for r in pii.find_personal_data(odd_docs).collect())
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_context_finds_many_unusual_identifiers(spark):
    # Invented numbers: a third of those after the same words have an unusual format; other words mostly introduce sizes.
    rows = [f"w{i} please ring me on +1 555 010 {1000 + i} soon" for i in range(12)] + [f"or ring me on 555/010/{70 + i} now" for i in range(6)]
    rows += [f"v{i} about +1 555 020 {1000 + i} soon" for i in range(9)] + [f"v{i} about {1000 + i}x1000 wide" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, rows[r.doc_id][s.start : s.end]) for s in r.found] for r in pii.find_personal_data(docs).collect()}
    assert found == {i: [(3, f"555/010/{58 + i}")] if 12 <= i < 18 else [] for i in range(len(rows))}


def test_context_finds_numbers_in_groups(spark):
    # Invented numbers, written in groups of digits.
    numbers = ["(020) 7946 0958", "555 010 7788", "030 12345678", "1 (555) 010-7799"]
    rows = [f"w{i} please ring me on +1 555 010 {1000 + i} soon" for i in range(12)] + [f"10.0.0.1 or ring me on {n}, or not" for n in numbers] + ["paid 555 010 99 coins"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, rows[r.doc_id][s.start : s.end]) for s in r.found] for r in pii.find_personal_data(docs).collect()}
    assert found == {i: [(3, numbers[i - 12])] if 12 <= i < 16 else [] for i in range(len(rows))}


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    entries = [("spam", "Example.com", "add", day(5)), ("spam", "example.com", "add", day(6)), ("spam", "example.com", "remove", day(10)), ("spam", "example.com", "add", day(20)), ("adult", "other.org/x", "add", day(1)), ("adult", None, "add", day(1)), ("ads", "HTTP://Third.org/Ads/", "add", day(1))]
    captures = [(1, "https://www.example.com/a", day(4)), (2, "https://www.example.com/a", day(5)), (3, "http://EXAMPLE.com:80", day(10)), (4, "http://u@example.com./", day(25)), (5, "http://notexample.com/", day(25)), (6, "http://other.org/x/y?z", day(2)), (7, "http://other.org/xy", day(2)), (8, None, day(2)), (9, "nonsense", None), (10, "http://third.org/Ads/x", day(2)), (11, "http://third.org/ads", day(2)), (12, "http://third.org/Adsx", day(2)), (2, "https://www.example.com/a", day(5))]
    found = url_filters.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz"), spark.createDataFrame(entries, "list_name string, entry string, action string, listed_at timestamp_ntz")
    ).collect()
    assert len(found) == len(captures)
    assert {r.page_id: r.lists for r in found} == {1: [], 2: ["spam"], 3: [], 4: ["spam"], 5: [], 6: ["adult"], 7: [], 8: [], 9: [], 10: ["ads"], 11: ["ads"], 12: []}


def test_very_long_urls_and_odd_captures(spark):
    at = dt.datetime(2026, 1, 1)
    captures = [(1, "http://a.b.example.org/" + "x/" * 40_000, at), (2, "http://" + "y." * 20_000 + "example.org/", at), (3, None, at), (4, "not a url", at), (5, "http://example.org/x/y", None)]
    table = spark.createDataFrame([(*c, "copy", [1]) for c in captures], "page_id long, url string, fetched_at timestamp_ntz, entry string, lists array<int>")
    entries = spark.createDataFrame([("deep", "a.b.example.org/x/x", "add", at), ("wide", "example.org", "add", at), (None, "example.org", "add", at)], "list_name string, entry string, action string, listed_at timestamp_ntz")
    found = {r.page_id: r.lists for r in url_filters.judge_captures(table, entries).collect()}
    assert found == {1: ["deep", "wide"], 2: ["wide"], 3: [], 4: [], 5: []}
    assert url_filters.judge_captures(table.limit(0), entries).count() == 0
    assert not any(r.blocked for r in url_filters.judge_captures(table, entries.limit(0)).collect())


def test_source_of_identical_rows_meets_its_target(spark):
    rows = [(1, "ten words of a text that is always the same", "a")] * 1000 + [(i, "word " * 7, "b") for i in range(2, 1002)] + [(5, "", "a")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    found = mixing.mix_sizes(docs).collect()
    taken, target = Counter(), {}
    for r in found:
        source = "a" if r.source_size == 10_000 else "b"
        taken[source] += r.taken
        target[source] = r.target
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 10 for s in target) and target["a"] < 10_000
    mixed = Counter(r.source for r in mixing.mix_documents(docs).filter("text != ''").collect())
    assert {s: n * {"a": 10, "b": 7}[s] for s, n in mixed.items()} == taken


def test_context_excuses_quoted_abuse():
    # Invented words; "zorbling" stands for an insult.
    rng = random.Random(8)
    words = ["".join(rng.choices("aeilmnrst", k=7)) for _ in range(200)]
    text = lambda *extra: " ".join(rng.sample(words, 12) + list(extra) + rng.sample(words, 12))
    toxic, clean = [text("zorbling") for _ in range(300)], [text() for _ in range(300)]
    lexicon = toxicity.Lexicon.fit(toxic + clean, [1] * 300 + [0] * 300)
    score = toxicity.Scorer(lexicon).score
    assert score(text("you", "zorbling")) > 0.8
    assert score(text("she", "called", "him", "a", "zorbling")) < 0.3 and score(text('"you', 'zorbling",')) < 0.3
    # Where labelled abuse often stands in quotation marks, these excuse nothing.
    lexicon = toxicity.Lexicon.fit(toxic + [text('"zorbling"') for _ in range(60)] + clean, [1] * 360 + [0] * 300)
    assert toxicity.Scorer(lexicon).score(text('"zorbling"')) > 0.8
