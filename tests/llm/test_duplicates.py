"""SimHash groups, repeated lines, vector groups and components against brute force on small made-up tables."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import components, lines, simhash, vectors
from tallyhouse.llm.components import connected_components
from tallyhouse.workspace import Workspace


def smallest_reachable(nodes, links):
    """Brute force: spread the smallest id until nothing changes."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(7, None), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long"), Workspace(spark)).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert found == smallest_reachable({n for p in real for n in p}, real)


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(50)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(120)]
        texts += [" ".join(base)] + [" ".join(w if rng.random() > 0.01 else "Other" for w in base) for _ in range(4)]
    texts += ["", None, "   ", "one", "ONE\t", "two words"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    rows = simhash.near_duplicate_groups(docs).collect()
    fps = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(fps, 2) if (fps[a] ^ fps[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(fps, links)
    assert fps[len(texts) - 6] == fps[len(texts) - 5] == 0 and fps[len(texts) - 3] == fps[len(texts) - 2]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.component_id for r in rows}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_signatures_are_never_broadcast(spark, tmp_path, capsys):
    # A small file, from which the planner cannot tell that each row gives 66 signatures.
    spark.range(1000).select(F.xxhash64("id").alias("fp"), F.col("id").alias("rep")).write.parquet(str(tmp_path / "distinct"))
    simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "distinct"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_row_is_kept_of_each_group(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("alone")), (None, text("both")), (None, text("both")), (None, text("named")), (7, text("named")), (9, text("named")), *[(3, text("again"))] * 50, (3, text("other"))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, row string").repartition(5)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted((r.text.split()[0], r.doc_id) for r in kept.collect()) == [("again0", 3), ("alone0", None), ("both0", None), ("named0", 7), ("other0", 3)]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_within_edits_share_a_key(edits):
    rng = random.Random(edits)
    for _ in range(2000):
        a = "".join(rng.choice("abcd") for _ in range(rng.randint(0, 25)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            p = rng.randint(0, len(b))
            b[p : p + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        a, b = sorted((a, "".join(b)), key=len)
        near = edit_distance(a, b) <= edits
        assert lines.within_edits(a, b, edits) == near
        if near and len(a) > edits:
            assert set(lines.line_keys(a, edits)[0]) & set(lines.line_keys(b, edits)[1])
            assert (lines.letter_parity(a) ^ lines.letter_parity(b)).bit_count() <= 2 * edits


def test_repeated_lines(spark):
    long = "All rights reserved by the owners of this page 2024"
    docs = spark.createDataFrame(
        [(1, f"{long}\n\nfirst text of its own here", "x"), (2, f"  {long} \nNo.\nsecond text, quite another", None), (3, f"{long[:-1]}5\nNo.\nNu.", "y"), (4, None, "z"), (5, "", "z"), (None, long, "z"), (6, long, "q")],
        "doc_id long, text string, kept_id string",
    )
    found = {r.doc_id: (r.n_lines, r.repeated) for r in lines.repeated_lines(docs).collect()}
    assert found == {1: (2, []), 2: (3, [0]), 3: (3, [0, 1]), 4: (0, []), 5: (0, []), None: (1, [0]), 6: (1, [0])}
    cleaned = lines.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[1].startswith(long) and texts[2] == "No.\nsecond text, quite another" and texts[3] == "Nu."
    assert texts[4] is None and texts[5] == "" and texts[None] == "" and texts[6] == ""
    assert lines.repeated_lines(docs.limit(0)).count() == 0


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    rows = [(i, int(i % 3), (base[i % 60] + rng.normal(size=16) * rng.choice([0, 0.05, 0.15])).tolist()) for i in range(240)]
    odd = [(900, None, rows[0][2]), (901, 0, None), (902, 0, []), (903, 0, [0.0] * 16), (904, 0, [float("nan")] * 16), (905, 0, [1.0, None]), (906, 0, [1.0, 2.0]), (907, 0, [2.0, 4.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumn("rep", F.lit(1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.vector_groups(table).collect()}
    unit = np.array([np.float32(v) for _, _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    links = [(a, b) for a, b in itertools.combinations(range(240), 2) if near[a, b] and a % 3 == b % 3]
    least = smallest_reachable(range(240), links)
    for i in range(240):
        assert found[i] == (sum(i in p for p in links), least[i], least[i] == i)
    assert all(found[i] == (0, i, True) for i in range(900, 906)) and found[906] == (1, 906, True) and found[907] == (1, 906, False)
    assert vectors.vector_groups(table.limit(0)).count() == 0


@pytest.mark.parametrize("dimensions, effective", [(64, 4), (384, 12), (32, 32)])
def test_vector_links_across_cells(spark, monkeypatch, dimensions, effective):
    # Vectors and their near copies vary in the same few directions, which also part the cells.
    monkeypatch.setattr(vectors, "CELL_SIZE", 200)
    rng = np.random.default_rng(effective)
    directions = rng.normal(size=(effective, dimensions))
    base = rng.normal(size=(1200, effective))
    near = base + rng.normal(size=base.shape) * 0.36
    table = np.float32(np.concatenate([base, near]) @ directions)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.vector_groups(spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(table)], "vec_id long, label int, embedding array<float>")).collect()}
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.93, 1)
    least = smallest_reachable(range(len(table)), np.argwhere(linked).tolist())
    assert linked.sum() > 300
    assert found == {i: (n, least[i]) for i, n in enumerate((linked.sum(0) + linked.sum(1)).tolist())}


@pytest.mark.parametrize("unique_first", [True, False])
def test_lines_of_rows_that_share_an_id_stay_apart(spark, unique_first):
    shared = [(1, "a line that nobody else has"), (1, "first line of all")]
    rows = [(0, "first line of all")] + (shared if unique_first else shared[::-1]) + [(None, "without an id but new"), (None, "first line of all\nand more of it"), (2, None)]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, row int, line string").coalesce(1)
    found = [(r.doc_id, r.text) for r in lines.drop_repeated_lines(docs).collect()]
    expected = [(0, "first line of all"), (1, "a line that nobody else has"), (1, ""), (None, "without an id but new"), (None, "and more of it"), (2, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def test_repeated_lines_of_a_small_corpus_equal_brute_force(spark):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(5, 40))).strip() or "x" for _ in range(60)]

    def changed(line):
        for _ in range(rng.choice([0, 0, 1, 2, 3, 4])):
            at = rng.randrange(len(line) + 1)
            line = rng.choice([line[:at] + "q" + line[at:], line[:at] + line[at + 1 :], line[:at] + "z" + line[at + 1 :]])
        return line

    texts = ["\n".join(changed(rng.choice(base)) for _ in range(rng.randint(0, 6))) for _ in range(80)]
    found = {r.doc_id: r.repeated for r in lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    earlier = []
    for i, text in enumerate(texts):
        expected = []
        for n, line in lines.text_lines(text):
            near = lambda other: len(line) >= lines.MIN_CHARS <= len(other) and edit_distance(line, other) <= lines.MAX_EDITS
            if any(line == other or near(other) for other in earlier):
                expected.append(n)
            earlier.append(line)
        assert found[i] == expected


def test_documents_and_links_are_never_broadcast(spark, capsys):
    docs = spark.createDataFrame([(i, f"sentence {i // 2} made up for this test") for i in range(40)], "doc_id long, text string")
    simhash.near_duplicate_groups(docs).explain()
    components._small_star(components._large_star(spark.range(1, 4).selectExpr("id + 1 AS a", "id AS b"))).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
