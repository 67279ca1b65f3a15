"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Every vector is at home in the cell of its nearest centroid, and a guest in
each cell whose border it lies close to. Of two near vectors that a border
parts, one at least lies within half their distance of it, so they meet in the
other's cell, whatever the shape of the data. Inside a cell, blocks of bounded
size are multiplied; a block reports how many links each vector has and a few
links that keep linked vectors connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import Workspace
from .components import connected_components
from .corpus import read_corpus

MIN_COSINE = 0.93
#: Vectors that the centroids are fitted on, vectors meant for a cell, and the most cells.
SAMPLE, CELL_SIZE, MAX_CELLS = 20_000, 2_000, 512
#: Vectors of a cell that one task multiplies with as many others.
BLOCK = 4_096


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return centres


def _in_cells(distinct: DataFrame, centres: np.ndarray, min_cosine: float) -> DataFrame:
    """A row for each cell a vector is in: ``label, rep, copies, embedding, cell, home, visits``.

    ``home`` is the vector's home cell. ``visits`` has a bit for every cell the
    vector is in; only its row at home has it.
    """
    border = np.sqrt(2 - 2 * min_cosine) / 2  # half the distance of two vectors at the least cosine
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def cells_of(v: list[float]) -> list[tuple[int, int, bytes | None]]:
        if len(v) != centres.shape[1]:
            return [(-1, -1, b"")]  # vectors of another length share one cell
        near = centres @ _unit(np.array([v], float))[0]
        home = int(near.argmax())
        inside = near[home] - near <= border * apart[home] + 1e-9  # for rounding
        return [(int(c), home, np.packbits(inside).tobytes() if c == home else None) for c in np.flatnonzero(inside)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cells = [cells_of(v.as_py()) for v in b.column(3)]
            rows = pa.array(np.repeat(np.arange(len(cells)), [len(c) for c in cells]))
            flat = [x for c in cells for x in c]
            taken = b.take(rows)
            places = [pa.array([x[i] for x in flat], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*taken.columns, *places], ["label", "rep", "copies", "embedding", "cell", "home", "visits"])

    rows = distinct.select(F.col("label").cast("string"), "rep", "copies", "embedding")
    return rows.mapInArrow(run, "label string, rep long, copies long, embedding array<float>, cell int, home int, visits binary")


def _block_links(group: pa.Table, min_cosine: float) -> pa.Table:
    """Links between the home rows (side 0) and the members (side 1) of a block: counts, and a star per connected part.

    A link counts for its home row. It counts for a guest too if the home row is
    not in the guest's home cell, where the two would meet again.
    """
    side = group.column("side").to_numpy()
    ids, copies = group.column("rep").to_numpy(), group.column("copies").to_numpy()
    vectors = _unit(np.array(group.column("embedding").to_pylist(), float).reshape(len(ids), -1)) if len(ids) else np.zeros((0, 1))
    home, member = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    home_cell = group.column("home").to_numpy()[member]
    guest = np.flatnonzero(home_cell != group.column("cell").to_numpy()[member])
    visits = group.column("visits").take(pa.array(home)).to_pylist() if len(guest) else []
    counts, guest_counts, pairs = np.zeros(len(home), np.int64), np.zeros(len(member), np.int64), []
    for k in range(0, len(home), 512):
        rows = home[k : k + 512]
        near = (vectors[rows] @ vectors[member].T >= min_cosine) & (ids[rows, None] != ids[None, member])
        counts[k : k + 512] = near @ copies[member]
        if len(guest):
            met_again = np.unpackbits(np.frombuffer(b"".join(visits[k : k + 512]), np.uint8).reshape(len(rows), -1), axis=1)[:, home_cell[guest]]
            guest_counts[guest] += copies[rows] @ (near[:, guest] & (met_again == 0))
        pairs.append(near)
    near = np.concatenate(pairs) if pairs else np.zeros((0, len(member)), bool)
    rows, columns = near.any(1), near.any(0)
    near, a, b = near[rows][:, columns], ids[home[rows]], ids[member[columns]]
    least_a, least_b, counts, nobody = a.copy(), b.copy(), counts[rows], np.iinfo(np.int64).max
    while len(a):
        was = least_a.copy(), least_b.copy()
        for k in range(0, len(a), 512):
            least_a[k : k + 512] = np.minimum(least_a[k : k + 512], np.where(near[k : k + 512], least_b, nobody).min(1))
        for k in range(0, len(b), 512):
            least_b[k : k + 512] = np.minimum(least_b[k : k + 512], np.where(near[:, k : k + 512], least_a[:, None], nobody).min(0))
        if (was[0] == least_a).all() and (was[1] == least_b).all():
            break
    return pa.table({"a": np.concatenate([a, b]), "b": np.concatenate([least_a, least_b]), "links": np.concatenate([counts, guest_counts[columns]])})


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Groups of near-duplicate vectors with equal labels.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row:
    how many other vectors have a cosine of at least ``min_cosine``, the
    smallest ``vec_id`` reachable over such links, and whether that is the
    vector itself. Vectors without a label, null, empty or zero vectors, and
    those with a null or non-finite component link with nothing, nor do vectors
    of different length. Equal vectors count as links of each other but are
    compared once. Columns beyond ``vec_id, label, embedding`` are ignored.
    """
    work = Workspace(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & sound, F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<float>"), usable.alias("usable"))
    distinct = work.save(rows.filter("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct")

    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().sort(F.desc("count"), "size").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if sizes is None:
        return alone.withColumn("kept", F.lit(True))
    sample = distinct.filter(F.size("embedding") == sizes["size"]).sort(F.xxhash64("rep")).limit(SAMPLE).select("embedding").collect()
    cells = max(1, min(MAX_CELLS, sizes["count"] // CELL_SIZE))
    centres = fit_cells(_unit(np.array([r.embedding for r in sample], float)), cells)

    key = ["label", "size", "cell"]
    placed = work.save(_in_cells(distinct, centres, min_cosine).withColumn("size", F.size("embedding")), "in-cells")
    # Cells larger than a block are cut into blocks, and every home block meets every block of members.
    blocks = work.save(placed.groupBy(key).agg(F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK).alias("homes"), F.ceil(F.count("*") / BLOCK).alias("members")), "blocks")
    dealt = placed.join(blocks, key)
    part = F.xxhash64("rep")
    home = dealt.filter("home = cell").select(*key, F.pmod(part, "homes").alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("members") - 1)).alias("j"), F.lit(0).alias("side"), "rep", "copies", "embedding", "home", "visits")
    member = dealt.filter("homes > 0").select(*key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1)).alias("i"), F.pmod(part, "members").alias("j"), F.lit(1).alias("side"), "rep", "copies", "embedding", "home", F.lit(None).cast("binary").alias("visits"))
    links = home.union(member).groupBy(*key, "i", "j").applyInArrow(lambda t: _block_links(t, min_cosine), "a long, b long, links long")
    links = work.save(links, "block-links")

    groups = connected_components(links.select("a", "b"), work)
    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")
    )
    linked = rows.filter("usable").join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    others = rows.filter("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.93."""
    return vector_groups(read_corpus(spark, folder, "embeddings"))
