"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means in whole numbers. Few parts change their entry
in a round, so every part keeps its ``b`` closest other entries with a lower
bound on the distance to each, in order, and one outer bound for all further
entries. When entries move, the bounds shrink by as much. A part whose own
entry is nearer than every bound stays without a comparison; one that is nearer
than the outer bound is compared with its ``b`` entries; only the rest meet the
whole codebook. ``b`` follows how deep in their lists parts had to look. All
comparisons that decide are made in exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import Workspace
from .corpus import read_corpus

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Entries kept for each part at first, at least and at most.
FIRST_B, LEAST_B, MOST_B = 12, 4, 32
#: Rows compared with a whole codebook at once.
CHUNK = 2_048

STATE = "vec_id long, label string, whole binary, near binary, bounds binary, error long, summary binary"


@dataclass
class CodedVectors:
    """``codes`` has ``vec_id, label, code`` (a byte for each part) and ``error`` (squared distances, summed over parts)."""

    codes: DataFrame
    codebooks: list[np.ndarray]  # for each part, entries by components


def part_cuts(size: int, parts: int) -> list[tuple[int, int]]:
    cuts = [size * k // parts for k in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def whole_numbers(components: np.ndarray, size: int, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)``, held within the range in which squared distances of ``size`` components are exact."""
    limit = int((2**51 / max(size, 1)) ** 0.5)
    return np.clip(np.floor(components.astype(np.float64) * scale), -limit, limit).astype(np.int32)


def _ranked(rows: np.ndarray, codebook: np.ndarray, count: int) -> np.ndarray:
    """For each row the ``count`` smallest values of distance * 256 + entry: nearest first, ties to the lower entry."""
    book = codebook.astype(np.float64)
    lengths, out = (book * book).sum(1), []
    for k in range(0, len(rows), CHUNK):
        x = rows[k : k + CHUNK].astype(np.float64)
        distances = (x * x).sum(1)[:, None] - 2 * (x @ book.T) + lengths  # exact: all terms are whole and below 2^53
        keys = distances.astype(np.int64) * 256 + np.arange(len(book))
        if count < len(book):
            keys = np.partition(keys, count - 1, axis=1)[:, :count]
        out.append(np.sort(keys, axis=1))
    return np.concatenate(out) if out else np.zeros((0, count), np.int64)


def nearest_entries(rows: np.ndarray, codebook: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare with the whole codebook.

    Returns ``near`` (the nearest entry and the ``b`` next ones), ``bounds`` (on
    the distance to each of these ``b``, then to all others) and the squared
    distance to the nearest.
    """
    entries = len(codebook)
    keys = _ranked(rows, codebook, min(b + 2, entries))
    far = np.full((len(rows), max(0, b + 2 - keys.shape[1])), np.iinfo(np.int64).max)
    keys = np.concatenate([keys, far], axis=1)
    bounds = np.where(keys[:, 1:] == np.iinfo(np.int64).max, np.inf, np.sqrt(keys[:, 1:] >> 8))
    return (keys[:, : b + 1] & 255).astype(np.uint8), _below(bounds), keys[:, 0] >> 8


def _below(bounds: np.ndarray) -> np.ndarray:
    """As 32-bit numbers that are never above the bounds."""
    return np.nextafter(np.maximum(bounds, 0).astype(np.float32), np.float32(-1))


def moved_entries(
    rows: np.ndarray, codebook: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the nearest entries again after each entry moved by ``moved``.

    Returns ``near, bounds, squared distance`` and how many of its entries each
    part had to look at (one more than ``b`` if these did not suffice).
    """
    b = near.shape[1] - 1
    own = rows.astype(np.int64) - codebook[near[:, 0]]
    error = (own * own).sum(1)
    own_distance = np.sqrt(error) * (1 + 1e-6) + 1e-6  # a close call counts as uncertain
    lows = bounds.astype(np.float64)
    lows[:, :b] -= moved[near[:, 1:]]
    lows[:, b] -= moved.max(initial=0)
    reached = lows <= own_distance[:, None]
    depth = np.where(reached.any(1), b + 1 - reached[:, ::-1].argmax(1), 0)
    near, bounds = near.copy(), _below(lows)

    some = np.flatnonzero((depth > 0) & (depth <= b))
    for k in range(0, len(some), CHUNK):
        at = some[k : k + CHUNK]
        away = rows[at].astype(np.int64)[:, None] - codebook[near[at]]
        keys = np.sort((away * away).sum(2) * 256 + near[at], axis=1)
        near[at], error[at] = keys & 255, keys[:, 0] >> 8
        bounds[at, :b] = _below(np.sqrt(keys[:, 1:] >> 8))

    rest = np.flatnonzero(depth > b)
    near[rest], bounds[rest], error[rest] = nearest_entries(rows[rest], codebook, b)
    return near, bounds, error, depth


def adapted(b: int, depths: np.ndarray) -> int:
    """How many entries to keep for the next round.

    ``depths`` counts parts by how many entries they had to look at. Lists
    shrink to what 99 of 100 parts used, and double when over a fifth of all
    parts needed more than they had.
    """
    if depths[b + 1] * 5 > depths.sum():
        return min(2 * b, MOST_B)
    used = depths[: b + 1].cumsum()
    return int(np.clip(np.searchsorted(used, 0.99 * used[-1]), LEAST_B, b))


def _narrowed(near: np.ndarray, bounds: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The same lists with at most ``b`` entries; the bounds of those dropped join the outer one."""
    if near.shape[2] <= b + 1:
        return near, bounds
    return near[:, :, : b + 1], np.concatenate([bounds[:, :, :b], bounds[:, :, b:].min(2, keepdims=True)], axis=2)


def _binary(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _packed(values: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(values).reshape(len(values), -1)
    return pa.array([r.tobytes() for r in flat], pa.binary())


def _assigned(state: DataFrame, size: int, books: list[np.ndarray], moved: list[np.ndarray] | None, kept: int, b: int) -> DataFrame:
    """One round over all vectors: rows of ``STATE``, and from each task one row with the ``summary`` of its parts.

    ``kept`` is the length of the lists that the state holds, ``b`` that of the
    lists to keep. A summary holds counts and sums of each entry's parts, and
    the number of parts by depth.
    """
    cuts, entries = part_cuts(size, len(books)), len(books[0])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((len(books), entries), np.int64), np.zeros((entries, size), np.int64)
        depths = np.zeros(MOST_B + 2, np.int64)
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            whole = _binary(batch.column("whole"), np.int32, n)
            lists, lows, error = [], [], np.zeros(n, np.int64)
            if moved is not None:
                old_near = _binary(batch.column("near"), np.uint8, n).reshape(n, len(books), kept + 1)
                old_near, old_bounds = _narrowed(old_near, _binary(batch.column("bounds"), np.float32, n).reshape(n, len(books), kept + 1), b)
            for p, (i, j) in enumerate(cuts):
                rows = whole[:, i:j]
                if moved is None or old_near.shape[2] < b + 1:  # longer lists are built anew
                    near, low, squared = nearest_entries(rows, books[p], b)
                else:
                    near, low, squared, depth = moved_entries(rows, books[p], moved[p], old_near[:, p], old_bounds[:, p])
                    depths += np.bincount(depth, minlength=len(depths))
                lists.append(near)
                lows.append(low)
                error += squared
                counts[p] += np.bincount(near[:, 0], minlength=entries)
                order = np.argsort(near[:, 0], kind="stable")
                used, begins = np.unique(near[order, 0], return_index=True)
                sums[used, i:j] += np.add.reduceat(rows[order], begins, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("whole"), _packed(np.stack(lists, 1)), _packed(np.stack(lows, 1)), pa.array(error), pa.nulls(n, pa.binary())],
                ["vec_id", "label", "whole", "near", "bounds", "error", "summary"],
            )
        if counts.any():
            summary = np.concatenate([counts.ravel(), sums.ravel(), depths]).tobytes()
            yield pa.RecordBatch.from_pylist([{"summary": summary}], pa.schema([("vec_id", pa.int64()), ("label", pa.string()), *[(c, pa.binary()) for c in ("whole", "near", "bounds")], ("error", pa.int64()), ("summary", pa.binary())]))

    return state.mapInArrow(run, STATE)


def _totals(assigned: DataFrame, length: int) -> np.ndarray:
    """The sum of all summaries. Its length depends on the codebooks alone, not on the number of vectors."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            for summary in batch.column(0):
                total += np.frombuffer(summary.as_py(), np.int64)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "total"])

    sums = assigned.filter("summary is not null").select("summary").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    out = np.zeros(length, np.int64)
    for r in sums.collect():
        out[r.place] = r.total
    return out


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> CodedVectors:
    """Fit codebooks to ``vectors`` (``vec_id, embedding, label``) and encode every vector with them.

    Components become whole numbers ``floor(scale * x)``. The codebooks start as
    the parts of the ``entries`` (at most 256) vectors with the smallest
    ``vec_id``; each of ``rounds`` rounds moves an entry to the floored mean of
    the parts nearest to it, and entries without parts stay. Rows whose vector
    is null, empty, or holds a null or non-finite component are left out, and so
    are vectors of another length than the commonest. Rows that repeat a
    ``vec_id`` are vectors of their own, and null ids come last. With 64 dimensions,
    components beyond 11,585 count as 11,585, so that distances stay exact.
    Further columns are ignored. A table without usable vectors gives no codes.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).filter(sound)
    common = kept.groupBy(F.size("embedding").alias("size")).count().sort(F.desc("count"), "size").first()
    if common is None:
        return CodedVectors(spark.createDataFrame([], "vec_id long, label string, code binary, error long"), [np.zeros((0, 0), np.int64)] * parts)
    size = common["size"]
    widest = max(j - i for i, j in part_cuts(size, parts))
    kept = kept.filter(F.size("embedding") == size)

    first = kept.sort(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    start = whole_numbers(np.array([r.embedding for r in first]), widest, scale).astype(np.int64)
    books = [start[:, i:j] for i, j in part_cuts(size, parts)]

    def rounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(batch.column(2).flatten().to_numpy().reshape(len(batch), size), widest, scale)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _packed(whole)], ["vec_id", "label", "whole"])

    state = kept.mapInArrow(rounded, "vec_id long, label string, whole binary")
    held = b = min(FIRST_B, len(start) - 1)
    moved = None
    for k in range(rounds + 1):
        state = work.save(_assigned(state, size, books, moved, held, b), f"round-{k}")
        if k:
            work.remove(f"round-{k - 1}")
        if k == rounds:
            break
        totals = _totals(state, parts * len(start) + len(start) * size + MOST_B + 2)
        counts, sums = totals[: parts * len(start)].reshape(parts, -1), totals[parts * len(start) : -(MOST_B + 2)].reshape(-1, size)
        new = [np.where(counts[p][:, None] > 0, sums[:, i:j] // np.maximum(counts[p], 1)[:, None], books[p]) for p, (i, j) in enumerate(part_cuts(size, parts))]
        moved = [np.sqrt(((a - c) ** 2).sum(1)) * (1 + 1e-6) for a, c in zip(new, books)]
        depths = totals[-(MOST_B + 2) :]
        books, held, b = new, b, min(adapted(b, depths), len(start) - 1) if depths.any() else b
        state = state.filter("summary is null")

    @F.arrow_udf("binary")
    def own_entries(near: pa.Array) -> pa.Array:
        return _packed(_binary(near, np.uint8, len(near)).reshape(len(near), parts, b + 1)[:, :, 0])

    return CodedVectors(state.filter("summary is null").select("vec_id", "label", own_entries("near").alias("code"), "error"), books)


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with each vector's error and that of all vectors with its label."""
    coded = encode_vectors(read_corpus(spark, folder, "embeddings"))
    codes = coded.codes
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(coded.codebooks)).alias("codebooks_sha256")
    )
