"""Repeated lines, equal or within a few edits of an earlier one.

Equal lines meet under their hash. For the others, a line is cut into one
segment more than the edits allowed: of two lines that close, some segment of
one occurs unchanged in the other, near the same place. Distinct lines are
indexed under their segments and their length, and probed with those substrings
that could be a segment of a line of each length in reach. Pairs that meet are
verified by a bit-parallel edit distance along the band of allowed edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import Workspace
from .corpus import numbered, read_corpus

MAX_EDITS = 2
#: Shorter lines only match when equal: in them, a few edits make another line.
MIN_CHARS = 20
#: Where a line stands. Lines are earlier in the order of these fields.
PLACE = ["doc_id", "row", "line"]


def text_lines(text: str) -> Iterator[tuple[int, str]]:
    """Number and content of each line that is not blank, without the white space around it."""
    for number, line in enumerate(text.split("\n")):
        if line := line.strip():
            yield number, line


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of the ``edits + 1`` even segments of a line of that length."""
    cuts = [length * k // (edits + 1) for k in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def line_keys(line: str, edits: int = MAX_EDITS) -> tuple[list[int], list[int]]:
    """Keys a line is indexed under, and keys that find equally long and shorter lines within ``edits``."""
    raw, length = line.encode("utf-32-le", "surrogatepass"), len(line)

    def key(of_length: int, segment: int, start: int, end: int) -> int:
        return xxhash.xxh64_intdigest(raw[4 * start : 4 * end], of_length * (edits + 1) + segment) - (1 << 63)

    index = [key(length, i, a, b) for i, (a, b) in enumerate(segments(length, edits))]
    probe = []
    for shorter in range(max(1, length - edits), length + 1):
        shift = length - shorter
        for i, (a, b) in enumerate(segments(shorter, edits)):
            # At most i edits precede the segment if it is the first unchanged one, and at most edits - i follow.
            first, last = max(a - i, a + shift - (edits - i), 0), min(a + i, a + shift + (edits - i), length - (b - a))
            probe += [key(shorter, i, p, p + b - a) for p in range(first, last + 1)]
    return index, probe


def _common_start(a: str, b: str) -> int:
    """Length of the longest common beginning, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def letter_parity(line: str) -> int:
    """64 bits that say which letters, hashed, occur an odd number of times. One edit changes two bits at most."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
    bits = np.left_shift(np.uint64(1), (codes * np.uint32(0x9E3779B1) >> np.uint32(26)).astype(np.uint64))
    return int(np.bitwise_xor.reduce(bits).view(np.int64))


def within_edits(a: str, b: str, edits: int = MAX_EDITS) -> bool:
    """Whether the edit distance is at most ``edits``.

    The rows within ``edits`` of the diagonal are a window that slides down one
    row with every column. Their vertical differences are the bits of two
    numbers (``rise`` and ``fall``), updated for the whole column at once
    (Myers' recurrence in Hyyro's form), while the distance is followed along
    the diagonal that ends in the last cell.
    """
    if len(a) < len(b):
        a, b = b, a
    same = _common_start(a, b)
    a, b = a[same:], b[same:]
    distance = len(a) - len(b)
    if distance > edits:
        return False
    width, end = 2 * edits + 1, edits + distance
    full = (1 << width) - 1
    fall = (1 << edits + 1) - 1  # rows above the first
    rise = full ^ fall
    for column, letter in enumerate(b):
        rise, fall = rise >> 1 | 1 << width - 1, fall >> 1
        top = column - edits
        same = sum(1 << t for t in range(max(0, -top), min(width, len(a) - top)) if a[top + t] == letter)
        level = (((same & rise) + rise) ^ rise | same | fall) & full  # cells equal to their diagonal neighbour
        distance += not level >> end & 1
        if distance > edits:  # it never falls along a diagonal
            return False
        right_rise, right_fall = (fall | ~(level | rise)) & full, level & rise
        right_rise, right_fall = (right_rise << 1 | 1) & full, right_fall << 1 & full
        rise, fall = (right_fall | ~(level | right_rise)) & full, right_rise & level
    return distance <= edits


def _all_lines(rows: DataFrame) -> DataFrame:
    """The place and 128-bit hash (``a, b``) of every line that is not blank."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for number, line in text_lines(text.as_py() or ""):
                    h = xxhash.xxh3_128_intdigest(line.encode("utf-8", "surrogatepass"))
                    found.append((doc_id, row, number, (h >> 64) - (1 << 63), (h & (1 << 64) - 1) - (1 << 63)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))], [*PLACE, "a", "b"])

    return rows.select("row", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "text").mapInArrow(run, "doc_id long, row long, line int, a long, b long")


def _keyed_lines(rows: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``a, parity, keys``: letter parity and the index and probe keys of every line long enough for edits, once for each task that reads it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column(0):
                for _, line in text_lines(text.as_py() or ""):
                    if len(line) >= min_chars and line not in found:
                        index, probe = line_keys(line, edits)
                        found[line] = (xxhash.xxh3_128_intdigest(line.encode("utf-8", "surrogatepass")) >> 64) - (1 << 63), letter_parity(line), index + probe
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found.values()), (pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["a", "parity", "keys"])

    return rows.select("text").mapInArrow(run, "a long, parity long, keys array<long>")


def _texts_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``at, content`` of the ``wanted`` lines (``doc_id, row, line``)."""
    per_row = wanted.groupBy(F.col("row").alias("wanted_row")).agg(F.first("doc_id").alias("id"), F.collect_set("line").alias("wanted_lines"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), b.column(3).to_pylist())
            found = [(i, r, n, s) for i, r, t, want in columns for want in [set(want)] for n, s in text_lines(t.as_py() or "") if n in want]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.string()))], [*PLACE, "content"])

    joined = rows.join(per_row, F.col("row") == F.col("wanted_row")).select("id", "row", "text", "wanted_lines")
    return joined.mapInArrow(run, "doc_id long, row long, line int, content string").select(F.struct(*PLACE).alias("at"), "content")


def close_lines(rows: DataFrame, first: DataFrame, work: Workspace, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """First occurrences (``doc_id, row, line``) that are within ``edits`` of a line that occurs earlier.

    ``first`` holds the first occurrence of every distinct line. Keys of equal
    lines are merged before they are spread out, so a frequent line is indexed once.
    """
    keyed = _keyed_lines(rows, edits, min_chars).groupBy("a").agg(F.first("parity").alias("parity"), F.first("keys").alias("keys"))
    keys = keyed.select("a", "parity", F.posexplode("keys").alias("place", "key"))
    indexed, probing = keys.filter(F.col("place") <= edits).alias("i"), keys.filter(F.col("place") > edits).alias("p")
    # Lines that share a segment but differ in more letters than the edits can change are not worth fetching.
    possible = F.bit_count(F.col("i.parity").bitwiseXOR(F.col("p.parity"))) <= 2 * edits
    met = indexed.join(probing, (F.col("i.key") == F.col("p.key")) & (F.col("i.a") != F.col("p.a")) & possible)
    pairs = work.save(met.select(F.least("i.a", "p.a").alias("x"), F.greatest("i.a", "p.a").alias("y")).distinct(), "line-pairs")

    place = first.select("a", F.struct(*PLACE).alias("at"))
    placed = pairs.join(place.toDF("x", "x_at"), "x").join(place.toDF("y", "y_at"), "y")
    placed = work.save(placed.select(F.least("x_at", "y_at").alias("early"), F.greatest("x_at", "y_at").alias("late")), "placed-pairs")
    wanted = work.save(placed.select(F.explode(F.array("early", "late")).alias("at")).select("at.*").distinct(), "wanted-lines")
    content = work.save(_texts_of(rows, wanted), "line-texts")

    @F.arrow_udf("boolean")
    def close(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([within_edits(a, b, edits) for a, b in zip(x.to_pylist(), y.to_pylist())], pa.bool_())

    both = placed.join(content.toDF("early", "early_text"), "early").join(content.toDF("late", "late_text"), "late")
    return both.filter(close("early_text", "late_text")).select("late.*").distinct()


def new_lines(rows: DataFrame, work: Workspace, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``kept_row, kept_lines`` of every row with a new line.

    ``rows`` has ``row`` (a number of its own for each), ``doc_id`` and
    ``text``. ``kept_lines`` are the numbers (from 0) of the lines that neither
    equal nor nearly equal an earlier line, in order of ``doc_id``, row and line;
    rows without a ``doc_id`` come last.
    """
    lines = _all_lines(rows)
    first = work.save(lines.groupBy("a", "b").agg(F.min(F.struct(*PLACE)).alias("at")).select("a", "at.*"), "first-lines")
    close = close_lines(rows, first, work, edits, min_chars)
    kept = first.join(close.select("row", "line"), ["row", "line"], "left_anti")
    return kept.groupBy(F.col("row").alias("kept_row")).agg(F.array_sort(F.collect_list("line")).alias("kept_lines"))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines of every document that say nothing new.

    Returns ``doc_id, n_lines, repeated``, one row per document: how many lines
    are not blank, and the numbers (from 0) of those that equal, or with at
    least ``min_chars`` characters are within ``edits`` of, an earlier line of
    the corpus. White space around a line does not count. Null and empty texts
    have no lines. Every row is a document of its own, also if it repeats a
    ``doc_id`` or has none; those without come last in order. Further columns are ignored.
    """
    work = Workspace(docs.sparkSession)
    rows = numbered(docs.select("doc_id", "text"), work).select("row", "doc.*")
    kept = new_lines(rows, work, edits, min_chars)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            numbers = [[n for n, _ in text_lines(t.as_py() or "")] for t in b.column(2)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(numbers, pa.list_(pa.int32()))], ["row", "doc_id", "lines"])

    lines = rows.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(run, "row long, doc_id long, lines array<int>")
    repeated = F.array_except("lines", F.coalesce("kept_lines", F.array().cast("array<int>")))
    return lines.join(kept, F.col("row") == F.col("kept_row"), "left").select("doc_id", F.size("lines").cast("long").alias("n_lines"), repeated.alias("repeated"))


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without their repeated lines, with all their columns.

    Lines are compared as by ``repeated_lines``. Blank lines stay where they
    are. A document that loses every line stays with an empty text; null texts stay null.
    """

    @F.arrow_udf("string")
    def cleaned(text: pa.Array, kept: pa.Array) -> pa.Array:
        out = []
        for t, keep in zip(text.to_pylist(), kept.to_pylist()):
            gone = {n for n, _ in text_lines(t or "")} - set(keep or ())
            out.append("\n".join(line for n, line in enumerate(t.split("\n")) if n not in gone) if gone else t)
        return pa.array(out, pa.string())

    work = Workspace(docs.sparkSession)
    rows = numbered(docs, work)
    kept = new_lines(rows.select("row", "doc.doc_id", "doc.text"), work, edits, min_chars)
    joined = rows.join(kept, F.col("row") == F.col("kept_row"), "left")
    return joined.select(*[cleaned("doc.text", "kept_lines").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def corpus_line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of all documents, with up to 2 edits."""
    return repeated_lines(read_corpus(spark, folder))
