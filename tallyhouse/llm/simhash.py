"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``d`` of 64 bits, cut into
``d // 2 + 1`` segments, have a segment that differs in at most one bit. Each
distinct fingerprint is indexed under every segment as it is and under every
segment with one bit deleted; an equality join on these signatures finds all
pairs to verify, and nothing else is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import Workspace
from .components import connected_components
from .corpus import numbered, read_corpus

BITS = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, each hashed with XXH64 (seed 42).

    Letters A-Z count as lower case. A text of fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()  # bytes: only ASCII letters and white space are special
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())], dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long), one row per document. A null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py() or b"", shingle) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _signatures(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Rows ``sig, fp, rep, side``: a signature for each segment as it is, and for each bit deleted from its segment.

    Two fingerprints that share a deletion signature only need comparing if the
    deleted bit differs, as equal segments already meet under the whole segment.
    So ``side`` holds that bit, and 2 for whole segments.
    """
    segments = max_bits // 2 + 1
    cuts = [BITS * k // segments for k in range(segments + 1)]
    whole = [((1 << j) - 1) ^ ((1 << i) - 1) for i, j in zip(cuts, cuts[1:])]
    kept = [next(m for m in whole if m >> bit & 1) ^ (1 << bit) for bit in range(BITS)] + whole
    masks = F.array(*[F.lit(_signed(m)) for m in kept])
    bits = F.array(*[F.lit(_signed(1 << bit)) for bit in range(BITS)] + [F.lit(0)] * segments)
    each = distinct.select("fp", "rep", F.explode(F.sequence(F.lit(0), F.lit(len(kept) - 1))).alias("v"))
    bit = F.element_at(bits, F.col("v") + 1)
    return each.select(
        F.xxhash64("v", F.col("fp").bitwiseAND(F.element_at(masks, F.col("v") + 1))).alias("sig"),
        "fp",
        "rep",
        F.when(F.col("v") >= BITS, 2).when(F.col("fp").bitwiseAND(bit) != 0, 1).otherwise(0).cast("byte").alias("side"),
    )


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints at most ``max_bits`` apart, as pairs of their representatives (``a``, ``b``)."""
    rows = _signatures(distinct, max_bits)
    # Sizes are planned without the rows that the signatures add, so a side could be taken for small enough to broadcast.
    left, right = rows.filter("side != 1").alias("l").hint("merge"), rows.filter("side != 0").alias("r")
    # Signatures are hashes; a false match fails the check of all 64 bits like any other.
    near = F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_bits
    once = (F.col("l.side") == F.col("r.side")) & (F.col("l.fp") < F.col("r.fp")) | (F.col("l.side") == 0) & (F.col("r.side") == 1)
    return left.join(right, (F.col("l.sig") == F.col("r.sig")) & once & near).select(F.col("l.rep").alias("a"), F.col("r.rep").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id, fingerprint, component_id``: the fingerprint as 16 hex
    digits, and the smallest ``doc_id`` reachable over fingerprints at most
    ``max_bits`` apart, the document itself included. Documents with equal
    fingerprints are one class and enter the join once. Null and empty texts
    have fingerprint 0 and are linked like any other. A row with a null
    ``doc_id`` keeps its row and joins its class; rows that repeat a ``doc_id``
    each keep theirs. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession)
    fps = work.save(fingerprints(docs, shingle), "fingerprints")
    distinct = work.save(fps.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct")
    groups = connected_components(fingerprint_links(distinct.filter("rep is not null"), max_bits), work)
    # Tables with a row per document or link are never broadcast, as the driver would have to hold them.
    classes = distinct.join(groups.hint("merge"), distinct.rep == groups.node, "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return fps.join(classes.hint("merge"), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest ``doc_id``.

    Every row counts as a document, also if it repeats a ``doc_id`` or has none.
    One without is kept only if its whole group has none.
    """
    work = Workspace(docs.sparkSession)
    rows = numbered(docs, work)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle, max_bits)
    placed = work.save(rows.select("row", F.col("doc.doc_id").alias("id")).join(groups.select(F.col("doc_id").alias("row"), "component_id").hint("merge"), "row"), "placed")
    kept = placed.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("least")).select("component_id", F.col("least.row").alias("kept"))
    # Few rows go, so their numbers are the smaller table to hold against the texts.
    gone = placed.join(kept.hint("merge"), "component_id").filter("row != kept").select("row")
    return rows.join(work.save(gone, "gone"), "row", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicate_groups(read_corpus(spark, folder))
