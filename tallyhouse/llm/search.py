"""Ranked search: the best documents for each of a set of queries, by the words they share.

A score is the inner product of a query's term weights and a document's term
impacts. Documents are ordered by the length of their impact vector. As a score
is at most the product of both lengths, a query whose tenth best score is known
needs no vector shorter than that score allows: the reader skips whole row
groups of them, and every batch drops the queries it is too short for. Inside a
batch, a document's score is bounded by its exact share over the query's few
heaviest terms plus the product of the remaining lengths. What stays above the
bound is scored again in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import Workspace
from .corpus import read_corpus

BEST = 10
#: Characters of query texts that are searched for together.
QUERY_CHARS = 4_000_000
#: Share of the vectors, the longest ones, that set the first bounds.
HEAD = 0.02
#: Heaviest terms of a query that are looked up before a document is bounded.
FOCUS = 8
#: Documents scored together; the first batches of a task are smaller, until bounds are known.
BATCH, FIRST_BATCH = 4_096, 256

_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return text.translate(_KEPT).split()


@dataclass
class Corpus:
    """Statistics of all documents, and of each term of the queries."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The impact of a term that occurs ``counts`` times in a document of ``sizes`` terms."""
        if int(sizes.max(initial=0)) * 75 * self.documents < 2**63:
            m = 25 + 75 * sizes * self.documents // self.terms
        else:
            m = np.array([25 + 75 * int(n) * self.documents // self.terms for n in sizes], np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 8 * m)


@dataclass
class Query:
    ids: np.ndarray  # its terms, heaviest first
    weights: np.ndarray  # weight times occurrences
    length: float
    rest: float  # length without the focus terms


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and values of a column of lists."""
    offsets = column.offsets.to_numpy()
    return np.diff(offsets), column.values.to_numpy()[offsets[0] : offsets[-1]]


def _term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, ids, counts``: the number of all terms, and the ``vocabulary`` terms with their occurrences."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, counts = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py() or b"")
                known = np.fromiter((i for i in map(vocabulary.get, found) if i is not None), np.int32)
                sizes.append(len(found))
                one = np.unique(known, return_counts=True)
                ids.append(one[0])
                counts.append(one[1].astype(np.int32))
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x) if x else [], pa.int32())) for x in (ids, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "ids", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, n long, ids array<int>, counts array<int>")


def _document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_lists(batch.column(0))[1], minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "documents"])

    out = np.zeros(size, np.int64)
    for r in vectors.select("ids").mapInArrow(run, "id long, documents long").groupBy("id").agg(F.sum("documents").alias("documents")).collect():
        out[r.id] = r.documents
    return out


def _by_length(vectors: DataFrame, corpus: Corpus) -> DataFrame:
    """``doc_id, length, ids, impacts`` of documents that hold a query term, longest first."""
    roots = np.sqrt(corpus.weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = _lists(batch.column("ids"))
            impacts = corpus.impacts(_lists(batch.column("counts"))[1].astype(np.int64), np.repeat(batch.column("n").to_numpy(), sizes))
            lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), (roots[ids] * impacts) ** 2, len(sizes)))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(impacts, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths), batch.column("ids"), lists], ["doc_id", "length", "ids", "impacts"])

    found = vectors.filter("doc_id is not null and size(ids) > 0").mapInArrow(run, "doc_id long, length double, ids array<int>, impacts array<int>")
    return found.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))


def _best_of(scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:best]
    return scores[order], ids[order]


def _search(vectors: DataFrame, queries: list[Query], least: np.ndarray, corpus: Corpus, best: int) -> DataFrame:
    """``query, doc_id, score``: from each task the ``best`` documents of every query that reach ``least``."""

    def batches_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = FIRST_BATCH
        for batch in batches:
            at = 0
            while at < len(batch):
                yield batch.slice(at, size)
                at, size = at + size, min(2 * size, BATCH)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots, weight_of = np.sqrt(corpus.weights), np.zeros(len(corpus.weights), np.int64)
        bound = least.copy()
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches_of(batches):
            doc_ids, lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
            sizes, ids = _lists(batch.column("ids"))
            impacts = _lists(batch.column("impacts"))[1].astype(np.int64)
            begins = np.concatenate(([0], np.cumsum(sizes)))
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(ids, kind="stable")
            places = np.searchsorted(ids[order], np.arange(len(roots) + 1))
            longest = lengths.max()
            for number, q in enumerate(queries):
                if q.length * longest < bound[number]:
                    continue
                focus = q.ids[:FOCUS]
                postings = np.concatenate([order[places[t] : places[t + 1]] for t in focus])
                sums = np.repeat(q.weights[:FOCUS], places[focus + 1] - places[focus]) * impacts[postings]
                partial = np.bincount(row[postings], sums, len(sizes))
                seen = np.bincount(row[postings], (roots[ids[postings]] * impacts[postings]) ** 2, len(sizes))
                most = partial + q.rest * np.sqrt(np.maximum(lengths**2 - seen, 0) + 1e-9 * lengths**2)
                left = np.flatnonzero(most * (1 + 1e-9) >= bound[number])
                if not len(left):
                    continue
                weight_of[q.ids] = q.weights
                starts = np.concatenate(([0], np.cumsum(sizes[left])[:-1]))
                inside = np.repeat(begins[left] - starts, sizes[left]) + np.arange(sizes[left].sum())
                scores = np.add.reduceat(weight_of[ids[inside]] * impacts[inside], starts)
                weight_of[q.ids] = 0
                good = scores >= max(bound[number], 1)
                if good.any():
                    top[number] = _best_of(np.concatenate([top[number][0], scores[good]]), np.concatenate([top[number][1], doc_ids[left[good]]]), best)
                    if len(top[number][0]) == best:
                        bound[number] = max(bound[number], top[number][0][-1])
        counts = [len(s) for s, _ in top]
        if any(counts):
            columns = np.repeat(np.arange(len(queries)), counts), np.concatenate([i for _, i in top]), np.concatenate([s for s, _ in top])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return vectors.mapInArrow(run, "query long, doc_id long, score long")


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def _search_block(docs: DataFrame, texts: list[str], work: Workspace, best: int) -> DataFrame | None:
    """The ranked documents for a few queries, numbered by their place; none if no document shares a term with them."""
    counted = [Counter(terms((t or "").encode("utf-8", "surrogatepass"))) for t in texts]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
    vectors = work.save(_term_vectors(docs, vocabulary), "term-vectors")
    totals = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    if not vocabulary or not totals.terms:
        return None
    documents = _document_counts(vectors, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * d + 1))) for d in documents.tolist()], np.int64)
    corpus = Corpus(totals.documents, totals.terms, weights)

    queries = []
    for counts in counted:
        ids = np.array([vocabulary[t] for t in counts], np.int64)
        own = weights[ids] * np.array(list(counts.values()), np.int64)
        order = np.argsort(-own, kind="stable")
        ids, own = ids[order], own[order]
        shares = np.array(list(counts.values()), float)[order] * np.sqrt(weights[ids])
        queries.append(Query(ids, own, float(np.linalg.norm(shares)), float(np.linalg.norm(shares[FOCUS:]))))
    queries_with_terms = [(i, q) for i, q in enumerate(queries) if q.length > 0]
    if not queries_with_terms:
        return None

    places, queries = zip(*queries_with_terms)
    ordered = work.save(_by_length(vectors, corpus), "by-length")
    cut = (ordered.approxQuantile("length", [1 - HEAD], HEAD / 4) or [0.0])[0]
    least = np.zeros(len(queries))
    head = work.save(_search(ordered.filter(F.col("length") >= cut), queries, least, corpus, best), "longest")
    for r in _ranked(head, best).filter(F.col("rank") == best).collect():
        least[r["query"]] = r.score
    shortest = min(bound / q.length for bound, q in zip(least, queries)) * (1 - 1e-9)
    others = ordered.filter((F.col("length") < cut) & (F.col("length") >= float(shortest)))
    found = _ranked(head.union(_search(others, queries, least, corpus, best)), best)
    numbers = F.array(*[F.lit(p) for p in places])
    return found.select(F.element_at(numbers, (F.col("query") + 1).cast("int")).alias("query"), "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text``, ``queries`` has ``item_id, text``. A term
    weighs more the fewer documents hold it, and counts less with every
    repetition and in long documents. Only scores above 0 are returned, equal
    ones in order of ``doc_id``. Documents without a ``doc_id`` count in the
    statistics but are not ranked; null and empty texts have no terms. Rows that
    repeat an ``item_id`` are queries of their own. Further columns are ignored.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    items = work.save(queries.select(F.monotonically_increasing_id().alias("row"), "item_id", "text"), "queries")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    out = spark.createDataFrame([], items.select("item_id").schema).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).sort("row").collect()
        found = _search_block(docs, [r.text for r in rows], work, best) if rows else None
        if found is not None:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"place int, item_id {items.schema['item_id'].dataType.simpleString()}")
            out = out.union(found.join(F.broadcast(names), F.col("query") == F.col("place")).select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
