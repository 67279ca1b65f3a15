"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed letter trigrams. The vectors of a bounded
sample of labelled documents are clustered into a few centroids per language;
a text gets the language of the centroid with the highest cosine, and is
rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_corpus

DIMENSIONS = 4096
#: Labelled documents per language that the centroids are fitted on, and centroids per language.
SAMPLE, CENTROIDS = 400, 3
#: A text is rejected if its cosine is below this share of what the centroid's own documents reach.
#: Texts of fewer than ENOUGH trigrams naturally score lower: the share falls with the root of their number.
REJECT_BELOW, ENOUGH = 0.25, 200
#: Stands for a text without a letter.
UNDETERMINED = "und"

# Letters of the basic plane keep their code; everything else separates words.
_LETTER = np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """Hashed letter trigram counts of a whole text, with word ends as part of the trigrams."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 1 << 16, _LETTER[codes & 0xFFFF], codes)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    mixed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    inside = (b != 32) | (a != 32) & (c != 32)
    return np.bincount(mixed[inside], minlength=DIMENSIONS)[:DIMENSIONS]


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


@dataclass
class Centroids:
    """Fitted model: a row of ``vectors`` per centroid, its language, and the cosine its documents usually reach."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    usual: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], centroids: int = CENTROIDS, seed: int = 5) -> Centroids:
        counts = np.array([trigram_counts(t) for t in texts], np.float32).reshape(-1, DIMENSIONS)
        idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        rows = _unit(np.log1p(counts) * idf)
        labels, rng = np.array(languages, dtype=object), np.random.default_rng(seed)
        vectors, names, usual = [], [], []
        for language in sorted(set(languages)):
            own = rows[labels == language]
            centres = own[rng.choice(len(own), min(centroids, len(own)), replace=False)]
            for _ in range(10):
                nearest = (own @ centres.T).argmax(1)
                centres = _unit(np.array([own[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
            cosine = own @ centres.T
            for k, centre in enumerate(centres):
                mine = cosine[cosine.argmax(1) == k, k]
                if len(mine):
                    vectors.append(centre)
                    names.append(language)
                    usual.append(float(np.median(mine)))
        return cls(idf, np.array(vectors, np.float32).reshape(-1, DIMENSIONS), names, np.array(usual))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and rejection of each text."""
        counts = np.array([trigram_counts(t or "") for t in texts], np.float32).reshape(-1, DIMENSIONS)
        if not self.languages:
            return [(UNDETERMINED, 0.0, True)] * len(texts)
        cosine = _unit(np.log1p(counts) * self.idf) @ self.vectors.T
        best = cosine.argmax(1)
        least = REJECT_BELOW * self.usual[best] * np.sqrt(np.minimum(1, counts.sum(1) / ENOUGH))
        found = []
        for text, k, cos, low in zip(texts, best.tolist(), cosine[np.arange(len(best)), best].tolist(), least.tolist()):
            if text is None or not any(map(str.isalpha, text)):
                found.append((UNDETERMINED, 0.0, True))
            else:
                found.append((self.languages[k], min(1.0, max(0.0, cos)), cos < low))
        return found


def held_out(doc_id: Column) -> Column:
    """Every third document by the checksum of its id is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE) -> DataFrame:
    """``text, lang`` of at most ``per_language`` documents a language, chosen by the hash of their id.

    The choice reads ids and labels only; the chosen ids are few by construction
    (``per_language`` times the number of languages), so they are broadcast to fetch the texts.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    chosen = chosen.select(F.col("doc_id").alias("chosen_id")).distinct()
    return known.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"), "left_semi").select("text", "lang")


def fit_centroids(docs: DataFrame) -> Centroids:
    rows = labelled_sample(docs).sort("lang", F.xxhash64("text")).collect()
    rows = [r for r in rows if any(map(str.isalpha, r.text))]
    return Centroids.fit([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: Centroids | None = None) -> DataFrame:
    """Predicted language of every document.

    Returns ``doc_id, held_out, lang_pred, score, rejected``, one row per input
    row. ``score`` is the cosine to the nearest centroid. A null text or one
    without a letter is ``und`` with score 0 and rejected, as are all texts if
    no document has a label. Ties go to the first language in code point order.
    Predictions use the text alone; further columns are ignored.
    """
    model = model or fit_centroids(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                lang, score, rejected = zip(*model.predict(part.column(2).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                    ["doc_id", "held_out", "lang_pred", "score", "rejected"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: Centroids | None = None) -> DataFrame:
    """The documents whose language is recognised, with all their columns; rejected ones go."""
    model = model or fit_centroids(docs)

    @F.arrow_udf("boolean")
    def recognised(text: pa.Array) -> pa.Array:
        texts = text.to_pylist()
        return pa.array([not r for k in range(0, len(texts), 512) for _, _, r in model.predict(texts[k : k + 512])], pa.bool_())

    return docs.filter(recognised("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    return identify_languages(read_corpus(spark, folder))
