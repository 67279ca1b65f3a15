"""Packing documents into fixed-length token sequences along a space-filling curve.

A document's token counts, hashed to a few dimensions, place it near documents
of similar vocabulary. A Hilbert curve through that space orders the corpus;
Spark range-sorts documents by their place on the curve, and each range is
packed as one stream, so neighbours on the curve share sequences. A stream is
cut every ``length`` tokens, and what is left at its end becomes sequences of
power-of-two lengths, which batch without padding.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..workspace import Workspace
from .corpus import read_corpus

END_OF_DOCUMENT = 1
DIMENSIONS, CURVE_BITS = 3, 16

# What each Latin-1 character is in lower-case text, and the character that stands for it at the end of a piece.
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
_KIND = np.full(256, OTHER, np.uint8)
_MARK = np.arange(256, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = SPACE
_KIND[48:58] = DIGIT
for _c in (*range(97, 123), *range(0xDF, 0x100)):
    _KIND[_c], _MARK[_c] = LETTER, _c - 32
_KIND[0xF7] = OTHER  # the division sign; it and the multiplication sign are free to stand for letters without a capital
_MARK[0xDF], _MARK[0xFF] = 0xD7, 0xF7
for _n, _c in enumerate(c for c in range(33, 127) if not chr(c).isalnum()):
    _KIND[_c], _MARK[_c] = SIGN, _n


class WordTokenizer:
    """Token ids under a vocabulary that splits at white space and marks the end of every piece with ``</w>``.

    Plain Latin text is merged by tiktoken, several times faster than by the
    tokenizer itself. tiktoken knows no end marks, but the text is in lower
    case: a capital stands for a letter that ends its piece, a control character
    for such a punctuation mark, and digits always stand alone. Lines with any
    other character go to the tokenizer, and so do whole texts that name a
    special token, which has an id of its own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.merger = self._merger(self.tokenizer.get_vocab(with_added_tokens=False))

    @staticmethod
    def _merger(vocabulary: dict[str, int]) -> tiktoken.Encoding:
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        # In UTF-8, a letter beyond ASCII is 0xC3 and a byte 0x40 below its code; so is its mark.
        last_byte = {c if c < 128 else c - 64: int(_MARK[c]) if c < 128 else int(_MARK[c]) - 64 for c in range(256) if _KIND[c] in (LETTER, DIGIT, SIGN)}
        inner = {c if c < 128 else c - 64 for c in range(256) if _KIND[c] in (LETTER, SIGN)} | {0xC3}
        ranks = {}
        for token, rank in vocabulary.items():
            raw, ends = bytes(byte_of.get(c, 0) for c in token.removesuffix("</w>")), token.endswith("</w>")
            if raw and inner.issuperset(raw[:-1] if ends else raw) and (not ends or raw[-1] in last_byte):
                ranks[raw[:-1] + bytes([last_byte[raw[-1]]]) if ends else raw] = rank
        unused = itertools.count(max(vocabulary.values()) + 1)
        ranks |= {bytes([b]): next(unused) for b in range(256) if bytes([b]) not in ranks}
        marks = "".join(re.escape(chr(_MARK[c])) for c in range(256) if _KIND[c] in (LETTER, DIGIT, SIGN))
        return tiktoken.Encoding("marked", pat_str=f"[^ {marks}]*[{marks}]", mergeable_ranks=ranks, special_tokens={})

    def _plain(self, codes: np.ndarray) -> np.ndarray:
        """Ids of a text in lower-case character codes that are all plain."""
        codes = np.concatenate((codes, [32, 32, 32])).astype(np.uint8)
        kind = _KIND[codes]
        ends = (kind != np.append(kind[1:], SPACE)) | (kind == DIGIT)
        for i in np.flatnonzero(codes == 39):  # 's 't 'm 'd 're 've 'll are pieces of their own
            tail = bytes(codes[i + 1 : i + 3])
            if (i == 0 or kind[i - 1] != SIGN or ends[i - 1]) and (n := 1 if tail[:1] in (b"s", b"t", b"m", b"d") else 2 if tail in (b"re", b"ve", b"ll") else 0):
                ends[i], ends[i + n] = False, True
        text = np.where(kind == SPACE, 32, np.where(ends, _MARK[codes], codes)).astype(np.uint8).tobytes().decode("latin-1")
        return self.merger.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        if any(name in text for name in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        try:
            codes = np.frombuffer(text.lower().encode("latin-1"), np.uint8)
            if not (_KIND[codes] == OTHER).any():
                return self._plain(codes).astype(self.dtype)
        except UnicodeEncodeError:
            pass
        lines = text.split("\n")
        if len(lines) > 1:
            return np.concatenate([self.encode(line) for line in lines])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker; reading a vocabulary takes longer than a small task."""
    return WordTokenizer(path)


def _projection(size: int) -> np.ndarray:
    """A fixed random sign for every token id and dimension."""
    return np.random.default_rng(7).choice(np.array([-1.0, 1.0], np.float32), (size, DIMENSIONS))


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, tokens, place``: ids with the end-of-document id, their number, and the hashed document vector."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        signs = _projection(max(tokenizer.size, END_OF_DOCUMENT + 1))
        end = np.array([END_OF_DOCUMENT], tokenizer.dtype)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                arrays = [np.append(tokenizer.encode(t or ""), end) for t in part.column(1).to_pylist()]
                place = [(signs[a].sum(0) / len(a)).tolist() for a in arrays]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([a.tobytes() for a in arrays], pa.binary()), pa.array([len(a) for a in arrays], pa.int64()), pa.array(place, pa.list_(pa.float32()))],
                    ["doc_id", "ids", "tokens", "place"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, tokens long, place array<float>")


def hilbert_key(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer ``points`` (n x dimensions, each below ``2 ** bits``)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def along_curve(tokens: DataFrame) -> DataFrame:
    """Adds ``curve``, the place of each document on the Hilbert curve; each dimension spans four deviations around its mean."""
    stats = tokens.agg(*[f(F.col("place")[i]).alias(f"{n}{i}") for i in range(DIMENSIONS) for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(DIMENSIONS)])
    spread = np.array([stats[f"s{i}"] or 1.0 for i in range(DIMENSIONS)])

    @F.arrow_udf("long")
    def curve(place: pa.Array) -> pa.Array:
        points = place.flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
        scaled = np.clip((points - mean) / (4 * spread) + 0.5, 0, 1) * ((1 << CURVE_BITS) - 1)
        return pa.array(hilbert_key(scaled.astype(np.int64)))

    return tokens.withColumn("curve", curve("place"))


PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack(docs: Iterable[tuple[int | None, np.ndarray]], length: int, first_sequence: int) -> Iterator[tuple]:
    """Cut a stream of documents into sequences; the unfilled last one is cut again at powers of two."""
    sequence, used, waiting = first_sequence, 0, []
    for doc_id, ids in docs:
        start = 0
        while start < len(ids):
            n = min(length - used, len(ids) - start)
            waiting.append((doc_id, start, ids[start : start + n], len(ids)))
            start, used = start + n, used + n
            if used == length:
                yield from _placed(waiting, sequence, length)
                sequence, used, waiting = sequence + 1, 0, []
    for bit in range(used.bit_length() - 1, -1, -1):
        if used >> bit & 1:
            room, now = 1 << bit, []
            while room:
                doc_id, start, ids, total = waiting.pop(0)
                now.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    waiting.insert(0, (doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            yield from _placed(now, sequence, length)
            sequence += 1


def _placed(pieces: list[tuple], sequence: int, length: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, total in pieces:
        yield doc_id, start, ids.astype("<u4").tobytes(), len(ids), total, sequence, offset
        offset += len(ids)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    the piece), ``ids`` (little-endian unsigned 32-bit integers), ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null or
    empty text is its end-of-document id alone. Repeated rows are packed each;
    an empty table gives no rows; further columns are ignored. A sequence that
    is shorter than ``length`` has a power of two of tokens.
    """
    work = Workspace(docs.sparkSession)
    tokens = work.save(tokenized(docs, tokenizer_file), "tokens")
    width = _tokenizer(tokenizer_file).dtype

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i.as_py(), np.frombuffer(x.as_py(), width)) for b in batches for i, x in zip(b.column(0), b.column(1)))
        some: list[tuple] = []
        for piece in _pack(rows, length, TaskContext.get().partitionId() << 40):
            some.append(piece)
            if len(some) == 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), PIECE)], schema=PIECE)
                some = []
        if some:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), PIECE)], schema=PIECE)

    # The id breaks ties, so that many copies of one document spread over ranges.
    ordered = along_curve(tokens).repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return ordered.select("doc_id", "ids").mapInArrow(run, "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; each piece comes with the checksum of its ids."""
    return packed_digest(read_corpus(spark, folder))


def packed_digest(docs: DataFrame) -> DataFrame:
    """Pieces of packed documents without their ids, but with the ids' checksum ``ids_crc32``."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
