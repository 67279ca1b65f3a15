"""Licence notices and identifier tags in texts.

One automaton (Aho-Corasick) finds all notice phrases among a text's words,
another the tags that introduce a licence expression. The expression behind a
tag is read with operator precedence (shunting-yard) and weighed: of
alternatives the user takes the freest, joint licences bind as the strictest,
and an exception softens the licence it belongs to.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus

#: Phrases that always name a licence, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices: words as they stand in licence texts and headers.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
#: What introduces a licence expression in a file header or package description.
TAGS = ("spdx-license-identifier:", "license-expression:")
#: How far a licence restricts reuse, by the beginning of its label; the longest that fits counts.
RESTRICTION = {
    "public-domain": 0.1, "cc0": 0.1, "unlicense": 0.1, "0bsd": 0.1,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.2, "zlib": 0.2, "cc-by": 0.3,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.4, "cc-by-sa": 0.5,
    "gpl": 0.6, "agpl": 0.7, "cc-by-nd": 0.8, "cc-by-nc": 0.9, "proprietary": 1.0,
}
UNKNOWN, EXCEPTION = 0.9, 0.2

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def licence_label(identifier: str) -> str:
    """The label of a licence identifier: without ``-only``, ``-or-later``, ``+`` and a final ``.0``."""
    label = re.sub(r"(-only|-or-later|\++)$", "", identifier)
    return re.sub(r"-\d+(\.\d+)*$", "", label) if label.startswith("cc-") else re.sub(r"\.0$", "", label)


def restriction(label: str) -> float:
    fits = [known for known in RESTRICTION if label == known or label.startswith(known + "-")]
    return RESTRICTION[max(fits, key=len)] if fits else UNKNOWN


def parse_expression(text: str) -> list[str]:
    """A lower-case licence expression in postfix order.

    Reading ends at the first thing that cannot continue the expression, such
    as prose or the end of a comment. An operator left without its second
    licence is dropped, and open brackets are closed.
    """
    output, waiting, at, wants_licence = [], [], 0, True
    pending: list[tuple[int, int]] = []  # outputs and operators before a trailing operator
    while token := _TOKEN.match(text, at):
        word = token[1]
        if wants_licence:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _STRENGTH:
                break
            else:
                output.append(word)
                wants_licence = False
        elif word in _STRENGTH:
            while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[word]:
                output.append(waiting.pop())
            pending.append((len(output), len(waiting)))
            waiting.append(word)
            wants_licence = True
        elif word == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                output.append(operator)
        else:
            break
        at = token.end()
    if wants_licence:
        waiting = waiting[: pending[-1][1]] if pending else []
    return output + [operator for operator in reversed(waiting) if operator != "("]


def weigh_expression(postfix: list[str]) -> tuple[list[str], float]:
    """The labels in an expression and how far it restricts reuse, from 0 to 1."""
    labels, stack = [], []
    for item in postfix:
        if item not in _STRENGTH:
            stack.append((item, None))
            continue
        (right, right_value), (left, left_value) = stack.pop(), stack.pop()
        if item == "with":  # what follows is the name of an exception
            stack.append((left, max(0.1, _value(left, left_value, labels) - EXCEPTION)))
        else:
            choose = min if item == "or" else max
            stack.append((None, choose(_value(left, left_value, labels), _value(right, right_value, labels))))
    return labels, _value(*stack[0], labels) if stack else 0.0


def _value(identifier: str | None, value: float | None, labels: list[str]) -> float:
    if value is not None:
        return value
    labels.append(licence_label(identifier))
    return restriction(labels[-1])


@lru_cache
def _automaton(phrases: tuple[tuple[str, tuple], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, value in phrases:
        automaton.add_word(phrase, (len(phrase), *value))
    automaton.make_automaton()
    return automaton


def find_licences(text: bytes) -> dict:
    """All notices, tags and labels of one text; ``scan_licences`` describes the fields."""
    words = text.translate(_WORDS).split()
    # One character a byte: phrases are ASCII, and positions stay those of the bytes.
    spaced = " " + b" ".join(words).decode("latin-1") + " "
    phrases = _automaton(tuple((f" {p} ", (label, p in PHRASES)) for p, label in {**NOTICES, **PHRASES}.items()))
    phrases_found, notices, values = [], [], []
    word, counted = 0, 0
    for start, label, fixed in sorted((end - size + 1, label, fixed) for end, (size, label, fixed) in phrases.iter(spaced)):
        word, counted = word + spaced.count(" ", counted, start), start
        (phrases_found if fixed else notices).append({"label": label, "word": word})
        values.append(restriction(label))
    expressions, labels = [], {x["label"] for x in phrases_found + notices}
    lower = text.lower().decode("latin-1")
    for end, (_, tag) in _automaton(tuple((t, (t,)) for t in TAGS)).iter(lower):
        stop = re.compile(r"[\r\n]|$").search(lower, end + 1).start()
        postfix = parse_expression(lower[end + 1 : stop])
        named, value = weigh_expression(postfix)
        if named:
            expressions.append({"postfix": " ".join(postfix), "restriction": value})
            labels.update(named)
            values.append(value)
    return {"n_words": len(words), "phrases": phrases_found, "notices": notices, "expressions": expressions, "labels": sorted(labels), "score": max(values, default=0.0)}


FOUND = (
    "n_words long, phrases array<struct<label string, word long>>, notices array<struct<label string, word long>>, "
    "expressions array<struct<postfix string, restriction double>>, labels array<string>, score double"
)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences that each document names.

    Returns ``doc_id, n_words, phrases, notices, expressions, labels, score``,
    one row per row of ``docs`` (``doc_id, text``; further columns are ignored).
    ``phrases`` and ``notices`` are the places of fixed phrases and of further
    notices, with the number of their first word from 0, letters A-Z in either
    case. ``expressions`` are those behind an identifier tag, in postfix order.
    ``labels`` are the distinct licences of all three. ``score`` is the
    restriction of the strictest, 0 without a licence. Notices may overlap. Null
    and empty texts have none.
    """
    mark = pa.struct([("label", pa.string()), ("word", pa.int64())])
    types = [pa.int64(), pa.list_(mark), pa.list_(mark), pa.list_(pa.struct([("postfix", pa.string()), ("restriction", pa.float64())])), pa.list_(pa.string()), pa.float64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_licences(t.as_py() or b"") for t in batch.column(1)]
            names = ["n_words", "phrases", "notices", "expressions", "labels", "score"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([f[n] for f in found], t) for n, t in zip(names, types)]], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, f"doc_id long, {FOUND}")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents, with counts and the first and last place of the fixed phrases."""
    starts = F.col("phrases.word")
    return scan_licences(read_corpus(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
