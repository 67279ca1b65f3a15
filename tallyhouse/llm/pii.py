"""Personal data: fixed formats first, then identifiers found by their context.

Matches of four fixed formats are seeds. The words before a seed form lexical
patterns ("reach me at ..."). Patterns and the identifier-like tokens they
introduce make a graph, which Spark scores in rounds: a pattern is as good as
its known tokens agree on one kind, and tokens introduced by good patterns
become known in turn. So a phone number in an unusual format is found
where phone numbers usually stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import Workspace
from .corpus import read_corpus

KINDS = ("email", "ip", "card", "phone")
#: A pattern counts from this many distinct known tokens of one kind, and this share among its known tokens.
MIN_SUPPORT, MIN_SHARE, ROUNDS = 8, 0.9, 3
#: Known tokens of that kind are at least this share of all its tokens; otherwise it mostly introduces other things.
MIN_KNOWN = 0.5
#: Tokens with a digit or @ of these lengths can be identifiers.
TOKEN_LENGTHS = range(6, 65)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# All number formats lie inside such a run.
_NUMBERS = re.compile(r"[0-9+][0-9 .()+-]{5,}")
# Looking behind for a digit spares long digit runs a new attempt at each digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUPS = re.compile(r"(?<!\w)\(?[0-9]++(?:(?=[ .()-])\)?[ .-]?\(?[0-9]++)+")


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every match of the four fixed formats, by kind and start."""
    found, end, last_at = [], 0, -1
    at = text.find("@")
    while at >= 0:
        if at >= end and (domain := _DOMAIN.match(text, at)):
            before = text[max(end, last_at + 1) : at]
            local = len(before) - len(before.rstrip(_LOCAL))
            if local:
                end = domain.end()
                found.append((0, at - local, end))
        last_at, at = at, text.find("@", at + 1)
    for run in _NUMBERS.finditer(text):
        part, shift = run.group(), run.start()
        if part.count(".") > 2:
            found += [(1, shift + m.start(), shift + m.end()) for m in _IP.finditer(part) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        for m in _CARD.finditer(part):
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, shift + m.start(), shift + m.end()))
        if "+" in part:
            found += [(3, shift + m.start(), shift + m.end()) for m in _PHONE.finditer(part) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return sorted(found)


def _patterns(text: str, start: int) -> list[str]:
    """The last word before a position, and the last two."""
    size = 64
    while len(before := text[max(0, start - size) : start].split()) < 3 and size < start:
        size *= 2
    words = [w.lower() for w in before[-2:]]
    return [" ".join(words[k:]) for k in range(len(words))]


def _identifiers(text: str, taken: list[tuple[int, int, int]], lengths: range = TOKEN_LENGTHS) -> Iterator[tuple[int, int]]:
    """Tokens with a digit or @ that no fixed format touches."""
    spans, k, end = sorted((s, e) for _, s, e in taken), 0, 0
    for hit in re.finditer(r"[0-9@]", text):
        if hit.start() < end:
            continue
        left = text[max(end, hit.start() - lengths.stop) : hit.start()]
        start = hit.start() - len((left.split()[-1:] or [""])[0] if left and not left[-1].isspace() else "")
        token = text[start : start + lengths.stop].split(None, 1)[0]
        end = start + len(token)
        while k < len(spans) and spans[k][1] <= start:
            k += 1
        if k < len(spans) and spans[k][0] < end:
            continue
        core = token.strip(".,;:!?()[]{}<>\"'")
        if len(core) in lengths:
            start += token.index(core)
            yield start, start + len(core)


def _grouped_numbers(text: str, taken: list[tuple[int, int, int]], lengths: range = TOKEN_LENGTHS) -> Iterator[tuple[int, int]]:
    """Digit groups with single spaces between some of them, each run as a whole, outside the fixed formats."""
    at = 0
    for start, end in [*sorted((s, e) for _, s, e in taken), (len(text), len(text))]:
        for run in _NUMBERS.finditer(text, at, max(at, start)):
            for m in _GROUPS.finditer(text, max(at, run.start() - 1), run.end()):
                if " " in m.group() and len(m.group()) in lengths:
                    yield m.span()
        at = max(at, end)


SPAN = "struct<kind:int,start:long,end:long>"
MENTION = "struct<kind:int,start:long,end:long,token:string,patterns:array<string>>"


def _scanned(docs: DataFrame, lengths: range) -> DataFrame:
    """``row, doc_id, mentions``: fixed-format matches, and other identifier-like tokens and grouped numbers with kind -1."""
    kind = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("token", pa.string()), ("patterns", pa.list_(pa.string()))])

    def mentions(text: str) -> list[dict]:
        fixed = fixed_formats(text)
        spans = fixed + [(-1, s, e) for found in (_identifiers, _grouped_numbers) for s, e in found(text, fixed, lengths)]
        return [{"kind": k, "start": s, "end": e, "token": text[s:e].lower(), "patterns": _patterns(text, s)} for k, s, e in spans]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array([mentions(t.as_py() or "") for t in b.column(2)], pa.list_(kind))], ["row", "doc_id", "mentions"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(run, f"row long, doc_id long, mentions array<{MENTION}>")


def score_patterns(graph: DataFrame, work: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """Grow the known tokens over the pattern graph.

    ``graph`` has distinct ``pattern, token, kind`` rows, kind -1 for unknown.
    Returns ``token, kind`` of the tokens that good patterns introduce; of kinds
    that claim a token equally, the first in ``KINDS``.
    """
    found = None
    for _ in range(rounds):
        known = graph if found is None else graph.join(found.withColumnRenamed("kind", "new_kind"), "token", "left").select("pattern", "token", F.coalesce("new_kind", "kind").alias("kind"))
        by_kind = [F.count(F.when(F.col("kind") == k, 1)) for k in range(len(KINDS))]
        scores = known.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if(F.col("kind") >= 0).alias("n_known"), F.array(*by_kind).alias("of"))
        agree = (F.col("support") >= MIN_SHARE * F.col("n_known")) & (F.col("support") >= MIN_KNOWN * F.col("n"))
        best = scores.withColumn("support", F.array_max("of")).filter((F.col("support") >= MIN_SUPPORT) & agree)
        good = best.select("pattern", (F.array_position("of", F.col("support")) - 1).cast("int").alias("good_kind"), (F.col("support") / F.col("n")).alias("share"))
        fresh = known.filter("kind = -1").join(good, "pattern").groupBy("token").agg(F.max_by("good_kind", F.struct("share", -F.col("good_kind"))).alias("kind"))
        fresh = work.save(fresh, "found-tokens")
        if fresh.isEmpty():
            break
        found = fresh if found is None else work.save(found.union(fresh), "known-tokens")
    return found if found is not None else fresh


def _listed(spans: str) -> F.Column:
    """``kind:start:end`` of spans in order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")


def find_personal_data(docs: DataFrame, lengths: range = TOKEN_LENGTHS) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id, fixed, found``, one row per input row: arrays of ``kind``
    (its place in ``KINDS``), ``start`` and ``end`` in code points, for the fixed
    formats and for tokens and grouped numbers that context gave away; spans can
    overlap. ``lengths`` are those that the latter may have. Null and empty texts have none. Repeated rows are searched each; further columns are ignored.
    """
    work = Workspace(docs.sparkSession)
    rows = work.save(_scanned(docs, lengths), "mentions")
    mentions = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    graph = work.save(mentions.select(F.explode("patterns").alias("pattern"), "token", "kind").distinct(), "pattern-graph")
    tokens = score_patterns(graph, work)
    found = (
        mentions.filter("kind = -1")
        .join(tokens.withColumnRenamed("kind", "found_kind"), "token")
        .groupBy("row")
        .agg(F.collect_list(F.struct(F.col("found_kind").alias("kind"), "start", "end")).alias("found"))
    )
    fixed = F.transform(F.filter("mentions", lambda m: m.kind >= 0), lambda m: F.struct(m.kind.alias("kind"), m.start.alias("start"), m.end.alias("end")))
    return rows.join(found, "row", "left").select("doc_id", fixed.alias("fixed"), F.coalesce("found", F.array().cast(f"array<{SPAN}>")).alias("found"))


def _count(spans: str, kind: int) -> F.Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and a checksum of the fixed formats, and all spans."""
    found = find_personal_data(read_corpus(spark, folder))
    counts = [_count("fixed", k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("fixed"), 256).alias("base_sha256"), _listed(F.concat("fixed", "found")).alias("spans"))
