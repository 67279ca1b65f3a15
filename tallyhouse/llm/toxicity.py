"""Toxicity by approximate lexicon matching and context.

The lexicon is learned from labelled documents: words and word beginnings that
mark toxic texts. All terms share one trie, and a Levenshtein automaton runs
through it: a state is the set of trie nodes that the letters read so far can
reach within the allowed number of edits. States are worked out once each, so
a word costs one table look-up per letter until no term can match any more.
Words and marks around a match tell a quoted or reported term from one used as
abuse: how much each of these signs excuses is learned from the labelled
documents as well, starting from a guess for common signs of quotation.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus

#: Labelled documents of each class that the lexicon is learned from.
SAMPLE = 2000
#: Word beginnings of these lengths can be terms.
STEM_LENGTHS = range(4, 9)
MAX_EDITS = 1
#: Score from which a document is predicted toxic.
THRESHOLD = 0.3
#: Words on each side of a match that are searched for signs of quotation or report.
CONTEXT = 4
#: How often a match with a sign of quotation is abuse, and as how many texts this guess counts.
QUOTED_SHARE, GUESSED_TEXTS = 0.1, 4
#: As how many texts it counts that any other word says nothing.
NEUTRAL_TEXTS = 20
QUOTE_MARKS = "\"“”„«»‘‹›"
REPORTING = frozenset("said says called quote quoted wrote word term meaning disse dijo llamó palabra écrit disait mot sagte nannte wort zitat".split())
#: The sign that quotation marks enclose a match.
QUOTED = "\""
#: Distinct words whose match a task remembers.
REMEMBERED_WORDS = 1_000_000


def core(word: str) -> str:
    """A word in lower case without the punctuation and symbols around it."""
    word = word.lower()
    if word.isalpha():
        return word
    i, j = 0, len(word)
    while i < j and not word[i].isalpha():
        i += 1
    while i < j and not word[j - 1].isalpha():
        j -= 1
    return word[i:j]


class TrieAutomaton:
    """Finds the lexicon term within ``edits`` of a word, or of a word's beginning for terms that end in ``*``."""

    def __init__(self, terms: Iterable[str], edits: int = MAX_EDITS):
        self.edits, self.children, self.ends = edits, [{}], [None]
        for term in sorted(terms):
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            if self.ends[node] is None or term.endswith("*"):
                self.ends[node] = term
        self.letters = {c for node in self.children for c in node}
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[tuple[str, int] | None, tuple[str, int] | None]] = []
        self.sets: list[dict[int, int]] = []
        self.start = self._state({0: 0})

    def _state(self, reach: dict[int, int]) -> int:
        """Number of the state for trie nodes reached at a cost, after skipping trie letters where edits are left."""
        waiting = list(reach)
        while waiting:
            node = waiting.pop()
            if reach[node] < self.edits:
                for child in self.children[node].values():
                    if reach[node] + 1 < reach.get(child, self.edits + 1):
                        reach[child] = reach[node] + 1
                        waiting.append(child)
        key = frozenset(reach.items())
        if key not in self.states:
            self.states[key] = len(self.moves)
            self.moves.append({})
            self.sets.append(reach)
            ends = sorted((cost, self.ends[n]) for n, cost in reach.items() if self.ends[n])
            whole = next(((t, c) for c, t in ends), None)
            begun = next(((t, c) for c, t in ends if t.endswith("*")), None)
            self.found.append((whole, begun))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reach: dict[int, int] = {}
        for node, cost in self.sets[state].items():
            if letter in self.children[node]:
                child = self.children[node][letter]
                reach[child] = min(cost, reach.get(child, cost))
            if cost < self.edits:  # the letter is extra, or stands for another
                for other in (node, *self.children[node].values()):
                    reach[other] = min(cost + 1, reach.get(other, cost + 1))
        return self._state(reach) if reach else -1

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its distance."""
        state, begun = self.start, None
        for letter in word:
            known = letter if letter in self.letters else ""
            moves = self.moves[state]
            if known not in moves:
                moves[known] = self._move(state, known)
            state = moves[known]
            if state < 0:
                return begun
            stem = self.found[state][1]
            if stem and (begun is None or stem[1] < begun[1]):
                begun = stem
        whole = self.found[state][0]
        return whole if whole and (begun is None or whole[1] <= begun[1]) else begun


def _terms(word: str) -> list[str]:
    """The terms under which a word can be learned: itself, and its beginnings."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if n < len(word))]


def learn_terms(toxic: list[list[str]], clean: list[list[str]]) -> list[str]:
    """Words and beginnings that mark toxic texts and hardly occur in clean ones.

    Texts are lists of words. A term counts once per different word before it,
    not per text, so that copies of one text prove no more than that text. It
    is taken if so many contexts could not all be toxic by chance, with all
    candidates tried, and if no shorter term already covers it.
    """
    if not toxic or not clean:
        return []
    texts = Counter(t for words in toxic for t in {t for w in set(words) for t in _terms(w)})
    prior = len(toxic) / (len(toxic) + len(clean))
    least = max(3, math.ceil(math.log(100 * len(texts)) / -math.log(prior)))
    texts = {t: n for t, n in texts.items() if n >= least}
    innocent = Counter(t for words in clean for t in {t for w in set(words) for t in _terms(w) if t in texts})
    good = {t for t, n in texts.items() if innocent[t] * len(toxic) <= 0.02 * n * len(clean)}
    contexts = Counter(t for t, _ in {(t, before) for words in toxic for before, w in zip(["", *words], words) for t in _terms(w) if t in good})
    chosen: list[str] = []
    # A beginning is better than the words it covers if it has more contexts, and a longer one if it has as many.
    for term in sorted((t for t in good if contexts[t] >= least), key=lambda t: (-contexts[t], t.endswith("*"), -len(t), t)):
        stem = term.rstrip("*")
        if not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen.append(term)
    return chosen


@dataclass
class Lexicon:
    """Learned terms, and for each term and distance the share of toxic texts among those that hold it."""

    automaton: TrieAutomaton
    weights: dict[tuple[str, int], float]
    base: float
    #: For each sign around a match, the share of its weight that is left.
    excuses: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, texts: list[str], labels: list[int]) -> Lexicon:
        words = [[c for w in t.split() if len(c := core(w)) > 2] for t in texts]
        toxic = [w for w, y in zip(words, labels) if y]
        clean = [w for w, y in zip(words, labels) if not y]
        automaton = TrieAutomaton(learn_terms(toxic, clean))
        seen: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0])
        for own, y in zip(words, labels):
            hits = {m for w in set(own) if (m := automaton.match(w))}
            exact = any(cost == 0 for _, cost in hits)
            for hit in hits:
                if hit[1] == 0 or not exact:  # a misspelling is judged where it stands alone
                    seen[hit][bool(y)] += 1
        share = sum(map(bool, labels)) / max(1, len(labels))
        # One made-up text of each class keeps rare terms uncertain; an unseen misspelling counts half its term.
        weights = {hit: (n[1] + share) / (sum(n) + 1) for hit, n in seen.items()}
        for (term, cost), w in list(weights.items()):
            if cost == 0:
                for c in range(1, MAX_EDITS + 1):
                    weights.setdefault((term, c), w * 0.5**c)
        lexicon = cls(automaton, weights, 0.5 * min(share, 0.2))
        lexicon.excuses = learn_excuses(lexicon, texts, labels)
        return lexicon

    def term_weight(self, word: str) -> float:
        hit = self.automaton.match(word) if len(word) > 2 else None
        weight = self.weights.get(hit, 0.0) if hit else 0.0
        return weight if weight > 2 * self.base else 0.0


def signs(words: list[str], at: int) -> set[str]:
    """What stands around a match: the words nearby, and ``QUOTED`` if quotation marks enclose it."""
    before, after = words[max(0, at - CONTEXT) : at + 1], words[at : at + CONTEXT + 1]
    marks = any(w[0] in QUOTE_MARKS for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(QUOTE_MARKS) for w in after)
    return {core(w) for w in before[:-1] + after[1:]} | ({QUOTED} if marks else set())


def learn_excuses(lexicon: Lexicon, texts: list[str], labels: list[int]) -> dict[str, float]:
    """How much of a match's weight is left beside each sign: the share of abuse with the sign against that of all matches."""
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    matched, weigh = [0, 0], lru_cache(REMEMBERED_WORDS)(lexicon.term_weight)
    for text, toxic in zip(texts, labels):
        words = text.split()
        at = [i for i, w in enumerate(words) if weigh(core(w))]
        matched[bool(toxic)] += bool(at)
        for sign in set().union(*(signs(words, i) for i in at)):
            seen[sign][bool(toxic)] += 1
    usual = (matched[1] + 1) / (sum(matched) + 1)
    excuses = {}
    for sign in {*seen, QUOTED, *REPORTING}:
        clean, toxic = seen.get(sign, (0, 0))
        guess, texts_guessed = (QUOTED_SHARE, GUESSED_TEXTS) if sign == QUOTED or sign in REPORTING else (usual, NEUTRAL_TEXTS)
        left = (toxic + guess * texts_guessed) / (clean + toxic + texts_guessed) / usual
        if left < 1:
            excuses[sign] = left
    return excuses


class Scorer:
    """Scores texts one after another, remembering the weight of each distinct word."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.checked, self.marked = lexicon, set(), {}

    def score(self, text: str | None) -> float:
        """Chance that at least one match is abuse; the base rate's share if there is none."""
        words = (text or "").split()
        distinct = set(words)
        for w in distinct - self.checked:
            if weight := self.lexicon.term_weight(core(w)):
                self.marked[w] = weight
        self.checked |= distinct
        innocent = 1 - self.lexicon.base
        if not self.marked.keys().isdisjoint(distinct):
            for i, w in enumerate(words):
                if w in self.marked:
                    innocent *= 1 - self.marked[w] * min((self.lexicon.excuses.get(s, 1.0) for s in signs(words, i)), default=1.0)
        if len(self.checked) > REMEMBERED_WORDS:
            self.checked, self.marked = set(), {}
        return 1 - innocent


def held_out(doc_id: Column) -> Column:
    """Every fourth document by the checksum of its id is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn from at most ``sample`` toxic and ``sample`` clean labelled documents, chosen by the hash of their id."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = known.filter("toxic = 1").sort(*order).limit(sample).union(known.filter("toxic = 0").sort(*order).limit(sample))
    chosen = F.broadcast(chosen.withColumnRenamed("doc_id", "labelled_id"))  # at most twice the sample
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "toxic").collect()
    return Lexicon.fit([r.text or "" for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every document.

    Returns ``doc_id, held_out, score, predicted``, one row per input row.
    ``predicted`` is 1 from ``threshold`` on. Null and empty texts, and texts
    without a match, get a low score below it. Scores use the text alone;
    further columns are ignored, repeated rows score alike.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            scores = [scorer.score(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from the labelled documents that are not held out."""
    docs = read_corpus(spark, folder)
    return score_toxicity(docs, fit_lexicon(docs, read_corpus(spark, folder, "labels")))
