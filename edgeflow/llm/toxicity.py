"""Toxicity scores from a learned lexicon that also catches misspelled terms.

*Lexicon.*  Terms are words, and stems that inflected words start with, whose
documents are labelled toxic far more often than chance allows.  Levenshtein automata of all terms are intersected with the
trie of the lexicon.  The result is made deterministic while words are read, so
most words leave it after a few letters.  Terms of five letters or more match
with one error.  Forms near a term that the
labelled clean documents use are ordinary words and do not match.

*Context.*  Words around a match tell quotation from abuse: each cue changes the
odds of the match by how much more often it stands near terms in toxic than in clean
documents.  Quotation marks around a term count as quotation until labels say otherwise.

*Copies.*  A word that many copies of one toxic document share proves little, so of
labelled documents that share a sketch of their five-word shingles one is learned from.

A document's score is the chance that at least one of its matches is abuse.  The
model learns from at most ``TRAINING_ROWS`` labelled documents, drawn by a hash of
their ids, and keeps at most ``MAX_TERMS`` terms.  Null and empty texts score
as documents without a match do; repeated rows score alike; null labels are
ignored; without labels every score is 0.5.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.quality_classifier import remainder
from edgeflow.llm.storage import stored
from edgeflow.llm.text_arrays import RollingHash, mix, random_words, slices, word_windows

TRAINING_ROWS = 20_000
MAX_TERMS = 5_000
MAX_CUES = 2_000
WINDOW = 5
THRESHOLD = 0.3
#: Odds that a term between quotation marks is abuse, before labels say more.
QUOTED_ODDS = 0.01
#: Greatest chance of a match on its own, so that its context can still outweigh it.
SUREST = 0.95
#: Smallest shingle hashes that make a sketch, and how many words' forms a worker remembers.
SKETCHES, REMEMBERED = 8, 300_000
_MARKS = "\"'“”„«»‘’"
_EDGES = _MARKS + ".,;:!?()[]{}<>…*_-"
_QUOTED = '"'
#: Lengths of stems; a stem is written with a star at its end.
STEMS = range(4, 9)


def stems(word: str) -> list[str]:
    """Beginnings of a word that may be the stem of a term."""
    return [word[:n] + "*" for n in STEMS if n < len(word)]


def allowed_errors(term: str) -> int:
    return int(len(term) >= 5)


class TermAutomaton:
    """Finds the term that a word spells, with a few errors at most.

    A state is a set of trie nodes with the errors made on the way there.
    """

    MAX_STATES = 200_000

    def __init__(self, terms: list[str]):
        self.letters = set("".join(terms))
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.budget = [0]
        for term in terms:
            node = 0
            for letter in term:
                self.budget[node] = max(self.budget[node], allowed_errors(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.budget.append(0)
                node = self.children[node][letter]
            self.budget[node] = max(self.budget[node], allowed_errors(term))
            self.term[node] = term
        self._reset()

    def _reset(self) -> None:
        self.ids: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.sets: list[dict[int, int]] = []
        self.accepts: list[tuple[int, str] | None] = []
        self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state, after terms' letters that the word leaves out were skipped; -1 if none is left."""
        queue = [(n, e) for n, e in nodes.items() if e <= self.budget[n]]
        best: dict[int, int] = {}
        while queue:
            node, errors = queue.pop()
            if errors < best.get(node, 9):
                best[node] = errors
                queue += [(c, errors + 1) for c in self.children[node].values() if errors < self.budget[c]]
        if not best:
            return -1
        key = frozenset(best.items())
        if key not in self.ids:
            self.ids[key] = len(self.steps)
            self.steps.append({})
            self.sets.append(best)
            ends = [(e, t) for n, e in best.items() if (t := self.term[n]) and e <= allowed_errors(t)]
            self.accepts.append(min(ends, default=None))
        return self.ids[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, errors in self.sets[state].items():
            after[node] = min(after.get(node, 9), errors + 1)
            for own, child in self.children[node].items():
                after[child] = min(after.get(child, 9), errors + (own != letter))
        self.steps[state][letter] = out = self._state(after)
        return out

    def match(self, word: str) -> tuple[int, str] | None:
        """Errors and term of the closest term, or None."""
        if len(self.steps) > self.MAX_STATES:
            self._reset()
        state = 0
        for letter in word:
            if letter not in self.letters:
                letter = ""
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                return None
        return self.accepts[state]


def _cues(words: list[str], at: int) -> set[str]:
    """Words around a position, and a mark if it lies between quotation marks."""
    before, after = words[max(0, at - WINDOW) : at + 1], words[at : at + WINDOW + 1]
    cues = {w.strip(_EDGES) for w in before[:-1] + after[1:]} - {""}
    opened = any(w[0] in _MARKS for w in before)
    closed = any(w.rstrip(".,;:!?")[-1:] in tuple(_MARKS) for w in after)
    return cues | {_QUOTED} if opened and closed else cues


class ToxicityModel:
    """Terms with their chance of abuse, ordinary forms near them, and the cues' odds."""

    def __init__(self, terms: dict[str, float], variants: dict[str, float], ordinary: set[str], base: float):
        self.terms, self.variants, self.ordinary, self.base = terms, variants, ordinary, base
        self.cues: dict[str, float] = {_QUOTED: QUOTED_ODDS}
        self.automaton: TermAutomaton | None = None
        self.forms: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None, "forms": {}}

    def form(self, word: str) -> float:
        """Chance that a word on its own is abuse, 0 if it spells no term."""
        if word in self.terms:
            return self.terms[word]
        chance = max((self.terms.get(s, 0.0) for s in stems(word)), default=0.0)
        if chance or word in self.ordinary:
            return chance
        self.automaton = self.automaton or TermAutomaton(list(self.variants))
        found = self.automaton.match(word)
        return self.variants[found[1]] if found else 0.0

    def matches(self, text: str) -> Iterator[tuple[str, float, set[str]]]:
        """Every place where a term stands: the form, its chance and the cues around it."""
        words = text.lower().split()
        distinct, known = set(words), self.forms
        if len(known) > REMEMBERED:
            known.clear()
        for word in distinct:
            if word not in known:
                known[word] = self.form(word.strip(_EDGES))
        forms = {w: p for w in distinct if (p := known[w])}
        if forms:
            for at, word in enumerate(words):
                if word in forms:
                    yield word, forms[word], _cues(words, at)

    def score(self, text: str) -> float:
        worst: dict[str, float] = {}
        for form, chance, cues in self.matches(text):
            chance = min(chance, SUREST)
            odds = chance / (1 - chance) * math.prod(self.cues.get(c, 1.0) for c in cues)
            worst[form] = max(worst.get(form, 0.0), odds / (1 + odds))
        return 1 - (1 - self.base) * math.prod(1 - p for p in worst.values())


def _sketches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest shingle hashes of each text under several permutations."""
    for batch in rows:
        for texts in slices(batch.column(1)):
            starts, ends, first = texts.words()
            shingles, _, owner = word_windows(RollingHash(texts.data).spans(starts, ends), first, 5)
            begin = np.searchsorted(owner, np.arange(len(texts)))
            full = np.bincount(owner, minlength=len(texts)) > 0
            out = np.zeros((len(texts), SKETCHES), np.uint64)
            for k, seed in enumerate(random_words(SKETCHES, 9)):
                if full.any():
                    out[full, k] = np.minimum.reduceat(mix(shingles ^ seed), begin[full])
            values = [row.tolist() if ok else [] for row, ok in zip(out.view(np.int64), full, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(texts)), pa.array(values, pa.list_(pa.int64()))], names=["row", "sketch"])


def without_copies(texts: DataFrame) -> DataFrame:
    """Leave out texts that share a part of their sketch with an earlier one; ``texts`` holds ``row`` and ``text``."""
    parts = texts.select("row", "text").mapInArrow(_sketches, "row long, sketch array<long>").select("row", F.posexplode("sketch"))
    parts = stored(parts, "sketches")
    first = parts.groupBy("pos", "col").agg(F.min("row").alias("first"))
    return texts.join(parts.join(first, ["pos", "col"]).where("row > first").select("row").distinct(), "row", "left_anti")


def _distinct_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = {w.strip(_EDGES) for w in text.as_py().lower().split()} - {""}
            words = sorted(words.union(*map(stems, words)))
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(words), pa.int32()), pa.array(words, pa.string())], names=["label", "word"])


def _chance_of(toxic: int, total: int, share: float) -> float:
    """Logarithm of the chance that ``toxic`` or more of ``total`` documents are toxic, bounded by its first term."""
    ways = math.lgamma(total + 1) - math.lgamma(toxic + 1) - math.lgamma(total - toxic + 1)
    return ways + toxic * math.log(share) + (total - toxic) * math.log1p(-share)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from labelled documents; ``labels`` holds ``doc_id`` and ``label``."""
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.select(F.xxhash64("doc_id").alias("row"), F.col("label").cast("int"), "text"), "labelled-texts")
    texts = stored(without_copies(texts).select("label", "text"), "distinct-texts")
    sizes = dict(texts.groupBy("label").count().collect())
    total = sum(sizes.values())
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel({}, {}, set(), (sizes.get(1, 0) + 1) / (total + 2))
    share = sizes[1] / total
    counts = texts.mapInArrow(_distinct_words, "label int, word string").groupBy("word").agg(
        F.sum("label").cast("long").alias("toxic"), F.count("*").alias("total")
    )
    counts = stored(counts, "word-counts")
    tested = math.log(max(1, counts.where("total >= 3").count()))
    often = counts.where(f"toxic >= 3 and toxic > total * {max(0.5, 2 * share)}").orderBy(F.desc("toxic"), "word").limit(MAX_TERMS)

    def likely(toxic: int, total: int) -> bool:
        return toxic > total * max(0.5, 2 * share) and _chance_of(toxic, total, share) + tested < math.log(0.05)

    found = {r.word: (r.toxic, r.total) for r in often.collect()}
    spelled = {w: n for w, n in found.items() if w[-1] != "*" and likely(*n)}
    terms = {w: (toxic + 0.5) / (total + 1) for w, (toxic, total) in spelled.items()}
    for stem in (w for w in found if w[-1] == "*"):
        # a stem must prove itself beyond the most frequent term that starts with it
        known = max((n for w, n in spelled.items() if w.startswith(stem[:-1])), default=(0, 0))
        toxic, total = (max(0, x - y) for x, y in zip(found[stem], known, strict=True))
        if likely(toxic, max(toxic, total)):
            terms[stem] = (toxic + 0.5) / (max(toxic, total) + 1)

    # forms near a term: words found in one document show what to expect of forms never seen before
    automaton = TermAutomaton(list(spelled))

    def near(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(w, n, m[1]) for w, n in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True) if w not in terms and (m := automaton.match(w))]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()), strict=True)], names=["word", "clean", "term"])

    forms = counts.select("word", F.expr("total - toxic"), "total").where("substring(word, -1, 1) != '*'").mapInArrow(near, "word string, clean long, term string").collect() if spelled else []
    seen: dict[str, list[int]] = {}
    for r in forms:
        if r.clean <= 1:
            seen.setdefault(r.term, []).append(1 - r.clean)
    every = [x for found in seen.values() for x in found]
    general = (sum(every) + 2) / (len(every) + 3)
    variants = {t: (sum(seen.get(t, [])) + 2 * general) / (len(seen.get(t, [])) + 2.1) for t in spelled}
    model = ToxicityModel(terms, variants, {r.word for r in forms if r.clean}, 0.0)

    def contexts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for label, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                cues = [c for _, _, around in model.matches(text) for c in ["", *around]] or [None]
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(cues), pa.int32()), pa.array(cues, pa.string())], names=["label", "cue"])

    cues = stored(texts.mapInArrow(contexts, "label int, cue string").groupBy("cue").agg(F.sum("label").alias("toxic"), F.count("*").alias("total")), "cues")
    # null counts documents without a match, the empty cue counts matches
    plain = cues.where("cue is null").first()
    model.base = (plain.toxic + 0.5) / (plain.total + 10) if plain else share
    near_terms = cues.where("cue = ''").first()
    if near_terms:
        abuse, quotes = near_terms.toxic, near_terms.total - near_terms.toxic
        frequent = cues.where(f"cue != '' and (total - toxic >= 2 or cue = '{_QUOTED}')").orderBy(F.desc("total"), "cue").limit(MAX_CUES)
        for r in frequent.collect():
            usual = 20 * r.total / near_terms.total
            odds = (r.toxic + usual) / (abuse + 20) / ((r.total - r.toxic + usual) / (quotes + 20))
            model.cues[r.cue] = odds * (QUOTED_ODDS ** (20 / (20 + r.total)) if r.cue == _QUOTED else 1)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and a ``score`` between 0 and 1 for every document's whole text."""
    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            scores = [model.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(remainder(4) != 2)
    scored = toxicity_scores(docs, fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label"))))
    return scored.select("doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
