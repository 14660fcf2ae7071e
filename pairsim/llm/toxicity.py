"""Toxic documents, found by abusive terms, misspelled ones included, and their context.

The terms are learnt from labelled texts: words that stand in toxic texts much more
often than chance allows. They form a trie. A Levenshtein automaton, which accepts all
words within a few edits of a term, runs through that trie for all terms at once; the
result is one table of states, compiled as far as the words of the corpus reach into it.

What a hit counts depends on the words around it: less inside quotation marks or beside
words of reporting, more beside words of address. Texts are scored by what their terms
count together, at most and on average, by a logistic curve that is fitted to the labels.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.batches import in_slices
from pairsim.llm.tables import read
from pairsim.storage import kept
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: Words, with signs inside that hide letters, and quotation marks.
TOKEN = re.compile("\\w+(?:[*@$!'’-]+\\w+)*|[\"“”„«»]")
MARKS = frozenset("\"“”„«»")
#: Words of reporting and of address in English, German, French and Spanish.
REPORTING = frozenset(
    "said says called calls wrote writes quote quoted word term sagte schrieb nannte zitat wort dit écrit appelé mot citation dijo escribió llamó palabra cita".split()
)
ADDRESS = frozenset("you your you're yourself u du dich dir dein ihr euch tu toi te ton vous votre tú ti usted vosotros".split())
WINDOW = 8
QUOTED, REPORTED, ADDRESSED = 0.25, 0.6, 1.25


def edits_allowed(term: str) -> int:
    """Short words are near too many others."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


class FuzzyLexicon:
    """Finds the term within the fewest edits of a word, for many words at once.

    A state is a set of places in the trie, each with the edits made on the way
    there. ``max_states`` bounds the table; a full one is compiled anew.
    """

    def __init__(self, terms: list[str], max_states: int = 50_000):
        self.terms, self.max_states = terms, max_states
        self.children: list[dict[int, int]] = [{}]
        self.term_at, self.allowed = {}, [0]
        letters = sorted({c for t in terms for c in t})
        self.letters = np.array([ord(c) for c in letters] or [0], np.uint32)
        kind = {c: i for i, c in enumerate(letters)}
        for number, term in enumerate(terms):
            node, most = 0, edits_allowed(term)
            self.allowed[0] = max(self.allowed[0], most)
            for c in term:
                if kind[c] not in self.children[node]:
                    self.children[node][kind[c]] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][kind[c]]
                self.allowed[node] = max(self.allowed[node], most)
            self.term_at.setdefault(node, number)
        self.longest = max(map(len, terms), default=0) + 2
        self.clear()

    def clear(self) -> None:
        self.states: list[dict[int, int]] = []
        self.numbers: dict[tuple, int] = {}
        self.steps = np.zeros((0, len(self.letters) + 1), np.int32)
        self.found = np.zeros((0, 2), np.int32)
        # The empty set accepts nothing, whatever follows.
        self.state({})
        self.steps[0] = 0
        self.first = self.state({0: 0})

    def state(self, places: dict[int, int]) -> int:
        """The number of a set of places, after adding those that are reached by leaving letters out."""
        full, open_places = dict(places), list(places)
        while open_places:
            node = open_places.pop()
            for child in self.children[node].values():
                edits = full[node] + 1
                if edits <= self.allowed[child] and edits < full.get(child, 9):
                    full[child] = edits
                    open_places.append(child)
        key = tuple(sorted(full.items()))
        if key not in self.numbers:
            number = self.numbers[key] = len(self.states)
            self.states.append(full)
            ends = [(e, self.term_at[n]) for n, e in key if n in self.term_at and e <= edits_allowed(self.terms[self.term_at[n]])]
            if number >= len(self.steps):
                more = max(256, number)
                self.steps = np.vstack([self.steps, np.full((more, self.steps.shape[1]), -1, np.int32)])
                self.found = np.vstack([self.found, np.full((more, 2), -1, np.int32)])
            if ends:
                self.found[number] = min(ends)
        return self.numbers[key]

    def step(self, state: int, letter: int) -> int:
        """Read one letter: the next one of a term, one in place of it, or one too many."""
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.allowed[node] and edits < after.get(node, 9):
                after[node] = edits

        for node, edits in self.states[state].items():
            reach(node, edits + 1)
            for own, child in self.children[node].items():
                reach(child, edits + (own != letter))
        return self.state(after)

    def match(self, words: list[str]) -> np.ndarray:
        """For each word its edits and term number, or -1 twice."""
        if len(self.states) > self.max_states:
            self.clear()
        out = np.full((len(words), 2), -1, np.int32)
        rows = np.array([i for i, w in enumerate(words) if len(w) <= self.longest], np.int64)
        if not len(rows) or not self.terms:
            return out
        signs = np.array([words[i] for i in rows], f"U{self.longest}").view(np.uint32).reshape(len(rows), -1)
        kinds = np.minimum(np.searchsorted(self.letters, signs), len(self.letters) - 1)
        kinds = np.where(self.letters[kinds] == signs, kinds, len(self.letters))
        sizes = (signs > 0).sum(1)
        states = np.full(len(rows), self.first, np.int64)
        for i in range(self.longest):
            on = np.flatnonzero((sizes > i) & (states > 0))
            after = self.steps[states[on], kinds[on, i]]
            for state, kind in np.unique(np.column_stack([states[on], kinds[on, i]])[after < 0], axis=0).tolist():
                target = self.step(state, kind)
                self.steps[state, kind] = target
            states[on] = self.steps[states[on], kinds[on, i]]
        out[rows] = self.found[states]
        return out


def context_score(tokens: list[str], at: int, open_marks: int) -> float:
    """How much a hit counts at its place, given the number of quotation marks before it."""
    near = set(tokens[max(0, at - WINDOW) : at]), set(tokens[at + 1 : at + 1 + WINDOW])
    score = QUOTED if open_marks % 2 and near[1] & MARKS else 1.0
    if (near[0] | near[1]) & REPORTING:
        score *= REPORTED
    elif score == 1 and (near[0] | near[1]) & ADDRESS:
        score = ADDRESSED
    return score


class Detector:
    """Finds terms in texts; remembers up to ``max_words`` words that are near none."""

    def __init__(self, terms: list[str], max_words: int = 400_000):
        self.lexicon, self.max_words = FuzzyLexicon(terms), max_words
        self.other: set[str] = set()
        self.near: dict[str, tuple[int, int]] = {}

    def read(self, texts: list[str | None]) -> Iterator[tuple[int, dict[tuple[int, int], float]]]:
        """Per text its number of words and, for each term and number of edits, the highest context score."""
        tokens = [TOKEN.findall(t.lower()) if t else [] for t in texts]
        if len(self.other) + len(self.near) > self.max_words:
            self.other, self.near = set(), {}
        different = [set(own) for own in tokens]
        new = list(set().union(*different) - self.other - self.near.keys())
        found = self.lexicon.match(new)
        hit = found[:, 1] >= 0
        self.other.update(w for w, h in zip(new, hit) if not h)
        self.near.update((new[i], (int(found[i, 1]), int(found[i, 0]))) for i in np.flatnonzero(hit))
        for own, words in zip(tokens, different):
            best: dict[tuple[int, int], float] = {}
            if not self.near.keys().isdisjoint(words):
                marks = 0
                for at, token in enumerate(own):
                    if token in MARKS:
                        marks += 1
                    elif token in self.near:
                        key = self.near[token]
                        best[key] = max(best.get(key, 0.0), context_score(own, at, marks))
            yield len(own), best


class Model(NamedTuple):
    """Terms, what each counts by its number of edits, and the curve's weights."""

    terms: list[str]
    weights: np.ndarray
    curve: np.ndarray


def evidence(size: int, hits: dict[tuple[int, int], float], weights: np.ndarray) -> list[float]:
    """What the curve is fitted on; each term counts once."""
    terms: dict[int, float] = {}
    for (term, edits), score in hits.items():
        terms[term] = max(terms.get(term, 0.0), weights[term, edits] * score)
    total = sum(terms.values())
    return [1.0, np.log1p(total), max(terms.values(), default=0.0), total / np.sqrt(size + 10)]


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the ridge keeps weights finite where labels split cleanly."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(x.shape[1])
        move = np.linalg.solve(bend, x.T @ (y - p) - ridge * weights)
        weights += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-9:
            break
    return weights


def log_odds(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """How much more often something stands in toxic texts, smoothed."""
    return np.log((toxic + 0.5) / (totals[0] + 1)) - np.log((clean + 0.5) / (totals[1] + 1))


def learn_terms(examples: DataFrame, totals: tuple[int, int], max_terms: int, least_texts: int = 3, chance: float = 0.05) -> list[str]:
    """The words that tell toxic texts apart best, by the likelihood ratio of their counts (G-squared).

    The more words there are to choose from, the higher a ratio must be: ``chance`` bounds
    the probability that any word gets in by accident.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in in_slices(batches):
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(set(TOKEN.findall(text.lower())) - MARKS)
        names = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({"word": pa.array(names, pa.string()), **{n: pa.array([c[w] for w in names], pa.int64()) for n, c in zip(("clean", "toxic"), counts)}})

    counts = examples.mapInArrow(words, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = totals[0] / max(1, sum(totals))
    both = F.col("toxic") + F.col("clean")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), both * share) + part(F.col("clean"), both * (1 - share)))
    usable = counts.where((F.col("toxic") >= least_texts) & (F.col("toxic") > both * share)).select("word", ratio.alias("ratio"))
    usable = kept(usable, "candidate_terms")
    best = usable.where(F.col("ratio") >= 2 * np.log(max(1, usable.count()) / chance)).orderBy(F.desc("ratio"), "word").limit(max_terms)
    return [r.word for r in best.select("word").collect()]


def train_toxicity_model(examples: DataFrame, max_terms: int = 2000, text_column: str = "text", label_column: str = "label") -> Model:
    """Learn terms, what they count and the curve from labelled texts, whose number the caller bounds.

    Equal texts count once. Labels other than 0 and 1 and null or empty texts are left
    out. Without examples of both labels there are no terms, and every text gets the
    share of label 1, smoothed.
    """
    usable = examples.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1) and text != ''")
    examples = kept(usable.distinct(), "labelled_texts")
    sizes = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    totals = sizes.get(1, 0), sizes.get(0, 0)
    if not all(totals):
        return Model([], np.zeros((0, 3)), np.array([np.log((totals[0] + 1) / (totals[1] + 1)), 0, 0, 0]))
    terms = learn_terms(examples, totals, max_terms)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = Detector(terms)
        for batch in in_slices(batches):
            found = list(detector.read(batch.column(0).to_pylist()))
            keys = [[3 * term + edits for term, edits in own] for _, own in found]
            scores = [list(own.values()) for _, own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in found], pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))], ["label", "size", "hits", "scores"]
            )

    # One row per example, with its terms alone; sorted so that sums come out the same each time.
    rows = sorted(examples.mapInArrow(hits, "label int, size long, hits array<long>, scores array<double>").collect())
    seen = np.zeros((2, len(terms) * 3))
    for row in rows:
        seen[row.label, row.hits] += 1
    odds, uses = log_odds(seen[1], seen[0], totals).reshape(-1, 3), seen.sum(0).reshape(-1, 3)
    # Misspelled terms start with a part of what the term counts, until texts show otherwise.
    weights = odds.copy()
    for edits in (1, 2):
        weights[:, edits] = (uses[:, edits] * odds[:, edits] + 3 * odds[:, 0] * 0.7**edits) / (uses[:, edits] + 3)
    weights = np.maximum(weights, 0)
    x = np.array([evidence(r["size"], {divmod(k, 3): s for k, s in zip(r.hits, r.scores)}, weights) for r in rows])
    return Model(terms, weights, fit_curve(x, np.array([r.label for r in rows], float)))


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score``, the probability of label 1, and the ``terms`` found.

    Null and empty texts hold no terms and are scored as such; repeated rows are
    scored each; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": tuple(model)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        terms, weights, curve = own["model"]
        if "detector" not in own:
            own["detector"] = Detector(terms)
        for batch in in_slices(batches):
            found = list(own["detector"].read(batch.column(1).to_pylist()))
            x = np.array([evidence(size, hits, weights) for size, hits in found])
            scores = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            names = [sorted({terms[t] for t, _ in hits}) for _, hits in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(names, pa.list_(pa.string()))], ["id", "score", "terms"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    out = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double, terms array<string>")
    return out.withColumnRenamed("id", id_column)


def is_held_out(doc_id: Column) -> Column:
    """A third of all ids, from whose labels nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str, max_examples: int = 20_000) -> DataFrame:
    """A toxicity score for every document, learnt from at most ``max_examples`` labelled ones."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    model = train_toxicity_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
