"""Toxicity: the fuzzy lexicon against plain edit distances, context, and held-out accuracy.

All abusive sentences are made up for these tests.
"""

import random

import numpy as np
import pytest

from pairsim.llm.toxicity import Detector, FuzzyLexicon, document_toxicity, edits_allowed, score_toxicity, train_toxicity_model

TERMS = ["idiot", "moron", "scum", "pathetic", "patheticly", "bum", "réeux", "disgusting"]
WORDS = "the river walks under green stones while seven birds sing about trees and houses near this old town".split()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_states", [10, 50_000])
def test_automaton_equals_plain_edit_distance(max_states):
    rng = random.Random(3)
    lexicon = FuzzyLexicon(TERMS, max_states)
    words = ["", "x" * 500, *TERMS]
    for _ in range(3000):
        word = list(rng.choice(TERMS))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "i", "o", "é", "*", "漢"])
        words.append("".join(word))
    got = []
    for i in range(0, len(words), 400):
        got += lexicon.match(words[i : i + 400]).tolist()
    for word, (edits, term) in zip(words, got):
        near = [(d, i) for i, t in enumerate(TERMS) if (d := distance(word, t)) <= edits_allowed(t)]
        assert (edits, term) == min(near, default=(-1, -1)), word


def test_context_tells_quotation_from_abuse():
    texts = ["you idiot go away", "a report: he was called “an idiot” by them", 'the term "idiot" is old', "an idi0t sat there", "idiot", None, ""]
    found = [hits for _, hits in Detector(["idiot"]).read(texts)]
    abuse, quoted, term, misspelt, alone, *none = found
    assert quoted[0, 0] < alone[0, 0] < abuse[0, 0]
    assert term[0, 0] < alone[0, 0] == misspelt[0, 1]
    assert none == [{}, {}]


def text(rng, toxic):
    words = rng.choices(WORDS, k=60)
    for _ in range(3 if toxic else 0):
        words[rng.randrange(60)] = rng.choice(TERMS[:4])
    return " ".join(words)


def test_learnt_terms_find_misspelt_ones_in_new_texts(spark):
    rng = random.Random(8)
    examples = [(text(rng, i % 4 == 0), float(i % 4 == 0)) for i in range(600)] + [(None, 1.0), ("", 1.0), ("x", None), ("y", 7.0)]
    model = train_toxicity_model(spark.createDataFrame(examples, "text string, label double"))
    assert set(model.terms) == set(TERMS[:4])
    rows = [(i, text(rng, i % 2 == 0), "x") for i in range(100)]
    rows += [(100, " ".join(WORDS) + " you patheticc m0ron, idiiot", "x"), (None, None, "x"), (102, "", "x"), (102, "", "x"), (103, "river " * 50_000, "x")]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, terms string"), model).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(rows)
    assert all((scores[i] > 0.7) == (i % 2 == 0) for i in range(100))
    assert scores[100] > 0.7 and scores[None] == scores[102] < 0.3 > scores[103]
    assert next(r.terms for r in got if r.doc_id == 100) == ["idiot", "moron", "pathetic"]


def test_without_both_labels_the_score_is_their_share(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    for rows, share in (([], 0.5), ([(f"good {i}", 0.0) for i in range(8)], 0.1)):
        model = train_toxicity_model(spark.createDataFrame(rows, "text string, label double"))
        assert score_toxicity(docs, model).first().score == pytest.approx(share)
        assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_accuracy_on_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.93
    assert not any(r.predicted for r in rows if labels[r.doc_id] == 0)
