"""Toxicity scores: the automaton against edit distances, and texts made up for the test."""

import random

from corpus_tables import documents, odd_texts, sentence

from edgeflow.llm.toxicity import TermAutomaton, allowed_errors, fit_toxicity, toxicity_scores

# invented insults, so that no real ones are needed
TERMS = ["blorgface", "snarkel", "gribnik", "womp"]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_matches_edit_distance():
    rng = random.Random(6)
    automaton = TermAutomaton(TERMS)
    for _ in range(3000):
        word = list(rng.choice(TERMS))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choice(["", "x", "r", "é"])
        word = "".join(word)
        near = [(d, t) for t in TERMS if (d := _distance(word, t)) <= allowed_errors(t)]
        assert automaton.match(word) == min(near, default=None)


def _labelled(spark):
    rng = random.Random(7)
    texts, labels = [], []
    for i in range(600):
        words = sentence(rng, 60).split()
        if i % 6 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(TERMS))
        texts.append(" ".join(words))
        labels.append((i, int(i % 6 == 0)))
    # many copies of one toxic text must not make terms of its words
    copy = sentence(rng, 80, 10**6)
    texts += [f"{copy} snarkel {i}" for i in range(60)]
    labels += [(600 + i, 1) for i in range(60)]
    return documents(spark, texts), spark.createDataFrame([*labels, (3, None), (None, 1)], "doc_id long, label int"), copy


def test_misspelled_and_quoted_terms(spark):
    docs, labels, copy = _labelled(spark)
    model = fit_toxicity(docs, labels)
    assert set(TERMS) <= set(model.terms)
    text = sentence(random.Random(8), 60)
    assert model.score(f"you {text} gribnik") > 0.9
    assert model.score(f"you gribnk {text}") > 0.3
    assert model.score(text) < 0.1 and model.score(copy) < 0.1
    assert model.score(f'they said "you gribnik" {text}') < 0.3


def test_odd_rows_and_missing_labels(spark):
    docs, labels, _ = _labelled(spark)
    odd = documents(spark, odd_texts())
    scores = {r.doc_id: r.score for r in toxicity_scores(odd, fit_toxicity(docs, labels)).collect()}
    assert len(scores) == len(odd_texts()) and all(0 <= s < 0.3 for s in scores.values())
    assert toxicity_scores(odd.limit(0), fit_toxicity(docs, labels.limit(0))).collect() == []
    assert {r.score for r in toxicity_scores(odd, fit_toxicity(odd, labels.limit(0))).collect()} == {0.5}
