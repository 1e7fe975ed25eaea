"""Periodic runs against a comparison of all periods."""

import random

from corpus_tables import documents, odd_texts

from edgeflow.llm.periodic_runs import collapse_runs


def _runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def _words(rng):
    unit = [rng.choice("abc") for _ in range(rng.randrange(1, 6))]
    piece = (unit * 40)[: rng.randrange(1, 50)]
    words = (piece * 6)[: rng.randrange(180)]
    for _ in range(rng.randrange(4)):
        words[rng.randrange(len(words) + 1) :][:1] = []
        words.insert(rng.randrange(len(words) + 1), rng.choice("abcd"))
    return words


def test_runs_match_comparison_of_all_periods(spark):
    rng = random.Random(5)
    texts = [" ".join(_words(rng)) for _ in range(300)]
    for r in collapse_runs(documents(spark, texts)).collect():
        words = texts[r.doc_id].split()
        runs = _runs(words)
        assert [tuple(x) for x in r.runs] == sorted(runs, key=lambda x: (x[0], x[2]))
        again = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in again)


def test_odd_rows(spark):
    docs = documents(spark, odd_texts()).withColumnRenamed("lang", "runs")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(odd_texts())
    assert rows[0].text == rows[1].text == rows[2].text == ""
    assert rows[7].text == "x" and tuple(rows[7].runs[0]) == (0, 60_000, 1)
    assert collapse_runs(docs.limit(0)).collect() == []
    assert collapse_runs(docs.union(docs)).count() == 2 * len(rows)
