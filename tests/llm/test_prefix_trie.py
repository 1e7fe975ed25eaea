"""The conversation trie against sequences counted one by one; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from edgeflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _expected(rows, extra=()):
    turns = {c: [] for c in extra}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append(((turn is not None, turn or 0, role or "", text or ""), (role or "", text or "")))
    turns = {c: tuple(x for _, x in sorted(t)) for c, t in turns.items()}
    members = defaultdict(list)
    for conv, said in sorted(turns.items()):
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        ends = ",".join(str(c) for c in convs if turns[c] == node)
        out.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(1 for m in members if m and m[:-1] == node), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("depth", [3, 1024])
def test_nodes_match_counted_sequences(spark, monkeypatch, depth):
    monkeypatch.setattr(prefix_trie, "DEPTH", depth)
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "né", ""])) for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(c, t, "user", "same") for c in range(100, 130) for t in range(12)]
    rows += [(7, 1, "user", "again"), (7, 1, "user", "again"), (8, None, None, None), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(500,), (501,), (7,), (None,)], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows, (500, 501))


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
