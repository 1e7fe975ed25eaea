"""Inputs that are rare but must not stop a job; all texts and messages are made up for the test."""

import random

import numpy as np
from corpus_tables import documents, sentence
from tokenizers import Tokenizer

from edgeflow.llm import bpe_automaton, quotations, repeated_passages, sharding


def test_many_special_tokens_and_long_words():
    definition = bpe_automaton.tokenizer_definition()
    automaton, library = bpe_automaton.TokenAutomaton(definition), Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(1)
    mark = next(iter(automaton.special)).decode()
    texts = [mark * 5000, f"a{mark}{mark} b", "a" * 1_000_000, "".join(rng.choice("abcdexyz") for _ in range(100_000)), "aé" * 3000]
    texts += ["".join(rng.choice("abeé") for _ in range(rng.randrange(900, 1500))) for _ in range(20)]
    for text in texts:
        ids = b"".join(automaton.encode_pieces([text.encode()]))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_matrix_for_ten_billion_rows():
    sizes = [250_000_000] * 39 + [249_999_999, 1]
    matrix = sharding.communication_matrix(sizes, 40, seed=3)
    assert matrix.sum(axis=1).tolist() == sizes and set(matrix.sum(axis=0)) == {250_000_000} and matrix.min() >= 0
    spread = (6_250_000 * (39 / 40) ** 2) ** 0.5
    assert 0.9 * spread < matrix[:40].std() < 1.1 * spread


def test_nested_and_short_quotes_and_their_order(spark):
    rows = [
        (1, 0, "The boat leaves at seven tomorrow."), (2, 0, "Which pier do we have to go to?"), (2, 1, "Seven."), (2, 2, "> Seven.\nThat is early."),
        (3, 0, "> Some message that was lost.\n>> Which pier do we have to go to?\nPier four, I believe."),
        (4, 0, "> Pier four, I believe.\nThank you, see you there."), (4, 1, "> The boat leaves at seven tomorrow.\nI will be late."),
        (5, 0, "> Seven.\nSomebody else's seven."),
    ]
    messages = spark.createDataFrame([(a, b, "user", t) for a, b, t in rows], "conv_id bigint, turn bigint, role string, text string")
    out = quotations.reply_ordered(messages).collect()
    parents = {(r.conv_id, r.turn): (r.parent_conv, r.parent_turn) for r in out}
    assert parents[2, 2] == (2, 1) and parents[3, 0] == (2, 0) and parents[4, 0] == (3, 0) and parents[4, 1] == (1, 0)
    assert parents[5, 0] == (None, None)
    order = sorted(out, key=lambda r: (r.thread_id, r.conv_id, r.turn))
    place = {(r.conv_id, r.turn): i for i, r in enumerate(order)}
    assert all(place[p] < place[m] for m, p in parents.items() if p != (None, None) and order[place[p]].thread_id == order[place[m]].thread_id)


def test_remaining_text_is_returned(spark, scratch_dir):
    rng = random.Random(2)
    shared, texts = sentence(rng, 120), [sentence(rng, 90) for _ in range(4)]
    texts += [f"{texts[0]} {shared}", f"{shared} {texts[1]}", None, texts[2]]
    docs = documents(spark, texts)
    docs.union(docs.where("doc_id = 3")).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = repeated_passages.repeated_bytes(spark, scratch_dir).collect()
    assert len(rows) == len(texts) + 1
    left = {r.doc_id: r.text for r in rows}
    assert left[2] == left[7] == left[0] == left[1] == "" and left[6] is None
    assert shared not in left[4] + left[5] and len(left[4]) < 400 and len(left[5]) < 400
