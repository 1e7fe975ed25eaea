"""The corpus pipeline on a small folder of tables."""

import os
import random

import corpus_pipeline
from corpus_tables import documents, sentence


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir):
    rng = random.Random(1)
    item, passage = sentence(rng, 30), sentence(rng, 120)
    texts = [sentence(rng, 100 + i % 150) for i in range(60)]
    texts += [texts[3], "too short", sentence(rng, 90) + " " + item, *(sentence(rng, 90) + " " + passage for _ in range(2))]
    documents(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(rows) == set(range(60)) | {63, 64}
    assert rows[63].n_tokens < 1.2 * rows[0].n_tokens  # the passage alone would double it


def test_near_copies_from_four_fifths_on_are_dropped(spark, scratch_dir):
    rng = random.Random(2)
    words = sentence(rng, 204).split()
    copies = []
    for n in (4, 6):  # each new word changes five of 200 shingles: 180 of 220 and 170 of 230 are shared
        copy = list(words)
        copy[10 : 10 + 20 * n : 20] = [f"new{i}" for i in range(n)]
        copies.append(" ".join(copy))
    docs = documents(spark, [" ".join(words), copies[0], sentence(rng, 200)])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()} == {0, 2}
    docs = documents(spark, [" ".join(words), copies[1]])
    assert corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).count() == 2


def test_one_row_of_a_repeated_document_stays(spark, scratch_dir):
    rng = random.Random(3)
    texts = [sentence(rng, 150) for _ in range(4)]
    rows = documents(spark, texts)
    docs = rows.union(rows.where("doc_id in (1, 2)")).union(rows.where("doc_id = 2"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, scratch_dir)
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == list(enumerate(texts))


def test_shared_passages_of_over_fifty_words_are_cut(spark, scratch_dir):
    rng = random.Random(4)
    chinese = ["".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(n)) for n in (60, 80, 70)]
    data = "".join(rng.choice("abcdef0123456789") for _ in range(600))
    short, passage = (" ".join(w[:3] for w in sentence(rng, n).split()) for n in (50, 51))
    own = [sentence(rng, 60) for _ in range(6)]
    texts = [f"{own[0]} {passage} end", f"{passage}\n{own[1]}", f"{own[2]} {short} end", f"{own[3]} {short}"]
    texts += [chinese[1] + chinese[0] + "end", chinese[2] + chinese[0], f"{own[4]} {data} end", f"{own[5]} {data}"]
    left = [f"{own[0]} end", own[1], *texts[2:4], chinese[1] + "end", chinese[2], f"{own[4]} end", f"{own[5]} "]
    rows = corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), scratch_dir).collect()
    assert [r.text for r in sorted(rows)] == left
    assert all(r.n_chars == len(r.text) for r in rows)
