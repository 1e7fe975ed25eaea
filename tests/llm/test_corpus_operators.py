"""Corpus operators against brute force, round trips and held-out accuracy."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from corpus_tables import SCHEMA, documents, odd_texts, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgeflow.llm import (
    bpe_automaton, decontamination, language_id, near_duplicates, quality_classifier, quality_rules, quotations,
    repeated_passages, sharding, star_components, token_files,
)

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def _expected_counts(text):
    text = text or ""
    words = [w.decode() for w in WORDS.findall(text.encode())]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 3000 else None
    lines = [x for x in text.split("\n") if WORDS.search(x.encode())]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated and len(repeated) or 0


def test_statistics_match_plain_counting(spark):
    rng = random.Random(1)
    texts = [t for t in odd_texts() if t is None or len(t) < 9000]
    texts += ["\n".join(sentence(rng, rng.randrange(12), 6) + rng.choice(["", "|", " # &"]) for _ in range(8)) for _ in range(40)]
    rows = quality_rules.judge(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _expected_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_outliers_are_rejected_and_prose_is_kept(spark):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randrange(80, 400)) for _ in range(400)]
    texts += [" ".join(w + "$$$" for w in sentence(rng, 200).split()) for _ in range(20)]
    kept = {r.doc_id for r in quality_rules.judge(documents(spark, texts)).where("kept").collect()}
    assert len(kept & set(range(400))) >= 396
    assert not kept & set(range(400, 420))


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = dict(map(tuple, star_components.components(spark.createDataFrame([*links, (5, None)], "a bigint, b bigint")).collect()))
    assert got == {x: root(x) for x in got}
    assert set(got) == {x for a, b in links if a != b for x in (a, b)}


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_all_pairs(spark, percent):
    rng = random.Random(4)
    texts = odd_texts()
    for _ in range(12):
        base = sentence(rng, 150).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(150)] = "new"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = [x.lower() for x in WORDS.findall((t or "").encode())]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(sets))}


@pytest.mark.parametrize("largest_group", [repeated_passages.LARGEST_GROUP, 3, 0])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, largest_group):
    monkeypatch.setattr(repeated_passages, "LARGEST_GROUP", largest_group)
    length = 400
    rng = random.Random(5)
    passage, other = sentence(rng, 140), sentence(rng, 90)
    texts = odd_texts()[:7] + ["aé" * 400]
    texts += [sentence(rng, rng.randrange(90)) + (rng.choice([passage, passage[37:], other, passage[:450] + other[3:]])) + sentence(rng, rng.randrange(30)) for _ in range(25)]
    texts += [texts[10], texts[10], passage + passage]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    for r in repeated_passages.remove_repeats(documents(spark, texts)).collect():
        t = data[r.doc_id]
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        left = np.frombuffer(t, np.uint8)[~gone].tobytes()
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(t), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())


def test_rows_with_the_same_id_are_cut_on_their_own(spark):
    rng = random.Random(13)
    passage, own = sentence(rng, 120), [sentence(rng, 90) for _ in range(4)]
    texts = [own[0] + "." + passage, own[1] + ":" + passage, own[2], own[3], own[3]]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < 3, 0).otherwise(1).cast("bigint"))
    rows = repeated_passages.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in rows) == sorted(
        (int(i > 2), len(t), (len(passage), len(passage), 0, len(t), len(t))[i]) for i, t in enumerate(texts)
    )


def test_automaton_encodes_like_the_library_and_decodes_back(spark):
    rng = random.Random(6)
    letters = "aabbeett  \n\t.,'s0é́<|> "
    texts = odd_texts() + ["a<|endoftext|> b", "it's  we'll \n\n x"] + ["".join(rng.choice(letters) for _ in range(60)) for _ in range(300)]
    definition = bpe_automaton.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    docs = documents(spark, texts)
    rows = bpe_automaton.decode_documents(bpe_automaton.encode_documents(docs, definition), definition).collect()
    assert len(rows) == len(texts)
    assert sorted(bpe_automaton.encode_and_decode(docs, definition).collect()) == sorted(rows)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_packed_blocks_round_trip():
    rng = np.random.default_rng(7)
    for n in (0, 1, 256, 257, 5000):
        for top in (1, 300, 2**32 - 1):
            ids = rng.integers(0, top, n, dtype=np.uint32)
            ids[::90] = 2**32 - 1
            out, lengths = token_files.unpack(token_files.pack(ids, np.array([n])))
            assert out.tolist() == ids.tolist() and lengths.tolist() == [n]


def test_token_files_hold_the_library_ids_in_order(spark):
    texts = odd_texts() + ["A<|endoftext|>b, THE <|startoftext|>", "it's, ok., 12. ½."]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, start = Tokenizer.from_str(definition), 0
    rows = token_files.read_token_files(token_files.write_token_files(documents(spark, texts).repartition(3), definition, 2)).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_shards_are_exact_and_uniform(spark):
    rows = spark.range(1003).union(spark.range(5)).toDF("doc_id")
    placed = sharding.uniform_shards(rows, ["doc_id"], shards=10).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [100, 100] + [101] * 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    matrix = sharding.communication_matrix([50, 0, 70], 7, seed=1)
    assert matrix.sum(axis=1).tolist() == [50, 0, 70] and max(matrix.sum(axis=0)) - min(matrix.sum(axis=0)) <= 1


def test_benchmark_passages_are_found_despite_substitutions(spark):
    rng = random.Random(8)
    items = [sentence(rng, 30) for _ in range(6)] + ["just six words stand right here", None, "", "too few"]
    changed = items[1].split()
    changed[7], changed[19] = "other", "words"
    texts = odd_texts() + [sentence(rng, 200) for _ in range(30)]
    texts += [sentence(rng, 40) + " " + p + ". " + sentence(rng, 40) for p in (items[0], " ".join(changed), items[6])]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.contaminated(documents(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(40, 0), (41, 1), (42, 6)}
    assert {(r.n_words, r.n_equal) for r in found} == {(30, 30), (30, 28), (6, 6)}


def test_longest_agreeing_run_matches_all_runs():
    rng = np.random.default_rng(11)
    for n in range(40):
        equal = rng.random(n) < 0.75
        longest = max(j - i for i in range(n + 1) for j in range(i, n + 1) if 100 * equal[i:j].sum() >= 80 * (j - i))
        i, j = decontamination.best_run(equal)
        assert j - i == longest and 100 * equal[i:j].sum() >= 80 * (j - i)


def test_short_items_are_found_with_words_replaced_near_their_ends(spark):
    rng = random.Random(12)
    replaced = [(3,), (11,), (1,), (13,), (0, 3), (2, 12)]
    items = [sentence(rng, 15) for _ in replaced]
    texts = []
    for item, places in zip(items, replaced, strict=True):
        words = item.split()
        for p in places:
            words[p] = "other"
        texts.append(" ".join([sentence(rng, 40), *words, sentence(rng, 40)]))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(documents(spark, texts), bench).collect()}
    assert set(found) == {(i, i) for i in range(len(items))}
    assert all((r.start_word, r.n_words, r.n_equal) == (40, 15, 15 - len(replaced[i])) for (i, _), r in found.items())


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 120) if i % 2 else " ".join(f"w{rng.randrange(40)}##" for _ in range(120)) for i in range(400)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = quality_classifier.fit_quality(docs, labels.where("doc_id < 300"))
    rows = quality_classifier.quality_scores(docs.where("doc_id >= 300"), model).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in rows)
    odd = quality_classifier.quality_scores(documents(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)


def test_factor_pairs_equal_the_sum_over_all_pairs():
    model = quality_classifier.FactorisationMachine(5, factors=3)
    x = np.random.default_rng(1).random((4, 5)).astype(np.float32)
    v = model.parts[2]
    pairs = [sum(r[i] * r[j] * (v[i] @ v[j]) for i in range(5) for j in range(i)) for r in x]
    assert np.allclose(model.scores(x), 1 / (1 + np.exp(-np.array(pairs))), atol=1e-5)


def test_languages_are_recognised(spark):
    rng = random.Random(10)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "tz"]}
    texts = [" ".join("".join(rng.choice(parts[k]) for _ in range(3)) for _ in range(30)) for k in parts for _ in range(60)]
    docs = documents(spark, texts, {i: "aa" if i < 60 else "bb" for i in range(120)})
    model = language_id.learn_languages(docs.where("doc_id % 4 != 2"))
    rows = language_id.identify(docs, model).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id < 60 else "bb") for r in rows)
    odd = {r.doc_id: r for r in language_id.identify(documents(spark, odd_texts()), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 6)] == ["und"] * 4 and odd[3].lang_pred != "und"


def test_quotes_are_linked_and_removed(spark):
    # made-up mail threads
    rows = [
        (1, 0, "Please send me the report today.\nIt is needed for the meeting."), (1, 1, "> Please send me the report today.\n> It is needed for the meeting.\nHere it is, with all figures."),
        (4, 0, "Ann wrote:\n> Here it is, with all figures.\n>> Please send me the report today.\nThank you for it."), (5, 0, None), (6, 0, "> Nobody ever said this sentence.\n"),
    ]
    out = quotations.reply_ordered(spark.createDataFrame([(a, b, "user", t) for a, b, t in rows], "conv_id bigint, turn bigint, role string, text string"))
    got = {(r.conv_id, r.turn): (r.thread_id, r.depth, r.text, r.parent_conv, r.parent_turn) for r in out.collect()}
    assert got[1, 1] == (1, 0, "Here it is, with all figures.", 1, 0)
    assert got[4, 0] == (1, 1, "Thank you for it.", 1, 1)
    assert got[5, 0] == (5, 0, None, None, None) and got[6, 0] == (6, 0, "", None, None)


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id bigint, text string")
    definition = bpe_automaton.tokenizer_definition()
    assert quality_rules.judge(empty).isEmpty() and near_duplicates.near_duplicate_groups(empty).isEmpty()
    assert repeated_passages.remove_repeats(empty).isEmpty() and decontamination.contaminated(empty, bench).isEmpty()
    assert language_id.identify(empty, language_id.learn_languages(empty)).isEmpty()
    assert bpe_automaton.encode_documents(empty, definition).isEmpty()
    assert sharding.uniform_shards(empty.select("doc_id"), ["doc_id"]).isEmpty()
    clash = documents(spark, odd_texts()).withColumns({c: F.lit(1) for c in ("id", "kept", "fit", "n_words", "bucket", "anchors", "component")})
    n = len(odd_texts())
    assert quality_rules.judge(clash).count() == near_duplicates.near_duplicate_groups(clash).count() == repeated_passages.remove_repeats(clash).count() == n
