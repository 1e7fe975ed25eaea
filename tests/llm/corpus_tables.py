"""Small tables made up for the tests of corpus operators."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i, "en"), f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank and very short texts, special characters and a very long one."""
    return [None, "", " \n\t ", "one", "a b c d", "é ñ 日本 🙂", "\x00\x01", "x " * 60_000, "same text here\nsame text here", "same text here\nsame text here"]
