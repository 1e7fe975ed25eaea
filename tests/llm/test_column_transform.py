import numpy as np

from edgeflow.llm.column_transform import repeated_strings


def test_repeated_strings_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(200):
        length, texts = int(rng.integers(2, 6)), int(rng.integers(1, 14))
        width = length + int(rng.integers(0, 6))
        symbols = rng.integers(1, 3, (width, texts))
        for text in range(texts):
            begin = rng.integers(0, width - length + 1)
            symbols[:begin, text] = 0
            symbols[rng.integers(begin + length, width + 1) :, text] = 0
        group = np.sort(rng.integers(0, 3, texts))
        found = repeated_strings(symbols, group, length)
        for column in range(width - length + 1):
            strings = [(g, *symbols[column : column + length, text]) for text, g in enumerate(group)]
            assert found[column].tolist() == [0 not in s[1:] and strings.count(s) > 1 for s in strings]


def test_no_texts():
    assert repeated_strings(np.zeros((5, 0), np.uint16), np.zeros(0, np.int64), 3).shape == (3, 0)
