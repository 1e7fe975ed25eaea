"""Column-wise construction of the Burrows-Wheeler transform of many short texts.

The texts of a group are aligned, each with its own empty columns at both ends.
Every round inserts one symbol of each text, from the last column to the first,
and updates the order of the suffixes that begin there and the length of the
prefix that neighbours have in common.  The symbols, read in that order, are the
transform's next column.  As equal strings of aligned texts start in the same
column, suffixes of different columns are never compared: a round costs as
much as there are texts, and only the last column's order is held in memory.
"""

from __future__ import annotations

import numpy as np


def _shared(common: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest value between two places, both included."""
    out = common[high]
    far = np.flatnonzero(high > low)
    if len(far):
        ends = np.column_stack([low[far], high[far] + 1]).ravel()
        out[far] = np.minimum.reduceat(common, ends)[::2]
    return out


def repeated_strings(symbols: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` symbols start that another text of the group has at the same place.

    ``symbols`` has a row for every column of the alignment and a column for every text,
    with 0 where a text is empty.  ``group`` numbers the texts' groups and ascends.
    Returns a row for each column in which such a string can start.
    """
    width, texts = symbols.shape
    found = np.zeros((width - length + 1, texts), bool)
    base = group.astype(np.int64) * (int(symbols.max(initial=0)) + 1)
    order = np.arange(texts)
    common = np.zeros(texts + 1, np.int32)  # of each suffix with the one before it; the last place stays 0
    for column in range(width - 1, -1, -1):
        symbol = symbols[column][order]
        key = base + symbol
        if (key[1:] >= key[:-1]).all():
            same = np.flatnonzero(key[1:] == key[:-1]) + 1
            shared = common[same]
        else:
            step = np.argsort(key, kind="stable")
            order, key, symbol = order[step], key[step], symbol[step]
            same = np.flatnonzero(key[1:] == key[:-1]) + 1
            shared = _shared(common, step[same - 1] + 1, step[same])
        common = np.zeros(texts + 1, np.int32)
        common[same] = np.where(symbol[same] > 0, shared + 1, 0)
        if column < len(found):
            long = common >= length
            found[column, order[long[:-1] | long[1:]]] = True
    return found
