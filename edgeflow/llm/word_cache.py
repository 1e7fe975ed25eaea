"""A bounded store of what recent words encode to."""

from __future__ import annotations

from collections.abc import Callable, Iterable


def without_stops(word: bytes) -> bytes:
    """The word without full stops and commas at its end, where these follow an ASCII letter or digit.

    Tokenizers that split words from punctuation encode both parts on their own.
    """
    stem = word.rstrip(b".,")
    return stem if stem[-1:].isalnum() else word


class WordCache:
    """Keeps results for words in two generations of at most ``size`` each.

    When the younger is full it replaces the older one.  Words still in use move
    back, so frequent ones stay for good and rare ones are computed again.
    """

    def __init__(self, compute: Callable[[list[bytes]], Iterable[bytes]], size: int = 300_000):
        self.compute, self.size = compute, size
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def add(self, words: set[bytes]) -> None:
        """Put results for words that the younger generation lacks into it."""
        young, old = self.young, self.old
        again = words & old.keys()
        young.update((w, old[w]) for w in again)
        fresh = words - again
        stems = {without_stops(w) for w in fresh}
        ends = {w[len(without_stops(w)) :] for w in fresh} - {b""}
        parts = list((stems | ends) - young.keys())
        young.update(zip(parts, self.compute(parts), strict=True))
        young.update((w, young[s] + young[w[len(s) :]]) for w in fresh if (s := without_stops(w)) != w)

    def joined(self, texts: list[list[bytes]]) -> list[bytes]:
        """The results of each text's words in a row."""
        if len(self.young) > self.size:
            self.old, self.young = self.young, {}
        young = self.young
        self.add({w for words in texts for w in words if w not in young})
        return [b"".join(map(young.__getitem__, words)) for words in texts]
