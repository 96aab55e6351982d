"""Word splitting shared by the text operators, done bytewise at C speed."""

from __future__ import annotations

from collections.abc import Iterator

import xxhash

_UPPER = bytes(range(0x41, 0x5B))
_LOWER = bytes(range(0x61, 0x7B))
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)
_NOT_ALNUM = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TO_ALNUM = bytes.maketrans(_UPPER + _NOT_ALNUM, _LOWER + b" " * len(_NOT_ALNUM))


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and nothing else, so that every character keeps its position."""
    return text.lower() if text.isascii() else text.encode().translate(_TO_LOWER).decode()


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters, as UTF-8."""
    return text.encode().translate(_TO_ALNUM).split() if text else []


def blank_words(text: str | None) -> list[bytes]:
    """Lower-cased runs between ASCII white space, as UTF-8."""
    return text.encode().translate(_TO_LOWER).split() if text else []


class WordHashes(dict):
    """A 64-bit hash for each word, remembered for the words seen last.

    Holds at most ``limit`` words, so a worker's memory stays bounded however
    large the vocabulary is.
    """

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def text_slices(texts: list[str], chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch so that each part has about ``chars`` characters; a longer text is a part of its own."""
    low, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield low, at
            low, size = at, 0
        size += len(text)
    if texts:
        yield low, len(texts)
