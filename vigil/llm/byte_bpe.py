"""Byte-level BPE encoding and decoding by a file of ranked tokens.

A text is split into words, numbers, runs of signs and blanks. Those that are a
token of the vocabulary as they stand (most of them) are found with a minimal perfect hash: one
slot for each token and no more, so that a whole batch is looked up with array operations and
one comparison for each piece. The others are merged pair by pair, lowest rank first, with
a heap over linked bytes, so that even a piece of a million bytes takes n log n steps.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import text_slices

LONG_WORD = 64  # characters; longer words are encoded each time they occur

# How vocabularies of this kind split a text: contractions, letters, digits, signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_STARTS = regex.compile(r" (?=\S)")
_BLANK_RUN = regex.compile(r" \s")
_SEEDS = np.arange(1, 1025, dtype=np.uint64)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from lines of base64 and a number."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"{path} lacks {len(missing)} of the 256 single bytes")
    return ranks


def _spread(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """A slot below ``size`` for each hash under each seed."""
    mixed = (hashes ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A slot of its own for each of n keys, numbered 0 to n - 1.

    Keys fall into groups of about three. Each group stores the seed under which its
    keys land on free slots, largest groups first; a group of one stores its slot.
    Other keys get the slot of some key, so callers compare the key found there.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.salt = len(keys), 0
        while len(np.unique(hashes := self.hashes(keys))) < len(keys) or not self._place(hashes):
            self.salt += 1

    def hashes(self, keys: Iterable[bytes]) -> np.ndarray:
        salt = self.salt
        return np.array([xxhash.xxh3_64_intdigest(key, salt) for key in keys], np.uint64)

    def _place(self, hashes: np.ndarray) -> bool:
        groups = (hashes % np.uint64(self.size // 3 + 1)).astype(np.int64)
        members = np.argsort(groups, kind="stable")
        counts = np.bincount(groups, minlength=self.size // 3 + 1)
        starts = np.cumsum(counts) - counts
        self.seeds = np.zeros(len(counts), np.int64)
        free = np.ones(self.size, bool)
        order = np.argsort(-counts, kind="stable")
        for group in order[: np.count_nonzero(counts > 1)]:
            own = hashes[members[starts[group] : starts[group] + counts[group]]]
            for first in range(0, 64 * len(_SEEDS), len(_SEEDS)):
                seeds = _SEEDS + np.uint64(first)
                slots = np.sort(_spread(own[:, None], seeds, self.size), axis=0)
                fits = np.flatnonzero(free[slots].all(axis=0) & (slots[1:] != slots[:-1]).all(axis=0))
                if len(fits):
                    break
            else:
                return False
            self.seeds[group] = seeds[fits[0]]
            free[slots[:, fits[0]]] = False
        self.seeds[np.flatnonzero(counts == 1)] = -1 - np.flatnonzero(free)
        return True

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self.seeds[(hashes % np.uint64(len(self.seeds))).astype(np.int64)]
        return np.where(seeds < 0, -1 - seeds, _spread(hashes, seeds.astype(np.uint64), self.size))


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: join the neighbours whose union has the lowest rank, leftmost first, until none has one."""
    size = len(piece)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))  # where the next and the last part begin
    find = ranks.get
    heap = [(rank, at, at + 2) for at in range(size - 1) if (rank := find(piece[at : at + 2])) is not None]
    heapify(heap)
    while heap:
        _, at, end = heappop(heap)
        middle = after[at]
        if not 0 < middle < end or after[middle] != end:
            continue  # one of the two has been joined with another part meanwhile
        after[at], after[middle] = end, -1
        if end < size:
            before[end] = at
            if (rank := find(piece[at : after[end]])) is not None:
                heappush(heap, (rank, at, after[end]))
        if (left := before[at]) >= 0 and (rank := find(piece[left:end])) is not None:
            heappush(heap, (rank, left, end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class _Merged(dict):
    """The ids of pieces outside the vocabulary, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(merge_bytes(piece, self.ranks), "<u4").tobytes()
        if len(piece) <= LONG_WORD:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encodes texts; remembers about ``limit`` short words and pieces with their ids."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 250_000):
        self.limit = limit
        self.split = regex.compile(SPLIT).findall
        self.index = PerfectHash(tokens := list(ranks))
        self.tokens, self.ids = [b""] * len(tokens), [b""] * len(tokens)
        for slot, token in zip(self.index.slots(self.index.hashes(tokens)).tolist(), tokens, strict=True):
            self.tokens[slot], self.ids[slot] = token, ranks[token].to_bytes(4, "little")
        self.words: dict[str, bytes] = {}
        self.merged = _Merged(ranks)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        cut = [self.split(word) for word in words]
        pieces = [piece.encode() for piece in chain.from_iterable(cut)]
        slots = self.index.slots(self.index.hashes(pieces)).tolist()
        found = (
            self.ids[slot] if self.tokens[slot] == piece else self.merged[piece]
            for piece, slot in zip(pieces, slots, strict=True)
        )
        return (b"".join(islice(found, len(own))) for own in cut)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers.

        No piece goes on across a blank before a visible character, so a text's ids
        are those of its words, each taken with the blank before it.
        """
        cut = []
        for text in texts:
            if _BLANK_RUN.search(text) or text.endswith(" "):
                starts = [0, *(m.start() for m in _WORD_STARTS.finditer(text)), len(text)]
                cut.append([text[low:high] for low, high in zip(starts, starts[1:], strict=False)])
            else:
                first, *others = text.split(" ")
                cut.append([first, *[" " + word for word in others]])
        for memory in (self.words, self.merged):
            if len(memory) > self.limit:
                memory.clear()
        new = list(set(chain.from_iterable(cut)) - self.words.keys())
        self.words.update(zip(new, self._encode_words(new), strict=True))
        ids = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > LONG_WORD:
                del self.words[word]
        return ids


def decode_bytes(ids: bytes, tokens: dict[int, bytes]) -> bytes | None:
    """The bytes that ids stand for; none if an id is not in the vocabulary."""
    try:
        return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
    except KeyError:
        return None


@cache
def _coder(path: str) -> ByteBpe:
    """One coder for all tasks of a worker."""
    return ByteBpe(read_ranks(path))


@cache
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, ids): each whole text's token ids as little-endian 32-bit numbers.

    A null text counts as empty and has no ids. Every row gives one row, whatever its key;
    other columns are left out. ``ranks_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value or "" for value in batch.column(1).to_pylist()]
            for low, high in text_slices(texts, 1_000_000):
                ids = _coder(ranks_path).encode(texts[low:high])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(ids, pa.binary())], names=["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, f"key {kind}, ids binary")


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Rows (key, ids, decoded) with the bytes that the ids stand for.

    Null ids, or ids outside the vocabulary, decode to null.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                texts = [None if ids is None else decode_bytes(ids, _tokens(ranks_path)) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["key", "ids", "decoded"])

    kind = tokens.schema["key"].dataType.simpleString()
    return tokens.select("key", "ids").mapInArrow(decode, f"key {kind}, ids binary, decoded binary")
