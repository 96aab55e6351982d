"""Find benchmark questions and answers that leaked into documents.

All windows of consecutive words of the benchmark go into one Aho-Corasick
automaton. A document is reduced to lower-cased words with single blanks and
scanned once; hits are mapped back to the characters of the original text.

A benchmark too large for one automaton is cut into parts. Each part scans all
documents, and what the parts found is merged per document before words are counted.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import alnum_words
from vigil.session import save_table

WINDOW_WORDS = 13
# An automaton is held by every worker. At this many words it takes about 1 GB.
PART_WORDS = 200_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: int, end: int>>>"
_HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])
RANGES = "array<struct<low: bigint, high: bigint>>"
_RANGES_ARROW = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))


class WindowScanner:
    """The automaton over all windows of the items' words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        owners: dict[str, tuple[int, set[str]]] = {}
        for item, text in items:
            words = alnum_words(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                part = words[start : start + window]
                _, names = owners.setdefault(f" {b' '.join(part).decode()} ", (len(part), set()))
                if item is not None:
                    names.add(item)
        self.automaton = ahocorasick.Automaton()
        for phrase, (length, names) in owners.items():
            self.automaton.add_word(phrase, (length, tuple(names)))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def find(self, words: list[bytes]) -> tuple[list[list[int]], list[str]]:
        """Ranges of words inside windows, merged and in order, and the items with these windows."""
        if not words or self.empty:
            return [], []
        plain = f" {b' '.join(words).decode()} "
        hits = list(self.automaton.iter(plain))
        if not hits:
            return [], []
        blanks = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32)
        names: set[str] = set()
        ranges = []
        for end, (length, owners) in hits:
            last = bisect_left(blanks, end)
            ranges.append((last - length, last))
            names.update(owners)
        return _merged(ranges), sorted(names)


def _merged(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """The same words in as few ranges as possible."""
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged


def _hits(text: str | None, words: list[bytes], ranges: list[list[int]], names: list[str]) -> dict:
    """Words, words inside windows, items with windows, and the character spans of the hits."""
    places = [found.span() for found in _WORD.finditer(text)] if ranges else []
    return {
        "n_words": len(words), "n_hit": sum(high - low for low, high in ranges), "items": names,
        "spans": [{"start": places[low][0], "end": places[high - 1][1]} for low, high in ranges],
    }


def _pieces(window: int, most_words: int):
    """Cut items into pieces of at most ``most_words`` words, or one window, that hold all of their windows."""
    step = max(1, most_words - window + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = alnum_words(text)
                starts = range(0, max(1, len(words) - window + 1) if words else 0, step)
                for start in starts:
                    piece = words[start : start + step + window - 1]
                    yield pa.RecordBatch.from_pylist(
                        [{"item": item, "words": b" ".join(piece).decode(), "n_words": len(piece)}],
                        pa.schema([("item", pa.string()), ("words", pa.string()), ("n_words", pa.int64())]),
                    )

    return cut


def _parts(pieces: DataFrame, most_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """Deal the pieces into parts of at most ``most_words`` words; only one part is held at a time."""
    part, size = [], 0
    for row in pieces.toLocalIterator():
        if part and size + row.n_words > most_words:
            yield part
            part, size = [], 0
        part.append((row.item, row.words))
        size += row.n_words
    if part:
        yield part


def _scan_part(items: list[tuple[str | None, str]], window: int):
    """Report the documents that hold windows of these items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WindowScanner(items, window)
        for batch in batches:
            found = [scanner.find(alnum_words(text)) for text in batch.column(1).to_pylist()]
            at = [k for k, (ranges, _) in enumerate(found) if ranges]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at, pa.int64())),
                    pa.array([[{"low": low, "high": high} for low, high in found[k][0]] for k in at], _RANGES_ARROW),
                    pa.array([found[k][1] for k in at], pa.list_(pa.string())),
                ],
                names=["row", "ranges", "items"],
            )

    return scan


def _scan_in_parts(docs: DataFrame, pieces: DataFrame, text: str, window: int, part_words: int) -> DataFrame:
    """Scan all documents with one part of the benchmark after the other and merge the hits of each document."""
    rows = save_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "benchmark-documents")
    texts = rows.select("row", F.col("document")[text].alias("text"))
    found = None
    for part in _parts(save_table(pieces, "benchmark-pieces"), part_words):
        hits = save_table(texts.mapInArrow(_scan_part(part, window), f"row bigint, ranges {RANGES}, items array<string>"), "benchmark-hits")
        found = hits if found is None else found.unionAll(hits)
    merged = found.groupBy("row").agg(F.flatten(F.collect_list("ranges")).alias("ranges"), F.flatten(F.collect_list("items")).alias("items"))

    @F.arrow_udf(HITS)
    def hits_of(texts: pa.Array, ranges: pa.Array, items: pa.Array) -> pa.Array:
        made = []
        for value, places, names in zip(texts.to_pylist(), ranges.to_pylist(), items.to_pylist(), strict=True):
            joined = _merged((place["low"], place["high"]) for place in places or [])
            made.append(_hits(value, alnum_words(value), joined, sorted(set(names or []))))
        return pa.array(made, _HITS_ARROW)

    return rows.join(merged, "row", "left").select(
        *[F.col("document")[name].alias(name) for name in docs.columns if name != "benchmark_hits"],
        hits_of(F.col("document")[text], "ranges", "items").alias("benchmark_hits"),
    )


def scan_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    part_words: int = PART_WORDS,
) -> DataFrame:
    """Add ``benchmark_hits``: words, hit words, items found, and spans in the original text.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    item. A document word inside any window is hit. Null and empty texts have no words; items
    without an id still mark words but can't be listed; repeated items count once.

    A benchmark of more than ``part_words`` words is scanned in parts of at most
    so many words, each of which reads all documents.
    """
    pieces = (
        benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
        .mapInArrow(_pieces(window, part_words), "item string, words string, n_words bigint")
    )
    if (pieces.agg(F.sum("n_words")).first()[0] or 0) > part_words:
        return _scan_in_parts(docs, pieces, text, window, part_words)
    items = [(row.item, row.words) for row in pieces.collect()]
    scanner: list[WindowScanner] = []

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(WindowScanner(items, window))
        made = []
        for value in texts.to_pylist():
            words = alnum_words(value)
            made.append(_hits(value, words, *scanner[0].find(words)))
        return pa.array(made, _HITS_ARROW)

    return docs.withColumn("benchmark_hits", hits(F.col(text)))


def is_contaminated(hits: str = "benchmark_hits", share: int = 20) -> F.Column:
    """At least one word in ``share`` lies in a benchmark window."""
    return (F.col(f"{hits}.n_hit") > 0) & (share * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))
