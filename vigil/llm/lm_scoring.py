"""Score documents with a stupid-backoff language model over the corpus itself.

The model is a set of n-gram count tables, partitioned by the n-gram's hash. The
documents' n-grams are exploded, counted in the partition of their hash over all documents,
and the counts return to the documents, where the scores are summed.

N-grams travel as sorted arrays per block of documents, each distinct n-gram of a
block once. A word pair that stands in every document thus adds one entry per
block, not one per occurrence. An n-gram is known by a hash of ``HASH_BITS`` bits, and
sorted hashes are stored as differences. With 10 billion distinct n-grams, about one in
seven million shares its hash with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.sorted_groups import sorted_groups
from vigil.llm.token_files import pack, unpack
from vigil.llm.words import WordHashes, alnum_words
from vigil.session import save_table

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 2_000_000
HASH_BITS = 56
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)


def _grams(words: np.ndarray, document: np.ndarray, order: int) -> np.ndarray:
    """A hash for the n-gram that ends at each word; 0 where it would begin before its document."""
    total = np.full(len(words), order, np.uint64)
    for back in range(min(order, len(words) + 1)):
        total[back:] += words[: len(words) - back] * _FACTORS[back]
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    total = np.maximum((total ^ (total >> np.uint64(29))) >> np.uint64(64 - HASH_BITS), np.uint64(1))
    if order > 1:
        whole = np.zeros(len(words), bool)
        whole[order - 1 :] = document[order - 1 :] == document[: len(words) - order + 1]
        total[~whole] = 0
    return total


def _partition_starts(grams: np.ndarray, partitions: int) -> np.ndarray:
    """Where each partition's hash range starts in sorted n-grams, and the end."""
    width = (1 << HASH_BITS) // partitions + 1
    return np.searchsorted(grams, np.arange(partitions + 1, dtype=np.uint64) * np.uint64(width))


def _store(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers byte by byte: first all lowest bytes, last all highest, which are mostly 0."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _load(data: pa.Buffer | bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``_store`` compressed."""
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd"), np.uint8).reshape(8, count)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents into blocks: their keys and lengths, and their words as packed ranks in the block's own vocabulary."""
    hashes, number, size = WordHashes(), TaskContext.get().partitionId() << 32, 0
    keys: list[pa.Array] = []
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        vocabulary, codes, counts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        frequent = np.argsort(-counts, kind="stable")
        ranks = np.empty(len(frequent), np.uint32)
        ranks[frequent] = np.arange(len(frequent), dtype=np.uint32)
        control, data = pack(ranks[codes])
        all_keys = pa.concat_arrays(keys)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(all_keys)], pa.int32()), all_keys),
                pa.array([[len(x) for x in held]], pa.list_(pa.int64())), pa.array([vocabulary[frequent].tobytes()], pa.binary()),
                pa.array([control], pa.binary()), pa.array([data], pa.binary()),
            ],
            names=["block", "keys", "lengths", "vocabulary", "control", "data"],
        )

    for batch in batches:
        for at, text in enumerate(batch.column(1).to_pylist()):
            words = alnum_words(text)
            held.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
            keys.append(batch.column(0).slice(at, 1))
            size += len(words) + 1
            if size >= BLOCK_WORDS:
                yield flush()
                number, size = number + 1, 0
                keys.clear()
                held.clear()
    if held:
        yield flush()


def _open(lengths: pa.Scalar, vocabulary: pa.Scalar, control: pa.Scalar, data: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per document, and each word's hash and document."""
    counts = lengths.values.to_numpy()
    codes = unpack(control.as_buffer(), data.as_buffer(), int(counts.sum()))
    return counts, np.frombuffer(vocabulary.as_buffer(), np.uint64)[codes], np.repeat(np.arange(len(counts)), counts)


def _distinct(words: np.ndarray, document: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all orders with their counts, without the 0 that stands for none."""
    found = [np.unique(_grams(words, document, n), return_counts=True) for n in range(1, order + 1)]
    grams, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    sort = np.argsort(grams, kind="stable")
    sort = sort[np.searchsorted(grams[sort], 1) :]
    return grams[sort], counts[sort]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of one partition's n-grams over all blocks and answer each block in its own order."""
    for group in sorted_groups(batches, 1):
        sizes = group.column("n").to_pylist()
        grams = [np.cumsum(_load(x.as_buffer(), n), dtype=np.uint64) for x, n in zip(group.column("steps"), sizes, strict=True)]
        counts = [_load(x.as_buffer(), n) for x, n in zip(group.column("counts"), sizes, strict=True)]
        _, codes = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(codes, np.concatenate(counts))[codes]
        answers = [_store(x) for x in np.split(totals, np.cumsum(sizes)[:-1])]
        yield pa.RecordBatch.from_arrays(
            [*(group.column(name).combine_chunks() for name in ("block", "part", "n")), pa.array(answers, pa.binary())],
            names=["block", "part", "n", "totals"],
        )


def _score(
    counts: np.ndarray, words: np.ndarray, document: np.ndarray, grams: np.ndarray, totals: np.ndarray, order: int, corpus_words: int
) -> np.ndarray:
    """Sum of log10 scores per document, leaving out what a document itself adds to the counts."""
    others: list[np.ndarray] = []
    for n in range(1, order + 1):
        own = _grams(words, document, n)
        where = np.where(own > 0, np.searchsorted(grams, own), len(grams))
        pairs = document * np.int64(len(grams) + 1) + where
        _, codes, inside = np.unique(pairs, return_inverse=True, return_counts=True)
        rest = np.where(own > 0, totals[np.minimum(where, len(grams) - 1)] - inside[codes], 0)
        others.append(rest)
    outside = np.maximum(1, corpus_words - counts)[document]
    # A word that no other document has counts as half an occurrence.
    best = np.log10(np.maximum(others[0], 0.5) / outside) + (order - 1) * np.log10(BACKOFF)
    for n in range(2, order + 1):
        seen = np.flatnonzero(others[n - 1] > 0)
        best[seen] = np.log10(others[n - 1][seen] / others[n - 2][seen - 1]) + (order - n) * np.log10(BACKOFF)
    return np.bincount(document, best, len(counts))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every document by how well all other documents predict its words.

    Returns per row the key, ``n_words``, ``log10_score`` (summed over the words)
    and ``mean_log10_score`` (null without words). Each word takes the longest n-gram up to
    ``order`` that another document has, divided by the count of its context;
    each shorter step costs the factor ``BACKOFF``. Words are lower-cased runs of
    digits, letters and non-ASCII characters. Copies count as other documents.
    """
    kind = docs.schema[key].dataType.simpleString()
    blocks = save_table(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(_blocks, f"block bigint, keys array<{kind}>, lengths array<bigint>, vocabulary binary, control binary, data binary"),
        "lm-blocks",
    )
    sizes = blocks.agg(F.count("*"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    partitions, corpus_words = max(1, sizes[0]), sizes[1] or 0

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, *packed = (batch.column(k)[row] for k in range(5))
                _, words, document = _open(*packed)
                if not len(words):
                    continue
                grams, counts = _distinct(words, document, order)
                starts = _partition_starts(grams, partitions)
                for part in np.flatnonzero(np.diff(starts)):
                    low, high = starts[part], starts[part + 1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([part], pa.int64()), pa.array([block.as_py()], pa.int64()), pa.array([high - low], pa.int64()),
                            pa.array([_store(np.diff(grams[low:high], prepend=np.uint64(0)))], pa.binary()), pa.array([_store(counts[low:high])], pa.binary()),
                        ],
                        names=["part", "block", "n", "steps", "counts"],
                    )

    asked = blocks.select("block", "lengths", "vocabulary", "control", "data").mapInArrow(ask, "part bigint, block bigint, n bigint, steps binary, counts binary")
    answers = (
        asked.repartition("part").sortWithinPartitions("part").mapInArrow(_count, "block bigint, part bigint, n bigint, totals binary")
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "n", "totals"))).alias("answers"))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, *packed, answered = (batch.column(k)[row] for k in range(6))
                counts, words, document = _open(*packed)
                sums = np.zeros(len(counts))
                if len(words):
                    grams, _ = _distinct(words, document, order)
                    # Partitions are hash ranges, so their answers follow each other in the order of the n-grams.
                    totals = np.concatenate([_load(a["totals"].as_buffer(), a["n"].as_py()) for a in answered]).astype(np.int64)
                    sums = _score(counts, words, document, grams, totals, order, corpus_words)
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(counts, pa.int64()), pa.array(sums, pa.float64())], names=["key", "n_words", "log10_score"])

    scored = (
        blocks.join(answers, "block", "left").select("keys", "lengths", "vocabulary", "control", "data", "answers")
        .mapInArrow(score, f"key {kind}, n_words bigint, log10_score double")
    )
    return scored.select(
        F.col("key").alias(key), "n_words", "log10_score",
        F.when(F.col("n_words") > 0, F.col("log10_score") / F.col("n_words")).alias("mean_log10_score"),
    )
