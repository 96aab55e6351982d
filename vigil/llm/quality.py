"""Document quality by a factorisation machine.

Features are hashed words, structure statistics and metadata. Besides a weight,
each feature has a short vector; the product of two features' vectors weighs the
pair. By the identity

    sum over i<j of <v_i, v_j> x_i x_j  =  1/2 sum over f of ((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2)

all pairs of a document are scored in time linear in its features.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 16
STEPS = 12  # a statistic between 0 and 1 becomes one of these steps
MOST_EXAMPLES = 12_000
_REPEAT = re.compile(r"(?<!\S)(\S+)(?=\s+\1(?!\S))")

STATISTICS = (
    "words", "word_length", "upper", "letters", "symbols", "bars", "marked_words", "distinct_words",
    "repeated_neighbours", "distinct_lines", "words_per_line", "digits",
)


def structure_statistics(text: str, words: list[str], counts: Counter) -> list[float]:
    """How a text is built, each number between 0 and 1; independent of what its words mean."""
    chars, n = max(1, len(text)), max(1, len(words))
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    lines = text.split("\n")
    return [
        min(1.0, np.log1p(len(words)) / 12),
        min(1.0, len(text) / n / 20),
        sum(map(len, re.findall(r"[A-Z]+", text))) / chars,
        letters / chars,
        min(1.0, 4 * sum(text.count(c) for c in "#$%&*@^~=+<>!") / chars),
        min(1.0, 4 * text.count("|") / chars),
        min(1.0, len(re.findall(r"[#$%&*@^~=+<>!?]{2,}", text)) / n),
        len(counts) / n,
        len(_REPEAT.findall(text)) / n,
        len(set(lines)) / len(lines),
        min(1.0, np.log1p(n / len(lines)) / 8),
        sum(map(len, re.findall(r"[0-9]+", text))) / chars,
    ]


def features(text: str | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document. Null counts as empty; a missing metadata value has a feature of its own."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    numbers = [zlib.crc32(word.encode()) % WORD_BUCKETS for word in counts]
    values = np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)))
    norm = float(np.sqrt((values * values).sum())) or 1.0
    slots = structure_statistics(text, words, counts)
    slots += [1.0 if value is None else min(0.99, float(np.log1p(max(0.0, value))) / 16) for value in metadata]
    steps = [WORD_BUCKETS + k * (STEPS + 1) + int(value * STEPS) for k, value in enumerate(slots)]
    return (
        np.array(numbers + steps, np.int32),
        np.concatenate([values / norm, np.full(len(steps), 1 / np.sqrt(len(steps)), np.float32)]).astype(np.float32),
    )


@dataclass
class FactorisationMachine:
    """Bias, one weight per feature, and one short vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """Probability of the label 1."""
        scaled = self.vectors[numbers] * values[:, None]
        total = scaled.sum(axis=0)
        raw = self.bias + self.weights[numbers] @ values + 0.5 * float(total @ total - (scaled * scaled).sum())
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def fit(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], size: int, rank: int = 6, passes: int = 8, batch: int = 64, rate: float = 0.15
) -> FactorisationMachine:
    """Fit by mini-batches with per-feature step sizes. Both labels weigh the same in total; the order is fixed, so refits agree."""
    random = np.random.default_rng(17)
    machine = FactorisationMachine(0.0, np.zeros(size, np.float32), random.normal(0, 0.02, (size, rank)).astype(np.float32))
    truth = np.asarray(labels, np.float32)
    if not len(truth) or truth.min() == truth.max():  # nothing to tell apart: every document gets the share of label 1
        machine.vectors[:] = 0
        machine.bias = 0.0 if not len(truth) else 4.0 * (2 * float(truth[0]) - 1)
        return machine
    weigh = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean())).astype(np.float32)
    seen_w, seen_v, seen_b = np.full(size, 1e-6, np.float32), np.full((size, rank), 1e-6, np.float32), 1e-6
    for _ in range(passes):
        order = random.permutation(len(truth))
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            numbers = np.concatenate([examples[r][0] for r in rows])
            values = np.concatenate([examples[r][1] for r in rows])
            lengths = np.array([len(examples[r][0]) for r in rows])
            firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            owner = np.repeat(np.arange(len(rows)), lengths)
            scaled = machine.vectors[numbers] * values[:, None]
            totals = np.add.reduceat(scaled, firsts)
            raw = machine.bias + np.add.reduceat(machine.weights[numbers] * values, firsts)
            raw += 0.5 * ((totals**2).sum(1) - np.add.reduceat((scaled**2).sum(1), firsts))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - truth[rows]) * weigh[rows] / len(rows)
            each = error[owner] * values
            used, where = np.unique(numbers, return_inverse=True)
            step_w = np.bincount(where, each, len(used)).astype(np.float32) + 1e-6 * machine.weights[used]
            pulls = each[:, None] * (totals[owner] - scaled)
            step_v = np.stack([np.bincount(where, pulls[:, f], len(used)) for f in range(rank)], 1).astype(np.float32) + 1e-6 * machine.vectors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            seen_b += float(error.sum()) ** 2
            machine.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            machine.vectors[used] -= 0.3 * rate * step_v / np.sqrt(seen_v[used])
            machine.bias -= rate * float(error.sum()) / np.sqrt(seen_b)
    return machine


def _feature_count(metadata: Sequence[str]) -> int:
    return WORD_BUCKETS + (len(STATISTICS) + len(metadata)) * (STEPS + 1)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: Sequence[str] = ("n_chars",),
    most_examples: int = MOST_EXAMPLES,
) -> FactorisationMachine:
    """Learn from labelled documents.

    At most ``most_examples`` of them are used, those with the smallest hash of
    their key; their features, not their texts, come to the driver. Rows with a null key or label teach nothing.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key", "_label").limit(most_examples)
    )

    @F.arrow_udf("struct<numbers: binary, values: binary>")
    def encode(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), *[c.to_pylist() for c in columns], strict=True)
        made = [features(value, extra) for value, *extra in rows]
        return pa.array(
            [{"numbers": n.tobytes(), "values": v.tobytes()} for n, v in made],
            pa.struct([("numbers", pa.binary()), ("values", pa.binary())]),
        )

    extra = [f"_metadata_{k}" for k in range(len(metadata))]
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), *[F.col(m).cast("double").alias(e) for m, e in zip(metadata, extra, strict=True)])
    rows = texts.join(F.broadcast(chosen), "_key").select("_key", "_label", encode("_text", *extra).alias("x")).collect()
    rows.sort(key=lambda row: (row["_key"], row["_label"], bytes(row.x.numbers)))
    examples = [(np.frombuffer(row.x.numbers, np.int32), np.frombuffer(row.x["values"], np.float32)) for row in rows]
    return fit(examples, [row["_label"] for row in rows], _feature_count(metadata))


def score_quality(docs: DataFrame, machine: FactorisationMachine, text: str = "text", metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """Add ``quality_score``, the probability that a document is good. Every text gets a score, also null and empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast((machine.bias, machine.weights, machine.vectors))

    @F.arrow_udf("double")
    def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        model = FactorisationMachine(*shared.value)
        rows = zip(texts.to_pylist(), *[c.to_pylist() for c in columns], strict=True)
        return pa.array([model.score(*features(value, extra)) for value, *extra in rows], pa.float64())

    return docs.withColumn("quality_score", score(F.col(text), *[F.col(m).cast("double") for m in metadata]))
