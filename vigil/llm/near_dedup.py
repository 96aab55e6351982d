"""Near duplicates by a chosen-path set similarity join.

A document is the set of its word shingles. In each of several independent trees,
documents branch by minwise tokens: two documents take the same branch with a
probability equal to their Jaccard similarity. Small nodes are compared exhaustively; larger ones
branch again. What looks alike by minwise sketches is then compared on the full sets.

Documents with equal sets are joined before, and every comparison returns a forest
instead of pairs, so a group of copies costs rows in proportion to its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.sorted_groups import sorted_groups
from vigil.llm.words import WordHashes, blank_words
from vigil.operators.components import components
from vigil.session import save_table

SHINGLE_WORDS = 5
MISSES = 1e-4  # share of pairs at the threshold that may part in all trees, even if every node is large
MOST_TREES = 100  # low thresholds take fewer steps rather than more trees than this
DEPTH = 3  # steps that a large node can branch before it is compared in blocks
NODE_DOCS = 1024  # a node of at most so many documents is compared at once
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1_000_000
_random = np.random.default_rng(5)
_POSITIONS = _random.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _hashes() -> WordHashes:
    return WordHashes()


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A text with fewer words than a shingle has its whole word sequence as the only member; one without words has none.
    """
    words = blank_words(text)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    total = hashes[:n] * _POSITIONS[0]
    for k in range(1, SHINGLE_WORDS):
        total += hashes[k : k + n] * _POSITIONS[k]
    return np.unique(_mix(total))


def _shape(similarity: float) -> tuple[int, int]:
    """How many trees, and how many steps in each, find a pair of this similarity but for ``MISSES``."""
    for depth in range(DEPTH, 0, -1):
        together = similarity**depth
        trees = math.ceil(math.log(MISSES) / math.log1p(-together)) if together < 1 else 1
        if trees <= MOST_TREES:
            break
    return trees, depth


def _sketch(places: int):
    """Per document the size and fingerprint of its set, and the minwise tokens of all trees."""
    factors = np.random.default_rng(6).integers(1, 1 << 63, places, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, tokens = [], [], []
            for text in batch.column(1).to_pylist():
                members = shingle_set(text)
                sizes.append(len(members))
                prints.append(xxhash.xxh3_128_digest(members.tobytes()))
                tokens.append([(members * factor).min() for factor in factors] if len(members) else [0] * places)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(_mix(np.array(tokens, np.uint64).reshape(-1)).view(np.int64)), places).cast(pa.list_(pa.int64())),
                ],
                names=["key", "n_shingles", "fingerprint", "tokens"],
            )

    return sketch


def _forest(alike: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each position of a symmetric matrix of links."""
    roots = np.arange(len(alike))
    while True:
        nearest = np.where(alike, roots[None, :], len(alike)).min(axis=1)
        new = np.minimum(roots, nearest)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _links(keys: pa.Array, roots: np.ndarray) -> pa.RecordBatch | None:
    at = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.RecordBatch.from_arrays([keys.take(pa.array(at)), keys.take(pa.array(roots[at]))], names=["a", "b"]) if len(at) else None


def _look_alike(threshold: float, places: int):
    """Link documents of a node whose sketches agree in at least half of the places that copies would share."""
    least = round(0.6 * threshold * places)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 4):
            if group.num_rows < 2:
                continue
            sizes = group.column("n_shingles").to_numpy()
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(sizes), -1)
            agree = np.zeros((len(sizes), len(sizes)), np.uint8 if places < 256 else np.uint16)
            for place in sketch.T:
                agree += place[:, None] == place[None, :]
            near = (agree >= least) & (np.minimum.outer(sizes, sizes) >= threshold * np.maximum.outer(sizes, sizes) - 1e-9)
            if (made := _links(group.column("key").combine_chunks(), _forest(near))) is not None:
                yield made

    return compare


def _confirm(percent: int):
    """Link documents of a cluster whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            if group.num_rows < 2:
                continue
            sets = [shingle_set(text) for text in group.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            members, column = np.unique(np.concatenate(sets), return_inverse=True)
            owner = np.repeat(np.arange(len(sets)), sizes)
            uses = np.bincount(column, minlength=len(members))
            shared = np.cumsum(uses > 1) - 1
            keep = uses[column] > 1
            column, owner = shared[column[keep]], owner[keep]
            order = np.argsort(column, kind="stable")
            column, owner = column[order], owner[order]
            both = np.zeros((len(sets), len(sets)), np.float64)
            step = 4096
            for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
                first, end = np.searchsorted(column, [low, low + step])
                grid = np.zeros((len(sets), step), np.float32)
                grid[owner[first:end], column[first:end] - low] = 1
                both += grid @ grid.T
            union = sizes[:, None] + sizes[None, :] - both
            linked = (100 * both >= percent * union) & (union > 0)
            if (made := _links(group.column("key").combine_chunks(), _forest(linked))) is not None:
                yield made

    return compare


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Deal a group over blocks and copy each row so that every two rows meet in some pair of blocks."""
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        members.withColumn("blocks", blocks.cast("long")).withColumns({"own": own, "other": other})
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .withColumn("pair", F.col("low") * F.col("blocks") + F.col("high"))
        .drop("blocks", "own", "other", "low", "high")
    )


def _candidate_links(documents: DataFrame, threshold: float, node_docs: int) -> DataFrame:
    """Branch documents down all trees and link those that look alike in a node."""
    n_trees, depth = _shape(threshold)
    sketch = F.unhex(F.array_join(F.transform("tokens", lambda t: F.lpad(F.hex(F.pmod(t, F.lit(256))), 2, "0")), ""))
    trees = F.transform(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: F.struct(t.alias("tree"), F.slice("tokens", t * depth + 1, depth).alias("steps")))
    open_rows = (
        documents.select("key", "n_shingles", sketch.alias("sketch"), F.explode(trees).alias("t"))
        .select("key", "n_shingles", "sketch", "t.tree", "t.steps", F.col("t.steps")[0].alias("node"))
    )
    kind = documents.schema["key"].dataType.simpleString()
    links = None
    for level in range(1, depth + 1):
        sizes = open_rows.groupBy("tree", "node").agg(F.count("*").alias("docs")).where("docs > 1")
        nodes = open_rows.join(sizes, ["tree", "node"])
        if level < depth:
            nodes = save_table(nodes, "near-nodes")
            ready = nodes.where(F.col("docs") <= node_docs)
        else:
            ready = nodes
        blocks = F.when(F.col("docs") <= node_docs, F.lit(1)).otherwise(F.ceil(F.col("docs") / (node_docs / 2)))
        groups = (
            _in_blocks(ready.select("tree", "node", "key", "n_shingles", "sketch", "docs"), blocks)
            .select("tree", "node", "pair", F.lit(level).alias("level"), "key", "n_shingles", "sketch")
            .repartition("tree", "node", "pair").sortWithinPartitions("tree", "node", "pair")
        )
        found = groups.mapInArrow(_look_alike(threshold, n_trees * depth), f"a {kind}, b {kind}")
        links = found if links is None else links.unionAll(found)
        if level < depth:
            large = nodes.where(F.col("docs") > node_docs)
            if large.isEmpty():
                break
            open_rows = large.drop("docs").withColumn("node", F.xxhash64("node", F.col("steps")[level]))
    return links


def near_groups(
    docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text", node_docs: int = NODE_DOCS
) -> DataFrame:
    """Group documents that are linked, directly or through others, by a Jaccard similarity of ``percent`` or more.

    Returns per row the key, ``n_shingles`` (size of its set), ``component_id``
    (smallest key of the group, its own included) and ``kept`` (it is that key).
    Null and empty texts and texts of white space have the size 0 and are
    linked with nothing. Keys are integers or strings; rows that repeat a key count as one document
    and share its fate, and rows without a key stay as they are.
    """
    kind = docs.schema[key].dataType.simpleString()
    sketches = save_table(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(_sketch(math.prod(_shape(percent / 100))), f"key {kind}, n_shingles bigint, fingerprint binary, tokens array<bigint>"),
        "near-sketches",
    )
    usable = sketches.where("n_shingles > 0 AND key IS NOT NULL")
    equal = save_table(usable.groupBy("fingerprint").agg(F.min("key").alias("head")), "near-equal-sets")
    heads = usable.join(equal, (usable["key"] == equal["head"]) & (usable["fingerprint"] == equal["fingerprint"]), "left_semi")

    clusters = components(_candidate_links(heads, percent / 100, node_docs))
    clusters = save_table(
        clusters.unionAll(clusters.select(F.col("root").alias("node"), "root").distinct()).select(F.col("node").alias("key"), F.col("root").alias("cluster")),
        "near-clusters",
    )
    sized = clusters.join(heads.select("key", "n_shingles"), "key").groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts")
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(clusters.join(sized, "cluster"), "key")
    groups = (
        _in_blocks(texts, F.col("parts")).select("cluster", "pair", F.lit(0).alias("level"), "key", "text")
        .repartition("cluster", "pair").sortWithinPartitions("cluster", "pair")
    )
    roots = components(groups.mapInArrow(_confirm(percent), f"a {kind}, b {kind}"))

    labels = equal.join(roots, equal["head"] == roots["node"], "left").select("fingerprint", F.coalesce("root", "head").alias("component"))
    joined = sketches.join(labels, (sketches["fingerprint"] == labels["fingerprint"]) & (sketches["n_shingles"] > 0), "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return joined.select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )
