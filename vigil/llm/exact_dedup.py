"""Exact duplicates by content sort.

Sampled splitters deal the texts into ranges, an external sort puts equal texts
next to each other, and every text is compared in full with the one before it.
Splitters include the document's key, so that a text with very many copies is cut over
several ranges; its pieces are joined again by their SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from vigil.session import save_table

# Characters of a text that lead its sort key. Splitters stay short; the
# fingerprint and the full text decide the order of texts that begin alike.
LEAD_CHARS = 24


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted partition."""
    part = TaskContext.get().partitionId()
    before, digest, run, place = None, "", -1, 0
    for batch in batches:
        runs, places, digests = [], [], []
        for text in batch.column("content").to_pylist():
            if text == before:
                place += 1
            else:
                before, digest, run, place = text, hashlib.sha256(text.encode()).hexdigest(), run + 1, 0
            runs.append(run)
            places.append(place)
            digests.append(digest)
        n = len(runs)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array([part] * n, pa.int32()), pa.array(runs, pa.int64()), pa.array(places, pa.int64()), pa.array(digests, pa.string())],
            names=["key", "part", "run", "place", "text_sha256"],
        )


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are identical.

    Returns per row the key, ``keep_id`` (key of the row that stays: the
    smallest or largest of its group), ``group_size``, ``kept`` and
    ``text_sha256``. Null counts as the empty text. Of repeated rows exactly
    one is kept. Null keys come last: one stays only where all are null.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    first = F.col("key").asc_nulls_last() if keep == "smallest" else F.col("key").desc_nulls_last()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    rows = rows.withColumns({"lead": F.substring("content", 1, LEAD_CHARS), "fingerprint": F.xxhash64("content")})
    ordered = (
        rows.repartitionByRange("lead", "fingerprint", first)
        .sortWithinPartitions("lead", "fingerprint", "content", first)
        .select("key", "content")
    )
    schema = StructType([
        StructField("key", rows.schema["key"].dataType),
        StructField("part", IntegerType()),
        StructField("run", LongType()),
        StructField("place", LongType()),
        StructField("text_sha256", StringType()),
    ])
    members = save_table(ordered.mapInArrow(_number_runs, schema), "exact-runs")
    runs = members.groupBy("part", "run", "text_sha256").agg(
        F.count("*").alias("n"), F.min_by("key", "place").alias("head"),
    )
    pieces = Window.partitionBy("text_sha256")
    groups = runs.select(
        "part", "run",
        F.sum("n").over(pieces).alias("group_size"),
        F.min(F.struct("part", "head")).over(pieces).alias("first"),
    )
    return members.join(groups, ["part", "run"]).select(
        F.col("key").alias(key),
        F.col("first.head").alias("keep_id"),
        "group_size",
        ((F.col("first.part") == F.col("part")) & (F.col("place") == 0)).alias("kept"),
        "text_sha256",
    )
