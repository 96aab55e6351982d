"""Prepare a corpus for training: from raw documents to shards.

Each stage takes the documents that the one before left, and its result is written
before the next one starts. The data folder holds the tables that stages look
things up in (``labels``, ``benchmark``). Operators see a document as one column, so what
they add never touches the document's own columns, whatever those are called. Only ``shard``,
which the last stage adds, replaces a column of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, mixing, near_dedup, quality, sharding
from vigil.session import save_table
from vigil.sources.tables import table_path

SHARDS = 16


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column."""
    return docs.select(F.struct(*docs.columns).alias("document"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier finds good."""
    originals = spark.read.parquet(table_path(sf_dir, "documents"))
    machine = quality.train_quality(originals, spark.read.parquet(table_path(sf_dir, "labels")))
    scored = quality.score_quality(_whole(docs), machine, text="document.text", metadata=("document.n_chars",))
    return scored.where("quality_score >= 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id.

    Ids may be missing or repeated, so every row gets a key of its own in a written table.
    """
    rows = save_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "corpus-rows")
    groups = near_dedup.near_groups(rows.select("row", F.col("document.text").alias("text")), key="row").select("row", "component_id")
    ids = rows.select("row", F.col("document.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no more than traces of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    scanned = decontamination.scan_benchmark(_whole(docs), benchmark, text="document.text")
    return scanned.where(~decontamination.is_contaminated()).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources until each has its share of the words."""
    mixed = mixing.mix_sources(_whole(docs), key="document.doc_id", text="document.text", source="document.source")
    return mixing.repeat_copies(mixed).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.with_shard(docs, SHARDS)


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
