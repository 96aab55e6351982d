"""The corpus pipeline on the smallest data folder: each stage keeps the columns and takes effect."""

from pyspark.sql import functions as F

import corpus_pipeline
from vigil.sources.tables import table_path


def test_stages_follow_each_other(spark, sf_tiny):
    docs = spark.read.parquet(table_path(sf_tiny, "documents"))
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_tiny)
        assert docs.columns[: len(columns)] == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3]
    assert docs.columns == [*columns, "shard"] and counts[4] == counts[5]


def test_empty_documents(spark, sf_tiny):
    docs = spark.read.parquet(table_path(sf_tiny, "documents")).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_tiny)
    assert docs.count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    one, two, other = (" ".join(f"{name}{k}" for k in range(30)) for name in ("a", "b", "c"))
    rows = [(5, one), (5, one), (None, one), (3, two), (7, two), (7, other), (None, "d e f"), (None, "d e f"), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(5, one), (3, two), (7, other), (None, "d e f"), (9, None), (9, "")]))


def test_columns_of_the_documents_stay_as_they_are(spark, sf_tiny):
    names = ["size", "target", "source_size", "copies", "quality_score", "benchmark_hits", "_key", "_label", "_plan_source", "row", "document"]
    docs = spark.read.parquet(table_path(sf_tiny, "documents")).select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_tiny)
    rows = docs.select("doc_id", *names).collect()
    assert rows and all(row[name] == f"{name} {row.doc_id}" for row in rows for name in names)
