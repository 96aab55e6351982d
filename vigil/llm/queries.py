"""The operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import byte_bpe, decontamination, exact_dedup, hard_negatives, license_scan, lm_scoring, mixing, near_dedup, quality, secret_scan, sharding, token_files, whitening
from vigil.sources.tables import table_path

SHARDS = 16
BASE_SECRETS = ("assign", "access", "hex")
BASE_LICENSES = tuple(template.label for template in license_scan.PHRASES)
HELD_OUT = 1  # remainder of crc32(doc_id) by 3 that marks documents never learned from
NEAR_PERCENT = 85


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes among 16 shards, and where it would go among 17."""
    manifest = sharding.shard_manifest(_documents(spark, data_dir), SHARDS)
    return manifest.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    scanned = secret_scan.scan_secrets(_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long") for kind in BASE_SECRETS}
    return scanned.withColumns(counts).select(
        "doc_id", *counts, F.sha2(_joined_spans(base), 256).alias("base_sha256"), _joined_spans(F.col("secrets")).alias("spans")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labelled ones is held out from learning."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == HELD_OUT
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    machine = quality.train_quality(docs, labels)
    scored = quality.score_quality(docs.select("doc_id", "text", "n_chars"), machine)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    scanned = license_scan.scan_licenses(_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licenses")
    places = F.col("licenses.places")
    base = F.filter(places, lambda p: p["label"].isin(*BASE_LICENSES))
    starts = F.transform(base, lambda p: p["start"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p["label"]))), ",")

    return scanned.select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their word shingles."""
    return near_dedup.near_groups(_documents(spark, data_dir), NEAR_PERCENT)


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark windows."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    scanned = decontamination.scan_benchmark(_documents(spark, data_dir).select("doc_id", "text"), benchmark)
    return scanned.select(
        "doc_id", "benchmark_hits.n_words", "benchmark_hits.n_hit", F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_hits.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report what reading them back gives."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path, by_rank = token_files.write_token_files(_documents(spark, data_dir), tokenizer)
    return token_files.read_token_files(spark, path, by_rank).withColumnRenamed("key", "doc_id")


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text; the largest id stays."""
    return exact_dedup.exact_groups(_documents(spark, data_dir), keep="largest")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix_sources(_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return lm_scoring.score_documents(_documents(spark, data_dir))


def round_trip_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids, and give digests of both."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_documents(spark, data_dir), ranks), ranks)
    return decoded.select(
        F.col("key").alias("doc_id"), F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    white = whitening.whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    return white.withColumnRenamed("key", "vec_id").withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def find_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    A seventh of the labels moves on by one first: labels that neighbours contradict, as in hand-labelled data.
    """
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_negatives(rows.select("vec_id", "embedding", moved.alias("label")), F.col("vec_id") % 100 == 0)
