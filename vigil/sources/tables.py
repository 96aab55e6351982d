"""Readers for the stored logs, always with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.schemas import (
    BROKER_RECORD_SCHEMA,
    RULE_LIFECYCLE_SCHEMA,
    RULE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TXN_SCHEMA,
    VERSIONED_TOPIC_RECORD_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_card_txns(spark: SparkSession, path: str) -> DataFrame:
    """The typed transaction log."""
    return spark.read.schema(TXN_SCHEMA).parquet(path)


def read_card_rules(spark: SparkSession, path: str) -> DataFrame:
    """The typed rule change log."""
    return spark.read.schema(RULE_SCHEMA).parquet(path)


def read_rule_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    """The typed rule log with removals and expiries."""
    return spark.read.schema(RULE_LIFECYCLE_SCHEMA).parquet(path)


def read_broker_export(spark: SparkSession, path: str) -> DataFrame:
    """The transaction topic as brokers keep it."""
    return spark.read.schema(BROKER_RECORD_SCHEMA).parquet(path)


def read_topic_export(spark: SparkSession, path: str, versioned: bool = False) -> DataFrame:
    """An exported topic: one row per delivered record, raw bytes untouched."""
    schema = VERSIONED_TOPIC_RECORD_SCHEMA if versioned else TOPIC_RECORD_SCHEMA
    return spark.read.schema(schema).parquet(path)


def logs_from_dir(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Transaction and rule logs stored side by side in one folder."""
    return (
        read_card_txns(spark, table_path(data_dir, "card_txns")),
        read_card_rules(spark, table_path(data_dir, "card_rules")),
    )
