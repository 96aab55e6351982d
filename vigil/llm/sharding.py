"""Shard assignment by jump consistent hashing, with gapless slots inside each shard.

Jump consistent hashing (Lamping and Veach, 2014) walks a key through growing
shard counts and keeps the last shard it jumped to. No ring or lookup table is
needed, and one more shard takes rows only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import save_table


def _walk(key: Column, shards: int, steps: int) -> Column:
    """The last shard reached and the next jump's goal after at most ``steps`` jumps."""

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        goal = F.floor((state["goal"] + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(state["goal"] < shards, F.struct(state["goal"].alias("shard"), goal.alias("goal"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("goal"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key of any hashable type.

    The draws come from ``xxhash64(key, step)``, so any Spark job can repeat
    the assignment. Equal keys share a shard; so do all null keys.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # A walk takes ln(shards) jumps on average and never more than one per shard.
    usual = min(shards, 8 + 4 * math.ceil(math.log2(shards + 1)))
    walked = _walk(key, shards, usual)
    shard = walked["shard"]
    if usual < shards:
        shard = F.when(walked["goal"] >= shards, shard).otherwise(_walk(key, shards, shards)["shard"])
    return shard.cast("int")


def with_shard(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add the column ``shard``. Needs no shuffle; an empty table stays empty."""
    return docs.withColumn("shard", jump_shard(F.col(key), shards))


def shard_manifest(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One slim row per document: where it goes and how large it is.

    Returns the key, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard``, ``grown_shard`` (the shard if there were one more) and ``slot``, a
    gapless number from 0 inside the shard. A null text counts as empty.
    Repeated rows get slots of their own.

    Rows are numbered by the partition that they were written in, so no task ever holds a
    shard, whatever its size or however often a key repeats.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = save_table(
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            jump_shard(F.col(key), shards).alias("shard"),
            jump_shard(F.col(key), shards + 1).alias("grown_shard"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("part", F.shiftright("row", 33)),
        "shard-rows",
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("shard", "part").orderBy("row")
    return (
        rows.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "part"])
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
    )
