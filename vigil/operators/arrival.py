"""Arrival positions for records that no single clock orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import save_table

# Positions per chunk when a busy key of numbered rows is split across tasks.
POSITIONS_PER_CHUNK = 1_000_000


def with_arrival_positions(rows: DataFrame, order: list[str], out: str = "seq") -> DataFrame:
    """Add ``out``, the gapless position (from 0) of each row in ``order``.

    The rows are dealt into ranges, so no task sorts all of them. Spark samples
    the cuts between ranges; the dealt rows are therefore written once, and both the
    ranges' sizes and the positions inside them come from that table.
    """
    dealt = save_table(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "arrival-positions")
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - F.lit(1)
    return dealt.withColumn(out, inside).join(F.broadcast(starts), "_part").withColumn(out, F.col(out) + F.col("_start")).drop("_part", "_start")
