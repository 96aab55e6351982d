"""Connected components of a link table by alternating star contraction (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import save_table


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest one."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.join(least, "a").where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest one."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Turn links (a, b) into rows (node, root); the root is the smallest node of its component.

    Roots themselves have no row. Links of a node to itself are ignored. Each
    round writes its links to the shared folder; only a count and a checksum reach the driver.
    """
    current = save_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links"
    )
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        current = save_table(_small_star(_large_star(current)), "component-links")
