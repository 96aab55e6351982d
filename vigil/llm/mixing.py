"""Mix document sources to target weights with hash-threshold histograms.

Each document draws a fixed number from the hash of its key. A source that is
to give a part of its words takes the documents below a threshold. The
threshold is found from histograms: words are summed by source and hash bucket,
and only the bucket in which the budget runs out is looked at more closely.
Nothing is sorted, and a larger budget keeps all that a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import save_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
LEVELS = 5
HASH_BITS = BUCKET_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("mix")), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets per source from a table (source, source_size).

    Sources in code point order, null last, take the weights in turn. They share
    ``share`` times all words by weight; none gets more than ``most`` times its
    own, and what it can't take goes to the others by weight. In order of
    size per weight the sources that stop at their limit come first, so the level
    that the others reach is the largest "words left per weight left".
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _narrow(rows: DataFrame, plan: DataFrame, level: int) -> DataFrame:
    """Find, inside each source's boundary bucket, the finer bucket in which its budget runs out."""
    shift = HASH_BITS - BUCKET_BITS * (level + 1)
    open_rows = rows.alias("r").join(
        plan.where("open").alias("p"),
        F.col("r.source").eqNullSafe(F.col("p.source")) & (F.shiftright("r.draw", shift + BUCKET_BITS) == F.col("p.prefix")),
    )
    buckets = open_rows.groupBy(F.col("p.source").alias("source"), F.shiftright("r.draw", shift).alias("bucket")).agg(F.sum("r.size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("bucket")
    summed = buckets.withColumn("through", F.sum("words").over(up_to)).alias("b").join(plan.where("open").alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
    boundary = (
        summed.where(F.col("p.taken") + F.col("b.through") > F.col("p.budget"))
        .groupBy(F.col("p.source").alias("source"))
        .agg(F.min(F.struct("b.bucket", "b.words", "b.through")).alias("at"))
    )
    found = F.col("n.at").isNotNull()
    return plan.alias("p").join(boundary.alias("n"), F.col("p.source").eqNullSafe(F.col("n.source")), "left").select(
        "p.source", "p.source_size", "p.target", "p.whole", "p.budget",
        F.when(found, F.col("n.at.bucket")).otherwise(F.col("p.prefix")).alias("prefix"),
        F.when(found, F.col("p.taken") + F.col("n.at.through") - F.col("n.at.words")).otherwise(F.col("p.taken")).alias("taken"),
        F.when(found, F.col("n.at.words")).otherwise(F.lit(0)).alias("words"),
        (F.col("p.open") & found).alias("open"),
    )


def mixing_plan(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: its target, whole copies of every document, and the draw below which one more is taken."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = source_targets(sizes, weights, share, most).withColumn("whole", whole.cast("int"))
    plan = save_table(
        plan.withColumns({
            "budget": F.col("target") - F.col("whole") * F.col("source_size"),
            "prefix": F.lit(0).cast("long"),
            "taken": F.lit(0).cast("long"),
            "words": F.lit(0).cast("long"),
            "open": F.col("source_size") > 0,
        }),
        "mixing-plan",
    )
    for level in range(LEVELS):
        plan = save_table(_narrow(rows, plan, level), "mixing-plan")
    # The last bucket holds one draw: its documents come in if that ends nearer to the budget.
    nearer = F.col("open") & (F.col("taken") + F.col("words") - F.col("budget") < F.col("budget") - F.col("taken"))
    below = F.when(F.col("budget") <= 0, 0).when(nearer, F.col("prefix") + 1).otherwise(F.col("prefix"))
    return plan.select("source", "source_size", "target", "whole", below.cast("long").alias("below"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Say how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (both of the source) and
    ``copies`` (0 up to ``most`` rounded up). A source gives its target to within about one
    document. Reruns agree. Rows that repeat a key are taken or left together;
    null keys count as one key. A null text has no words, null is a source
    like any other, and a source without words has the target 0.

    The plan holds one row per source. Spark broadcasts it while it is small
    and otherwise joins by shuffle, splitting a source that dominates.
    """
    sized = docs.withColumn("size", word_count(F.col(text)))
    rows = save_table(sized.select(F.col(source).alias("source"), _draw(F.col(key)).alias("draw"), "size"), "mixing-rows")
    plan = save_table(mixing_plan(rows, weights, share, most), "mixing-plan").withColumnsRenamed({"source": "_plan_source", "whole": "_plan_whole", "below": "_plan_below"})
    kept = sized.drop("source_size", "target", "copies")
    return (
        kept.join(plan, kept[source].eqNullSafe(plan["_plan_source"]), "left")
        .withColumn("copies", F.col("_plan_whole") + (_draw(F.col(key)) < F.col("_plan_below")).cast("int"))
        .drop("_plan_source", "_plan_whole", "_plan_below")
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Write each document as often as the mix takes it."""
    return mixed.withColumn("copies", F.explode(F.expr("CASE WHEN copies > 0 THEN sequence(1, copies) ELSE array() END")))
