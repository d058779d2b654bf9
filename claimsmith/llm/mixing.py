"""Mixing sources to target weights without repeating any source too often.

The words of the mix are shared among the sources by weight. A source whose
share exceeds its size times the allowed repetitions keeps that maximum, and
the excess goes to the others by weight, until none is above (water-filling).
Documents are then taken whole as often as each source needs, and a seeded
choice of them once more, the last one in part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from claimsmith.llm.stored import cut_lineage

SEED = 20240229
#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """`sources` (one row per source) with a column `weight`, dealt in order of the source's code points, null last."""
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double"))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds `target`, the words to take from each source, to rows (source, source_size, weight).

    The target is min(maximum, level * weight). With sources in order of size
    per weight and the first k of them full, the others would share the rest at
    one level; the level holds where the next source is not above its maximum,
    and the highest such level fills no source needlessly.
    """
    cap = F.col("source_size") * max_epochs
    order = W.orderBy(F.col("source_size") / F.col("weight"), "source")
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(W.partitionBy()) - full) / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(W.partitionBy()))
            .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), cap), cap)).drop("level"))


def mix(df: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, max_epochs: float = 2.0, seed: int = SEED) -> DataFrame:
    """Every row of `df` (doc_id, source, size, ...) with columns source_size, target and taken.

    The mix has `share` times the words of all sources. `taken` counts the words
    it takes from a row, repeats included: whole repetitions for all rows of a
    source, one more for a seeded choice of them, and a part of one row that
    meets the target exactly. No row gives more than max_epochs times its size,
    and a rerun takes the same. Rows without words give none. Each row is planned
    by itself, so doc_id may be null or repeated; a column `text` helps to tell such rows apart.
    Columns of `df` keep their values, but for those named source_size, target or taken.
    """
    n_bins = math.isqrt(df.count()) + 1
    told_apart = [c for c in ("doc_id", "size", "text") if c in df.columns]
    rows = (df.select(F.struct("*").alias("row"), "source", F.col("size").cast("long").alias("size"), F.xxhash64(F.lit(seed), *told_apart).alias("draw"))
            .withColumn("bin", F.pmod("draw", F.lit(n_bins))))
    # Running totals in two steps, over bins and then inside the one bin where the extra words run out: no source is ever sorted whole.
    bins = cut_lineage(rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")))
    plan = (fill_targets(cyclic_weights(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights), share, max_epochs)
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
            .withColumn("extra", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")))
    before = W.orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(before.partitionBy("source")), F.lit(0)))
    cut = (bins.alias("b").join(plan.alias("p"), F.expr("b.source <=> p.source and b.before <= p.extra and p.extra < b.before + b.bin_size"))
           .select(F.col("b.source").alias("source"), F.col("bin").alias("last_bin"), (F.col("extra") - F.col("before")).alias("room")))
    plan = cut_lineage(plan.alias("p").join(cut.alias("c"), F.expr("p.source <=> c.source"), "left").select("p.*", "last_bin", "room"))
    # One row per source: sent to all tasks, so that the rows themselves stay where they are.
    rows = rows.alias("s").join(F.broadcast(plan).alias("p"), F.expr("s.source <=> p.source")).select("s.*", *(f"p.{c}" for c in plan.columns if c != "source"))
    last = F.sum("size").over(W.partitionBy("source").orderBy("draw", *(f"row.{c}" for c in told_apart)).rowsBetween(W.unboundedPreceding, -1))
    within = rows.where("bin = last_bin").withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("room") - F.coalesce(last, F.lit(0)))))
    whole = rows.where("last_bin is null or bin <> last_bin").withColumn("more", F.when(F.col("bin") < F.col("last_bin"), F.col("size")).otherwise(0))
    own = [F.col("row")[c].alias(c) for c in df.columns if c not in ("source_size", "target", "taken")]
    return within.unionByName(whole).select(
        *own, "source_size", "target", (F.col("epochs") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix(docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
