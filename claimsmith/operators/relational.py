"""Reusable relational building blocks.

These are written so that they keep working when one key holds a large share
of the rows: per-key reductions are plain aggregates (partial aggregation runs
before the shuffle), broadcasts happen only behind a row-count check, and the
percentile ranks never funnel all rows through one ordered partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.columns import col, round_ratio, unknown_member_key

# Largest dimension (in rows) that lookups broadcast; bigger ones are left to
# a shuffled join, where adaptive execution splits skewed partitions.
BROADCAST_MAX_BYTES = 200_000_000


# ---------------------------------------------------------------- latest row per key

def newest_first(c: Column | str) -> list[Column]:
    """Ordering terms putting the latest date or timestamp first and NULL
    last, for :func:`latest_per_key` (which keeps the smallest ordering)."""
    c = col(c)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              c.cast("timestamp_ntz"))
    return [c.isNull(), -micros]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the one with the smallest ``order`` tuple
    (ascending, NULL first in each term).

    Implemented as a ``min`` over a struct instead of a ``row_number`` window,
    so each task reduces its rows before the shuffle and a key with millions of
    rows never has to be buffered and sorted in one task.  Columns that ``order``
    names are taken from there, so no row carries them twice.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    place = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    rest = {c: f"_c{i}" for i, c in enumerate(columns) if c not in place}
    packed = F.struct(*[col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(name) for c, name in rest.items()])
    return (df.groupBy(*keys)
            .agg(F.min(packed).alias("_best"))
            .select(*keys, *[F.col("_best")[{**place, **rest}[c]].alias(c) for c in columns]))


# ---------------------------------------------------------------- parallelism

def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    cores (a few large files or row groups) evenly over at least
    ``min_partitions`` (default: the default parallelism).  Inputs already
    split finer are returned unchanged, so at scale this adds no shuffle."""
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


# ---------------------------------------------------------------- lookups

def row_bytes(df: DataFrame) -> int:
    """A rough size of one row of ``df`` in memory."""
    return 16 + sum(40 if f.dataType.typeName() in ("string", "binary") else 16 for f in df.schema.fields)


def broadcast_if_small(df: DataFrame, upper_bound: int | None = None, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` when a known bound on its row count (for example that
    of the input a dimension is staged from, read from file footers) shows that
    it fits into ``max_bytes``.  Otherwise ``df`` is returned as it is, and Spark
    chooses by its own estimate, then by the size found at run time."""
    if upper_bound is not None and upper_bound * row_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def lookup_key(facts: DataFrame, dim: DataFrame, fact_col: str, dim_col: str,
               key_col: str, out_col: str, dim_rows_bound: int | None = None) -> DataFrame:
    """Natural key to surrogate key by a left join; a miss or a NULL natural
    key gets the unknown-member key.  ``dim`` must be unique on ``dim_col``."""
    small = dim.select(F.col(dim_col).alias("_lk_nat"), F.col(key_col).alias("_lk_key"))
    small = broadcast_if_small(small, dim_rows_bound)
    joined = facts.join(small, F.col(fact_col) == F.col("_lk_nat"), "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_lk_key"), unknown_member_key()))
            .drop("_lk_nat", "_lk_key"))


def attach_features(entities: DataFrame, aggs: DataFrame, key: str,
                    zero_fill: Iterable[str] = ()) -> DataFrame:
    """Left join aggregates to every entity; entities without activity get 0
    in ``zero_fill`` columns and NULL elsewhere."""
    joined = entities.join(aggs, key, "left")
    zero = set(zero_fill)
    return joined.select(*[
        F.coalesce(F.col(c), F.lit(0).cast(aggs.schema[c].dataType)).alias(c) if c in zero else F.col(c)
        for c in joined.columns
    ])


# ---------------------------------------------------------------- percentile ranks

PERCENT_RANK_BUCKETS = 64


def rank_cut_points(df: DataFrame, measures: Sequence[str],
                    buckets: int = PERCENT_RANK_BUCKETS) -> dict[str, list]:
    """Approximate quantiles of the distinct values of each measure, from one
    aggregation; at most ``buckets - 1`` cut points per measure."""
    fractions = [i / buckets for i in range(1, buckets)]
    aggs = [F.percentile_approx(F.col(m), fractions, 10_000).alias(f"_q{i}")
            for i, m in enumerate(measures)]
    row = df.agg(*aggs).first()
    return {m: sorted(set(row[f"_q{i}"] or [])) for i, m in enumerate(measures)}


def percent_rank_counts(df: DataFrame, measure: str, cuts: list) -> DataFrame:
    """For each distinct value of ``measure`` (NULL sorting last): the number of
    rows with a strictly smaller value (``_less``) and the total row count
    (``_n``).  Percent rank is then ``_less / (_n - 1)``.

    Ranks are computed without one global ordering: values are cut into
    ranges at ``cuts`` (approximate quantiles), each range is ordered on its
    own, and the counts of the ranges before it are added.  The result is
    exact; only the balance of the ranges depends on the cut points.
    """
    counts = df.groupBy(F.col(measure).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    v = F.col("_v")
    if cuts:
        bucket = F.size(F.filter(F.array(*[F.lit(x) for x in cuts]), lambda b: b < v))
    else:
        bucket = F.lit(0)
    bucket = F.when(v.isNull(), F.lit(len(cuts) + 1)).otherwise(bucket)
    counts = counts.withColumn("_b", bucket)
    per_bucket = counts.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    # At most len(cuts) + 2 rows: ordering them in one partition is trivial.
    offsets = per_bucket.select(
        "_b",
        F.coalesce(F.sum("_bc").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(F.lit(1))).alias("_n"))
    within = Window.partitionBy("_b").orderBy(F.col("_v").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    local = counts.withColumn("_local", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    return (local.join(F.broadcast(offsets), "_b")
            .select(F.col("_v"), (F.col("_off") + F.col("_local")).alias("_less"), F.col("_n")))


def with_percent_ranks(df: DataFrame, measures: dict[str, tuple[str, str]],
                       buckets: int = PERCENT_RANK_BUCKETS) -> DataFrame:
    """Attach, for every row and each measure, how many rows have a smaller
    value and the row count, as needed for ``100 * (rank - 1) / (n - 1)``.
    ``measures`` maps a measure column to its (less, n) output columns."""
    cuts = rank_cut_points(df, list(measures), buckets)
    out = df
    for m, (less_col, n_col) in measures.items():
        ranks = percent_rank_counts(df, m, cuts[m])
        out = (out.join(ranks, out[m].eqNullSafe(ranks["_v"]), "left")
               .withColumnRenamed("_less", less_col).withColumnRenamed("_n", n_col).drop("_v"))
    return out


def percentile_value(less: Column | str, n: Column | str, places: int = 1) -> Column:
    """``100 * less / (n - 1)`` rounded half away from zero, as a double; 0
    when there is a single row."""
    less, n = col(less), col(n)
    return F.when(n <= 1, F.lit(0.0)).otherwise(
        round_ratio(less * F.lit(100), n - F.lit(1), places, "decimal(20,6)").cast("double"))


def percentile_at_least(less: Column | str, n: Column | str, bound: int) -> Column:
    """Exact test ``100 * less / (n - 1) >= bound`` (0 for a single row)."""
    less, n = col(less), col(n)
    return F.when(n <= 1, F.lit(0 >= bound)).otherwise(less * F.lit(100) >= F.lit(bound) * (n - F.lit(1)))


def percentile_at_most(less: Column | str, n: Column | str, bound: int) -> Column:
    less, n = col(less), col(n)
    return F.when(n <= 1, F.lit(0 <= bound)).otherwise(less * F.lit(100) <= F.lit(bound) * (n - F.lit(1)))


# ---------------------------------------------------------------- series

def period_over_period(df: DataFrame, partition: Sequence[str], order: str,
                       measures: dict[str, tuple[str, str, str]],
                       pct_type: str = "decimal(18,2)") -> DataFrame:
    """For each measure: previous row's value within the partition, the change
    (current minus previous, or the current value for the first row) and the
    percent change at 2 places (NULL when the previous is NULL or 0).

    ``measures`` maps a measure column to (prev, change, pct) output names and
    the measure's decimal scale is read from the schema.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    out = df
    for m, (prev, change, pct) in measures.items():
        dtype = df.schema[m].dataType
        scale = getattr(dtype, "scale", 0)
        out = out.withColumn(prev, F.lag(m).over(w))
        out = out.withColumn(change, (F.col(m) - F.coalesce(F.col(prev), F.lit(0))).cast(dtype))
        n = (F.col(change).cast("decimal(38,%d)" % scale) * F.lit(10 ** scale)).cast("decimal(38,0)") * F.lit(100)
        d = (F.col(prev).cast("decimal(38,%d)" % scale) * F.lit(10 ** scale)).cast("decimal(38,0)")
        out = out.withColumn(pct, round_ratio(n, d, 2, pct_type))
    return out


# ---------------------------------------------------------------- sets and order

def union_violations(df: DataFrame, violations: dict[str, Column], reason_col: str = "failure_reason") -> DataFrame:
    """The rows that meet any of the conditions, once per condition met and
    tagged with its reason, from one pass over ``df``."""
    reasons = F.array_compact(F.array(*[F.when(met, reason) for reason, met in violations.items()]))
    return df.select("*", F.explode(reasons).alias(reason_col))


def sort_report(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Order a report for presentation."""
    return df.orderBy(*keys)
