"""Approximate aggregates built on Spark's mergeable sketches.

Both sketches are partial aggregates: every task summarises its own rows and
only the small summaries are shuffled, so a group holding a large share of
the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Cut points used to estimate percentile ranks: error at most 100 / points.
RANK_POINTS = 1_000


def approx_distinct(c: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: Column | str, qs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Values of ``c`` present in the group at the given quantiles."""
    return F.percentile_approx(c, list(qs), accuracy)


def approx_percent_ranks(df: DataFrame, measures: dict[str, str], points: int = RANK_POINTS,
                         accuracy: int = 100 * RANK_POINTS) -> DataFrame:
    """Estimate ``100 * (rank - 1) / (n - 1)`` (ties at the lowest rank, NULL
    last) of every row for each measure, without ordering the rows.

    One aggregation summarises each measure by ``points`` evenly spaced
    quantiles; the share of those cut points below a value estimates the
    share of rows below it within ``1 / points``.  The estimate never
    decreases as the value grows, so rows keep their order up to that error.
    ``measures`` maps a measure column to its output column.
    """
    fractions = [i / points for i in range(1, points + 1)]
    summary = df.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count(F.col(m)).alias(f"_nn{i}") for i, m in enumerate(measures)],
                     *[F.percentile_approx(F.col(m), fractions, accuracy).alias(f"_q{i}")
                       for i, m in enumerate(measures)]).first()
    n = summary["_n"]
    out = df
    for i, (m, name) in enumerate(measures.items()):
        cuts = summary[f"_q{i}"] or []
        non_null = summary[f"_nn{i}"]
        v = F.col(m)
        share = (F.size(F.filter(F.array(*[F.lit(x) for x in cuts]), lambda b: b < v)) / F.lit(points)
                 if cuts else F.lit(0.0))
        below = F.when(v.isNull(), F.lit(float(non_null))).otherwise(share * F.lit(float(non_null)))
        pct = F.lit(0.0) if n <= 1 else F.least(F.greatest(below * F.lit(100.0 / (n - 1)), F.lit(0.0)),
                                                 F.lit(100.0))
        out = out.withColumn(name, pct)
    return out
