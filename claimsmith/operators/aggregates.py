"""Aggregate expression builders shared by the feature tables.

Each returns a list of aggregate ``Column``s so that one ``groupBy().agg()``
computes every measure of a table in a single pass (partial aggregation runs
before the shuffle).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.columns import as_date, col, packed_text, unpacked_text

MONEY_SUM = "decimal(28,2)"


def cost_measures(money: str, names: dict[str, str], lines: str = "claim_line_id",
                  dates: str = "service_date") -> list[Column]:
    """Line count, sum and maximum of ``money``, first and last date, named by
    ``names`` (keys ``lines``, ``total``, ``max``, ``first``, ``last``; any may be
    left out), plus ``_<money>_sum`` and ``_<money>_n`` for an exact mean."""
    parts = {
        "lines": F.count(lines),
        "total": F.sum(money).cast(MONEY_SUM),
        "max": F.max(money),
        "first": F.min(dates),
        "last": F.max(dates),
    }
    out = [parts[k].alias(v) for k, v in names.items()]
    return out + [F.sum(money).alias(f"_{money}_sum"), F.count(money).alias(f"_{money}_n")]


def distinct_per_key(df: DataFrame, key: str, columns: dict[str, Column | str]) -> DataFrame:
    """Exact distinct counts of several columns for each value of ``key``,
    output name to column; every key has a row.

    Several ``count_distinct`` in one aggregation make Spark copy each row per
    count, as wide as all measures together.  Here each column is read by tasks of
    its own, which hold the pairs of key and value of one column only, both as packed
    text; so ``df`` should be a stored table.  Pairs are reduced first, so a key with
    very many rows is counted in parallel."""
    values = [df.select(packed_text(key).alias(key), F.lit(i).cast("tinyint").alias("_of"), packed_text(c).alias("_value"))
              for i, c in enumerate(columns.values())]
    pairs = reduce(DataFrame.union, values).distinct()
    counts = pairs.groupBy(key).agg(*[F.count(F.when(F.col("_of") == i, F.col("_value"))).alias(name)
                                      for i, name in enumerate(columns)])
    return counts.withColumn(key, unpacked_text(key).cast(df.schema[key].dataType))


def join_groups(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Two groupings of the same rows by ``key`` side by side; NULL is a group too."""
    right = right.withColumnRenamed(key, "_key")
    return left.join(right, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def flag_counts(flags: dict[str, str]) -> list[Column]:
    """Rows where a flag is true (NULL counts as false), output name to flag."""
    return [F.count_if(F.col(flag)).alias(name) for name, flag in flags.items()]


def trailing_claims(as_of: _dt.date | str, months: Sequence[int], claims: str = "claim_id",
                    dates: str = "service_date") -> dict[str, Column]:
    """For :func:`distinct_per_key`: claims with a date on or after ``as_of``
    less each number of calendar months; nothing bounds the dates above."""
    return {f"total_claims_{m}m": F.when(F.col(dates) >= F.add_months(as_date(as_of), -m), F.col(claims))
            for m in months}


def trailing_spend(as_of: _dt.date | str, months: Sequence[int], money: str = "paid_amount",
                   dates: str = "service_date") -> list[Column]:
    """Sums of ``money`` over the same windows as :func:`trailing_claims`."""
    return [F.sum(F.when(F.col(dates) >= F.add_months(as_date(as_of), -m), F.col(money))).cast(MONEY_SUM)
            .alias(f"total_paid_{m}m") for m in months]
