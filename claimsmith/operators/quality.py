"""Data-quality checks.  Each check returns the offending rows (or values);
an empty result means the check passes.  Checks never fail a job: callers
report their counts as warnings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.operators.relational import broadcast_if_small, union_violations

# Exactly ten ASCII digits with nothing before or after (no checksum).
NPI_PATTERN = r"\A[0-9]{10}\z"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with the number of NULLs in it, from a single scan
    of the table."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(f"_n{i}").alias("failures")) for i, c in enumerate(columns)])
    return agg.select(F.inline(rows))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring on more than one row, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def count_each(values: DataFrame) -> DataFrame:
    """The distinct rows of ``values``, most of which occur once, with their ``count``.

    Rows are dealt by value before they are counted.  Counting them in part first
    would hardly make them fewer, and would keep every value of a large input file in one task's memory."""
    return values.repartition(*values.columns).groupBy(*values.columns).count()


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values``, with the number of rows of each."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` in the parent."""
    keys = broadcast_if_small(parent.select(F.col(field).alias("_parent_key")).distinct())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def mark_missing(child: DataFrame, column: str, parent: DataFrame, field: str, mark: str) -> DataFrame:
    """All child rows with a flag ``mark``: whether their non-NULL ``column`` has no ``field`` in the parent."""
    keys = broadcast_if_small(parent.select(F.col(field).alias("_parent_key")).where("_parent_key is not null").distinct())
    return (child.join(keys, F.col(column) == F.col("_parent_key"), "left")
            .withColumn(mark, F.col(column).isNotNull() & F.col("_parent_key").isNull()).drop("_parent_key"))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the bounds; NULL passes."""
    c = F.col(column)
    bad: Column = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return df.where(c.isNotNull() & bad)


def check_claim_amounts(fact: DataFrame) -> DataFrame:
    """Fact lines with a negative paid or billed amount, one row per failure,
    from one pass; zero and NULL pass."""
    return union_violations(fact.select("claim_key", "claim_id", "line_number", "paid_amount", "billed_amount"), {
        "Negative paid amount detected": F.col("paid_amount") < 0,
        "Negative billed amount detected": F.col("billed_amount") < 0})


def npi_is_malformed(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(NPI_PATTERN)


def check_npi_format(dim_provider: DataFrame) -> DataFrame:
    """Provider rows whose NPI is not exactly ten digits; NULL passes."""
    return (dim_provider.where(npi_is_malformed(F.col("npi")))
            .select("npi", "provider_full_name", F.lit("Invalid NPI format").alias("failure_reason")))
