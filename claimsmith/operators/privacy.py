"""Restricted extracts: masked columns and row-level access by grant.

These shape what a role is given; they are data transforms, not an access
control system.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.columns import mask_text
from claimsmith.operators.relational import broadcast_if_small

# Mask applied to identifiers: a fixed prefix and the last four characters.
MASK_PREFIX = "XXX-XX-"
MASK_KEEP = 4


def mask_column(df: DataFrame, column: str, role: str, masked_roles: Sequence[str]) -> DataFrame:
    """``column`` replaced by its masked form when ``role`` is a masked role."""
    if role not in set(masked_roles):
        return df
    return df.withColumn(column, mask_text(column, MASK_PREFIX, MASK_KEEP))


def filter_authorized_rows(df: DataFrame, grants: DataFrame, user: str, role: str,
                           privileged_roles: Sequence[str], key: str = "patient_id") -> DataFrame:
    """All rows for a privileged role; otherwise the rows whose ``key`` was
    granted to ``user``.  A semi join: repeated grants never repeat a row."""
    if role in set(privileged_roles):
        return df
    granted = grants.where(F.col("user_id") == F.lit(user)).select(F.col(key).alias("_granted"))
    return df.join(broadcast_if_small(granted), F.col(key) == F.col("_granted"), "left_semi")
