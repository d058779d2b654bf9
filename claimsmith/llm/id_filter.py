"""Sparing most rows of a large table the shuffle of a join that keeps few of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the filter, which bounds what is broadcast to a few megabytes.
WORDS = 1 << 18


def maybe_listed(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> tuple[DataFrame, Column]:
    """`rows` with a column `filter_bits`, and a condition on it that holds for every row whose id is in `ids` and for few others.

    With very many ids the condition holds for most rows. It then spares nothing, but stays right.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(WORDS * 64))
    word, bit = F.floor(place / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = ids.groupBy(word.alias("filter_word")).agg(F.bit_or(bit).alias("filter_bits"))
    marked = rows.join(F.broadcast(words), word == words["filter_word"], "left").drop("filter_word")
    return marked, F.coalesce(F.col("filter_bits").bitwiseAND(bit) != 0, F.lit(False))
