"""Data-quality checks on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimsmith.operators import quality as Q
from claimsmith.plans import quality_jobs as QJ
from claimsmith.schemas import RAW_CLAIMS


def test_npi_shapes(spark):
    # Made-up provider ids for the test.
    rows = [("1234567890", "ok"), ("123456789", "nine"), ("12345678901", "eleven"), ("12345O7890", "letter"),
            ("1234567890\n", "newline"), (" 1234567890", "space"), (None, "null")]
    dim = spark.createDataFrame(rows, "npi string, provider_full_name string")
    bad = sorted(r["provider_full_name"] for r in Q.check_npi_format(dim).collect())
    assert bad == ["eleven", "letter", "newline", "nine", "space"]


def test_null_handling_of_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", -1), (None, None), ("X", 0), (None, 2)], "k string, v int")
    assert Q.check_not_null(df, "k").count() == 2
    assert {r["k"]: r["occurrences"] for r in Q.check_unique(df, "k").collect()} == {"a": 2}
    assert [r["k"] for r in Q.check_accepted_values(df, "k", ["a"]).collect()] == ["X"]
    assert [r["v"] for r in Q.check_accepted_range(df, "v", min_value=0).collect()] == [-1]
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r["k"] for r in Q.check_relationship(df, "k", parent, "k").collect()] == ["X"]


def _claim(cid, ln, npi, paid, billed):
    return (cid, ln, "P1", npi, "E11", "99213", dt.date(2024, 1, 5), None, 11,
            None if billed is None else Decimal(billed), None, None if paid is None else Decimal(paid),
            None, 1, "PAID", dt.datetime(2024, 1, 6))


def test_quarantine_reasons_sorted_and_every_copy_fails(spark):
    # Made-up claim lines for the test.
    raw = spark.createDataFrame([
        _claim("C1", 1, "1234567890", "10.00", "20.00"),
        _claim("C2", 1, "123", "-5.00", "-5.00"),
        _claim("C2", 1, "123", "-5.00", "-5.00"),
        _claim(None, None, None, None, None),
        _claim("C3", 2, "1234567890", "0.00", "0.00"),
    ], RAW_CLAIMS)
    got = sorted((r["claim_id"] or "", r["reasons"] or "") for r in QJ.split_claims(raw).collect())
    assert got == [("", "null claim_id, null line_number"),
                   ("C1", ""), ("C2", "bad npi, duplicate line, negative billed, negative paid"),
                   ("C2", "bad npi, duplicate line, negative billed, negative paid"), ("C3", "")]
    assert QJ.split_claims(raw).where(F.col("reasons").isNull()).count() == 2
