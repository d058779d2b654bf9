"""Whole-build behaviour: the quality report agrees with the individual
checks, and a build resumed after a stop equals a clean build."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from claimsmith.plans import operations as OP
from claimsmith.plans import quality_jobs as QJ
from claimsmith.plans.build import ClaimsBuild


def test_quality_report_agrees_with_checks(spark, sf001):
    report = {(r["declared_on"], r["table_name"], r["column_name"], r["test"]): r
              for r in QJ.run_quality_report(spark, sf001).collect()}
    assert len(report) == len(QJ.DECLARED_TESTS) == 73
    nulls = {(r["table_name"], r["column_name"]): r["failures"]
             for r in QJ.run_check_not_null(spark, sf001).collect()}
    assert report[("seed", "raw_claims", "claim_id", "not_null")]["failures"] == nulls[("raw_claims", "claim_id")]
    assert report[("staging", "stg_claims", "provider_npi", "not_null")]["failures"] == \
        nulls[("stg_claims", "provider_npi")]
    dups = Counter((r["table_name"], r["column_name"]) for r in QJ.run_check_unique_keys(spark, sf001).collect())
    assert report[("core", "fact_claims", "claim_key", "unique")]["failures"] == dups[("fact_claims", "claim_key")]
    assert report[("staging", "stg_claims", "claim_line_id", "unique")]["failures"] == \
        dups[("stg_claims", "claim_line_id")]
    rels = Counter(r["column_name"] for r in QJ.run_check_fact_relationships(spark, sf001).collect())
    assert report[("core", "fact_claims", "patient_key", "relationships")]["failures"] == rels["patient_key"]
    amounts = QJ.run_check_claim_amounts(spark, sf001).count()
    assert report[("custom", "fact_claims", None, "custom")]["failures"] == amounts
    for r in report.values():
        assert r["severity"] == "warn"
        assert r["status"] == ("pass" if r["failures"] == 0 else "warn")


def _tables(spark, data_dir):
    stored, _ = OP.nightly_build(spark, data_dir)
    return {name: Counter(tuple(r) for r in df.collect()) for name, df in stored.items()}


def test_resumed_build_equals_clean_build(spark, sf0001):
    spark.conf.set("spark.claimsmith.namespace", f"resume-{time.time_ns()}")
    try:
        b = ClaimsBuild(spark, sf0001)
        # A stop after the dimensions were stored and the fact was not.
        for name in ["dim_date", "dim_patient", "dim_provider"]:
            b.store(getattr(b, name), "nightly_build", name)
        resumed = _tables(spark, sf0001)
        spark.conf.set("spark.claimsmith.namespace", f"clean-{time.time_ns()}")
        clean = _tables(spark, sf0001)
    finally:
        spark.conf.unset("spark.claimsmith.namespace")
    assert resumed.keys() == clean.keys()
    for name in clean:
        assert resumed[name] == clean[name], name


def test_seed_stores_every_row(spark, sf0001):
    counts = {r["table_name"]: r["row_count"] for r in OP.run_seed_raw_inputs(spark, sf0001).collect()}
    for name, n in counts.items():
        assert spark.read.parquet(f"{sf0001}/{name}.parquet").count() == n
    assert counts["raw_claims"] == spark.read.parquet(f"{sf0001}/raw_claims.parquet").where(
        F.lit(True)).count()
