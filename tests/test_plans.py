"""Physical plans: no Python evaluation, no cartesian products or nested
loops on claim lines, code tables broadcast, scans pruned to the columns
used."""

from __future__ import annotations

import re

import pytest

from claimsmith.plans import build as B
from claimsmith.plans import history_jobs as HJ

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [B.run_fact_claims, B.run_patient_risk_flags, B.run_paid_by_diagnosis_category,
                                 B.run_risk_profile_backtest, B.run_monthly_specialty_totals,
                                 HJ.run_claims_patient_point_in_time, HJ.run_fact_claims_versioned])
def test_no_python_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan


def test_code_tables_are_broadcast(spark, sf0001):
    plan = _plan(B.ClaimsBuild(spark, sf0001).claims_enriched)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_used_columns(spark, sf0001):
    plan = _plan(B.run_paid_by_diagnosis_category(spark, sf0001))
    claims_scan = [line for line in plan.splitlines() if "raw_claims.parquet" in line]
    assert claims_scan
    for line in claims_scan:
        assert "received_at" not in line and "patient_responsibility" not in line


def test_latest_row_per_key_is_a_partial_aggregate(spark, sf0001):
    plan = _plan(B.run_stg_patients(spark, sf0001))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_provider_counts_are_partial_before_the_provider_shuffle(spark, sf0001):
    from claimsmith.plans import features as FT
    fact = B.ClaimsBuild(spark, sf0001).fact_claims()
    plan = _plan(FT.provider_measures(fact))
    assert "partial_count(" in plan
    assert re.search(r"hashpartitioning\(provider_key#\d+, _of#\d+, _value#\d+", plan)
    assert "Expand" not in plan


def test_a_task_of_distinct_counts_holds_the_pairs_of_one_column(spark):
    from claimsmith.operators import aggregates as AG
    df = spark.range(0, 1000, 1, 2).selectExpr("id % 3 as k", "id as x", "id % 7 as y", "-id as z")
    counted = AG.distinct_per_key(df, "k", {"xs": "x", "ys": "y", "zs": "z"})
    plan = _plan(counted)
    assert "Generate" not in plan and "Expand" not in plan
    assert len(re.findall(r"\bRange \(", plan)) == 3
    assert {tuple(r) for r in counted.collect()} == {(0, 334, 7, 334), (1, 333, 7, 333), (2, 333, 7, 333)}


def test_point_in_time_join_keeps_an_equality_key(spark, sf0001):
    plan = _plan(HJ.run_claims_patient_point_in_time(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoop" not in plan


def test_values_of_unique_columns_are_counted_once_they_are_dealt(spark):
    from claimsmith.operators import quality as Q
    values = spark.sql("select * from values (1, 'a'), (1, 'a'), (2, 'a') as v(test_id, value)")
    counted = Q.count_each(values)
    assert {tuple(r) for r in counted.collect()} == {(1, "a", 2), (2, "a", 1)}
    plan = _plan(Q.count_each(spark.range(10))).split("Exchange hashpartitioning")
    assert len(plan) == 2 and "HashAggregate" in plan[0] and "HashAggregate" not in plan[1]


def test_backtest_deals_changes_by_patient_before_it_sums_them(spark, sf0001):
    """Sums and running totals need one exchange, and no task sums changes where they are made."""
    b = B.ClaimsBuild(spark, sf0001)
    from claimsmith.plans import features as FT
    plan = _plan(FT.risk_profile_backtest(b.fact_claims(), b.dim_patient, "2023-07-01", "2025-01-01"))
    totals = plan.split("Window [")[1].split("Union")[0]
    assert totals.count("Exchange hashpartitioning(patient_key#") == 1 and "HashAggregate" not in totals.split("Exchange")[1]
