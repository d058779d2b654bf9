"""Feature tables on small hand-made facts: entities without claims, window
edges, lines after the as-of date, chronic categories and month gaps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimsmith.functions import columns as C
from claimsmith.operators import aggregates as AG
from claimsmith.operators.relational import period_over_period
from claimsmith.plans import features as FT
from claimsmith.plans.build import ClaimsBuild

FACT = ("claim_key string, claim_line_id string, claim_id string, patient_key string, "
        "provider_key string, diagnosis_key string, diagnosis_code string, procedure_code string, "
        "service_date date, paid_amount decimal(18,2), billed_amount decimal(18,2), "
        "allowed_amount decimal(18,2), patient_responsibility decimal(18,2), "
        "payment_rate_pct decimal(18,2), days_to_payment int, is_chronic_condition boolean, "
        "is_surgical boolean")


def _line(claim, patient, day, paid, dx="E11.9", chronic=True, dkey="dE11"):
    return (f"k{claim}{day}", f"{claim}-1", claim, patient, "prov", dkey, dx, "99213", day,
            Decimal(paid), Decimal("100.00"), Decimal("80.00"), Decimal("20.00"), Decimal("64.00"),
            20, chronic, False)


def _dims(spark):
    # Made-up patients and diagnosis codes for the test.
    patients = spark.createDataFrame(
        [("pA", "A", "F", "NY", "10001", "HMO", True), ("pB", "B", "M", "CA", "90001", "PPO", True)],
        "patient_key string, patient_id string, gender string, state string, zip_code string, "
        "plan_type string, is_current boolean")
    diagnoses = spark.createDataFrame(
        [("dE11", "E11.9", "Diabetes", True), ("dE12", "E11.65", "Diabetes", True),
         ("dI10", "I10", "Hypertension", False)],
        "diagnosis_key string, diagnosis_code string, diagnosis_category string, is_chronic_condition boolean")
    return patients, diagnoses


def test_patient_profile_edges(spark):
    fact = spark.createDataFrame([
        _line("C1", "pA", dt.date(2024, 1, 1), "10.00"),                    # on the 12-month edge
        _line("C2", "pA", dt.date(2023, 12, 31), "20.00", dx="E11.65", dkey="dE12"),
        _line("C3", "pA", dt.date(2025, 3, 1), "5.00", dx="I10", chronic=False, dkey="dI10"),
        _line("C4", "pA", dt.date(2024, 7, 1), "-3.00"),                     # a reversal
    ], FACT)
    patients, diagnoses = _dims(spark)
    rows = {r["patient_id"]: r for r in
            FT.patient_risk_profile(fact, patients, diagnoses, "2025-01-01", "2025-01-01 00:00:00").collect()}
    a, b = rows["A"], rows["B"]
    assert a["total_claims"] == 4 and a["total_claims_12m"] == 3 and a["total_claims_6m"] == 2
    assert a["total_paid_12m"] == Decimal("12.00")  # 10 + 5 (after as_of) - 3
    assert a["total_paid_all_time"] == Decimal("32.00")
    assert a["avg_cost_per_service"] == Decimal("8.000000")
    assert a["chronic_condition_count"] == 2 and a["chronic_conditions_list"] == "Diabetes"
    assert a["has_multiple_chronic_conditions"] and not a["is_high_utilizer"]
    assert a["days_from_first_to_last_claim"] == (dt.date(2025, 3, 1) - dt.date(2023, 12, 31)).days
    assert (b["total_claims"], b["total_paid_all_time"], b["chronic_conditions_list"]) == (0, Decimal("0.00"), None)
    assert b["first_claim_date"] is None and not b["is_high_cost"]


def test_month_gap_and_zero_previous(spark):
    df = spark.createDataFrame(
        [("2024-01", "X", 0), ("2024-03", "X", 5), ("2024-04", "X", 2), ("2024-01", "Y", 4)],
        "year_month string, specialty_category string, claim_count long")
    out = period_over_period(df, ["specialty_category"], "year_month",
                             {"claim_count": ("prev", "change", "pct")})
    got = {(r["year_month"], r["specialty_category"]): (r["prev"], r["change"], r["pct"]) for r in out.collect()}
    assert got[("2024-01", "X")] == (None, 0, None)
    assert got[("2024-03", "X")] == (0, 5, None)          # previous present month, value 0
    assert got[("2024-04", "X")] == (5, -3, Decimal("-60.00"))
    assert got[("2024-01", "Y")] == (None, 4, None)


def test_rounding_of_means_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.01"), 3), (Decimal("-0.02"), 3), (Decimal("2.00"), 3)],
                               "s decimal(28,2), n long")
    got = [r[0] for r in df.select(C.exact_mean(C.col("s"), 2, C.col("n"))).collect()]
    assert got == [Decimal("0.003333"), Decimal("-0.006667"), Decimal("0.666667")]


def test_denials_per_procedure_and_month(spark):
    # Made-up staged claim lines: padded and mixed-case statuses, a missing
    # status, code and billed amount, and a month without denials.
    lines = spark.createDataFrame([
        ("C1", "99213", dt.date(2024, 1, 5), "DENIED", 12345),
        ("C2", "99213", dt.date(2024, 1, 9), "DENIED ", 55),
        ("C3", "99213", dt.date(2024, 1, 31), "PAID", 999),
        ("C4", "99213", dt.date(2024, 2, 1), None, 100),
        ("C5", None, dt.date(2024, 1, 2), " DENIED", None),
        ("C6", None, dt.date(2024, 1, 3), "PENDING", 40),
    ], "claim_id string, procedure_code string, service_date date, claim_status string, "
       "billed_amount_cents bigint")
    rows = [tuple(r) for r in FT.denied_claims_by_procedure(lines).collect()]
    assert rows == [
        ("2024-01", "99213", 3, 2, Decimal("66.67"), Decimal("124.00")),
        ("2024-01", None, 2, 1, Decimal("50.00"), Decimal("0.00")),
        ("2024-02", "99213", 1, 0, Decimal("0.00"), Decimal("0.00")),
    ]


def test_payment_lag_nearest_rank(spark):
    # Made-up staged lines and patients: ten paid lags for one plan, an
    # unpaid line, and a line of a patient missing from the patient table.
    day = dt.date(2024, 3, 1)
    lags = [5, 1, 3, 3, 9, 2, 30, 4, 3, 7]
    rows = [("p1", day, day + dt.timedelta(days=d)) for d in lags]
    rows += [("p1", day, None), ("p9", dt.date(2024, 4, 2), dt.date(2024, 4, 1))]
    lines = spark.createDataFrame(rows, "patient_id string, service_date date, paid_date date")
    # p1 changed to another plan after these services.
    start, change = dt.datetime(2020, 1, 1), dt.datetime(2024, 3, 2)
    history = spark.createDataFrame(
        [("p1", "HMO", start, change), ("p1", "PPO", change, None), ("p2", "PPO", start, None)],
        "patient_id string, plan_type string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = [tuple(r) for r in FT.payment_lag_by_plan_month(lines, history).collect()]
    ordered = sorted(lags)
    assert got == [
        ("2024-03", "HMO", 10, Decimal("6.70"), ordered[4], ordered[8]),
        ("2024-04", None, 1, Decimal("-1.00"), -1, -1),
    ]


def test_distinct_counts_keep_rows_narrow(spark):
    rows = [("p", "a", 1), ("p", "a", 2), ("p", None, 2), (None, "b", None), (None, "c", None), ("q", None, None)]
    df = spark.createDataFrame(rows, "k string, x string, y int")
    counted = AG.distinct_per_key(df, "k", {"xs": "x", "ys": "y", "late": F.when(F.col("y") > 1, F.col("x"))})
    assert {tuple(r) for r in counted.collect()} == {("p", 1, 2, 1), (None, 2, 0, 0), ("q", 0, 0, 0)}
    sums = df.groupBy("k").agg(F.count("*").alias("n"))
    assert {(r.k, r.n, r.xs) for r in AG.join_groups(sums, counted, "k").collect()} == {("p", 3, 1), (None, 2, 2), ("q", 1, 0)}


def test_feature_tables_do_not_copy_whole_rows_to_count(spark, sf0001):
    b = ClaimsBuild(spark, sf0001)
    for table in (FT.provider_measures(b.fact_claims()), b.patient_risk_profile()):
        assert "Expand" not in table._jdf.queryExecution().optimizedPlan().toString()
