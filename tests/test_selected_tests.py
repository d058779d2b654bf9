"""Choosing declared data tests by table and type."""

from __future__ import annotations

import pytest

from claimsmith.plans import quality_jobs as QJ
from claimsmith.plans.build import ClaimsBuild

FACT_TESTS = {
    "unique_fact_claims_claim_key", "not_null_fact_claims_claim_key", "unique_fact_claims_claim_line_id",
    "not_null_fact_claims_claim_line_id", "not_null_fact_claims_patient_key", "relationships_fact_claims_patient_key",
    "not_null_fact_claims_provider_key", "relationships_fact_claims_provider_key", "not_null_fact_claims_paid_amount",
    "accepted_range_fact_claims_paid_amount", "assert_claim_amount_positive"}


def test_fact_tests(spark, odd_dir):
    found = {r["test_name"]: r for r in QJ.run_selected_data_tests(spark, odd_dir).collect()}
    assert set(found) == FACT_TESTS
    every = {(r["table_name"], r["column_name"], r["test"]): r["failures"] for r in QJ.run_quality_report(spark, odd_dir).collect()}
    for t in QJ.DECLARED_TESTS:
        if t.table == "fact_claims":
            assert found[t.name]["failures"] == every[t.table, t.column, t.test]
            assert found[t.name]["test_type"] == t.test_type
            assert found[t.name]["status"] == ("warn" if every[t.table, t.column, t.test] else "pass")


def test_other_tables_are_not_made(spark, sf0001):
    tables = QJ.build_tables(ClaimsBuild(spark, sf0001))
    report = QJ.selected_report(tables, QJ.select_tests(["ref_cpt_codes"]))
    assert report.count() == 2 and set(tables.known) == {"ref_cpt_codes"}
    assert {r["test_name"] for r in QJ.run_selected_data_tests(spark, sf0001, ["fact_claims", "dim_provider"], "singular").collect()} == {
        "assert_claim_amount_positive", "assert_valid_npi"}
    with pytest.raises(ValueError):
        QJ.run_selected_data_tests(spark, sf0001, ["no_such_table"])
    with pytest.raises(ValueError):
        QJ.select_tests(test_type="odd")


def test_made_up_failures(spark):
    """Counts by hand: a repeated key on three rows is one failure, each missing key one row."""
    fact = spark.createDataFrame([("k1", "l1", "p1", "v1", 5, 5), ("k1", "l2", "p9", "v1", -1, -1), ("k1", None, None, "v9", None, 0), ("k2", "l4", "p9", "v1", 0, 1)],
                                 "claim_key string, claim_line_id string, patient_key string, provider_key string, paid_amount int, billed_amount int")
    tables = {"fact_claims": fact, "dim_patient": spark.createDataFrame([("p1",), (None,)], "patient_key string"),
              "dim_provider": spark.createDataFrame([("v1",), ("v1",)], "provider_key string")}
    found = {r["test_name"]: r["failures"] for r in QJ.selected_report(tables, QJ.select_tests(["fact_claims"])).collect()}
    assert found == {name: 0 for name in FACT_TESTS} | {
        "unique_fact_claims_claim_key": 1, "not_null_fact_claims_claim_line_id": 1, "not_null_fact_claims_patient_key": 1,
        "relationships_fact_claims_patient_key": 2, "relationships_fact_claims_provider_key": 1, "not_null_fact_claims_paid_amount": 1,
        "accepted_range_fact_claims_paid_amount": 1, "assert_claim_amount_positive": 2}
