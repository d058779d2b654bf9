"""The nightly build on captured history, against the build without it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from claimsmith.plans import history_jobs as HJ
from claimsmith.plans import operations as OP
from claimsmith.sources.storage import current_version, read_table, table_path


def test_build_on_history(spark, sf0001):
    found = {r["table_name"]: r for r in OP.run_nightly_build_on_history(spark, sf0001).collect()}
    plain, _ = OP.nightly_build(spark, sf0001)
    assert list(found) == OP.NIGHTLY_TABLES
    for name, column in OP.PAID_COLUMNS.items():
        assert isinstance(found[name]["total_paid"], Decimal)
    assert found["dim_patient"]["total_paid"] is None
    fact = plain["fact_claims"].agg(F.count("*"), F.sum("paid_amount")).first()
    assert (found["fact_claims"]["row_count"], found["fact_claims"]["total_paid"]) == tuple(fact)

    at = lambda name: read_table(spark, table_path(spark, "nightly_build_on_history", sf0001, name))
    history = HJ.run_patient_snapshot(spark, sf0001)
    assert found["dim_patient"]["row_count"] == history.count() > history.where("valid_to is null").count()
    assert found["patient_risk_profile"]["row_count"] == history.where("valid_to is null").count()
    # Lines link to the current version of their patient, whatever their service date.
    current = at("dim_patient").where("is_current").select("patient_key")
    linked = at("fact_claims").select("patient_key").distinct()
    assert linked.join(current, "patient_key", "left_anti").count() <= 1  # the unknown patient
    keys = HJ.run_fact_after_snapshot(spark, sf0001)
    assert at("fact_claims").select("claim_key", "claim_line_id", "patient_key", "provider_key").exceptAll(keys).isEmpty()


def test_stored_history_is_read(spark, sf0001, monkeypatch):
    HJ.captured_history(spark, sf0001, "patient_snapshot")
    monkeypatch.setattr(HJ, "SNAPSHOT_JOBS", {})
    place = HJ.captured_history(spark, sf0001, "patient_snapshot")
    assert current_version(spark, place)


def test_build_without_stored_history(spark, sf0001, scratch_dir):
    stored, _ = OP.nightly_build(spark, sf0001, patient_history=f"{scratch_dir}/none", job="no_history")
    assert stored["dim_patient"].where("not is_current").isEmpty()
