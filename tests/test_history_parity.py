"""History jobs against their independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from claimsmith.plans import history_jobs as HJ
from claimsmith.plans import reference_sql as R
from tests.compare import assert_same_rows

CASES = {
    "patient_history_from_changes": (HJ.run_patient_history_from_changes, R.PATIENT_HISTORY_FROM_CHANGES_SQL),
    "provider_history_from_changes": (HJ.run_provider_history_from_changes, R.PROVIDER_HISTORY_FROM_CHANGES_SQL),
    "dim_patient_versions": (HJ.run_dim_patient_versions, R.DIM_PATIENT_VERSIONS_SQL),
    "dim_provider_versions": (HJ.run_dim_provider_versions, R.DIM_PROVIDER_VERSIONS_SQL),
    "patients_as_of": (HJ.run_patients_as_of, R.PATIENTS_AS_OF_SQL),
    "providers_as_of": (HJ.run_providers_as_of, R.PROVIDERS_AS_OF_SQL),
    "patient_version_history": (HJ.run_patient_version_history, R.PATIENT_VERSION_HISTORY_SQL),
    "claims_patient_point_in_time": (HJ.run_claims_patient_point_in_time, R.CLAIMS_PATIENT_POINT_IN_TIME_SQL),
    "payment_lag_by_plan_month": (HJ.run_payment_lag_by_plan_month, R.PAYMENT_LAG_BY_PLAN_MONTH_SQL),
    "claims_provider_point_in_time": (HJ.run_claims_provider_point_in_time, R.CLAIMS_PROVIDER_POINT_IN_TIME_SQL),
    "claims_current_patient": (HJ.run_claims_current_patient, R.CLAIMS_CURRENT_PATIENT_SQL),
    "fact_claims_versioned": (HJ.run_fact_claims_versioned, R.FACT_CLAIMS_VERSIONED_SQL),
    "patient_history_replay": (HJ.run_patient_history_replay, R.PATIENT_HISTORY_REPLAY_SQL),
    "provider_history_replay": (HJ.run_provider_history_replay, R.PROVIDER_HISTORY_REPLAY_SQL),
    "patient_snapshot": (HJ.run_patient_snapshot, R.PATIENT_SNAPSHOT_SQL),
    "provider_snapshot": (HJ.run_provider_snapshot, R.PROVIDER_SNAPSHOT_SQL),
    "patient_snapshot_timestamp": (HJ.run_patient_snapshot_timestamp, R.PATIENT_SNAPSHOT_TIMESTAMP_SQL),
    "fact_after_snapshot": (HJ.run_fact_after_snapshot, R.FACT_AFTER_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
