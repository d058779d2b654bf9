"""Every build query against its independently written DuckDB SQL, over the
whole sf0.01 tables and over the small table copy full of odd rows."""

from __future__ import annotations

import pytest

from claimsmith.plans import build as B
from claimsmith.plans import reference_sql as R
from tests.compare import assert_same_rows

CASES = {
    "stg_claims": (B.run_stg_claims, R.STG_CLAIMS_SQL),
    "stg_patients": (B.run_stg_patients, R.STG_PATIENTS_SQL),
    "stg_providers": (B.run_stg_providers, R.STG_PROVIDERS_SQL),
    "stg_diagnoses": (B.run_stg_diagnoses, R.STG_DIAGNOSES_SQL),
    "stg_procedures": (B.run_stg_procedures, R.STG_PROCEDURES_SQL),
    "patient_demographics": (B.run_patient_demographics, R.PATIENT_DEMOGRAPHICS_SQL),
    "provider_details": (B.run_provider_details, R.PROVIDER_DETAILS_SQL),
    "patient_age_bands_detailed": (B.run_patient_age_bands_detailed, R.PATIENT_AGE_BANDS_DETAILED_SQL),
    "dim_date": (B.run_dim_date, R.DIM_DATE_SQL),
    "dim_diagnosis": (B.run_dim_diagnosis, R.DIM_DIAGNOSIS_SQL),
    "dim_procedure": (B.run_dim_procedure, R.DIM_PROCEDURE_SQL),
    "dim_patient": (B.run_dim_patient, R.DIM_PATIENT_SQL),
    "dim_provider": (B.run_dim_provider, R.DIM_PROVIDER_SQL),
    "claims_enriched": (B.run_claims_enriched, R.CLAIMS_ENRICHED_SQL),
    "fact_claims": (B.run_fact_claims, R.FACT_CLAIMS_SQL),
    "patient_risk_flags": (B.run_patient_risk_flags, R.PATIENT_RISK_FLAGS_SQL),
    "chronic_conditions_by_patient": (B.run_chronic_conditions_by_patient, R.CHRONIC_CONDITIONS_BY_PATIENT_SQL),
    "patient_risk_profile": (B.run_patient_risk_profile, R.PATIENT_RISK_PROFILE_SQL),
    "provider_percentile_ranks": (B.run_provider_percentile_ranks, R.PROVIDER_PERCENTILE_RANKS_SQL),
    "provider_quality_metrics": (B.run_provider_quality_metrics, R.PROVIDER_QUALITY_METRICS_SQL),
    "monthly_specialty_totals": (B.run_monthly_specialty_totals, R.MONTHLY_SPECIALTY_TOTALS_SQL),
    "monthly_specialty_changes": (B.run_monthly_specialty_changes, R.MONTHLY_SPECIALTY_CHANGES_SQL),
    "utilization_summary": (B.run_utilization_summary, R.UTILIZATION_SUMMARY_SQL),
    "paid_by_diagnosis_category": (B.run_paid_by_diagnosis_category, R.PAID_BY_DIAGNOSIS_CATEGORY_SQL),
    "provider_cost_efficiency": (B.run_provider_cost_efficiency, R.PROVIDER_COST_EFFICIENCY_SQL),
    "denied_claims_by_procedure": (B.run_denied_claims_by_procedure, R.DENIED_CLAIMS_BY_PROCEDURE_SQL),
    "risk_profile_backtest": (B.run_risk_profile_backtest, R.RISK_PROFILE_BACKTEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
