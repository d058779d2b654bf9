"""Quality, access, loading and incremental jobs against their
independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from claimsmith.plans import operations as OP
from claimsmith.plans import quality_jobs as QJ
from claimsmith.plans import reference_sql as R
from claimsmith.streaming import ingest as IN
from tests.compare import assert_same_rows

CASES = {
    "check_not_null": (QJ.run_check_not_null, R.CHECK_NOT_NULL_SQL),
    "check_unique_keys": (QJ.run_check_unique_keys, R.CHECK_UNIQUE_KEYS_SQL),
    "check_gender_values": (QJ.run_check_gender_values, R.CHECK_GENDER_VALUES_SQL),
    "check_fact_relationships": (QJ.run_check_fact_relationships, R.CHECK_FACT_RELATIONSHIPS_SQL),
    "check_paid_nonnegative": (QJ.run_check_paid_nonnegative, R.CHECK_PAID_NONNEGATIVE_SQL),
    "check_claim_amounts": (QJ.run_check_claim_amounts, R.CHECK_CLAIM_AMOUNTS_SQL),
    "check_npi_format": (QJ.run_check_npi_format, R.CHECK_NPI_FORMAT_SQL),
    "quarantine_claims": (QJ.run_quarantine_claims, R.QUARANTINE_CLAIMS_SQL),
    "mask_member_ids": (OP.run_mask_member_ids, R.MASK_MEMBER_IDS_SQL),
    "authorized_claims": (OP.run_authorized_claims, R.AUTHORIZED_CLAIMS_SQL),
    "seed_raw_inputs": (OP.run_seed_raw_inputs, R.SEED_RAW_INPUTS_SQL),
    "nightly_build": (OP.run_nightly_build, R.NIGHTLY_BUILD_SQL),
    "stream_claims_ingest": (IN.run_stream_claims_ingest, R.STREAM_CLAIMS_INGEST_SQL),
    "claims_upsert_daily": (IN.run_claims_upsert_daily, R.CLAIMS_UPSERT_DAILY_SQL),
    "stream_monthly_paid": (IN.run_stream_monthly_paid, R.STREAM_MONTHLY_PAID_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
