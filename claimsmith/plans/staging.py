"""Staging: one cleaned view per raw input.

Staging trims and normalises text, parses flags, converts money to integer
cents and, for the change extracts of patients and providers, keeps the
latest row per natural key.  Nothing is validated here; the quality checks
report bad values instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions import columns as C
from claimsmith.operators.relational import latest_per_key, newest_first

PATIENT_TIE_COLUMNS = ["first_name", "last_name", "date_of_birth", "gender", "address_line_1",
                       "city", "state", "zip_code", "plan_type", "plan_name", "member_id",
                       "effective_date", "term_date"]
PROVIDER_TIE_COLUMNS = ["provider_first_name", "provider_last_name", "credential", "specialty",
                        "practice_name", "address_line_1", "city", "state", "zip_code", "phone",
                        "accepting_new_patients"]

STG_CLAIMS_COLUMNS = ["claim_line_id", "claim_id", "line_number", "patient_id", "provider_npi",
                      "diagnosis_code", "procedure_code", "place_of_service", "service_date",
                      "paid_date", "billed_amount_cents", "allowed_amount_cents",
                      "paid_amount_cents", "patient_responsibility_cents", "units", "claim_status"]


def claim_line_columns(raw: DataFrame) -> list:
    """The staged claim-line projection of raw claim rows."""
    return [
        C.join_text("-", "claim_id", "line_number").alias("claim_line_id"),
        F.col("claim_id"),
        F.col("line_number"),
        F.col("patient_id"),
        F.col("provider_npi"),
        C.normalize_code("diagnosis_code").alias("diagnosis_code"),
        C.normalize_code("procedure_code").alias("procedure_code"),
        F.col("place_of_service"),
        F.col("service_date"),
        F.col("paid_date"),
        C.to_cents("billed_amount").alias("billed_amount_cents"),
        C.to_cents("allowed_amount").alias("allowed_amount_cents"),
        C.to_cents("paid_amount").alias("paid_amount_cents"),
        C.to_cents("patient_responsibility").alias("patient_responsibility_cents"),
        F.col("units"),
        F.upper(F.col("claim_status")).alias("claim_status"),
    ]


def stg_claims(raw_claims: DataFrame) -> DataFrame:
    """Claim lines with a claim id; line id built, codes normalised, status
    upper-cased (not trimmed), money in integer cents.  Repeats and
    re-submissions are kept."""
    return raw_claims.where(F.col("claim_id").isNotNull()).select(*claim_line_columns(raw_claims))


def latest_patient_rows(raw_patients: DataFrame) -> DataFrame:
    """The newest raw row per patient (NULL update date oldest; ties go to the
    row that sorts first on the other raw columns, NULL first)."""
    order = [*newest_first("updated_at"), *PATIENT_TIE_COLUMNS]
    return latest_per_key(raw_patients, ["patient_id"], order)


def clean_patient_columns(keep_dates: bool = False) -> list:
    nullable_date = F.lit(None).cast("date")
    return [
        F.col("patient_id"),
        C.trim_spaces("first_name").alias("first_name"),
        C.trim_spaces("last_name").alias("last_name"),
        F.col("date_of_birth"),
        C.normalize_code("gender").alias("gender"),
        C.trim_spaces("address_line_1").alias("address_line_1"),
        C.trim_spaces("city").alias("city"),
        C.normalize_code("state").alias("state"),
        C.trim_spaces("zip_code").alias("zip_code"),
        C.normalize_code("plan_type").alias("plan_type"),
        C.trim_spaces("plan_name").alias("plan_name"),
        F.col("member_id"),
        (F.col("effective_date") if keep_dates else nullable_date).alias("coverage_effective_date"),
        (F.col("term_date") if keep_dates else nullable_date).alias("coverage_term_date"),
        (C.midnight("updated_at") if keep_dates else F.lit(None).cast("timestamp_ntz"))
        .alias("source_updated_at"),
    ]


def stg_patients(raw_patients: DataFrame, keep_dates: bool = False) -> DataFrame:
    """Latest cleaned row per patient.  Coverage dates and the update time are
    blanked unless ``keep_dates``; with them blank every patient counts as
    covered."""
    return latest_patient_rows(raw_patients).select(*clean_patient_columns(keep_dates))


def latest_provider_rows(raw_providers: DataFrame) -> DataFrame:
    order = [*newest_first("updated_at"), *PROVIDER_TIE_COLUMNS]
    return latest_per_key(raw_providers, ["npi"], order)


def clean_provider_columns() -> list:
    first = C.trim_spaces("provider_first_name")
    last = C.trim_spaces("provider_last_name")
    return [
        F.col("npi"),
        first.alias("provider_first_name"),
        last.alias("provider_last_name"),
        C.join_text(" ", first, last).alias("provider_full_name"),
        C.normalize_code("credential").alias("credential"),
        C.trim_spaces("specialty").alias("specialty"),
        C.trim_spaces("practice_name").alias("practice_name"),
        C.trim_spaces("address_line_1").alias("address_line_1"),
        C.trim_spaces("city").alias("city"),
        C.normalize_code("state").alias("state"),
        C.trim_spaces("zip_code").alias("zip_code"),
        C.trim_spaces("phone").alias("phone"),
        C.parse_flag("accepting_new_patients").alias("is_accepting_new_patients"),
        C.midnight("updated_at").alias("source_updated_at"),
    ]


def stg_providers(raw_providers: DataFrame) -> DataFrame:
    """Latest cleaned row per NPI (compared exactly), with full name and the
    accepting-new-patients flag parsed."""
    return latest_provider_rows(raw_providers).select(*clean_provider_columns())


def stg_diagnoses(codes: DataFrame) -> DataFrame:
    """Diagnosis code table cleaned, chronic flag parsed."""
    return codes.select(
        C.normalize_code("icd10_code").alias("diagnosis_code"),
        C.trim_spaces("description").alias("diagnosis_description"),
        C.trim_spaces("category").alias("diagnosis_category"),
        C.trim_spaces("chapter").alias("icd_chapter"),
        C.parse_flag("is_chronic").alias("is_chronic_condition"),
    )


def stg_procedures(codes: DataFrame) -> DataFrame:
    """Procedure code table cleaned, surgical flag parsed, RVUs totalled
    exactly (NULL when any part is NULL)."""
    return codes.select(
        C.normalize_code("cpt_code").alias("procedure_code"),
        C.trim_spaces("description").alias("procedure_description"),
        C.trim_spaces("category").alias("procedure_category"),
        C.parse_flag("is_surgical").alias("is_surgical"),
        F.col("rvu_work"),
        F.col("rvu_facility"),
        F.col("rvu_malpractice"),
        (F.col("rvu_work") + F.col("rvu_facility") + F.col("rvu_malpractice"))
        .cast("decimal(12,4)").alias("rvu_total"),
    )


def with_specialty_category(providers: DataFrame) -> DataFrame:
    """Add specialty_category after specialty and zip3 after zip_code."""
    cols = []
    for c in providers.columns:
        cols.append(F.col(c))
        if c == "specialty":
            cols.append(C.specialty_category(C.trim_spaces("specialty")).alias("specialty_category"))
        elif c == "zip_code":
            cols.append(C.code_prefix(C.trim_spaces("zip_code"), 3).alias("zip3"))
    return providers.select(*cols)


def provider_details(providers: DataFrame) -> DataFrame:
    """Staged providers with a specialty category and ZIP3."""
    return with_specialty_category(providers)


def patient_demographics(patients: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Staged patients plus full name, age at ``as_of``, age group, ZIP3 and
    coverage status."""
    age = C.age_years("date_of_birth", as_of)
    return patients.select(
        "patient_id", "first_name", "last_name",
        C.join_text(" ", "first_name", "last_name").alias("patient_full_name"),
        "date_of_birth", "gender",
        age.alias("age_years"),
        C.age_band(age).alias("age_group"),
        "address_line_1", "city", "state", "zip_code",
        C.code_prefix(C.trim_spaces("zip_code"), 3).alias("zip3"),
        "plan_type", "plan_name", "member_id",
        "coverage_effective_date", "coverage_term_date",
        C.coverage_status("coverage_term_date", as_of).alias("is_currently_covered"),
        "source_updated_at",
    )


def patient_age_bands_detailed(patients: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Each staged patient in the twelve-band detailed age scheme."""
    age = C.age_years("date_of_birth", as_of)
    return patients.select("patient_id", "date_of_birth", age.alias("age_years"),
                           C.age_band_detailed(age).alias("age_band_detailed"))
