"""Star schema at claim-line grain: dimensions, enriched lines and the fact.

Code tables are small and fixed, so their lookups are broadcast after a size
check; patient and provider lookups broadcast too while the dimension stays
under the size bound and otherwise shuffle, with adaptive execution
splitting the partition of a hot key such as a reference laboratory.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions import columns as C
from claimsmith.functions.calendar import CALENDAR_END, CALENDAR_START, date_key_in_calendar
from claimsmith.operators.relational import broadcast_if_small, lookup_key

OPEN_SINCE = "1900-01-01 00:00:00"


# ---------------------------------------------------------------- code dimensions

def dim_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Staged diagnosis codes with a hash key, category and chapter letter and
    the chronic-condition group (by code prefix, independent of the flag)."""
    code = F.col("diagnosis_code")
    return diagnoses.select(
        C.surrogate_key(code).alias("diagnosis_key"),
        "diagnosis_code", "diagnosis_description", "diagnosis_category", "icd_chapter",
        "is_chronic_condition",
        C.code_prefix(code, 3).alias("icd_category_code"),
        C.code_prefix(code, 1).alias("icd_chapter_letter"),
        C.chronic_condition_group(code).alias("chronic_condition_group"),
    )


def dim_procedure(procedures: DataFrame) -> DataFrame:
    """Staged procedure codes with a hash key and a complexity tier."""
    return procedures.select(
        C.surrogate_key("procedure_code").alias("procedure_key"),
        *procedures.columns,
        C.complexity_tier("rvu_total").alias("complexity_tier"),
    )


# ---------------------------------------------------------------- entity dimensions

def _open_version_columns(updated_at) -> list:
    return [
        F.lit(OPEN_SINCE).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(None).cast("string").alias("scd_id"),
        updated_at.alias("updated_at"),
    ]


PATIENT_DIM_ATTRIBUTES = ["patient_id", "first_name", "last_name", "patient_full_name",
                          "date_of_birth", "gender", "address_line_1", "city", "state",
                          "zip_code", "plan_type", "plan_name", "member_id"]


def dim_patient(patients: DataFrame) -> DataFrame:
    """Patient dimension without captured history: one open version per
    staged patient, keyed by the hash of the patient id."""
    return patients.select(
        C.surrogate_key("patient_id").alias("patient_key"),
        "patient_id", "first_name", "last_name",
        C.join_text(" ", "first_name", "last_name").alias("patient_full_name"),
        "date_of_birth", "gender", "address_line_1", "city", "state", "zip_code",
        "plan_type", "plan_name", "member_id",
        *_open_version_columns(F.col("source_updated_at")),
    )


PROVIDER_DIM_ATTRIBUTES = ["npi", "provider_first_name", "provider_last_name",
                           "provider_full_name", "credential", "specialty",
                           "specialty_category", "practice_name", "address_line_1", "city",
                           "state", "zip_code", "phone", "is_accepting_new_patients"]


def dim_provider(details: DataFrame) -> DataFrame:
    """Provider dimension without captured history: one open version per
    provider, keyed by the hash of the NPI exactly as stored."""
    return details.select(
        C.surrogate_key("npi").alias("provider_key"),
        *PROVIDER_DIM_ATTRIBUTES,
        *_open_version_columns(F.col("source_updated_at")),
    )


def dim_patient_from_history(history: DataFrame) -> DataFrame:
    """Patient dimension from captured history: one row per version, keyed by
    patient id and version start, current when the version is open."""
    return history.select(
        C.version_key("patient_id", "valid_from").alias("patient_key"),
        "patient_id", "first_name", "last_name",
        C.join_text(" ", "first_name", "last_name").alias("patient_full_name"),
        "date_of_birth", "gender", "address_line_1", "city", "state", "zip_code",
        "plan_type", "plan_name", "member_id",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "scd_id", "updated_at",
    )


def dim_provider_from_history(history: DataFrame) -> DataFrame:
    """Provider dimension from captured history: one row per version."""
    return history.select(
        C.version_key("npi", "valid_from").alias("provider_key"),
        *PROVIDER_DIM_ATTRIBUTES,
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "scd_id", "updated_at",
    )


def current_rows(dim: DataFrame) -> DataFrame:
    """Open versions only."""
    return dim.where(F.col("is_current"))


# ---------------------------------------------------------------- claim lines

ENRICHED_COLUMNS = [
    "claim_line_id", "claim_id", "line_number", "patient_id", "provider_npi",
    "diagnosis_code", "diagnosis_description", "diagnosis_category", "icd_chapter",
    "is_chronic_condition", "procedure_code", "procedure_description", "procedure_category",
    "is_surgical", "rvu_total", "place_of_service", "service_date", "paid_date", "units",
    "claim_status", "days_to_payment", "billed_amount_cents", "allowed_amount_cents",
    "paid_amount_cents", "patient_responsibility_cents", "payment_rate_pct",
]


def _with_codes(claims: DataFrame, diagnoses: DataFrame, procedures: DataFrame,
                row_bounds: dict[str, int] | None, keys: bool) -> DataFrame:
    """Claim lines left-joined to the diagnosis and procedure tables on code
    (each broadcast after a size check), with payment lag and rate.  With
    ``keys`` the tables are the code dimensions and their surrogate keys come
    along in the same join."""
    bounds = row_bounds or {}
    dx_cols = ["diagnosis_description", "diagnosis_category", "icd_chapter", "is_chronic_condition"]
    px_cols = ["procedure_description", "procedure_category", "is_surgical", "rvu_total"]
    if keys:
        dx_cols, px_cols = dx_cols + ["diagnosis_key"], px_cols + ["procedure_key"]
    dx = broadcast_if_small(diagnoses.select(F.col("diagnosis_code").alias("_dx_code"), *dx_cols),
                            upper_bound=bounds.get("diagnoses"))
    px = broadcast_if_small(procedures.select(F.col("procedure_code").alias("_px_code"), *px_cols),
                            upper_bound=bounds.get("procedures"))
    joined = (claims
              .join(dx, F.col("diagnosis_code") == F.col("_dx_code"), "left")
              .join(px, F.col("procedure_code") == F.col("_px_code"), "left"))
    return joined.select(
        *[F.col(c) for c in ENRICHED_COLUMNS[:20]],
        C.days_between("service_date", "paid_date").alias("days_to_payment"),
        "billed_amount_cents", "allowed_amount_cents", "paid_amount_cents",
        "patient_responsibility_cents",
        C.payment_rate("paid_amount_cents", "billed_amount_cents").alias("payment_rate_pct"),
        *([F.coalesce("diagnosis_key", C.unknown_member_key()).alias("diagnosis_key"),
           F.coalesce("procedure_key", C.unknown_member_key()).alias("procedure_key")] if keys else []),
    )


def claims_enriched(claims: DataFrame, diagnoses: DataFrame, procedures: DataFrame,
                    row_bounds: dict[str, int] | None = None) -> DataFrame:
    """Staged lines with diagnosis and procedure attributes (left lookups that
    keep unmatched lines, with NULL attributes), payment lag and rate.
    ``row_bounds`` may give known upper bounds on the code tables' sizes."""
    return _with_codes(claims, diagnoses, procedures, row_bounds, keys=False)


FACT_COLUMNS = [
    "claim_key", "claim_line_id", "claim_id", "line_number", "patient_key", "provider_key",
    "procedure_key", "diagnosis_key", "service_date_key", "paid_date_key", "diagnosis_code",
    "procedure_code", "place_of_service", "claim_status", "service_date", "paid_date",
    "billed_amount", "allowed_amount", "paid_amount", "patient_responsibility", "units",
    "days_to_payment", "payment_rate_pct", "is_chronic_condition", "is_surgical", "loaded_at",
]


def fact_claims(claims: DataFrame, dim_patient_df: DataFrame, dim_provider_df: DataFrame,
                dim_procedure_df: DataFrame, dim_diagnosis_df: DataFrame,
                run_ts: _dt.datetime | str | None = None,
                calendar_start: _dt.date | str = CALENDAR_START,
                calendar_end: _dt.date | str = CALENDAR_END,
                row_bounds: dict[str, int] | None = None) -> DataFrame:
    """Claim-line fact from staged claim lines: each line enriched from the
    code dimensions (attributes and surrogate keys in one join per code
    table), keyed to the current patient and provider rows (the unknown-member
    key on a miss), with date keys from the calendar and money back in
    dollars.  Row count equals the staged line count.  ``row_bounds`` may give
    known upper bounds on the dimensions' sizes."""
    bounds = row_bounds or {}
    lines = _with_codes(claims, dim_diagnosis_df, dim_procedure_df, bounds, keys=True)
    lines = lookup_key(lines, current_rows(dim_patient_df), "patient_id", "patient_id",
                       "patient_key", "patient_key", dim_rows_bound=bounds.get("patients"))
    lines = lookup_key(lines, current_rows(dim_provider_df), "provider_npi", "npi",
                       "provider_key", "provider_key", dim_rows_bound=bounds.get("providers"))
    return lines.select(
        C.surrogate_key("claim_line_id").alias("claim_key"),
        "claim_line_id", "claim_id", "line_number", "patient_key", "provider_key",
        "procedure_key", "diagnosis_key",
        date_key_in_calendar(F.col("service_date"), calendar_start, calendar_end).alias("service_date_key"),
        date_key_in_calendar(F.col("paid_date"), calendar_start, calendar_end).alias("paid_date_key"),
        "diagnosis_code", "procedure_code", "place_of_service", "claim_status",
        "service_date", "paid_date",
        C.cents_to_dollars("billed_amount_cents").alias("billed_amount"),
        C.cents_to_dollars("allowed_amount_cents").alias("allowed_amount"),
        C.cents_to_dollars("paid_amount_cents").alias("paid_amount"),
        C.cents_to_dollars("patient_responsibility_cents").alias("patient_responsibility"),
        "units", "days_to_payment", "payment_rate_pct", "is_chronic_condition", "is_surgical",
        C.audit_stamp(run_ts).alias("loaded_at"),
    )


def lookup_date_keys(df: DataFrame, calendar: DataFrame, roles: dict[str, str],
                     missing_key: str = "19000101") -> DataFrame:
    """For each role (output key column to date column) the calendar's
    ``date_key`` of the date, or ``missing_key`` when the calendar has no such
    day.  A join per role with the calendar, broadcast after a size check;
    for a contiguous calendar :func:`date_key_in_calendar` gives the same
    keys without a join."""
    days = broadcast_if_small(calendar.select(F.col("full_date").alias("_cal_date"),
                                              F.col("date_key").alias("_cal_key")))
    out = df
    for key_col, date_col in roles.items():
        out = (out.join(days, F.col(date_col) == F.col("_cal_date"), "left")
               .withColumn(key_col, F.coalesce(F.col("_cal_key"), F.lit(missing_key)))
               .drop("_cal_date", "_cal_key"))
    return out


def join_current(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows with the attributes of the current version of their entity;
    rows without one drop out."""
    return fact.join(broadcast_if_small(current_rows(dim).drop("is_current")), key)


def star_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join the fact to one dimension on its key; with ``inner`` unmatched
    lines drop out."""
    return fact.join(broadcast_if_small(dim), key, how)
