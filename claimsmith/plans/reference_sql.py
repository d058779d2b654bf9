"""Reference SQL, in DuckDB's dialect, for the build's queries.

Each constant is one self-contained query over the raw input tables
registered as views under their own names.  They are written independently
of the DataFrame code, straight from the definitions of the outputs, and
serve as its test: the two must return the same rows.  Rounding is done with
integer arithmetic (half away from zero) so that no floating point enters.
"""

from __future__ import annotations

UNKNOWN_KEY = "'696b031073e74bf2cb98e5ef201d4aa3'"
NULL_PART = "'_dbt_utils_surrogate_key_null_'"


def round_div(num: str, den: str, places: int, out: str = "DECIMAL(18,2)") -> str:
    """SQL text: num / den rounded half away from zero; NULL for a 0 divisor.
    Both operands must be integer valued."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    mag = f"((abs({n}) * {2 * 10 ** places} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END)"
    return (f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL ELSE "
            f"CAST(CAST({signed} AS DECIMAL(38,0)) / {10 ** places} AS {out}) END)")


def key(*parts: str) -> str:
    body = " || '-' || ".join(f"coalesce(CAST({p} AS VARCHAR), {NULL_PART})" for p in parts)
    return f"md5({body})"


def ts_text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"


# ---------------------------------------------------------------- staged views

STG_CLAIMS = """
stg_claims AS (
  SELECT claim_id || '-' || CAST(line_number AS VARCHAR) AS claim_line_id,
         claim_id, line_number, patient_id, provider_npi,
         upper(trim(diagnosis_code, ' ')) AS diagnosis_code,
         upper(trim(procedure_code, ' ')) AS procedure_code,
         place_of_service, service_date, paid_date,
         CAST(billed_amount * 100 AS BIGINT) AS billed_amount_cents,
         CAST(allowed_amount * 100 AS BIGINT) AS allowed_amount_cents,
         CAST(paid_amount * 100 AS BIGINT) AS paid_amount_cents,
         CAST(patient_responsibility * 100 AS BIGINT) AS patient_responsibility_cents,
         units, upper(claim_status) AS claim_status
  FROM raw_claims WHERE claim_id IS NOT NULL)"""

STG_PATIENTS = """
latest_patient AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC NULLS LAST,
      first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, date_of_birth ASC NULLS FIRST,
      gender ASC NULLS FIRST, address_line_1 ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, zip_code ASC NULLS FIRST, plan_type ASC NULLS FIRST,
      plan_name ASC NULLS FIRST, member_id ASC NULLS FIRST, effective_date ASC NULLS FIRST,
      term_date ASC NULLS FIRST) AS rn
    FROM raw_patients) WHERE rn = 1),
stg_patients AS (
  SELECT patient_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         date_of_birth, upper(trim(gender, ' ')) AS gender,
         trim(address_line_1, ' ') AS address_line_1, trim(city, ' ') AS city,
         upper(trim(state, ' ')) AS state, trim(zip_code, ' ') AS zip_code,
         upper(trim(plan_type, ' ')) AS plan_type, trim(plan_name, ' ') AS plan_name, member_id,
         CAST(NULL AS DATE) AS coverage_effective_date, CAST(NULL AS DATE) AS coverage_term_date,
         CAST(NULL AS TIMESTAMP) AS source_updated_at
  FROM latest_patient)"""

STG_PROVIDERS = """
latest_provider AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY npi ORDER BY updated_at DESC NULLS LAST,
      provider_first_name ASC NULLS FIRST, provider_last_name ASC NULLS FIRST,
      credential ASC NULLS FIRST, specialty ASC NULLS FIRST, practice_name ASC NULLS FIRST,
      address_line_1 ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST,
      zip_code ASC NULLS FIRST, phone ASC NULLS FIRST, accepting_new_patients ASC NULLS FIRST) AS rn
    FROM raw_providers) WHERE rn = 1),
stg_providers AS (
  SELECT npi, trim(provider_first_name, ' ') AS provider_first_name,
         trim(provider_last_name, ' ') AS provider_last_name,
         trim(provider_first_name, ' ') || ' ' || trim(provider_last_name, ' ') AS provider_full_name,
         upper(trim(credential, ' ')) AS credential, trim(specialty, ' ') AS specialty,
         trim(practice_name, ' ') AS practice_name, trim(address_line_1, ' ') AS address_line_1,
         trim(city, ' ') AS city, upper(trim(state, ' ')) AS state, trim(zip_code, ' ') AS zip_code,
         trim(phone, ' ') AS phone,
         coalesce(lower(accepting_new_patients) IN ('true', '1', 'yes'), false) AS is_accepting_new_patients,
         CAST(updated_at AS TIMESTAMP) AS source_updated_at
  FROM latest_provider)"""

STG_DIAGNOSES = """
stg_diagnoses AS (
  SELECT upper(trim(icd10_code, ' ')) AS diagnosis_code,
         trim(description, ' ') AS diagnosis_description,
         trim(category, ' ') AS diagnosis_category, trim(chapter, ' ') AS icd_chapter,
         coalesce(lower(is_chronic) IN ('true', '1', 'yes'), false) AS is_chronic_condition
  FROM ref_icd10_codes)"""

STG_PROCEDURES = """
stg_procedures AS (
  SELECT upper(trim(cpt_code, ' ')) AS procedure_code,
         trim(description, ' ') AS procedure_description,
         trim(category, ' ') AS procedure_category,
         coalesce(lower(is_surgical) IN ('true', '1', 'yes'), false) AS is_surgical,
         rvu_work, rvu_facility, rvu_malpractice,
         CAST(rvu_work + rvu_facility + rvu_malpractice AS DECIMAL(12,4)) AS rvu_total
  FROM ref_cpt_codes)"""

SPECIALTY_CASE = """CASE
  WHEN trim(specialty, ' ') IN ('Internal Medicine', 'Family Medicine') THEN 'Primary Care'
  WHEN trim(specialty, ' ') IN ('Cardiology', 'Neurology', 'Gastroenterology', 'Pulmonology') THEN 'Medical Specialty'
  WHEN trim(specialty, ' ') = 'Orthopedics' THEN 'Surgical Specialty'
  WHEN trim(specialty, ' ') = 'Psychiatry' THEN 'Behavioral Health'
  WHEN trim(specialty, ' ') = 'Dermatology' THEN 'Other Specialty'
  ELSE 'Other' END"""

PROVIDER_DETAILS = f"""
provider_details AS (
  SELECT npi, provider_first_name, provider_last_name, provider_full_name, credential, specialty,
         {SPECIALTY_CASE} AS specialty_category,
         practice_name, address_line_1, city, state, zip_code,
         substr(trim(zip_code, ' '), 1, 3) AS zip3, phone, is_accepting_new_patients,
         source_updated_at
  FROM stg_providers)"""

PATIENT_DEMOGRAPHICS_CTE = """
patient_demographics AS (
  SELECT patient_id, first_name, last_name, first_name || ' ' || last_name AS patient_full_name,
         date_of_birth, gender,
         CAST(2025 - year(date_of_birth) AS INTEGER) AS age_years,
         CASE WHEN date_of_birth IS NULL THEN 'Unknown'
              WHEN 2025 - year(date_of_birth) < 18 THEN 'Pediatric (0-17)'
              WHEN 2025 - year(date_of_birth) < 35 THEN 'Young Adult (18-34)'
              WHEN 2025 - year(date_of_birth) < 50 THEN 'Adult (35-49)'
              WHEN 2025 - year(date_of_birth) < 65 THEN 'Mature Adult (50-64)'
              ELSE 'Senior (65+)' END AS age_group,
         address_line_1, city, state, zip_code, substr(trim(zip_code, ' '), 1, 3) AS zip3,
         plan_type, plan_name, member_id, coverage_effective_date, coverage_term_date,
         (coverage_term_date IS NULL OR coverage_term_date > DATE '2025-01-01') AS is_currently_covered,
         source_updated_at
  FROM stg_patients)"""

DIM_DIAGNOSIS_CTE = """
dim_diagnosis AS (
  SELECT md5(coalesce(diagnosis_code, '_dbt_utils_surrogate_key_null_')) AS diagnosis_key,
         diagnosis_code, diagnosis_description, diagnosis_category, icd_chapter,
         is_chronic_condition, substr(diagnosis_code, 1, 3) AS icd_category_code,
         substr(diagnosis_code, 1, 1) AS icd_chapter_letter,
         CASE WHEN starts_with(diagnosis_code, 'E11') THEN 'Diabetes'
              WHEN starts_with(diagnosis_code, 'I10') OR starts_with(diagnosis_code, 'I11') THEN 'Hypertension'
              WHEN starts_with(diagnosis_code, 'J45') THEN 'Asthma'
              WHEN starts_with(diagnosis_code, 'F32') OR starts_with(diagnosis_code, 'F33') THEN 'Depression'
              WHEN starts_with(diagnosis_code, 'J44') THEN 'COPD'
              WHEN starts_with(diagnosis_code, 'I25') THEN 'Coronary Artery Disease'
         END AS chronic_condition_group
  FROM stg_diagnoses)"""

DIM_PROCEDURE_CTE = """
dim_procedure AS (
  SELECT md5(coalesce(procedure_code, '_dbt_utils_surrogate_key_null_')) AS procedure_key,
         procedure_code, procedure_description, procedure_category, is_surgical,
         rvu_work, rvu_facility, rvu_malpractice, rvu_total,
         CASE WHEN rvu_total = 0 THEN 'Lab/Ancillary'
              WHEN rvu_total < 1 THEN 'Low Complexity'
              WHEN rvu_total < 3 THEN 'Medium Complexity'
              WHEN rvu_total < 5 THEN 'High Complexity'
              ELSE 'Very High Complexity' END AS complexity_tier
  FROM stg_procedures)"""

DIM_PATIENT_CTE = """
dim_patient AS (
  SELECT md5(coalesce(patient_id, '_dbt_utils_surrogate_key_null_')) AS patient_key,
         patient_id, first_name, last_name, first_name || ' ' || last_name AS patient_full_name,
         date_of_birth, gender, address_line_1, city, state, zip_code, plan_type, plan_name,
         member_id, TIMESTAMP '1900-01-01 00:00:00' AS valid_from,
         CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current,
         CAST(NULL AS VARCHAR) AS scd_id, source_updated_at AS updated_at
  FROM stg_patients)"""

DIM_PROVIDER_CTE = """
dim_provider AS (
  SELECT md5(coalesce(npi, '_dbt_utils_surrogate_key_null_')) AS provider_key,
         npi, provider_first_name, provider_last_name, provider_full_name, credential,
         specialty, specialty_category, practice_name, address_line_1, city, state, zip_code,
         phone, is_accepting_new_patients, TIMESTAMP '1900-01-01 00:00:00' AS valid_from,
         CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current,
         CAST(NULL AS VARCHAR) AS scd_id, source_updated_at AS updated_at
  FROM provider_details)"""

CLAIMS_ENRICHED_CTE = f"""
claims_enriched AS (
  SELECT c.claim_line_id, c.claim_id, c.line_number, c.patient_id, c.provider_npi,
         c.diagnosis_code, d.diagnosis_description, d.diagnosis_category, d.icd_chapter,
         d.is_chronic_condition, c.procedure_code, p.procedure_description,
         p.procedure_category, p.is_surgical, p.rvu_total, c.place_of_service, c.service_date,
         c.paid_date, c.units, c.claim_status,
         CAST(c.paid_date - c.service_date AS INTEGER) AS days_to_payment,
         c.billed_amount_cents, c.allowed_amount_cents, c.paid_amount_cents,
         c.patient_responsibility_cents,
         CASE WHEN c.billed_amount_cents > 0
              THEN {round_div('c.paid_amount_cents * 100', 'c.billed_amount_cents', 2)}
              ELSE CAST(0 AS DECIMAL(18,2)) END AS payment_rate_pct
  FROM stg_claims c
  LEFT JOIN stg_diagnoses d ON c.diagnosis_code = d.diagnosis_code
  LEFT JOIN stg_procedures p ON c.procedure_code = p.procedure_code)"""


def _date_key(c: str) -> str:
    return (f"CASE WHEN {c} >= DATE '2020-01-01' AND {c} < DATE '2030-12-31' "
            f"THEN strftime({c}, '%Y-%m-%d') ELSE '19000101' END")


FACT_CLAIMS_CTE = f"""
fact_claims AS (
  SELECT md5(coalesce(e.claim_line_id, '_dbt_utils_surrogate_key_null_')) AS claim_key,
         e.claim_line_id, e.claim_id, e.line_number,
         coalesce(dp.patient_key, {UNKNOWN_KEY}) AS patient_key,
         coalesce(dv.provider_key, {UNKNOWN_KEY}) AS provider_key,
         coalesce(dx.procedure_key, {UNKNOWN_KEY}) AS procedure_key,
         coalesce(dd.diagnosis_key, {UNKNOWN_KEY}) AS diagnosis_key,
         {_date_key('e.service_date')} AS service_date_key,
         {_date_key('e.paid_date')} AS paid_date_key,
         e.diagnosis_code, e.procedure_code, e.place_of_service, e.claim_status,
         e.service_date, e.paid_date,
         CAST(e.billed_amount_cents / 100 AS DECIMAL(18,2)) AS billed_amount,
         CAST(e.allowed_amount_cents / 100 AS DECIMAL(18,2)) AS allowed_amount,
         CAST(CAST(e.paid_amount_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS paid_amount,
         CAST(CAST(e.patient_responsibility_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS patient_responsibility,
         e.units, e.days_to_payment, e.payment_rate_pct, e.is_chronic_condition, e.is_surgical,
         TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
  FROM claims_enriched e
  LEFT JOIN dim_patient dp ON e.patient_id = dp.patient_id
  LEFT JOIN dim_provider dv ON e.provider_npi = dv.npi
  LEFT JOIN dim_procedure dx ON e.procedure_code = dx.procedure_code
  LEFT JOIN dim_diagnosis dd ON e.diagnosis_code = dd.diagnosis_code)"""

STAR_CTES = ",".join([STG_CLAIMS, STG_PATIENTS, STG_PROVIDERS, STG_DIAGNOSES, STG_PROCEDURES,
                      PROVIDER_DETAILS, DIM_DIAGNOSIS_CTE, DIM_PROCEDURE_CTE, DIM_PATIENT_CTE,
                      DIM_PROVIDER_CTE, CLAIMS_ENRICHED_CTE, FACT_CLAIMS_CTE])


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


STG_CLAIMS_SQL = _with(STG_CLAIMS) + "\nSELECT * FROM stg_claims"
STG_PATIENTS_SQL = _with(STG_PATIENTS) + "\nSELECT * FROM stg_patients"
STG_PROVIDERS_SQL = _with(STG_PROVIDERS) + "\nSELECT * FROM stg_providers"
STG_DIAGNOSES_SQL = _with(STG_DIAGNOSES) + "\nSELECT * FROM stg_diagnoses"
STG_PROCEDURES_SQL = _with(STG_PROCEDURES) + "\nSELECT * FROM stg_procedures"
PROVIDER_DETAILS_SQL = _with(STG_PROVIDERS, PROVIDER_DETAILS) + "\nSELECT * FROM provider_details"
PATIENT_DEMOGRAPHICS_SQL = (_with(STG_PATIENTS, PATIENT_DEMOGRAPHICS_CTE)
                            + "\nSELECT * FROM patient_demographics")

PATIENT_AGE_BANDS_DETAILED_SQL = _with(STG_PATIENTS) + """
SELECT patient_id, date_of_birth, CAST(2025 - year(date_of_birth) AS INTEGER) AS age_years,
  CASE WHEN 2025 - year(date_of_birth) < 0 THEN 'Invalid'
       WHEN 2025 - year(date_of_birth) < 1 THEN 'Infant (<1)'
       WHEN 2025 - year(date_of_birth) < 5 THEN 'Early Childhood (1-4)'
       WHEN 2025 - year(date_of_birth) < 12 THEN 'Child (5-11)'
       WHEN 2025 - year(date_of_birth) < 18 THEN 'Adolescent (12-17)'
       WHEN 2025 - year(date_of_birth) < 26 THEN 'Young Adult (18-25)'
       WHEN 2025 - year(date_of_birth) < 35 THEN 'Adult (26-34)'
       WHEN 2025 - year(date_of_birth) < 45 THEN 'Adult (35-44)'
       WHEN 2025 - year(date_of_birth) < 55 THEN 'Adult (45-54)'
       WHEN 2025 - year(date_of_birth) < 65 THEN 'Adult (55-64)'
       WHEN 2025 - year(date_of_birth) < 75 THEN 'Senior (65-74)'
       WHEN 2025 - year(date_of_birth) < 85 THEN 'Senior (75-84)'
       ELSE 'Elderly (85+)' END AS age_band_detailed
FROM stg_patients"""

DIM_DIAGNOSIS_SQL = _with(STG_DIAGNOSES, DIM_DIAGNOSIS_CTE) + "\nSELECT * FROM dim_diagnosis"
DIM_PROCEDURE_SQL = _with(STG_PROCEDURES, DIM_PROCEDURE_CTE) + "\nSELECT * FROM dim_procedure"
DIM_PATIENT_SQL = _with(STG_PATIENTS, DIM_PATIENT_CTE) + "\nSELECT * FROM dim_patient"
DIM_PROVIDER_SQL = (_with(STG_PROVIDERS, PROVIDER_DETAILS, DIM_PROVIDER_CTE)
                    + "\nSELECT * FROM dim_provider")
CLAIMS_ENRICHED_SQL = (_with(STG_CLAIMS, STG_DIAGNOSES, STG_PROCEDURES, CLAIMS_ENRICHED_CTE)
                       + "\nSELECT * FROM claims_enriched")
FACT_CLAIMS_SQL = "WITH " + STAR_CTES + "\nSELECT * FROM fact_claims"

# ---------------------------------------------------------------- features

PATIENT_RISK_FLAGS_CTE = """
risk_lines AS (
  SELECT patient_key,
    count(DISTINCT CASE WHEN service_date >= DATE '2024-01-01' THEN claim_id END) AS total_claims_12m,
    count(DISTINCT CASE WHEN service_date >= DATE '2024-07-01' THEN claim_id END) AS total_claims_6m,
    CAST(coalesce(sum(CASE WHEN service_date >= DATE '2024-01-01' THEN paid_amount END), 0) AS DECIMAL(28,2)) AS total_paid_12m,
    count(DISTINCT CASE WHEN is_chronic_condition THEN diagnosis_code END) AS chronic_condition_count
  FROM fact_claims GROUP BY patient_key),
risk_flags AS (
  SELECT p.patient_id, p.patient_key,
    CAST(coalesce(r.total_claims_12m, 0) AS BIGINT) AS total_claims_12m,
    CAST(coalesce(r.total_claims_6m, 0) AS BIGINT) AS total_claims_6m,
    CAST(coalesce(r.total_paid_12m, 0) AS DECIMAL(28,2)) AS total_paid_12m,
    CAST(coalesce(r.chronic_condition_count, 0) AS BIGINT) AS chronic_condition_count
  FROM dim_patient p LEFT JOIN risk_lines r ON p.patient_key = r.patient_key)"""

PATIENT_RISK_FLAGS_SQL = "WITH " + STAR_CTES + "," + PATIENT_RISK_FLAGS_CTE + """
SELECT patient_id, total_claims_12m, total_claims_6m, total_paid_12m, chronic_condition_count,
  chronic_condition_count >= 2 AS has_multiple_chronic_conditions,
  total_claims_12m >= 12 AS is_high_utilizer, total_paid_12m >= 10000 AS is_high_cost
FROM risk_flags"""

CHRONIC_LIST_CTE = """
chronic_list AS (
  SELECT f.patient_key,
         CASE WHEN count(DISTINCT d.diagnosis_category) = 0 THEN NULL
              ELSE string_agg(DISTINCT d.diagnosis_category, ', ' ORDER BY d.diagnosis_category) END
           AS chronic_conditions_list
  FROM fact_claims f JOIN dim_diagnosis d ON f.diagnosis_key = d.diagnosis_key
  WHERE d.is_chronic_condition
  GROUP BY f.patient_key)"""

CHRONIC_CONDITIONS_BY_PATIENT_SQL = "WITH " + STAR_CTES + "," + CHRONIC_LIST_CTE + """
SELECT p.patient_id, c.chronic_conditions_list
FROM chronic_list c JOIN dim_patient p ON c.patient_key = p.patient_key"""


def _mean(sum_expr: str, count_expr: str, scale: int) -> str:
    """Exact mean of a decimal with ``scale`` places, rounded to 6 places."""
    return round_div(f"({sum_expr}) * {10 ** scale}", f"({count_expr}) * {10 ** scale}", 6,
                     "DECIMAL(22,6)")


PATIENT_RISK_PROFILE_SQL = "WITH " + STAR_CTES + "," + PATIENT_RISK_FLAGS_CTE + "," + CHRONIC_LIST_CTE + f""",
usage AS (
  SELECT patient_key, count(DISTINCT claim_id) AS total_claims, count(claim_line_id) AS total_claim_lines,
    count(DISTINCT service_date) AS distinct_visit_days, count(DISTINCT provider_key) AS distinct_providers,
    sum(paid_amount) AS paid_sum, count(paid_amount) AS paid_n, max(paid_amount) AS max_paid,
    count(*) FILTER (WHERE is_surgical) AS surgical_procedure_count,
    min(service_date) AS first_claim_date, max(service_date) AS last_claim_date
  FROM fact_claims GROUP BY patient_key)
SELECT p.patient_id, p.patient_key, p.gender, p.state, p.zip_code, p.plan_type,
  CAST(coalesce(u.total_claims, 0) AS BIGINT) AS total_claims,
  CAST(coalesce(u.total_claim_lines, 0) AS BIGINT) AS total_claim_lines,
  r.total_claims_12m, r.total_claims_6m,
  CAST(coalesce(u.distinct_visit_days, 0) AS BIGINT) AS distinct_visit_days,
  CAST(coalesce(u.distinct_providers, 0) AS BIGINT) AS distinct_providers,
  CAST(coalesce(u.paid_sum, 0) AS DECIMAL(28,2)) AS total_paid_all_time,
  r.total_paid_12m,
  coalesce({_mean('u.paid_sum', 'u.paid_n', 2)}, CAST(0 AS DECIMAL(22,6))) AS avg_cost_per_service,
  CAST(coalesce(u.max_paid, 0) AS DECIMAL(18,2)) AS max_single_service_cost,
  r.chronic_condition_count,
  CAST(coalesce(u.surgical_procedure_count, 0) AS BIGINT) AS surgical_procedure_count,
  c.chronic_conditions_list, u.first_claim_date, u.last_claim_date,
  CAST(u.last_claim_date - u.first_claim_date AS INTEGER) AS days_from_first_to_last_claim,
  r.chronic_condition_count >= 2 AS has_multiple_chronic_conditions,
  r.total_claims_12m >= 12 AS is_high_utilizer, r.total_paid_12m >= 10000 AS is_high_cost,
  TIMESTAMP '2025-01-01 00:00:00' AS feature_generated_at
FROM dim_patient p
JOIN risk_flags r ON p.patient_key = r.patient_key
LEFT JOIN usage u ON p.patient_key = u.patient_key
LEFT JOIN chronic_list c ON p.patient_key = c.patient_key"""


def _pct_rank(measure: str) -> str:
    less = f"(rank() OVER (ORDER BY {measure} ASC NULLS LAST) - 1)"
    n = "(count(*) OVER ())"
    return (f"CASE WHEN {n} = 1 THEN 0.0 ELSE CAST({round_div(f'{less} * 100', f'{n} - 1', 1, 'DECIMAL(20,6)')} AS DOUBLE) END",
            less, n)


PROVIDER_MEASURES_CTE = """
provider_measures AS (
  SELECT provider_key, count(DISTINCT claim_id) AS total_claims, count(claim_line_id) AS total_claim_lines,
    count(DISTINCT patient_key) AS total_patients_served, count(DISTINCT service_date) AS active_days,
    sum(billed_amount) AS billed_sum, count(billed_amount) AS billed_n,
    sum(allowed_amount) AS allowed_sum,
    sum(paid_amount) AS paid_sum, count(paid_amount) AS paid_n,
    sum(payment_rate_pct) AS rate_sum, count(payment_rate_pct) AS rate_n,
    sum(days_to_payment) AS lag_sum, count(days_to_payment) AS lag_n,
    avg(paid_amount) AS avg_paid,
    count(DISTINCT procedure_code) AS distinct_procedures_offered,
    count(DISTINCT diagnosis_code) AS distinct_conditions_treated,
    count(*) FILTER (WHERE is_surgical) AS surgical_procedure_count,
    count(*) FILTER (WHERE is_chronic_condition) AS chronic_condition_visits,
    min(service_date) AS first_service_date, max(service_date) AS last_service_date
  FROM fact_claims GROUP BY provider_key)"""

_VOL, _VOL_LESS, _N = _pct_rank("total_claims")
_COST, _COST_LESS, _ = _pct_rank("avg_paid")
_REACH, _, _ = _pct_rank("total_patients_served")

PROVIDER_RANKS_CTE = f"""
provider_ranks AS (
  SELECT *, {_VOL} AS volume_percentile, {_COST} AS cost_percentile,
    {_REACH} AS patient_reach_percentile,
    {_VOL_LESS} AS vol_less, {_COST_LESS} AS cost_less, {_N} AS n
  FROM provider_measures),
provider_tiers AS (
  SELECT *, CASE
    WHEN (n = 1 OR cost_less * 100 <= 33 * (n - 1)) AND n > 1 AND vol_less * 100 >= 50 * (n - 1) THEN 'High Value'
    WHEN n > 1 AND cost_less * 100 >= 67 * (n - 1) AND vol_less * 100 >= 50 * (n - 1) THEN 'High Cost'
    WHEN n = 1 OR vol_less * 100 < 25 * (n - 1) THEN 'Low Volume'
    ELSE 'Standard' END AS value_tier
  FROM provider_ranks)"""

PROVIDER_PERCENTILE_RANKS_SQL = "WITH " + STAR_CTES + "," + PROVIDER_MEASURES_CTE + "," + PROVIDER_RANKS_CTE + """
SELECT provider_key, volume_percentile, cost_percentile, patient_reach_percentile, value_tier
FROM provider_tiers"""

PROVIDER_QUALITY_METRICS_SQL = "WITH " + STAR_CTES + "," + PROVIDER_MEASURES_CTE + "," + PROVIDER_RANKS_CTE + f"""
SELECT d.npi, d.provider_key, d.provider_full_name, d.credential, d.specialty, d.specialty_category,
  d.practice_name, d.city, d.state, d.is_accepting_new_patients,
  CAST(coalesce(t.total_claims, 0) AS BIGINT) AS total_claims,
  CAST(coalesce(t.total_claim_lines, 0) AS BIGINT) AS total_claim_lines,
  CAST(coalesce(t.total_patients_served, 0) AS BIGINT) AS total_patients_served,
  CAST(coalesce(t.active_days, 0) AS BIGINT) AS active_days,
  CAST(coalesce(t.billed_sum, 0) AS DECIMAL(28,2)) AS total_billed,
  CAST(coalesce(t.allowed_sum, 0) AS DECIMAL(28,2)) AS total_allowed,
  CAST(coalesce(t.paid_sum, 0) AS DECIMAL(28,2)) AS total_paid,
  CASE WHEN t.provider_key IS NULL THEN CAST(0 AS DECIMAL(22,6)) ELSE {_mean('t.billed_sum', 't.billed_n', 2)} END AS avg_billed_per_service,
  CASE WHEN t.provider_key IS NULL THEN CAST(0 AS DECIMAL(22,6)) ELSE {_mean('t.paid_sum', 't.paid_n', 2)} END AS avg_cost_per_service,
  CASE WHEN t.provider_key IS NULL THEN CAST(0 AS DECIMAL(22,6)) ELSE {_mean('t.rate_sum', 't.rate_n', 2)} END AS avg_payment_rate_pct,
  CASE WHEN t.provider_key IS NULL THEN CAST(0 AS DECIMAL(22,6)) ELSE {_mean('t.lag_sum', 't.lag_n', 0)} END AS avg_days_to_payment,
  CAST(coalesce(t.distinct_procedures_offered, 0) AS BIGINT) AS distinct_procedures_offered,
  CAST(coalesce(t.distinct_conditions_treated, 0) AS BIGINT) AS distinct_conditions_treated,
  CAST(coalesce(t.surgical_procedure_count, 0) AS BIGINT) AS surgical_procedure_count,
  {round_div('t.surgical_procedure_count * 100', 't.total_claim_lines', 2)} AS surgical_rate_pct,
  CAST(coalesce(t.chronic_condition_visits, 0) AS BIGINT) AS chronic_condition_visits,
  {round_div('t.chronic_condition_visits * 100', 't.total_claim_lines', 2)} AS chronic_care_rate_pct,
  coalesce(t.volume_percentile, 0.0) AS volume_percentile,
  coalesce(t.cost_percentile, 0.0) AS cost_percentile,
  coalesce(t.patient_reach_percentile, 0.0) AS patient_reach_percentile,
  t.first_service_date, t.last_service_date,
  CAST(DATE '2025-01-01' - t.first_service_date AS INTEGER) AS days_since_first_service,
  coalesce(t.value_tier, 'Standard') AS value_tier,
  TIMESTAMP '2025-01-01 00:00:00' AS feature_generated_at
FROM dim_provider d LEFT JOIN provider_tiers t ON d.provider_key = t.provider_key"""

MONTHLY_TOTALS_CTE = f"""
monthly_lines AS (
  SELECT f.*, d.specialty_category FROM fact_claims f
  JOIN dim_provider d ON f.provider_key = d.provider_key
  WHERE f.service_date >= DATE '2020-01-01' AND f.service_date < DATE '2030-12-31'),
monthly_raw AS (
  SELECT CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
    specialty_category,
    count(DISTINCT claim_id) AS claim_count, count(claim_line_id) AS claim_line_count,
    count(DISTINCT patient_key) AS unique_patients, count(DISTINCT provider_key) AS active_providers,
    CAST(sum(billed_amount) AS DECIMAL(28,2)) AS total_billed,
    CAST(sum(allowed_amount) AS DECIMAL(28,2)) AS total_allowed,
    CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid,
    CAST(sum(patient_responsibility) AS DECIMAL(28,2)) AS total_patient_responsibility,
    count(paid_amount) AS paid_n, count(billed_amount) AS billed_n,
    count(*) FILTER (WHERE is_surgical) AS surgical_count,
    count(*) FILTER (WHERE is_chronic_condition) AS chronic_visit_count
  FROM monthly_lines GROUP BY ALL),
monthly_totals AS (
  SELECT year, month, printf('%04d-%02d', year, month) AS year_month, specialty_category,
    CAST(claim_count AS BIGINT) AS claim_count, CAST(claim_line_count AS BIGINT) AS claim_line_count,
    CAST(unique_patients AS BIGINT) AS unique_patients, CAST(active_providers AS BIGINT) AS active_providers,
    total_billed, total_allowed, total_paid, total_patient_responsibility,
    {_mean('total_paid', 'paid_n', 2)} AS avg_paid_per_line,
    {_mean('total_billed', 'billed_n', 2)} AS avg_billed_per_line,
    {round_div('total_paid * 100', 'unique_patients * 100', 2)} AS paid_per_patient,
    {round_div('claim_count', 'unique_patients', 2)} AS claims_per_patient,
    CAST(surgical_count AS BIGINT) AS surgical_count,
    CAST(chronic_visit_count AS BIGINT) AS chronic_visit_count,
    {round_div('surgical_count * 100', 'claim_line_count', 2)} AS surgical_pct,
    {round_div('chronic_visit_count * 100', 'claim_line_count', 2)} AS chronic_pct
  FROM monthly_raw)"""

MONTHLY_SPECIALTY_TOTALS_SQL = "WITH " + STAR_CTES + "," + MONTHLY_TOTALS_CTE + "\nSELECT * FROM monthly_totals"

MONTHLY_CHANGES_CTE = f"""
monthly_prev AS (
  SELECT *, lag(claim_count) OVER w AS prev_month_claims, lag(total_paid) OVER w AS prev_month_paid
  FROM monthly_totals WINDOW w AS (PARTITION BY specialty_category ORDER BY year_month)),
monthly_changes AS (
  SELECT *,
    CAST(claim_count - coalesce(prev_month_claims, 0) AS BIGINT) AS claims_mom_change,
    {round_div('(claim_count - coalesce(prev_month_claims, 0)) * 100', 'prev_month_claims', 2)} AS claims_mom_pct,
    CAST(total_paid - coalesce(prev_month_paid, 0) AS DECIMAL(28,2)) AS paid_mom_change,
    {round_div('(total_paid - coalesce(prev_month_paid, 0)) * 10000', 'prev_month_paid * 100', 2)} AS paid_mom_pct
  FROM monthly_prev)"""

MONTHLY_SPECIALTY_CHANGES_SQL = "WITH " + STAR_CTES + "," + MONTHLY_TOTALS_CTE + "," + MONTHLY_CHANGES_CTE + """
SELECT year_month, specialty_category, CAST(prev_month_claims AS BIGINT) AS prev_month_claims,
  claims_mom_change, claims_mom_pct, CAST(prev_month_paid AS DECIMAL(28,2)) AS prev_month_paid,
  paid_mom_change, paid_mom_pct
FROM monthly_changes"""

UTILIZATION_SUMMARY_SQL = "WITH " + STAR_CTES + "," + MONTHLY_TOTALS_CTE + "," + MONTHLY_CHANGES_CTE + f"""
SELECT {key('year_month', 'specialty_category')} AS summary_key,
  year, month, year_month, specialty_category, claim_count, claim_line_count, unique_patients,
  active_providers, total_billed, total_allowed, total_paid, total_patient_responsibility,
  avg_paid_per_line, avg_billed_per_line, paid_per_patient, claims_per_patient, surgical_count,
  chronic_visit_count, surgical_pct, chronic_pct, CAST(prev_month_claims AS BIGINT) AS prev_month_claims,
  claims_mom_change, claims_mom_pct, CAST(prev_month_paid AS DECIMAL(28,2)) AS prev_month_paid,
  paid_mom_change, paid_mom_pct, TIMESTAMP '2025-01-01 00:00:00' AS generated_at
FROM monthly_changes ORDER BY year_month, specialty_category"""

PAID_BY_DIAGNOSIS_CATEGORY_SQL = "WITH " + STAR_CTES + f""",
by_category AS (
  SELECT d.diagnosis_category, count(DISTINCT f.claim_id) AS claim_count,
    CAST(sum(f.paid_amount) AS DECIMAL(28,2)) AS total_paid, count(f.paid_amount) AS paid_n
  FROM fact_claims f JOIN dim_diagnosis d ON f.diagnosis_key = d.diagnosis_key
  GROUP BY d.diagnosis_category)
SELECT diagnosis_category, CAST(claim_count AS BIGINT) AS claim_count, total_paid,
  {_mean('total_paid', 'paid_n', 2)} AS avg_paid_per_line
FROM by_category ORDER BY total_paid DESC NULLS LAST"""

PROVIDER_COST_EFFICIENCY_SQL = "WITH " + STAR_CTES + f""",
by_provider AS (
  SELECT d.provider_full_name AS provider_name, d.specialty,
    count(DISTINCT f.claim_id) AS total_claims,
    CAST(sum(f.billed_amount) AS DECIMAL(28,2)) AS total_billed,
    CAST(sum(f.paid_amount) AS DECIMAL(28,2)) AS total_paid
  FROM fact_claims f JOIN dim_provider d ON f.provider_key = d.provider_key
  WHERE d.is_current
  GROUP BY d.provider_full_name, d.specialty)
SELECT provider_name, specialty, CAST(total_claims AS BIGINT) AS total_claims, total_billed, total_paid,
  {round_div('total_paid * 10000', 'total_billed * 100', 2)} AS payment_rate_pct
FROM by_provider ORDER BY total_paid DESC NULLS LAST"""

DENIED_CLAIMS_BY_PROCEDURE_SQL = _with(STG_CLAIMS) + f""",
by_code_month AS (
  SELECT strftime(service_date, '%Y-%m') AS year_month, procedure_code,
    count(*) AS claim_line_count,
    count(*) FILTER (WHERE upper(trim(claim_status, ' ')) = 'DENIED') AS denied_line_count,
    sum(billed_amount_cents) FILTER (WHERE upper(trim(claim_status, ' ')) = 'DENIED') AS denied_cents
  FROM stg_claims GROUP BY ALL)
SELECT year_month, procedure_code, claim_line_count, denied_line_count,
  {round_div('denied_line_count * 100', 'claim_line_count', 2)} AS denial_rate_pct,
  CAST(CAST(coalesce(denied_cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) AS denied_billed_amount
FROM by_code_month ORDER BY year_month NULLS LAST, procedure_code NULLS LAST"""

RISK_PROFILE_BACKTEST_SQL = "WITH " + STAR_CTES + """,
dates AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2023-07-01', DATE '2025-01-02', INTERVAL 1 MONTH) t(d)),
per_date AS (
  SELECT a.as_of, f.patient_key,
    count(DISTINCT CASE WHEN f.service_date >= a.as_of - INTERVAL 12 MONTH THEN f.claim_id END) AS c12,
    count(DISTINCT CASE WHEN f.service_date >= a.as_of - INTERVAL 6 MONTH THEN f.claim_id END) AS c6,
    sum(CASE WHEN f.service_date >= a.as_of - INTERVAL 12 MONTH THEN f.paid_amount END) AS p12,
    count(DISTINCT CASE WHEN f.is_chronic_condition THEN f.diagnosis_code END) AS chronic
  FROM dates a JOIN fact_claims f ON f.service_date < a.as_of
  GROUP BY a.as_of, f.patient_key)
SELECT a.as_of, p.patient_id,
  CAST(coalesce(x.c12, 0) AS BIGINT) AS total_claims_12m,
  CAST(coalesce(x.c6, 0) AS BIGINT) AS total_claims_6m,
  CAST(coalesce(x.p12, 0) AS DECIMAL(28,2)) AS total_paid_12m,
  CAST(coalesce(x.chronic, 0) AS BIGINT) AS chronic_condition_count,
  coalesce(x.chronic, 0) >= 2 AS has_multiple_chronic_conditions,
  coalesce(x.c12, 0) >= 12 AS is_high_utilizer,
  coalesce(x.p12, 0) >= 10000 AS is_high_cost
FROM dates a CROSS JOIN dim_patient p
LEFT JOIN per_date x ON x.as_of = a.as_of AND x.patient_key = p.patient_key"""

# ---------------------------------------------------------------- history

PATIENT_TIE_ORDER = """first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
      date_of_birth ASC NULLS FIRST, gender ASC NULLS FIRST, address_line_1 ASC NULLS FIRST,
      city ASC NULLS FIRST, state ASC NULLS FIRST, zip_code ASC NULLS FIRST,
      plan_type ASC NULLS FIRST, plan_name ASC NULLS FIRST, member_id ASC NULLS FIRST,
      effective_date ASC NULLS FIRST, term_date ASC NULLS FIRST"""

PROVIDER_TIE_ORDER = """provider_first_name ASC NULLS FIRST, provider_last_name ASC NULLS FIRST,
      credential ASC NULLS FIRST, specialty ASC NULLS FIRST, practice_name ASC NULLS FIRST,
      address_line_1 ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST,
      zip_code ASC NULLS FIRST, phone ASC NULLS FIRST, accepting_new_patients ASC NULLS FIRST"""

PATIENT_CLEAN = """patient_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
    date_of_birth, upper(trim(gender, ' ')) AS gender, trim(address_line_1, ' ') AS address_line_1,
    trim(city, ' ') AS city, upper(trim(state, ' ')) AS state, trim(zip_code, ' ') AS zip_code,
    upper(trim(plan_type, ' ')) AS plan_type, trim(plan_name, ' ') AS plan_name, member_id,
    CAST(NULL AS DATE) AS coverage_effective_date, CAST(NULL AS DATE) AS coverage_term_date"""

PROVIDER_CLEAN = f"""npi, trim(provider_first_name, ' ') AS provider_first_name,
    trim(provider_last_name, ' ') AS provider_last_name,
    trim(provider_first_name, ' ') || ' ' || trim(provider_last_name, ' ') AS provider_full_name,
    upper(trim(credential, ' ')) AS credential, trim(specialty, ' ') AS specialty,
    {SPECIALTY_CASE} AS specialty_category,
    trim(practice_name, ' ') AS practice_name, trim(address_line_1, ' ') AS address_line_1,
    trim(city, ' ') AS city, upper(trim(state, ' ')) AS state, trim(zip_code, ' ') AS zip_code,
    trim(phone, ' ') AS phone,
    coalesce(lower(accepting_new_patients) IN ('true', '1', 'yes'), false) AS is_accepting_new_patients,
    CAST(updated_at AS TIMESTAMP) AS source_updated_at"""

PATIENT_TRACKED_SQL = ["address_line_1", "city", "state", "zip_code", "plan_type", "plan_name"]
PROVIDER_TRACKED_SQL = ["practice_name", "address_line_1", "city", "state", "zip_code",
                        "is_accepting_new_patients"]


def _changed(tracked, a: str, b: str) -> str:
    return "(" + " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in tracked) + ")"


def _lag_changed(tracked, key: str) -> str:
    w = f"(PARTITION BY {key} ORDER BY ts)"
    return "(" + " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER {w}" for c in tracked) + \
        f" OR row_number() OVER {w} = 1)"


def _versions_cte(name: str, raw: str, key: str, tie: str, clean: str, tracked) -> str:
    """Dated rows, one per key and date, reduced to the rows that start a
    version, with their end."""
    return f"""
{name}_dated AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, updated_at ORDER BY {tie}) AS rn
                 FROM {raw} WHERE updated_at IS NOT NULL) WHERE rn = 1),
{name}_rows AS (SELECT {clean}, CAST(updated_at AS TIMESTAMP) AS ts FROM {name}_dated),
{name}_starts AS (SELECT *, {_lag_changed(tracked, key)} AS starts FROM {name}_rows),
{name}_versions AS (
  SELECT *, ts AS valid_from, lead(ts) OVER (PARTITION BY {key} ORDER BY ts) AS valid_to,
    md5({key} || '|' || {ts_text('ts')}) AS scd_id
  FROM {name}_starts WHERE starts)"""


PATIENT_VERSIONS_CTE = _versions_cte("patient", "raw_patients", "patient_id", PATIENT_TIE_ORDER,
                                     PATIENT_CLEAN + ", CAST(NULL AS TIMESTAMP) AS source_updated_at",
                                     PATIENT_TRACKED_SQL)
PROVIDER_VERSIONS_CTE = _versions_cte("provider", "raw_providers", "npi", PROVIDER_TIE_ORDER,
                                      PROVIDER_CLEAN, PROVIDER_TRACKED_SQL)

PATIENT_HISTORY_FROM_CHANGES_SQL = "WITH" + PATIENT_VERSIONS_CTE + """
SELECT patient_id, first_name, last_name, member_id, address_line_1, city, state, zip_code,
  plan_type, plan_name, valid_from, valid_to, valid_to IS NULL AS is_current, scd_id
FROM patient_versions"""

PROVIDER_HISTORY_FROM_CHANGES_SQL = "WITH" + PROVIDER_VERSIONS_CTE + """
SELECT npi, provider_full_name, specialty, specialty_category, practice_name, address_line_1,
  city, state, zip_code, is_accepting_new_patients, valid_from, valid_to,
  valid_to IS NULL AS is_current, scd_id
FROM provider_versions"""

DIM_PATIENT_VERSIONS_SQL = "WITH" + PATIENT_VERSIONS_CTE + f"""
SELECT md5(patient_id || '-' || {ts_text('valid_from')}) AS patient_key, patient_id, first_name,
  last_name, first_name || ' ' || last_name AS patient_full_name, member_id, address_line_1, city,
  state, zip_code, plan_type, plan_name, valid_from, valid_to, valid_to IS NULL AS is_current
FROM patient_versions"""

DIM_PROVIDER_VERSIONS_SQL = "WITH" + PROVIDER_VERSIONS_CTE + f"""
SELECT md5(npi || '-' || {ts_text('valid_from')}) AS provider_key, npi, provider_full_name,
  specialty, specialty_category, practice_name, address_line_1, city, state, zip_code,
  is_accepting_new_patients, valid_from, valid_to, valid_to IS NULL AS is_current
FROM provider_versions"""

PATIENTS_AS_OF_SQL = "WITH" + PATIENT_VERSIONS_CTE + """
SELECT patient_id, address_line_1, city, state, zip_code, plan_type, plan_name, valid_from, valid_to
FROM patient_versions
WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-01-01 00:00:00')"""

PROVIDERS_AS_OF_SQL = "WITH" + PROVIDER_VERSIONS_CTE + """
SELECT npi, provider_full_name, specialty_category, practice_name, city, state,
  is_accepting_new_patients, valid_from, valid_to
FROM provider_versions
WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-01-01 00:00:00')"""

PATIENT_VERSION_HISTORY_SQL = "WITH" + PATIENT_VERSIONS_CTE + """
SELECT patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY valid_from) AS INTEGER)
    AS version_number,
  address_line_1, city, state, plan_type, valid_from, valid_to,
  CASE WHEN valid_to IS NULL THEN 'Current' ELSE 'Historical' END AS record_status
FROM patient_versions"""

CLAIMS_PATIENT_POINT_IN_TIME_SQL = "WITH" + PATIENT_VERSIONS_CTE + "," + STG_CLAIMS + """
SELECT c.claim_line_id, c.claim_id, c.patient_id, c.service_date, c.paid_amount_cents,
  v.scd_id, v.city, v.state, v.zip_code, v.plan_type
FROM stg_claims c LEFT JOIN patient_versions v
  ON c.patient_id = v.patient_id AND v.valid_from <= CAST(c.service_date AS TIMESTAMP)
 AND (v.valid_to IS NULL OR CAST(c.service_date AS TIMESTAMP) < v.valid_to)"""

PAYMENT_LAG_BY_PLAN_MONTH_SQL = "WITH" + PATIENT_VERSIONS_CTE + "," + STG_CLAIMS + f""",
lags AS (
  SELECT strftime(c.service_date, '%Y-%m') AS year_month, p.plan_type,
    date_diff('day', c.service_date, c.paid_date) AS lag
  FROM stg_claims c LEFT JOIN patient_versions p
    ON c.patient_id = p.patient_id AND p.valid_from <= CAST(c.service_date AS TIMESTAMP)
   AND (p.valid_to IS NULL OR CAST(c.service_date AS TIMESTAMP) < p.valid_to)
  WHERE c.service_date IS NOT NULL AND c.paid_date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year_month, plan_type ORDER BY lag) AS rn,
    count(*) OVER (PARTITION BY year_month, plan_type) AS n
  FROM lags)
SELECT year_month, plan_type, count(*) AS paid_line_count,
  {round_div('sum(lag)', 'count(*)', 2)} AS avg_days_to_payment,
  min(lag) FILTER (WHERE rn * 2 >= n) AS median_days_to_payment,
  min(lag) FILTER (WHERE rn * 10 >= n * 9) AS p90_days_to_payment
FROM ranked GROUP BY year_month, plan_type
ORDER BY year_month NULLS LAST, plan_type NULLS LAST"""

CLAIMS_PROVIDER_POINT_IN_TIME_SQL = "WITH" + PROVIDER_VERSIONS_CTE + "," + STG_CLAIMS + """
SELECT c.claim_line_id, c.provider_npi, c.service_date, c.paid_amount_cents,
  v.scd_id, v.practice_name, v.city, v.state, v.specialty_category
FROM stg_claims c LEFT JOIN provider_versions v
  ON c.provider_npi = v.npi AND v.valid_from <= CAST(c.service_date AS TIMESTAMP)
 AND (v.valid_to IS NULL OR CAST(c.service_date AS TIMESTAMP) < v.valid_to)"""

CLAIMS_CURRENT_PATIENT_SQL = "WITH" + PATIENT_VERSIONS_CTE + "," + STG_CLAIMS + """
SELECT c.claim_line_id, c.claim_id, c.patient_id, c.service_date, c.paid_amount_cents,
  v.city, v.state, v.zip_code, v.plan_type, v.valid_from
FROM stg_claims c JOIN patient_versions v ON c.patient_id = v.patient_id AND v.valid_to IS NULL"""

FACT_CLAIMS_VERSIONED_SQL = ("WITH" + PATIENT_VERSIONS_CTE + "," + PROVIDER_VERSIONS_CTE + ","
                             + STG_CLAIMS + "," + STG_DIAGNOSES + "," + STG_PROCEDURES + ","
                             + CLAIMS_ENRICHED_CTE + f"""
SELECT md5(coalesce(e.claim_line_id, {NULL_PART})) AS claim_key, e.claim_line_id, e.service_date,
  coalesce(md5(p.patient_id || '-' || {ts_text('p.valid_from')}), {UNKNOWN_KEY}) AS patient_key,
  coalesce(md5(v.npi || '-' || {ts_text('v.valid_from')}), {UNKNOWN_KEY}) AS provider_key,
  CAST(CAST(e.paid_amount_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS paid_amount
FROM claims_enriched e
LEFT JOIN patient_versions p ON e.patient_id = p.patient_id
  AND p.valid_from <= CAST(e.service_date AS TIMESTAMP)
  AND (p.valid_to IS NULL OR CAST(e.service_date AS TIMESTAMP) < p.valid_to)
LEFT JOIN provider_versions v ON e.provider_npi = v.npi
  AND v.valid_from <= CAST(e.service_date AS TIMESTAMP)
  AND (v.valid_to IS NULL OR CAST(e.service_date AS TIMESTAMP) < v.valid_to)""")

# Replay: one tracked-column snapshot run per extract date gives one version
# per change of the tracked columns, carrying all staged columns of its row.
PATIENT_HISTORY_REPLAY_SQL = "WITH" + PATIENT_VERSIONS_CTE + """
SELECT patient_id, first_name, last_name, date_of_birth, gender, address_line_1, city, state,
  zip_code, plan_type, plan_name, member_id, coverage_effective_date, coverage_term_date,
  source_updated_at, scd_id, valid_from AS updated_at, valid_from, valid_to
FROM patient_versions"""

PROVIDER_HISTORY_REPLAY_SQL = "WITH" + PROVIDER_VERSIONS_CTE + """
SELECT npi, provider_first_name, provider_last_name, provider_full_name, credential, specialty,
  specialty_category, practice_name, address_line_1, city, state, zip_code, phone,
  is_accepting_new_patients, source_updated_at, scd_id, valid_from AS updated_at, valid_from, valid_to
FROM provider_versions"""


def _latest(raw: str, key: str, tie: str, clean: str, where: str = "true") -> str:
    return f"""(SELECT {clean}, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC NULLS LAST, {tie}) AS rn
    FROM {raw} WHERE {where}) WHERE rn = 1)"""


def _two_run_snapshot(raw, key, tie, clean, tracked, columns) -> str:
    t1, t2 = "TIMESTAMP '2024-01-01 00:00:00'", "TIMESTAMP '2025-01-01 00:00:00'"
    s1cols = ", ".join(f"s1.{c}" for c in columns)
    s2cols = ", ".join(f"s2.{c}" for c in columns)
    return f"""WITH
s1 AS {_latest(raw, key, tie, clean, "updated_at <= DATE '2023-12-31'")},
s2 AS {_latest(raw, key, tie, clean)}
SELECT {s1cols}, md5(s1.{key} || '|' || {ts_text(t1)}) AS scd_id, {t1} AS updated_at,
  {t1} AS valid_from,
  CASE WHEN s2.{key} IS NULL OR {_changed(tracked, 's1', 's2')} THEN {t2} END AS valid_to
FROM s1 LEFT JOIN s2 ON s1.{key} = s2.{key}
UNION ALL
SELECT {s2cols}, md5(s2.{key} || '|' || {ts_text(t2)}), {t2}, {t2}, CAST(NULL AS TIMESTAMP)
FROM s2 LEFT JOIN s1 ON s1.{key} = s2.{key}
WHERE s1.{key} IS NULL OR {_changed(tracked, 's1', 's2')}"""


PATIENT_SNAPSHOT_COLUMNS_SQL = ["patient_id", "first_name", "last_name", "date_of_birth", "gender",
                                "address_line_1", "city", "state", "zip_code", "plan_type",
                                "plan_name", "member_id", "coverage_effective_date",
                                "coverage_term_date", "source_updated_at"]
PROVIDER_SNAPSHOT_COLUMNS_SQL = ["npi", "provider_first_name", "provider_last_name",
                                 "provider_full_name", "credential", "specialty",
                                 "specialty_category", "practice_name", "address_line_1", "city",
                                 "state", "zip_code", "phone", "is_accepting_new_patients",
                                 "source_updated_at"]

PATIENT_SNAPSHOT_SQL = _two_run_snapshot(
    "raw_patients", "patient_id", PATIENT_TIE_ORDER,
    PATIENT_CLEAN + ", CAST(NULL AS TIMESTAMP) AS source_updated_at",
    PATIENT_TRACKED_SQL, PATIENT_SNAPSHOT_COLUMNS_SQL)

PROVIDER_SNAPSHOT_SQL = _two_run_snapshot(
    "raw_providers", "npi", PROVIDER_TIE_ORDER, PROVIDER_CLEAN,
    PROVIDER_TRACKED_SQL, PROVIDER_SNAPSHOT_COLUMNS_SQL)

_S1 = ", ".join(f"s1.{c}" for c in PATIENT_SNAPSHOT_COLUMNS_SQL)
_S2 = ", ".join(f"s2.{c}" for c in PATIENT_SNAPSHOT_COLUMNS_SQL)
_CLEAN_TS = PATIENT_CLEAN + ", CAST(updated_at AS TIMESTAMP) AS source_updated_at"

PATIENT_SNAPSHOT_TIMESTAMP_SQL = f"""WITH
s1 AS {_latest('raw_patients', 'patient_id', PATIENT_TIE_ORDER, _CLEAN_TS, "updated_at <= DATE '2023-12-31'")},
s2 AS {_latest('raw_patients', 'patient_id', PATIENT_TIE_ORDER, _CLEAN_TS)}
SELECT {_S1}, md5(s1.patient_id || '|' || {ts_text('s1.source_updated_at')}) AS scd_id,
  s1.source_updated_at AS updated_at, s1.source_updated_at AS valid_from,
  CASE WHEN s2.patient_id IS NULL THEN TIMESTAMP '2025-01-01 00:00:00'
       WHEN s2.source_updated_at > s1.source_updated_at THEN s2.source_updated_at END AS valid_to
FROM s1 LEFT JOIN s2 ON s1.patient_id = s2.patient_id
UNION ALL
SELECT {_S2}, md5(s2.patient_id || '|' || {ts_text('s2.source_updated_at')}),
  s2.source_updated_at, s2.source_updated_at, CAST(NULL AS TIMESTAMP)
FROM s2 LEFT JOIN s1 ON s1.patient_id = s2.patient_id
WHERE s2.source_updated_at IS NOT NULL
  AND (s1.patient_id IS NULL OR s2.source_updated_at > s1.source_updated_at)"""

FACT_AFTER_SNAPSHOT_SQL = ("WITH ps AS (" + PATIENT_SNAPSHOT_SQL + "), vs AS (" + PROVIDER_SNAPSHOT_SQL
                           + ")," + STG_CLAIMS + "," + STG_DIAGNOSES + "," + STG_PROCEDURES + ","
                           + CLAIMS_ENRICHED_CTE + f"""
SELECT md5(coalesce(e.claim_line_id, {NULL_PART})) AS claim_key, e.claim_line_id,
  coalesce(md5(ps.patient_id || '-' || {ts_text('ps.valid_from')}), {UNKNOWN_KEY}) AS patient_key,
  coalesce(md5(vs.npi || '-' || {ts_text('vs.valid_from')}), {UNKNOWN_KEY}) AS provider_key
FROM claims_enriched e
LEFT JOIN ps ON e.patient_id = ps.patient_id AND ps.valid_to IS NULL
LEFT JOIN vs ON e.provider_npi = vs.npi AND vs.valid_to IS NULL""")

# ---------------------------------------------------------------- incremental loads

CLAIM_RAW_TIE_ORDER = """claim_id ASC NULLS FIRST, line_number ASC NULLS FIRST,
  patient_id ASC NULLS FIRST, provider_npi ASC NULLS FIRST, diagnosis_code ASC NULLS FIRST,
  procedure_code ASC NULLS FIRST, service_date ASC NULLS FIRST, paid_date ASC NULLS FIRST,
  place_of_service ASC NULLS FIRST, billed_amount ASC NULLS FIRST, allowed_amount ASC NULLS FIRST,
  paid_amount ASC NULLS FIRST, patient_responsibility ASC NULLS FIRST, units ASC NULLS FIRST,
  claim_status ASC NULLS FIRST"""

CURRENT_CLAIM_LINES_SQL = f"""WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id, line_number
                                 ORDER BY received_at DESC NULLS LAST, {CLAIM_RAW_TIE_ORDER}) AS rn
    FROM raw_claims WHERE claim_id IS NOT NULL AND line_number IS NOT NULL) WHERE rn = 1)
SELECT claim_id || '-' || CAST(line_number AS VARCHAR) AS claim_line_id, claim_id, line_number,
  patient_id, provider_npi, upper(trim(diagnosis_code, ' ')) AS diagnosis_code,
  upper(trim(procedure_code, ' ')) AS procedure_code, place_of_service, service_date, paid_date,
  CAST(billed_amount * 100 AS BIGINT) AS billed_amount_cents,
  CAST(allowed_amount * 100 AS BIGINT) AS allowed_amount_cents,
  CAST(paid_amount * 100 AS BIGINT) AS paid_amount_cents,
  CAST(patient_responsibility * 100 AS BIGINT) AS patient_responsibility_cents,
  units, upper(claim_status) AS claim_status, received_at
FROM latest"""

STREAM_CLAIMS_INGEST_SQL = CURRENT_CLAIM_LINES_SQL
CLAIMS_UPSERT_DAILY_SQL = CURRENT_CLAIM_LINES_SQL

# Every month end on its own: the lines as then known, their months' totals, growth from age to age.
PAID_COMPLETION_ESTIMATE_SQL = f"""WITH months AS (
  SELECT i, CAST(DATE '2023-01-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS month FROM range(24) t(i)),
known AS (
  SELECT e.i AS e, service_date, paid_amount, row_number() OVER (
    PARTITION BY e.i, claim_id, line_number ORDER BY received_at DESC NULLS LAST, {CLAIM_RAW_TIE_ORDER}) AS rn
  FROM raw_claims JOIN months e ON received_at < e.month + INTERVAL 1 MONTH
  WHERE claim_id IS NOT NULL AND line_number IS NOT NULL),
cells AS (
  SELECT m.i AS m, e.i - m.i AS k, coalesce(sum(paid_amount), 0) AS c
  FROM months m JOIN months e ON e.i >= m.i
  LEFT JOIN known ON known.e = e.i AND rn = 1 AND date_trunc('month', service_date) = m.month
  GROUP BY m.i, e.i),
growth AS (
  SELECT a.k, CASE WHEN sum(a.c) <= 0 THEN 1 ELSE CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) END AS g
  FROM cells a JOIN cells b ON b.m = a.m AND b.k = a.k + 1 GROUP BY a.k),
totals AS (
  SELECT month, c, coalesce((SELECT product(g) FROM growth WHERE growth.k >= 23 - m.i), 1) AS g
  FROM months m JOIN cells ON cells.m = m.i AND cells.k = 23 - m.i)
SELECT strftime(month, '%Y-%m') AS year_month, CAST(c AS DECIMAL(28,2)) AS paid_to_date, g AS growth_to_come,
  CAST(c AS DOUBLE) * g AS estimated_total FROM totals"""

STREAM_MONTHLY_PAID_SQL = _with(STG_CLAIMS) + """
SELECT strftime(service_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS claim_lines,
  CAST(count(DISTINCT claim_id) AS BIGINT) AS claims,
  CAST(sum(paid_amount_cents) AS BIGINT) AS paid_cents
FROM stg_claims GROUP BY 1"""

# ---------------------------------------------------------------- quality

CHECK_NOT_NULL_SQL = _with(STG_CLAIMS, STG_PATIENTS, STG_PROVIDERS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'pass' ELSE 'warn' END AS status FROM {t}"
    for t, c in [("raw_claims", "claim_id"), ("raw_claims", "line_number"), ("raw_claims", "patient_id"),
                 ("raw_claims", "provider_npi"), ("raw_patients", "patient_id"), ("raw_providers", "npi"),
                 ("ref_icd10_codes", "icd10_code"), ("ref_cpt_codes", "cpt_code"),
                 ("stg_claims", "claim_line_id"), ("stg_claims", "patient_id"),
                 ("stg_claims", "provider_npi"), ("stg_patients", "date_of_birth"),
                 ("stg_providers", "specialty")])

CHECK_UNIQUE_KEYS_SQL = "WITH " + STAR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in [("ref_icd10_codes", "icd10_code"), ("ref_cpt_codes", "cpt_code"),
                 ("stg_claims", "claim_line_id"), ("stg_diagnoses", "diagnosis_code"),
                 ("stg_procedures", "procedure_code"), ("fact_claims", "claim_key"),
                 ("fact_claims", "claim_line_id")])

CHECK_GENDER_VALUES_SQL = _with(STG_PATIENTS) + """
SELECT gender, CAST(count(*) AS BIGINT) AS row_count FROM stg_patients
WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F', 'U') GROUP BY gender"""

CHECK_FACT_RELATIONSHIPS_SQL = "WITH " + STAR_CTES + """
SELECT claim_key, claim_line_id, 'patient_key' AS column_name, patient_key AS key_value
FROM fact_claims WHERE patient_key IS NOT NULL AND patient_key NOT IN (SELECT patient_key FROM dim_patient)
UNION ALL
SELECT claim_key, claim_line_id, 'provider_key', provider_key
FROM fact_claims WHERE provider_key IS NOT NULL AND provider_key NOT IN (SELECT provider_key FROM dim_provider)"""

CHECK_PAID_NONNEGATIVE_SQL = "WITH " + STAR_CTES + """
SELECT claim_key, claim_line_id, paid_amount FROM fact_claims WHERE paid_amount < 0"""

CHECK_CLAIM_AMOUNTS_SQL = "WITH " + STAR_CTES + """
SELECT claim_key, claim_id, line_number, paid_amount, billed_amount,
  'Negative paid amount detected' AS failure_reason FROM fact_claims WHERE paid_amount < 0
UNION ALL
SELECT claim_key, claim_id, line_number, paid_amount, billed_amount,
  'Negative billed amount detected' FROM fact_claims WHERE billed_amount < 0"""

CHECK_NPI_FORMAT_SQL = _with(STG_PROVIDERS, PROVIDER_DETAILS, DIM_PROVIDER_CTE) + """
SELECT npi, provider_full_name, 'Invalid NPI format' AS failure_reason FROM dim_provider
WHERE npi IS NOT NULL AND NOT regexp_full_match(npi, '[0-9]{10}')"""

QUARANTINE_CLAIMS_SQL = """WITH flagged AS (
  SELECT *, claim_id IS NOT NULL AND line_number IS NOT NULL
            AND count(*) OVER (PARTITION BY claim_id, line_number) > 1 AS dup
  FROM raw_claims),
reasons AS (
  SELECT claim_id, line_number, received_at,
    list_sort(list_filter([
      CASE WHEN claim_id IS NULL THEN 'null claim_id' END,
      CASE WHEN line_number IS NULL THEN 'null line_number' END,
      CASE WHEN paid_amount < 0 THEN 'negative paid' END,
      CASE WHEN billed_amount < 0 THEN 'negative billed' END,
      CASE WHEN provider_npi IS NOT NULL AND NOT regexp_full_match(provider_npi, '[0-9]{10}') THEN 'bad npi' END,
      CASE WHEN dup THEN 'duplicate line' END], lambda x: x IS NOT NULL)) AS r
  FROM flagged)
SELECT claim_id, line_number, received_at, array_to_string(r, ', ') AS reasons
FROM reasons WHERE len(r) > 0"""

# ---------------------------------------------------------------- access and loading

MASK_MEMBER_IDS_SQL = _with(STG_PATIENTS) + """
SELECT patient_id, first_name, last_name, date_of_birth, gender, address_line_1, city, state,
  zip_code, plan_type, plan_name,
  CASE WHEN member_id IS NULL THEN NULL ELSE 'XXX-XX-' || right(member_id, 4) END AS member_id,
  coverage_effective_date, coverage_term_date, source_updated_at
FROM stg_patients"""

AUTHORIZED_CLAIMS_SQL = _with(STG_CLAIMS) + """
SELECT claim_line_id, claim_id, patient_id, service_date, paid_amount_cents FROM stg_claims
WHERE patient_id IN (SELECT patient_id FROM authorized_patients WHERE user_id = 'u00001')"""

SEED_RAW_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["raw_claims", "raw_patients", "raw_providers", "ref_icd10_codes", "ref_cpt_codes",
              "authorized_patients"])

NIGHTLY_BUILD_SQL = "WITH " + STAR_CTES + "," + MONTHLY_TOTALS_CTE + """
SELECT 'dim_date' AS table_name, CAST(4017 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_patient', count(*) FROM dim_patient
UNION ALL SELECT 'dim_provider', count(*) FROM dim_provider
UNION ALL SELECT 'dim_diagnosis', count(*) FROM dim_diagnosis
UNION ALL SELECT 'dim_procedure', count(*) FROM dim_procedure
UNION ALL SELECT 'fact_claims', count(*) FROM fact_claims
UNION ALL SELECT 'patient_risk_profile', count(*) FROM dim_patient
UNION ALL SELECT 'provider_quality_metrics', count(*) FROM dim_provider
UNION ALL SELECT 'utilization_summary', count(*) FROM monthly_totals"""

DIM_DATE_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, monthname(d) AS month_name, dayname(d) AS day_name,
  CAST(year(d) AS INTEGER) AS fiscal_year, CAST(quarter(d) AS INTEGER) AS fiscal_quarter,
  dayofweek(d) IN (0, 6) AS is_weekend, d = DATE '2025-01-01' AS is_today,
  strftime(d, '%Y-%m') AS year_month, CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter
FROM (SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d))"""

# ---------------------------------------------------------------- trends

PROVIDER_READMISSIONS_SQL = "WITH " + STAR_CTES + f""",
inpatient AS (SELECT * FROM stg_claims WHERE place_of_service = 21 AND patient_id IS NOT NULL),
stay_starts AS (
  SELECT DISTINCT a.patient_id, a.service_date AS s FROM inpatient a
  WHERE NOT EXISTS (SELECT 1 FROM inpatient b WHERE b.patient_id = a.patient_id AND b.service_date = a.service_date - 1)),
placed AS (
  SELECT i.patient_id, i.provider_npi, i.service_date,
    (SELECT max(s) FROM stay_starts x WHERE x.patient_id = i.patient_id AND x.s <= i.service_date) AS s
  FROM inpatient i),
stays AS (SELECT patient_id, s, max(service_date) AS e FROM placed GROUP BY ALL),
judged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM stays b WHERE b.patient_id = a.patient_id AND b.s > a.e AND b.s <= a.e + 30) AS again
  FROM stays a WHERE e <= DATE '2024-12-01'),
seen AS (SELECT DISTINCT p.provider_npi, j.patient_id, j.s, j.again FROM placed p JOIN judged j ON p.patient_id = j.patient_id AND p.s = j.s)
SELECT d.npi, d.provider_full_name, d.specialty_category, count(*) AS stays,
  CAST(count(*) FILTER (WHERE again) AS BIGINT) AS readmissions,
  {round_div('100 * count(*) FILTER (WHERE again)', 'count(*)', 2)} AS readmission_rate_pct
FROM seen JOIN dim_provider d ON d.npi = seen.provider_npi GROUP BY ALL"""

QUALITY_REPORT_TREND_SQL = """
WITH best AS (
  SELECT site, build_date, test_name, failures FROM test_results
  QUALIFY row_number() OVER (PARTITION BY site, build_date, test_name
    ORDER BY finished_at DESC NULLS LAST, failures DESC NULLS LAST) = 1),
nights AS (SELECT DISTINCT site, build_date FROM test_results),
listed AS (
  SELECT n.site, n.build_date, t.test_name FROM nights n
  JOIN (SELECT site, test_name, min(build_date) AS d FROM test_results GROUP BY ALL) t ON t.site = n.site AND t.d <= n.build_date),
judged AS (
  SELECT l.*, b.failures, CASE WHEN b.failures > 0 THEN 'warn' WHEN b.failures IS NULL THEN 'not run' ELSE 'pass' END AS status
  FROM listed l LEFT JOIN best b USING (site, build_date, test_name)),
passed AS (
  SELECT *, max(CASE WHEN status = 'pass' THEN build_date END) OVER (PARTITION BY site, test_name ORDER BY build_date) AS last_pass FROM judged)
SELECT site, build_date, test_name, failures, status,
  CASE WHEN status = 'warn' THEN min(CASE WHEN status = 'warn' THEN build_date END)
    OVER (PARTITION BY site, test_name, last_pass) END AS failing_since
FROM passed"""
