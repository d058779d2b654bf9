"""Declared schemas of the six raw inputs.

Every column is nullable so that the quality checks can see bad rows, and
nothing is inferred: ids, codes and ZIPs stay strings with their leading
zeros and spaces, money stays exact decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D = T.StringType(), T.IntegerType(), T.DateType()
_MONEY = T.DecimalType(12, 2)
_RVU = T.DecimalType(10, 4)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_CLAIMS = _schema(
    ("claim_id", _S), ("line_number", _I), ("patient_id", _S), ("provider_npi", _S),
    ("diagnosis_code", _S), ("procedure_code", _S), ("service_date", _D), ("paid_date", _D),
    ("place_of_service", _I), ("billed_amount", _MONEY), ("allowed_amount", _MONEY),
    ("paid_amount", _MONEY), ("patient_responsibility", _MONEY), ("units", _I),
    ("claim_status", _S), ("received_at", _TS),
)

RAW_PATIENTS = _schema(
    ("patient_id", _S), ("first_name", _S), ("last_name", _S), ("date_of_birth", _D),
    ("gender", _S), ("address_line_1", _S), ("city", _S), ("state", _S), ("zip_code", _S),
    ("plan_type", _S), ("plan_name", _S), ("member_id", _S), ("effective_date", _D),
    ("term_date", _D), ("updated_at", _D),
)

RAW_PROVIDERS = _schema(
    ("npi", _S), ("provider_first_name", _S), ("provider_last_name", _S), ("credential", _S),
    ("specialty", _S), ("practice_name", _S), ("address_line_1", _S), ("city", _S),
    ("state", _S), ("zip_code", _S), ("phone", _S), ("accepting_new_patients", _S),
    ("updated_at", _D),
)

REF_ICD10_CODES = _schema(
    ("icd10_code", _S), ("description", _S), ("category", _S), ("chapter", _S),
    ("is_chronic", _S),
)

REF_CPT_CODES = _schema(
    ("cpt_code", _S), ("description", _S), ("category", _S), ("is_surgical", _S),
    ("rvu_work", _RVU), ("rvu_facility", _RVU), ("rvu_malpractice", _RVU),
)

AUTHORIZED_PATIENTS = _schema(
    ("user_id", _S), ("patient_id", _S), ("granted_at", _TS),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "raw_claims": RAW_CLAIMS,
    "raw_patients": RAW_PATIENTS,
    "raw_providers": RAW_PROVIDERS,
    "ref_icd10_codes": REF_ICD10_CODES,
    "ref_cpt_codes": REF_CPT_CODES,
    "authorized_patients": AUTHORIZED_PATIENTS,
}
