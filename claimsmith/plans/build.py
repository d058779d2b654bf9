"""The claims build: staged views, dimensions, the stored fact and the
feature tables, for one input folder and one pair of as-of date and run time.

``ClaimsBuild`` composes the DataFrame functions of :mod:`staging`,
:mod:`star` and :mod:`features` lazily; only ``stored_*`` members write.
Each stored table has one lasting place per input folder and is replaced there
in full. A rerun with the same inputs, parameters and code keeps what an
earlier, possibly interrupted, run completed and writes only the rest.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.functions.calendar import CALENDAR_END, CALENDAR_START, dim_date
from claimsmith.plans import features as FT
from claimsmith.plans import staging as ST
from claimsmith.operators.relational import spread
from claimsmith.plans import star as SR
from claimsmith.sources.inputs import Inputs
from claimsmith.sources.storage import made_from, publish_table, table_path

DEFAULT_AS_OF = _dt.date(2025, 1, 1)
# Input row counts by what a build is made from.
_ROW_BOUNDS: dict[str, dict[str, int]] = {}
DEFAULT_RUN_TS = _dt.datetime(2025, 1, 1, 0, 0, 0)


class ClaimsBuild:
    def __init__(self, spark: SparkSession, data_dir: str,
                 as_of: _dt.date | str = DEFAULT_AS_OF,
                 run_ts: _dt.datetime | str = DEFAULT_RUN_TS,
                 calendar_start: _dt.date | str = CALENDAR_START,
                 calendar_end: _dt.date | str = CALENDAR_END):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.run_ts = run_ts
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.inputs = Inputs(spark, data_dir)

    # ------------------------------------------------------------ storage

    @cached_property
    def made_from(self) -> str:
        """What the build's tables are made from; the inputs are listed once per build."""
        return made_from(self.spark, self.data_dir, self.as_of, self.run_ts,
                         self.calendar_start, self.calendar_end)

    def store(self, df: DataFrame, job: str, table: str, *also_from: object) -> DataFrame:
        """Replace a job's table; ``also_from`` names what it is made from besides the build's inputs."""
        identity = "\x1f".join([self.made_from, *map(str, also_from)])
        return publish_table(df, table_path(self.spark, job, self.data_dir, table), identity)

    @cached_property
    def row_bounds(self) -> dict[str, int]:
        """Upper bounds on the staged dimensions' row counts: each is staged
        from one input and never has more rows.  Counting a Parquet scan reads
        only file footers, and the counts are kept for as long as the input
        files stay the same."""
        key = self.made_from
        if key not in _ROW_BOUNDS:
            counts = (self.inputs.raw_patients.select(F.lit("patients").alias("t"))
                      .unionByName(self.inputs.raw_providers.select(F.lit("providers").alias("t")))
                      .unionByName(self.inputs.ref_icd10_codes.select(F.lit("diagnoses").alias("t")))
                      .unionByName(self.inputs.ref_cpt_codes.select(F.lit("procedures").alias("t")))
                      .groupBy("t").count().collect())
            _ROW_BOUNDS[key] = {"patients": 0, "providers": 0, "diagnoses": 0, "procedures": 0,
                                **{r["t"]: r["count"] for r in counts}}
        return _ROW_BOUNDS[key]

    # ------------------------------------------------------------ staging

    @cached_property
    def stg_claims(self) -> DataFrame:
        return ST.stg_claims(spread(self.inputs.raw_claims))

    @cached_property
    def stg_patients(self) -> DataFrame:
        return ST.stg_patients(self.inputs.raw_patients)

    @cached_property
    def stg_providers(self) -> DataFrame:
        return ST.stg_providers(self.inputs.raw_providers)

    @cached_property
    def stg_diagnoses(self) -> DataFrame:
        return ST.stg_diagnoses(self.inputs.ref_icd10_codes)

    @cached_property
    def stg_procedures(self) -> DataFrame:
        return ST.stg_procedures(self.inputs.ref_cpt_codes)

    @cached_property
    def patient_demographics(self) -> DataFrame:
        return ST.patient_demographics(self.stg_patients, self.as_of)

    @cached_property
    def provider_details(self) -> DataFrame:
        return ST.provider_details(self.stg_providers)

    # ------------------------------------------------------------ dimensions

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, self.calendar_start, self.calendar_end, self.as_of)

    @cached_property
    def dim_diagnosis(self) -> DataFrame:
        return SR.dim_diagnosis(self.stg_diagnoses)

    @cached_property
    def dim_procedure(self) -> DataFrame:
        return SR.dim_procedure(self.stg_procedures)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return SR.dim_patient(self.stg_patients)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return SR.dim_provider(self.provider_details)

    # ------------------------------------------------------------ fact

    @cached_property
    def claims_enriched(self) -> DataFrame:
        return SR.claims_enriched(self.stg_claims, self.stg_diagnoses, self.stg_procedures,
                                  self.row_bounds)

    def fact_claims(self, dim_patient: DataFrame | None = None,
                    dim_provider: DataFrame | None = None) -> DataFrame:
        return SR.fact_claims(self.stg_claims,
                              self.dim_patient if dim_patient is None else dim_patient,
                              self.dim_provider if dim_provider is None else dim_provider,
                              self.dim_procedure, self.dim_diagnosis, self.run_ts,
                              self.calendar_start, self.calendar_end, self.row_bounds)

    @cached_property
    def stored_fact(self) -> DataFrame:
        """The fact, stored in full and read back, so the feature tables share
        one computation of the star join."""
        return self.store(self.fact_claims(), "fact_claims", "fact_claims")

    # ------------------------------------------------------------ features

    @cached_property
    def provider_measures(self) -> DataFrame:
        # Ranked three times and joined back: stored once, read back.
        return self.store(FT.provider_measures(self.stored_fact), "fact_claims", "provider_measures")

    @cached_property
    def ranked_providers(self) -> DataFrame:
        return FT.rank_providers(self.provider_measures)

    @cached_property
    def monthly_totals(self) -> DataFrame:
        return FT.monthly_specialty_totals(self.stored_fact, self.dim_provider,
                                           self.calendar_start, self.calendar_end)

    def patient_risk_profile(self) -> DataFrame:
        return FT.patient_risk_profile(self.stored_fact, self.dim_patient, self.dim_diagnosis,
                                       self.as_of, self.run_ts)

    def provider_quality_metrics(self) -> DataFrame:
        return FT.provider_quality_metrics(self.ranked_providers, self.dim_provider,
                                           self.as_of, self.run_ts)

    def utilization_summary(self) -> DataFrame:
        return FT.utilization_summary(self.monthly_totals, self.run_ts)


# -------------------------------------------------------------------- jobs
# Each job takes the session and the folder holding the raw input tables.

def run_stg_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).stg_claims


def run_stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).stg_patients


def run_stg_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).stg_providers


def run_stg_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).stg_diagnoses


def run_stg_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).stg_procedures


def run_patient_demographics(spark: SparkSession, data_dir: str,
                             as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return ClaimsBuild(spark, data_dir, as_of=as_of).patient_demographics


def run_provider_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).provider_details


def run_patient_age_bands_detailed(spark: SparkSession, data_dir: str,
                                   as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    b = ClaimsBuild(spark, data_dir, as_of=as_of)
    return ST.patient_age_bands_detailed(b.stg_patients, as_of)


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).dim_date


def run_dim_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).dim_diagnosis


def run_dim_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).dim_procedure


def run_dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).dim_patient


def run_dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).dim_provider


def run_claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClaimsBuild(spark, data_dir).claims_enriched


def run_fact_claims(spark: SparkSession, data_dir: str,
                    run_ts: _dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """The claim-line fact, stored in full and returned as stored."""
    return ClaimsBuild(spark, data_dir, run_ts=run_ts).stored_fact


def run_patient_risk_flags(spark: SparkSession, data_dir: str,
                           as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    b = ClaimsBuild(spark, data_dir, as_of=as_of)
    return FT.patient_risk_flags(b.fact_claims(), b.dim_patient, as_of)


def run_chronic_conditions_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ClaimsBuild(spark, data_dir)
    return FT.chronic_conditions_by_patient(b.fact_claims(), b.dim_patient, b.dim_diagnosis)


def run_patient_risk_profile(spark: SparkSession, data_dir: str,
                             as_of: _dt.date | str = DEFAULT_AS_OF,
                             run_ts: _dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Patient feature table, stored in full and returned as stored."""
    b = ClaimsBuild(spark, data_dir, as_of=as_of, run_ts=run_ts)
    return b.store(b.patient_risk_profile(), "features", "patient_risk_profile")


def run_provider_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ClaimsBuild(spark, data_dir)
    return FT.provider_percentile_ranks(b.provider_measures)


def run_provider_quality_metrics(spark: SparkSession, data_dir: str,
                                 as_of: _dt.date | str = DEFAULT_AS_OF,
                                 run_ts: _dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Provider feature table, stored in full and returned as stored."""
    b = ClaimsBuild(spark, data_dir, as_of=as_of, run_ts=run_ts)
    return b.store(b.provider_quality_metrics(), "features", "provider_quality_metrics")


def run_monthly_specialty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ClaimsBuild(spark, data_dir)
    return FT.monthly_specialty_totals(b.fact_claims(), b.dim_provider)


def run_monthly_specialty_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ClaimsBuild(spark, data_dir)
    return FT.monthly_specialty_changes(FT.monthly_specialty_totals(b.fact_claims(), b.dim_provider))


def run_utilization_summary(spark: SparkSession, data_dir: str,
                            run_ts: _dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Monthly utilization feature table, stored in full (ordered by month and
    category) and returned as stored, re-sorted for presentation."""
    b = ClaimsBuild(spark, data_dir, run_ts=run_ts)
    stored = b.store(b.utilization_summary(), "features", "utilization_summary")
    return stored.orderBy("year_month", "specialty_category")


def run_paid_by_diagnosis_category(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ClaimsBuild(spark, data_dir)
    return FT.paid_by_diagnosis_category(b.fact_claims(), b.dim_diagnosis)


def run_denied_claims_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial counts, rates and denied billed dollars per procedure code and
    month; reads staged lines only, so no dimension join is needed."""
    return FT.denied_claims_by_procedure(ClaimsBuild(spark, data_dir).stg_claims)


def run_provider_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ClaimsBuild(spark, data_dir)
    return FT.provider_cost_efficiency(b.fact_claims(), b.dim_provider)


def run_risk_profile_backtest(spark: SparkSession, data_dir: str,
                              first_as_of: _dt.date | str = _dt.date(2023, 7, 1),
                              last_as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    b = ClaimsBuild(spark, data_dir)
    return FT.risk_profile_backtest(b.fact_claims(), b.dim_patient, first_as_of, last_as_of)
