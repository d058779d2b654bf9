"""Approximate reports: distinct patients per month, paid quantiles per
procedure and provider percentile ranks estimated from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators import approx as A
from claimsmith.plans import features as FT
from claimsmith.plans.build import ClaimsBuild


def approx_distinct_patients_by_month(claims: DataFrame) -> DataFrame:
    """Exact line count and estimated distinct patients per service month."""
    return claims.groupBy(F.date_format("service_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("claim_lines"),
        A.approx_distinct("patient_id").cast("double").alias("approx_unique_patients"))


def approx_paid_quantiles_by_procedure(claims: DataFrame) -> DataFrame:
    """Line count and approximate median and 90th percentile of paid cents
    per procedure code (each a value present in the group)."""
    lines = claims.where(F.col("procedure_code").isNotNull() & F.col("paid_amount_cents").isNotNull())
    q = A.approx_quantiles("paid_amount_cents", [0.5, 0.9])
    return lines.groupBy("procedure_code").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q")) \
        .select("procedure_code", "line_count",
                F.col("_q")[0].alias("p50_paid_cents"), F.col("_q")[1].alias("p90_paid_cents"))


def approx_provider_volume_percentiles(measures: DataFrame) -> DataFrame:
    """Estimated volume and cost percentile ranks of every provider key with
    claims (the unknown key included)."""
    ranked = A.approx_percent_ranks(measures, {"total_claims": "approx_volume_percentile",
                                               "_mean_paid_order": "approx_cost_percentile"})
    return ranked.select("provider_key", "total_claims", "approx_volume_percentile",
                         "approx_cost_percentile")


def run_approx_distinct_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_patients_by_month(ClaimsBuild(spark, data_dir).stg_claims)


def run_approx_paid_quantiles_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_paid_quantiles_by_procedure(ClaimsBuild(spark, data_dir).stg_claims)


def run_approx_provider_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ClaimsBuild(spark, data_dir)
    return approx_provider_volume_percentiles(FT.provider_measures(b.fact_claims()))
