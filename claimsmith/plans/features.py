"""Feature tables and reports over the claim-line fact.

Each feature table groups the fact once; entities without activity are kept
by a left join from the dimension and get zeros.  Means and percentages are
exact and rounded half away from zero.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions import columns as C
from claimsmith.operators import aggregates as AG
from claimsmith.functions.calendar import CALENDAR_END, CALENDAR_START
from claimsmith.operators.history import join_point_in_time
from claimsmith.operators.relational import (
    attach_features, broadcast_if_small, percentile_at_least, percentile_at_most,
    percentile_value, period_over_period, sort_report, with_percent_ranks,
)
from claimsmith.plans.star import current_rows, join_current, star_join

MONEY_SUM = "decimal(28,2)"


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def _paid_mean(sum_col: str, count_col: str) -> F.Column:
    return C.exact_mean(F.col(sum_col), 2, F.col(count_col), 6, "decimal(22,6)")


# ---------------------------------------------------------------- patients

RISK_COLUMNS = ["total_claims_12m", "total_claims_6m", "total_paid_12m",
                "chronic_condition_count", "has_multiple_chronic_conditions",
                "is_high_utilizer", "is_high_cost"]


def _risk_counts(as_of: _dt.date | str) -> dict[str, F.Column]:
    """What the distinct counts behind the risk flags count."""
    return {**AG.trailing_claims(as_of, [12, 6]),
            "chronic_condition_count": F.when(F.col("is_chronic_condition"), F.col("diagnosis_code"))}


def _with_risk_flags(df: DataFrame) -> DataFrame:
    flags = C.risk_flags("chronic_condition_count", "total_claims_12m", "total_paid_12m")
    return df.withColumns(flags)


def patient_risk_flags(fact: DataFrame, dim_patient_df: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Trailing 6- and 12-month claims, 12-month spend, chronic code count and
    the three risk flags for every current patient."""
    aggs = fact.groupBy("patient_key").agg(
        *AG.trailing_spend(as_of, [12]),
        *[F.count_distinct(c).alias(name) for name, c in _risk_counts(as_of).items()])
    patients = current_rows(dim_patient_df).select("patient_id", "patient_key")
    out = attach_features(patients, aggs, "patient_key",
                          ["total_claims_12m", "total_claims_6m", "total_paid_12m",
                           "chronic_condition_count"])
    return _with_risk_flags(out).select("patient_id", *RISK_COLUMNS)


def _category_list(values: F.Column) -> F.Column:
    """Distinct values sorted by code point and joined with ', '; NULL when
    there are none.  The set is bounded by the size of the code table."""
    s = F.array_sort(values)
    return F.when(F.size(s) > 0, F.array_join(s, ", "))


def chronic_lists(fact: DataFrame, dim_diagnosis_df: DataFrame) -> DataFrame:
    """Per patient key with chronic lines: the sorted distinct categories of
    their chronic diagnoses.  Only chronic lines are grouped, and the set per
    patient is bounded by the size of the code table."""
    dx = broadcast_if_small(dim_diagnosis_df.where(F.col("is_chronic_condition"))
                            .select("diagnosis_key", "diagnosis_category"))
    return (fact.select("patient_key", "diagnosis_key").join(dx, "diagnosis_key")
            .groupBy("patient_key")
            .agg(_category_list(F.collect_set("diagnosis_category")).alias("chronic_conditions_list")))


def chronic_conditions_by_patient(fact: DataFrame, dim_patient_df: DataFrame,
                                  dim_diagnosis_df: DataFrame) -> DataFrame:
    """For each patient with chronic lines, the sorted distinct chronic
    diagnosis categories as one string."""
    per_patient = chronic_lists(fact, dim_diagnosis_df)
    patients = current_rows(dim_patient_df).select("patient_key", "patient_id")
    return per_patient.join(patients, "patient_key").select("patient_id", "chronic_conditions_list")


PATIENT_PROFILE_COLUMNS = [
    "patient_id", "patient_key", "gender", "state", "zip_code", "plan_type", "total_claims",
    "total_claim_lines", "total_claims_12m", "total_claims_6m", "distinct_visit_days",
    "distinct_providers", "total_paid_all_time", "total_paid_12m", "avg_cost_per_service",
    "max_single_service_cost", "chronic_condition_count", "surgical_procedure_count",
    "chronic_conditions_list", "first_claim_date", "last_claim_date",
    "days_from_first_to_last_claim", "has_multiple_chronic_conditions", "is_high_utilizer",
    "is_high_cost", "feature_generated_at",
]


def patient_risk_profile(fact: DataFrame, dim_patient_df: DataFrame, dim_diagnosis_df: DataFrame,
                         as_of: _dt.date | str, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    """Use, cost and chronic-disease features plus the risk flags for every
    current patient.  Sums and distinct counts are grouped apart, which keeps
    rows narrow; the chronic categories come from a small grouping of the
    chronic lines only."""
    sums = fact.groupBy("patient_key").agg(
        *AG.cost_measures("paid_amount", {"lines": "total_claim_lines", "total": "total_paid_all_time",
                                          "max": "max_single_service_cost",
                                          "first": "first_claim_date", "last": "last_claim_date"}),
        *AG.trailing_spend(as_of, [12]),
        *AG.flag_counts({"surgical_procedure_count": "is_surgical"}),
    ).withColumn("avg_cost_per_service", _paid_mean("_paid_amount_sum", "_paid_amount_n")) \
        .drop("_paid_amount_sum", "_paid_amount_n")
    aggs = AG.join_groups(sums, AG.distinct_per_key(fact, "patient_key", {
        "total_claims": "claim_id", **_risk_counts(as_of),
        "distinct_visit_days": "service_date", "distinct_providers": "provider_key"}), "patient_key")
    patients = current_rows(dim_patient_df).select(
        "patient_id", "patient_key", "gender", "state", "zip_code", "plan_type")
    zero = ["total_claims", "total_claim_lines", "total_claims_12m", "total_claims_6m",
            "distinct_visit_days", "distinct_providers", "total_paid_all_time", "total_paid_12m",
            "avg_cost_per_service", "max_single_service_cost", "chronic_condition_count",
            "surgical_procedure_count"]
    out = attach_features(patients, aggs, "patient_key", zero)
    out = out.join(chronic_lists(fact, dim_diagnosis_df), "patient_key", "left")
    out = _with_risk_flags(out).withColumns({
        "days_from_first_to_last_claim": C.days_between("first_claim_date", "last_claim_date"),
        "feature_generated_at": C.audit_stamp(run_ts),
    })
    return out.select(*PATIENT_PROFILE_COLUMNS)


def _month_start(d: _dt.date | str) -> int:
    """Months since year 0 of a first day of a month."""
    d = d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)
    if d.day != 1:
        raise ValueError(f"{d} is not the first day of a month")
    return d.year * 12 + d.month


def risk_profile_backtest(fact: DataFrame, dim_patient_df: DataFrame,
                          first_as_of: _dt.date | str, last_as_of: _dt.date | str) -> DataFrame:
    """Risk flags recomputed at every month start from ``first_as_of`` to
    ``last_as_of`` using only lines served before each date.

    Each measure is kept as changes: a claim adds one when it enters a trailing
    window and takes one away when it leaves, money likewise, and a chronic code
    adds one for good.  Running totals over a patient's dates then give every
    date's values, so no line or claim is copied to the dates whose window holds it.
    Both dates have to be first days of a month.
    """
    start, end = _month_start(first_as_of), _month_start(last_as_of)
    month = F.year("service_date") * 12 + F.month("service_date")
    lines = (fact.where(F.col("patient_key") != C.unknown_member_key())
             .withColumns({"_month": month, "patient_key": C.packed_text("patient_key")}))
    nothing = {"total_claims_12m": "bigint", "total_claims_6m": "bigint", "total_paid_12m": MONEY_SUM, "chronic_condition_count": "bigint"}

    def change(at: F.Column, **by: F.Column) -> F.Column:
        return F.struct(at.cast("int").alias("_at"), *[by.get(m, F.lit(0)).cast(kind).alias(m) for m, kind in nothing.items()])

    # The months of a claim are few; a window left and entered again at once is one stay.
    claims = lines.where("claim_id is not null").groupBy("patient_key", "claim_id").agg(F.array_sort(F.collect_set("_month")).alias("_months"))

    def stays(months: int, measure: str) -> list[F.Column]:
        entered = lambda m, i: F.greatest(m + 1, F.coalesce(F.get("_months", i - 1), F.lit(0)) + months + 1)
        return [F.transform("_months", lambda m, i: change(entered(m, i), **{measure: F.lit(1)})),
                F.transform("_months", lambda m: change(m + months + 1, **{measure: F.lit(-1)}))]

    paid = lines.groupBy("patient_key", "_month").agg(F.sum("paid_amount").alias("_paid"))
    chronic = (lines.where(F.col("is_chronic_condition") & F.col("diagnosis_code").isNotNull())
               .groupBy("patient_key", "diagnosis_code").agg(F.min("_month").alias("_first")))
    patients = current_rows(dim_patient_df).select("patient_id", C.packed_text("patient_key").alias("patient_key"))
    changes = reduce(DataFrame.unionByName, [
        claims.select("patient_key", F.inline(F.concat(*stays(12, "total_claims_12m"), *stays(6, "total_claims_6m")))),
        paid.select("patient_key", F.inline(F.array(change(F.col("_month") + 1, total_paid_12m=F.col("_paid")),
                                                    change(F.col("_month") + 13, total_paid_12m=-F.col("_paid"))))),
        chronic.select("patient_key", F.inline(F.array(change(F.col("_first") + 1, chronic_condition_count=F.lit(1))))),
        patients.select("patient_key", F.inline(F.transform(F.sequence(F.lit(start), F.lit(end)), lambda at: change(at))))])
    # Changes before the first date count from there on.  They are dealt by patient before they are summed:
    # few share a date, so sums taken first would only fill the memory of the tasks that make the changes.
    every = changes.where(F.col("_at") <= end).withColumn("_at", F.greatest("_at", F.lit(start))).repartition("patient_key")
    # One row per patient and date, so a patient's window is bounded by the calendar.
    so_far = Window.partitionBy("patient_key").orderBy("_at")
    totals = every.groupBy("patient_key", "_at").agg(*[F.sum(m).alias(m) for m in nothing])
    out = totals.select("patient_key", "_at", *[F.sum(m).over(so_far).cast(kind).alias(m) for m, kind in nothing.items()])
    before = F.col("_at") - 1
    out = out.join(patients, "patient_key").select(
        F.make_date(F.floor(before / 12).cast("int"), (before % 12 + 1).cast("int"), F.lit(1)).alias("as_of"), "patient_id", *nothing)
    return _with_risk_flags(out)


# ---------------------------------------------------------------- providers

def provider_measures(fact: DataFrame) -> DataFrame:
    """Per provider key (the unknown key is one group): every measure the
    provider feature table and the percentile ranks need."""
    sums = fact.groupBy("provider_key").agg(
        *AG.cost_measures("paid_amount", {"lines": "total_claim_lines", "total": "total_paid",
                                          "first": "first_service_date", "last": "last_service_date"}),
        _money_sum("billed_amount").alias("total_billed"),
        _money_sum("allowed_amount").alias("total_allowed"),
        F.sum("billed_amount").alias("_billed_sum"), F.count("billed_amount").alias("_billed_n"),
        F.sum("payment_rate_pct").alias("_rate_sum"), F.count("payment_rate_pct").alias("_rate_n"),
        F.sum("days_to_payment").alias("_lag_sum"), F.count("days_to_payment").alias("_lag_n"),
        *AG.flag_counts({"surgical_procedure_count": "is_surgical",
                         "chronic_condition_visits": "is_chronic_condition"}),
    )
    distinct = AG.distinct_per_key(fact, "provider_key", {
        "total_claims": "claim_id", "total_patients_served": "patient_key", "active_days": "service_date",
        "distinct_procedures_offered": "procedure_code", "distinct_conditions_treated": "diagnosis_code"})
    measures = AG.join_groups(sums, distinct, "provider_key")
    return measures.withColumnsRenamed({"_paid_amount_sum": "_paid_sum", "_paid_amount_n": "_paid_n"}).withColumn(
        # Mean paid as a double of exact integer operands: equal means compare
        # equal, which is all the ranking needs.
        "_mean_paid_order",
        (F.col("_paid_sum") * F.lit(100)).cast("double") / (F.col("_paid_n") * F.lit(100)).cast("double"),
    )


RANK_MEASURES = {
    "volume": "total_claims",
    "cost": "_mean_paid_order",
    "reach": "total_patients_served",
}


def rank_providers(measures: DataFrame) -> DataFrame:
    """Percentile ranks of every provider key on volume, mean paid and
    patient reach, and the value tier from the unrounded ranks."""
    ranked = with_percent_ranks(measures, {m: (f"_{name}_less", f"_{name}_n")
                                           for name, m in RANK_MEASURES.items()})
    vol = ("_volume_less", "_volume_n")
    cost = ("_cost_less", "_cost_n")
    tier = (F.when(percentile_at_most(*cost, 33) & percentile_at_least(*vol, 50), F.lit("High Value"))
            .when(percentile_at_least(*cost, 67) & percentile_at_least(*vol, 50), F.lit("High Cost"))
            .when(~percentile_at_least(*vol, 25), F.lit("Low Volume"))
            .otherwise(F.lit("Standard")))
    return ranked.select(
        "*",
        percentile_value(*vol).alias("volume_percentile"),
        percentile_value(*cost).alias("cost_percentile"),
        percentile_value("_reach_less", "_reach_n").alias("patient_reach_percentile"),
        tier.alias("value_tier"),
    )


def provider_percentile_ranks(measures: DataFrame) -> DataFrame:
    return rank_providers(measures).select(
        "provider_key", "volume_percentile", "cost_percentile", "patient_reach_percentile",
        "value_tier")


PROVIDER_METRIC_COLUMNS = [
    "npi", "provider_key", "provider_full_name", "credential", "specialty", "specialty_category",
    "practice_name", "city", "state", "is_accepting_new_patients", "total_claims",
    "total_claim_lines", "total_patients_served", "active_days", "total_billed", "total_allowed",
    "total_paid", "avg_billed_per_service", "avg_cost_per_service", "avg_payment_rate_pct",
    "avg_days_to_payment", "distinct_procedures_offered", "distinct_conditions_treated",
    "surgical_procedure_count", "surgical_rate_pct", "chronic_condition_visits",
    "chronic_care_rate_pct", "volume_percentile", "cost_percentile", "patient_reach_percentile",
    "first_service_date", "last_service_date", "days_since_first_service", "value_tier",
    "feature_generated_at",
]


def provider_quality_metrics(ranked: DataFrame, dim_provider_df: DataFrame,
                             as_of: _dt.date | str, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    """Volume, cost, case mix, percentile ranks and value tier for every
    current provider.  ``ranked`` is :func:`rank_providers` output; ranks are
    taken among all provider keys with claims before joining providers."""
    def mean(s, n, scale):
        return C.exact_mean(F.col(s), scale, F.col(n), 6, "decimal(22,6)")

    def pct_of_lines(c):
        return C.round_ratio(F.col(c) * F.lit(100), F.col("total_claim_lines"), 2, "decimal(18,2)")

    aggs = ranked.select(
        "provider_key", "total_claims", "total_claim_lines", "total_patients_served", "active_days",
        "total_billed", "total_allowed", "total_paid",
        mean("_billed_sum", "_billed_n", 2).alias("avg_billed_per_service"),
        mean("_paid_sum", "_paid_n", 2).alias("avg_cost_per_service"),
        mean("_rate_sum", "_rate_n", 2).alias("avg_payment_rate_pct"),
        mean("_lag_sum", "_lag_n", 0).alias("avg_days_to_payment"),
        "distinct_procedures_offered", "distinct_conditions_treated",
        "surgical_procedure_count", pct_of_lines("surgical_procedure_count").alias("surgical_rate_pct"),
        "chronic_condition_visits", pct_of_lines("chronic_condition_visits").alias("chronic_care_rate_pct"),
        "volume_percentile", "cost_percentile", "patient_reach_percentile",
        "first_service_date", "last_service_date", "value_tier",
    )
    providers = current_rows(dim_provider_df).select(*PROVIDER_METRIC_COLUMNS[:10])
    zero = ["total_claims", "total_claim_lines", "total_patients_served", "active_days",
            "total_billed", "total_allowed", "total_paid", "avg_billed_per_service",
            "avg_cost_per_service", "avg_payment_rate_pct", "avg_days_to_payment",
            "distinct_procedures_offered", "distinct_conditions_treated",
            "surgical_procedure_count", "chronic_condition_visits", "volume_percentile",
            "cost_percentile", "patient_reach_percentile"]
    out = attach_features(providers, aggs, "provider_key", zero)
    out = out.withColumns({
        "value_tier": F.coalesce("value_tier", F.lit("Standard")),
        "days_since_first_service": F.datediff(C.as_date(as_of), F.col("first_service_date")),
        "feature_generated_at": C.audit_stamp(run_ts),
    })
    return out.select(*PROVIDER_METRIC_COLUMNS)


# ---------------------------------------------------------------- monthly utilization

MONTHLY_COLUMNS = [
    "year", "month", "year_month", "specialty_category", "claim_count", "claim_line_count",
    "unique_patients", "active_providers", "total_billed", "total_allowed", "total_paid",
    "total_patient_responsibility", "avg_paid_per_line", "avg_billed_per_line",
    "paid_per_patient", "claims_per_patient", "surgical_count", "chronic_visit_count",
    "surgical_pct", "chronic_pct",
]


def monthly_specialty_totals(fact: DataFrame, dim_provider_df: DataFrame,
                             calendar_start: _dt.date | str = CALENDAR_START,
                             calendar_end: _dt.date | str = CALENDAR_END) -> DataFrame:
    """Claim volume, money and service mix per service month and provider
    specialty category; lines of unknown providers or outside the calendar
    drop out and months without lines are absent."""
    sd = F.col("service_date")
    lines = star_join(fact.where((sd >= C.as_date(calendar_start)) & (sd < C.as_date(calendar_end))),
                      dim_provider_df.select("provider_key", "specialty_category"), "provider_key")
    g = lines.groupBy(F.year(sd).alias("year"), F.month(sd).alias("month"), "specialty_category").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        F.count("claim_line_id").alias("claim_line_count"),
        F.count_distinct("patient_key").alias("unique_patients"),
        F.count_distinct("provider_key").alias("active_providers"),
        _money_sum("billed_amount").alias("total_billed"),
        _money_sum("allowed_amount").alias("total_allowed"),
        _money_sum("paid_amount").alias("total_paid"),
        _money_sum("patient_responsibility").alias("total_patient_responsibility"),
        F.count("paid_amount").alias("_paid_n"),
        F.count("billed_amount").alias("_billed_n"),
        F.count_if(F.col("is_surgical")).alias("surgical_count"),
        F.count_if(F.col("is_chronic_condition")).alias("chronic_visit_count"),
    )
    def pct(c: str) -> F.Column:
        return C.round_ratio(F.col(c) * F.lit(100), F.col("claim_line_count"), 2)

    return g.select(
        "year", "month",
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("year_month"),
        "specialty_category", "claim_count", "claim_line_count", "unique_patients",
        "active_providers", "total_billed", "total_allowed", "total_paid",
        "total_patient_responsibility",
        C.exact_mean(F.col("total_paid"), 2, F.col("_paid_n")).alias("avg_paid_per_line"),
        C.exact_mean(F.col("total_billed"), 2, F.col("_billed_n")).alias("avg_billed_per_line"),
        C.round_ratio(C.unscaled("total_paid", 2), F.col("unique_patients") * F.lit(100), 2)
        .alias("paid_per_patient"),
        C.round_ratio(F.col("claim_count"), F.col("unique_patients"), 2).alias("claims_per_patient"),
        "surgical_count", "chronic_visit_count",
        pct("surgical_count").alias("surgical_pct"),
        pct("chronic_visit_count").alias("chronic_pct"),
    )


CHANGE_MEASURES = {
    "claim_count": ("prev_month_claims", "claims_mom_change", "claims_mom_pct"),
    "total_paid": ("prev_month_paid", "paid_mom_change", "paid_mom_pct"),
}
CHANGE_COLUMNS = ["prev_month_claims", "claims_mom_change", "claims_mom_pct",
                  "prev_month_paid", "paid_mom_change", "paid_mom_pct"]


def with_monthly_changes(totals: DataFrame) -> DataFrame:
    """Previous month present, change and percent change of claims and paid
    per specialty category.  Each category holds one row per month, so its
    window is small."""
    return period_over_period(totals, ["specialty_category"], "year_month", CHANGE_MEASURES)


def monthly_specialty_changes(totals: DataFrame) -> DataFrame:
    return with_monthly_changes(totals).select("year_month", "specialty_category", *CHANGE_COLUMNS)


def utilization_summary(totals: DataFrame, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    """Monthly utilization per specialty category with totals, ratios and
    month-over-month changes, ordered by month and category."""
    out = with_monthly_changes(totals)
    return sort_report(out.select(
        C.surrogate_key("year_month", "specialty_category").alias("summary_key"),
        *MONTHLY_COLUMNS, *CHANGE_COLUMNS,
        C.audit_stamp(run_ts).alias("generated_at"),
    ), "year_month", "specialty_category")


# ---------------------------------------------------------------- reports

def paid_by_diagnosis_category(fact: DataFrame, dim_diagnosis_df: DataFrame) -> DataFrame:
    """Claims, total paid and mean paid per line for each diagnosis category,
    largest total first; lines with an unknown diagnosis drop out."""
    lines = star_join(fact, dim_diagnosis_df.select("diagnosis_key", "diagnosis_category"), "diagnosis_key")
    g = lines.groupBy("diagnosis_category").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        _money_sum("paid_amount").alias("total_paid"),
        F.count("paid_amount").alias("_paid_n"),
    )
    out = g.select(
        "diagnosis_category", "claim_count", "total_paid",
        C.exact_mean(F.col("total_paid"), 2, F.col("_paid_n")).alias("avg_paid_per_line"),
    )
    return sort_report(out, F.col("total_paid").desc_nulls_last(), F.col("diagnosis_category").asc_nulls_last())


def provider_cost_efficiency(fact: DataFrame, dim_provider_df: DataFrame) -> DataFrame:
    """Billed, paid and payment rate per provider name and specialty for
    current providers; providers sharing both are merged."""
    providers = dim_provider_df.select(
        "provider_key", F.col("provider_full_name").alias("provider_name"), "specialty", "is_current")
    g = join_current(fact, providers, "provider_key").groupBy("provider_name", "specialty").agg(
        F.count_distinct("claim_id").alias("total_claims"),
        _money_sum("billed_amount").alias("total_billed"),
        _money_sum("paid_amount").alias("total_paid"),
    )
    out = g.select(
        "provider_name", "specialty", "total_claims", "total_billed", "total_paid",
        C.safe_ratio(F.col("total_paid"), 2, F.col("total_billed"), 2, factor=100)
        .alias("payment_rate_pct"),
    )
    return sort_report(out, F.col("total_paid").desc_nulls_last(), "provider_name", "specialty")


def denied_claims_by_procedure(claims: DataFrame) -> DataFrame:
    """Claim lines, denied lines, denial rate and denied billed dollars per
    procedure code and service month, from staged claim lines, ordered by
    month and code.  A line is denied when its status, trimmed and
    upper-cased, is DENIED (staging upper-cases but keeps padding); lines
    without a procedure code or service date form their own groups.  One
    grouped aggregate whose counts and sums are taken map-side, so a code
    holding most of the lines is reduced before the shuffle."""
    denied = C.normalize_code("claim_status") == F.lit("DENIED")
    g = claims.groupBy(
        F.date_format("service_date", "yyyy-MM").alias("year_month"), "procedure_code",
    ).agg(
        F.count(F.lit(1)).alias("claim_line_count"),
        F.count_if(denied).alias("denied_line_count"),
        F.sum(F.when(denied, F.col("billed_amount_cents"))).alias("_denied_billed_cents"),
    )
    return sort_report(g.select(
        "year_month", "procedure_code", "claim_line_count", "denied_line_count",
        C.round_ratio(F.col("denied_line_count") * F.lit(100), F.col("claim_line_count"), 2)
        .alias("denial_rate_pct"),
        (F.coalesce("_denied_billed_cents", F.lit(0)).cast("decimal(38,0)") / F.lit(100))
        .cast(MONEY_SUM).alias("denied_billed_amount"),
    ), F.col("year_month").asc_nulls_last(), F.col("procedure_code").asc_nulls_last())


def payment_lag_by_plan_month(claims: DataFrame, patient_history: DataFrame) -> DataFrame:
    """Days from service to payment per service month and the plan type the
    patient had on the service date: paid lines, mean lag (exact, 2 places) and the median and 90th
    percentile lag by nearest rank (the smallest lag whose running line count
    reaches that share of the group).  Lines without a paid date drop out;
    lines without a known plan on that date form the NULL plan group.

    Lines are first counted per (month, plan, lag) with map-side partial
    counts, so no group's lines are ever gathered: the running counts are a
    window over one group's distinct lag values, which the range of payment
    delays bounds, not the number of lines."""
    lag = C.days_between("service_date", "paid_date")
    paid = claims.where(lag.isNotNull()).select("patient_id", "service_date", "paid_date")
    per_lag = (join_point_in_time(paid, patient_history, "patient_id", "patient_id",
                                  C.midnight("service_date"), ["plan_type"])
               .groupBy(F.date_format("service_date", "yyyy-MM").alias("year_month"), "plan_type",
                        lag.alias("days_to_payment"))
               .agg(F.count(F.lit(1)).alias("_lines")))
    group = Window.partitionBy("year_month", "plan_type")
    running = per_lag.select(
        "year_month", "plan_type", "days_to_payment", "_lines",
        F.sum("_lines").over(group.orderBy("days_to_payment")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum("_lines").over(group).alias("_total"),
    )

    def nearest_rank(share_num: int, share_den: int) -> F.Column:
        reached = F.col("_upto") * F.lit(share_den) >= F.col("_total") * F.lit(share_num)
        return F.min(F.when(reached, F.col("days_to_payment")))

    g = running.groupBy("year_month", "plan_type").agg(
        F.max("_total").alias("paid_line_count"),
        F.sum(F.col("_lines") * F.col("days_to_payment")).alias("_lag_days"),
        nearest_rank(1, 2).alias("median_days_to_payment"),
        nearest_rank(9, 10).alias("p90_days_to_payment"),
    )
    return sort_report(g.select(
        "year_month", "plan_type", "paid_line_count",
        C.round_ratio(F.col("_lag_days"), F.col("paid_line_count"), 2).alias("avg_days_to_payment"),
        "median_days_to_payment", "p90_days_to_payment",
    ), F.col("year_month").asc_nulls_last(), F.col("plan_type").asc_nulls_last())
