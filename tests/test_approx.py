"""Approximate queries checked against exact brute-force answers over the
whole sf0.01 tables and the odd-row copy."""

from __future__ import annotations

import pytest

from claimsmith.plans import approx_jobs as AJ
from claimsmith.plans import reference_sql as R
from tests.compare import duckdb_rows


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_patients_within_five_percent(spark, data_dir):
    got = {r["year_month"]: r for r in AJ.run_approx_distinct_patients_by_month(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, "WITH" + R.STG_CLAIMS + """
        SELECT strftime(service_date, '%Y-%m'), count(*), count(DISTINCT patient_id)
        FROM stg_claims GROUP BY 1""")
    assert set(got) == {r[0] for r in exact}
    for month, lines, distinct in exact:
        assert got[month]["claim_lines"] == lines
        assert abs(got[month]["approx_unique_patients"] - distinct) <= 0.05 * distinct


def test_paid_quantiles_meet_rank_bounds(spark, data_dir):
    got = {r["procedure_code"]: r for r in AJ.run_approx_paid_quantiles_by_procedure(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, "WITH" + R.STG_CLAIMS + """
        SELECT procedure_code, list(paid_amount_cents) FROM stg_claims
        WHERE procedure_code IS NOT NULL AND paid_amount_cents IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for code, values in rows:
        n = len(values)
        assert got[code]["line_count"] == n
        for q, col in [(0.5, "p50_paid_cents"), (0.9, "p90_paid_cents")]:
            v = got[code][col]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_provider_percentiles_within_one_point(spark, data_dir):
    got = {r["provider_key"]: r for r in AJ.run_approx_provider_volume_percentiles(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, "WITH " + R.STAR_CTES + "," + R.PROVIDER_MEASURES_CTE + """
        SELECT provider_key, total_claims,
          CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE 100.0 * (rank() OVER (ORDER BY total_claims) - 1) / (count(*) OVER () - 1) END,
          CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE 100.0 * (rank() OVER (ORDER BY avg_paid NULLS LAST) - 1) / (count(*) OVER () - 1) END
        FROM provider_measures""")
    assert set(got) == {r[0] for r in exact}
    for key, claims, vol, cost in exact:
        r = got[key]
        assert r["total_claims"] == claims
        assert abs(r["approx_volume_percentile"] - vol) <= 1.0
        assert abs(r["approx_cost_percentile"] - cost) <= 1.0
        assert 0.0 <= r["approx_volume_percentile"] <= 100.0
