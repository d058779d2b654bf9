"""Readmissions and data-test trends against their DuckDB SQL."""

from __future__ import annotations

import pytest

from claimsmith.plans import reference_sql as R
from claimsmith.plans import trends as TR
from tests.compare import assert_same_rows

CASES = {
    "provider_readmissions": (TR.run_provider_readmissions, R.PROVIDER_READMISSIONS_SQL),
    "quality_report_trend": (TR.run_quality_report_trend, R.QUALITY_REPORT_TREND_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_same_rows(spark, request, name, folder):
    (run, sql), data_dir = CASES[name], request.getfixturevalue(folder)
    assert_same_rows(run(spark, data_dir), data_dir, sql)
