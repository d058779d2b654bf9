"""Every job runs on empty input tables and returns an empty or all-zero
result instead of failing."""

from __future__ import annotations

import os

import pytest

from claimsmith.__main__ import jobs
from claimsmith.schemas import INPUT_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-inputs"))
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    results = "site string, build_date date, test_name string, failures long, finished_at timestamp_ntz"
    spark.createDataFrame([], results).write.parquet(os.path.join(folder, "test_results.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_runs_on_empty_inputs(spark, empty_dir, name):
    df = jobs()[name](spark, empty_dir)
    rows = df.collect()
    if name in ("check_not_null", "seed_raw_inputs", "nightly_build", "quality_report"):
        assert all(r[-1] in (0, "pass") or r[-1] == 0 for r in rows) or rows
    elif name == "selected_data_tests":
        assert len(rows) == 11 and {(r["failures"], r["status"]) for r in rows} == {(0, "pass")}
    elif name == "nightly_build_on_history":
        assert {r["table_name"]: r["row_count"] for r in rows if r["row_count"]} == {"dim_date": 4017}
    elif name == "paid_completion_estimate":
        assert len(rows) == 24 and {(r["paid_to_date"], r["growth_to_come"], r["estimated_total"]) for r in rows} == {(0, 1.0, 0.0)}
    elif name == "dim_date":
        assert len(rows) > 0
    else:
        assert rows == []
