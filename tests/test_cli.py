"""The command line: single jobs, snapshots and refused runs."""

from __future__ import annotations

import os

from claimsmith.__main__ import jobs, main
from claimsmith.sources.storage import read_table


def test_every_job_is_reachable():
    names = jobs()
    assert {"fact_claims", "patient_snapshot", "quality_report", "nightly_build",
            "stream_claims_ingest", "approx_paid_quantiles_by_procedure"} <= set(names)


def test_job_and_snapshot_commands(spark, sf0001, scratch_dir, capsys):
    assert main(["job", "stg_claims", "--data-dir", sf0001, "--show", "2",
                 "--out", os.path.join(scratch_dir, "stg")]) == 0
    assert read_table(spark, os.path.join(scratch_dir, "stg")).count() > 0
    first = os.path.join(scratch_dir, "h1")
    assert main(["snapshot", "--data-dir", sf0001, "--run-ts", "2024-01-01T00:00:00", "--out", first]) == 0
    second = os.path.join(scratch_dir, "h2")
    assert main(["snapshot", "--data-dir", sf0001, "--run-ts", "2025-01-01T00:00:00", "--history", first,
                 "--out", second]) == 0
    # A run time that is not after the open versions is refused.
    assert main(["snapshot", "--data-dir", sf0001, "--run-ts", "2023-06-01T00:00:00", "--history", second,
                 "--out", os.path.join(scratch_dir, "h3")]) == 2
    assert main(["job", "no_such_job", "--data-dir", sf0001]) == 2
    assert "versions stored" in capsys.readouterr().out
