"""The command line runs a named job and writes its result."""

from __future__ import annotations

import tempfile

from cohortforge.cli import main, named_jobs
from conftest import export_root


def test_every_registered_job_is_reachable():
    assert {"build_training_set", "split_distribution", "note_label_model"} <= set(named_jobs())


def test_job_writes_its_result(spark):
    out = f"{tempfile.mkdtemp(prefix='run-')}/splits"
    assert main(["job", "split_distribution", "--root", export_root("sf0.001"), "--out", out]) == 0
    rows = {r["split"]: r["rows"] for r in spark.read.parquet(out).collect()}
    assert set(rows) <= {"train", "val", "test"} and sum(rows.values()) > 0
