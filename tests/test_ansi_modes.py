"""Results do not depend on Spark's ANSI mode (malformed dates never fail a job)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, export_root
from test_jobs_match_sql import CASES

DATE_AND_AGE_JOBS = ("build_training_set", "age_at_visit", "parse_visit_date", "negative_age_visits", "malformed_date_report")


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name", DATE_AND_AGE_JOBS)
def test_same_rows_without_ansi(spark, ansi_off, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, export_root("odd")), duck("odd"), query)
