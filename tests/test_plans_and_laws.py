"""Plan shape and algebraic laws of the operators over the export tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortforge.operators import approx, codes, quality
from cohortforge.plans import jobs
from cohortforge.sources.tables import ClinicalTables, read_table
from conftest import export_root

ROOT = "sf0.01"


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return ClinicalTables.load(spark, export_root(ROOT))


def test_flagship_runs_no_python(spark):
    plan = physical_plan(jobs.build_training_set(spark, export_root(ROOT)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan


def test_flagship_shuffles_note_text_once(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = physical_plan(jobs.build_training_set(spark, export_root(ROOT)))
    finally:
        spark.conf.set(threshold, before)
    assert "RoundRobinPartitioning" not in plan
    assert plan.count("Exchange hashpartitioning(__note_visit") == 1


@pytest.mark.parametrize("job", [jobs.normalize_code_values, jobs.normalize_note_values, jobs.parse_visit_date_values])
def test_planning_distinct_values_runs_no_shuffle(spark, job):
    sc = spark.sparkContext
    sc.setJobGroup(job.__name__, "planning")
    try:
        job(spark, export_root(ROOT))
        stages = [sc.statusTracker().getJobInfo(j).stageIds for j in sc.statusTracker().getJobIdsForGroup(job.__name__)]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert all(len(s) == 1 for s in stages)


def test_code_check_is_a_broadcast_semi_join(tables):
    plan = physical_plan(codes.keep_valid_codes(tables.conditions, tables.codes))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_dedup_limits_each_group_before_the_shuffle(tables):
    plan = physical_plan(quality.keep_latest_encounter(tables.encounters))
    assert "WindowGroupLimit" in plan


def test_keep_latest_ignores_input_order(tables):
    a = quality.keep_latest_encounter(tables.encounters)
    b = quality.keep_latest_encounter(tables.encounters.repartition(7, "PATIENT").orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_kept_plus_removed_is_everything(tables):
    n = tables.conditions.count()
    kept = codes.keep_valid_codes(tables.conditions, tables.codes).count()
    removed = codes.count_invalid_codes(tables.conditions, tables.codes).first()["rows"]
    assert kept + removed == n
    assert quality.require_fields(tables.encounters).count() + quality.count_missing_required(
        tables.encounters
    ).first()["rows"] == tables.encounters.count()
    duplicates = quality.count_duplicate_encounters(tables.encounters).first()["rows"]
    latest = quality.keep_latest_encounter(tables.encounters).count()
    assert quality.require_fields(tables.encounters).count() - latest == duplicates


def test_split_depends_only_on_the_key(spark, tables):
    full = jobs.assign_split_values(spark, export_root(ROOT))
    subset = tables.encounters.where(F.col("Id").isNotNull()).select("Id").distinct().sample(0.3, seed=5)
    from cohortforge.operators.split import assign_split

    part = assign_split(subset.repartition(5), "Id")
    assert part.exceptAll(full).count() == 0


def test_deduped_training_set_key_is_unique(spark):
    gold = jobs.build_training_set_deduped(spark, export_root(ROOT))
    assert gold.count() == gold.select("encounter_id", "clinical_note").distinct().count()


def test_split_by_patient_keeps_patients_together(spark):
    gold = jobs.split_by_patient(spark, export_root(ROOT))
    assert gold.groupBy("patient_id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0


def _ranks(values, v):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below, at_or_below


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_quantiles_are_within_bounds(spark, scale):
    gold = jobs.build_training_set(spark, export_root(scale)).cache()
    ages = {}
    lengths = {}
    for r in gold.select("split", "patient_age", F.char_length("clinical_note").alias("L")).collect():
        if r["patient_age"] is not None:
            ages.setdefault(r["split"], []).append(r["patient_age"])
        lengths.setdefault(r["split"], []).append(r["L"])
    for table, values, col in (
        (approx.approx_age_quantiles_per_split(gold), ages, "age"),
        (approx.approx_note_length_quantiles(gold), lengths, "chars"),
    ):
        for r in table.collect():
            vals = values[r["split"]]
            n = len(vals)
            below, at_or_below = _ranks(vals, r[col])
            assert r[col] in vals
            assert below <= (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n


def test_approximate_distinct_counts_are_within_five_percent(spark):
    gold = jobs.build_training_set(spark, export_root(ROOT))
    exact = {
        r["split"]: r
        for r in gold.groupBy("split").agg(
            F.count_distinct("patient_id").alias("p"), F.count_distinct("encounter_id").alias("e")
        ).collect()
    }
    for r in approx.approx_distinct_per_split(gold).collect():
        assert abs(r["patients_estimate"] - exact[r["split"]]["p"]) <= 0.05 * exact[r["split"]]["p"]
        assert abs(r["encounters_estimate"] - exact[r["split"]]["e"]) <= 0.05 * exact[r["split"]]["e"]


def test_code_list_defects_are_unmatchable_or_repeated(spark):
    listed = read_table(spark, export_root("odd"), "icd10_codes")
    defects = codes.code_list_defects(listed).collect()
    assert defects and all(r["listed"] > 1 or not r["matchable"] for r in defects)
