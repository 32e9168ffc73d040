"""Streaming and incremental jobs equal their batch counterparts, across restarts.

Rows arrive as Parquet files in rounds; every round is one run of the query
from its checkpoint, so each later round is a restart.
"""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import functions as F

from cohortforge.operators.quality import keep_latest_encounter
from cohortforge.plans.gold import build_training_set
from cohortforge.plans.silver import silver_audit_counts
from cohortforge.sources.tables import CLINICAL_TABLES, ClinicalTables
from cohortforge.streaming import audit, latest, notes, training, upsert
from conftest import export_root


def rounds_of(df, n=3):
    days = sorted(r[0] for r in df.select("ingestion_date").distinct().collect())
    size = -(-len(days) // n)
    return [days[i : i + size] for i in range(0, len(days), size)]


def release(df, days, path):
    df.where(F.col("ingestion_date").isin(days)).repartition("ingestion_date").write.parquet(
        f"{path}/round-{min(days).isoformat()}"
    )


def stream_of(spark, schema, path):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "2").parquet(path)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streamed_dedup_notes_and_audit_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="run-")
    t = ClinicalTables.load(spark, export_root("odd"))
    for days in rounds_of(t.encounters):
        release(t.encounters, days, f"{work}/in/encounters")
        finish(latest.stream_latest_encounters(stream_of(spark, t.encounters.schema, f"{work}/in/encounters"), f"{work}/latest", f"{work}/ck/latest"))
    same(latest.read_latest(spark, f"{work}/latest").select(*t.encounters.columns), keep_latest_encounter(t.encounters))

    for days in rounds_of(t.notes):
        release(t.notes, days, f"{work}/in/notes")
        finish(notes.stream_clean_notes(stream_of(spark, t.notes.schema, f"{work}/in/notes"), f"{work}/notes", f"{work}/ck/notes"))
    from cohortforge.plans.silver import clean_notes

    same(spark.read.parquet(f"{work}/notes").select(*t.notes.columns), clean_notes(t.notes))

    for days in rounds_of(t.conditions):
        release(t.conditions, days, f"{work}/in/conditions")
        finish(
            audit.stream_silver_audit(
                stream_of(spark, t.encounters.schema, f"{work}/in/encounters"),
                stream_of(spark, t.conditions.schema, f"{work}/in/conditions"),
                t.codes, f"{work}/audit", f"{work}/ck/audit",
            )
        )
    got = {r["metric"]: r["rows"] for r in audit.read_audit(spark, f"{work}/audit").collect()}
    want = {r["metric"]: r["rows"] for r in silver_audit_counts(t.encounters, t.conditions, t.codes).collect()}
    assert got["missing_required"] == want["missing_required"]
    assert got["invalid_codes"] == want["invalid_codes"]
    assert got["rows_in_conditions"] == t.conditions.count()


def test_streamed_training_rows_equal_batch_build(spark):
    work = tempfile.mkdtemp(prefix="run-")
    t = ClinicalTables.load(spark, export_root("sf0.001"))
    rounds = {name: rounds_of(t.table(name)) for name in CLINICAL_TABLES}
    for name in CLINICAL_TABLES:
        os.makedirs(f"{work}/in/{name}", exist_ok=True)
    # visits arrive one round after their notes and diagnoses, so rows of one
    # visit meet across micro-batches in any order
    for r in range(4):
        for name in CLINICAL_TABLES:
            k = r - 1 if name == "encounters" else r
            if 0 <= k < len(rounds[name]):
                release(t.table(name), rounds[name][k], f"{work}/in/{name}")
        streams = {name: stream_of(spark, t.table(name).schema, f"{work}/in/{name}") for name in CLINICAL_TABLES}
        finish(training.stream_training_rows(streams, t.codes, f"{work}/gold", f"{work}/ck"))
    same(training.read_training_rows(spark, f"{work}/gold"), build_training_set(t))


def test_merge_deals_out_only_visits_that_come_in(spark):
    visits = ClinicalTables.load(spark, export_root("sf0.001")).encounters
    times = [r[0] for r in visits.select("_ingestion_timestamp").distinct().orderBy("_ingestion_timestamp").collect()]
    early, late = (visits.where(c) for c in (F.col("_ingestion_timestamp") < times[-1], F.col("_ingestion_timestamp") == times[-1]))
    folder = f"{tempfile.mkdtemp(prefix='run-')}/current"
    keep_latest_encounter(early).write.parquet(folder)
    merged = upsert.merge_latest(spark.read.parquet(folder), late.where("Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL"), ["Id"])
    same(merged, keep_latest_encounter(visits))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    window, untouched = plan.index("Window"), plan.index("LeftAnti")
    assert window < untouched and "Window" not in plan[untouched:]
