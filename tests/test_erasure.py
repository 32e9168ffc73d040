"""Erasing patients leaves what a new build without their rows gives."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cohortforge.functions.hashing import hash_bucket
from cohortforge.plans.erasure import erase_patients
from cohortforge.plans.gold import training_set
from cohortforge.plans.run import StorageLayout
from cohortforge.plans.silver import read_silver, write_silver
from cohortforge.sources import layers
from cohortforge.sources.manifest import superseded_folders
from cohortforge.sources.tables import CLINICAL_TABLES, read_table
from conftest import export_root

DAY = "2024-03-31"


def _rows(df) -> list[str]:
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_erased_layers_equal_a_new_build(spark):
    layout = StorageLayout(f"{tempfile.mkdtemp(prefix='run-')}/store")
    tables = {name: read_table(spark, export_root("sf0.001"), name) for name in CLINICAL_TABLES}
    codes = read_table(spark, export_root("sf0.001"), "icd10_codes").select("code")
    # a diagnosis of every patient is moved under one other visit
    visit = tables["notes"].join(tables["encounters"], F.col("Id") == F.col("encounter_id")).where(hash_bucket(F.col("PATIENT")) > 50).select(F.min("Id")).first()[0]
    moved = tables["conditions"].where("CODE is not null").dropDuplicates(["PATIENT"]).withColumn("ENCOUNTER", F.lit(visit))
    tables["conditions"] = tables["conditions"].union(moved)
    for name, df in tables.items():
        for day, which in (("2024-01-07", F.col("ingestion_date") <= "2024-01-07"), (DAY, F.col("ingestion_date") > "2024-01-07")):
            layers.write_bronze_batch(df.where(which), layout.bronze, name, day)
    write_silver(spark, layout.bronze, layout.silver, DAY, codes)
    layers.write_gold_version(training_set(read_silver(spark, layout.silver, DAY)), layout.gold, DAY)
    patients = tables["patients"].where(hash_bucket(F.col("Id")) < 10)

    report = {(r.layer, r.table_name): (r.rows_removed, r.rows_left) for r in erase_patients(spark, layout, patients).collect()}
    assert len(report) == 11 and all(removed > 0 for removed, _left in report.values())
    assert report["bronze", "notes"][1] == layers.read_all_batches(spark, layout.bronze, "notes").count()
    gone = patients.select(F.col("Id").alias("PATIENT"))
    for name in ("encounters", "conditions", "procedures"):
        assert layers.read_all_batches(spark, layout.bronze, name).join(gone, "PATIENT", "left_semi").isEmpty()

    anew = f"{layout.root}/anew"
    write_silver(spark, layout.bronze, anew, DAY, codes)
    for (name, got), (_name, want) in zip(read_silver(spark, layout.silver, DAY).items(), read_silver(spark, anew, DAY).items(), strict=True):
        assert _rows(got) == _rows(want), name
    assert _rows(layers.read_gold_version(spark, layout.gold, DAY)) == _rows(training_set(read_silver(spark, anew, DAY)))
    assert all(superseded_folders(spark, root) for root in (layout.bronze, layout.silver, layout.gold))
    again = erase_patients(spark, layout, patients).collect()
    assert {(r.layer, r.table_name): (r.rows_removed, r.rows_left) for r in again} == {x: (0, left) for x, (_removed, left) in report.items()}
    assert write_silver(spark, layout.bronze, layout.silver, DAY, codes) == write_silver(spark, layout.bronze, f"{anew}/2", DAY, codes)
