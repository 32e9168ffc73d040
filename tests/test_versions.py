"""Training-set versions share rows, and each still equals a build from its whole snapshot."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cohortforge.functions.hashing import hash_bucket
from cohortforge.plans.erasure import erase_patients
from cohortforge.plans.gold import training_set
from cohortforge.plans.run import StorageLayout
from cohortforge.plans.silver import read_silver, write_silver
from cohortforge.plans.versions import write_training_set
from cohortforge.sources import catalog, layers
from cohortforge.sources.manifest import current_parts
from cohortforge.sources.tables import CLINICAL_TABLES, read_table
from conftest import export_root


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_later_versions_add_changed_visits_only(spark):
    layout = StorageLayout(f"{tempfile.mkdtemp(prefix='run-')}/store")
    tables = {name: read_table(spark, export_root("sf0.001"), name) for name in CLINICAL_TABLES}
    codes = read_table(spark, export_root("sf0.001"), "icd10_codes").select("code")
    loads = {"2024-01-07": F.col("ingestion_date") <= "2024-01-07", "2024-02-11": F.col("ingestion_date").between("2024-01-08", "2024-02-11"), "2024-03-31": F.col("ingestion_date") > "2024-02-11"}
    for day, which in loads.items():
        for name, df in tables.items():
            layers.write_bronze_batch(df.where(which), layout.bronze, name, day)
        write_silver(spark, layout.bronze, layout.silver, day, codes)
        counts = write_training_set(spark, layout.silver, layout.gold, day)
        want = training_set(read_silver(spark, layout.silver, day))
        got = layers.read_gold_version(spark, layout.gold, day)
        assert _rows(got) == _rows(want)
        assert {split: n for split, n in counts.items() if n} == {r[0]: r[1] for r in want.groupBy("split").count().collect()}
    versions = {part.key: part for part in current_parts(spark, layout.gold)}
    assert [len(versions[day].pieces) for day in loads] == [1, 2, 3]
    assert all(part.rows == sum(part.counts.values()) for part in versions.values())

    for _twice in range(2):
        catalog.register_gold(spark, layout.gold, "shared_versions_test")
    seen = catalog.partition_rows(spark, "gold", "shared_versions_test.training_set", "version", "split").collect()
    assert {r["partition"]: r["rows"] for r in seen} == {f"version={day}/split={split}": n for day, x in versions.items() for split, n in x.counts.items() if n}

    # another split is not shared, and a version made again is that of its own snapshot
    write_training_set(spark, layout.silver, layout.gold, "2024-02-11", 0.5, 0.2)
    assert _rows(layers.read_gold_version(spark, layout.gold, "2024-02-11")) == _rows(training_set(read_silver(spark, layout.silver, "2024-02-11"), 0.5, 0.2))
    erase_patients(spark, layout, tables["patients"].where(hash_bucket(F.col("Id")) < 30))
    for part in current_parts(spark, layout.gold):
        ratios = (0.5, 0.2) if part.key == "2024-02-11" else (0.70, 0.15)
        assert len(part.pieces) == 1
        assert _rows(layers.read_gold_version(spark, layout.gold, part.key)) == _rows(training_set(read_silver(spark, layout.silver, part.key), *ratios))


def test_unchanged_folders_of_other_tools_are_cleaned_once(spark):
    layout = StorageLayout(f"{tempfile.mkdtemp(prefix='run-')}/store")
    codes = spark.createDataFrame([("A",)], "code string")
    for name in CLINICAL_TABLES:
        rows = read_table(spark, export_root("sf0.001"), name).where("ingestion_date = '2024-01-07'").drop("ingestion_date")
        rows.write.parquet(f"{layout.bronze}/{name}/ingestion_date=2024-01-07")
    notes = lambda day: next(x.pieces for x in current_parts(spark, layout.silver, "notes") if x.key == day)
    for day in ("2024-01-07", "2024-01-14"):
        write_silver(spark, layout.bronze, layout.silver, day, codes)
        write_training_set(spark, layout.silver, layout.gold, day)
    first, second = (layers.read_gold_version(spark, layout.gold, day) for day in ("2024-01-07", "2024-01-14"))
    assert _rows(first) == _rows(second) and len(current_parts(spark, layout.gold)[1].pieces) == 2
    assert notes("2024-01-07") == notes("2024-01-14")
    rows = read_table(spark, export_root("sf0.001"), "notes").limit(1).drop("ingestion_date")
    rows.write.mode("append").parquet(f"{layout.bronze}/notes/ingestion_date=2024-01-07")
    assert write_silver(spark, layout.bronze, layout.silver, "2024-01-21", codes).rows["notes"] == sum(x.rows for x in notes("2024-01-14")) + 1
