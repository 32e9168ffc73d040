"""Writing and reading the storage layers: idempotent reruns, untouched neighbours,
no stale gold splits, and a failed stage leaving later layers unwritten."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from cohortforge.plans import silver
from cohortforge.plans.bronze import ingest_raw, read_rejected_records
from cohortforge.plans.gold import GOLD_SCHEMA
from cohortforge.plans.ledger import batches_read
from cohortforge.plans.run import StorageLayout, run_all_layers, run_layer
from cohortforge.plans.silver import read_silver
from cohortforge.sources import catalog, layers
from cohortforge.sources.manifest import current_parts, superseded_folders
from cohortforge.sources.tables import CLINICAL_TABLES, read_table
from cohortforge.streaming import upsert
from cohortforge.streaming.files import ingest_new_files
from conftest import export_root


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_rewriting_a_batch_replaces_only_that_date(spark):
    root = f"{fresh_dir()}/bronze"
    df = spark.createDataFrame([("a",), ("b",)], "Id string")
    layers.write_bronze_batch(df, root, "t", "2024-01-07")
    layers.write_bronze_batch(df.limit(1), root, "t", "2024-01-14")
    assert layers.write_bronze_batch(df.where("Id = 'b'"), root, "t", "2024-01-07") == 1
    counts = {r["ingestion_date"]: r["count"] for r in layers.read_all_batches(spark, root, "t").groupBy("ingestion_date").count().collect()}
    assert counts == {date(2024, 1, 7): 1, date(2024, 1, 14): 1}


def test_gold_rewrite_leaves_no_stale_split_and_empty_version_reads(spark):
    root = f"{fresh_dir()}/gold"
    rows = [("e1", "p", 1, "v", "o", "n", None, None, "train"), ("e2", "p", 1, "v", "o", "n", None, None, "test")]
    gold = spark.createDataFrame(rows, GOLD_SCHEMA)
    assert layers.write_gold_version(gold, root, "v1") == {"train": 1, "val": 0, "test": 1}
    layers.write_gold_version(gold.where("split = 'train'"), root, "v1")
    assert [tuple(r) for r in layers.read_gold_version(spark, root, "v1").collect()] == rows[:1]
    with pytest.raises(Exception, match="stopped"):
        layers.write_gold_version(gold.withColumn("clinical_note", F.raise_error(F.lit("stopped")).cast("string")), root, "v1")
    assert [tuple(r) for r in layers.read_gold_version(spark, root, "v1").collect()] == rows[:1]
    layers.write_gold_version(gold.where("false"), root, "v2")
    assert layers.read_gold_version(spark, root, "v2").count() == 0


def test_a_split_has_few_files_of_even_size(spark):
    root = f"{fresh_dir()}/gold"
    note = F.concat(*(F.sha2(F.concat(F.col("id"), F.lit(f"-{i}")), 256) for i in range(40)))
    split = F.when(F.col("id") % 10 < 7, "train").otherwise("test")
    rows = spark.range(0, 6000, 1, 40).select(note.alias("clinical_note"), split.alias("split"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    layers.write_gold_version(rows, root, "v")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [f.removeprefix("file:") for f in layers.read_gold_version(spark, root, "v").inputFiles()]
    train = [os.path.getsize(f) for f in files if "split=train" in f]
    assert 2 <= len(train) <= 20 and len(files) < 30 and max(train) < 4 * sum(train) / len(train)


def test_failed_batch_rewrite_keeps_the_batch(spark):
    root = f"{fresh_dir()}/bronze"
    df = spark.createDataFrame([("a",), ("b",)], "Id string")
    layers.write_bronze_batch(df, root, "t", "2024-01-07")
    with pytest.raises(Exception, match="stopped"):
        layers.write_bronze_batch(df.select(F.raise_error(F.lit("stopped")).cast("string").alias("Id")), root, "t", "2024-01-07")
    assert layers.read_all_batches(spark, root, "t").count() == 2
    assert superseded_folders(spark, root) == []


def test_dated_folders_of_other_tools_are_batches(spark):
    root = f"{fresh_dir()}/bronze"
    df = spark.createDataFrame([("a",), ("b",)], "Id string")
    for day in ("2024-01-07", "2024-01-14"):
        df.write.parquet(f"{root}/t/ingestion_date={day}")
    assert layers.read_all_batches(spark, root, "t").count() == 4
    layers.write_bronze_batch(df.limit(1).withColumn("more", F.lit("x")), root, "t", "2024-01-14")
    layers.write_bronze_batch(df.limit(1), root, "t", "2024-01-21")
    got = layers.read_all_batches(spark, root, "t")
    assert got.columns == ["Id", "more", "ingestion_date"]
    assert sorted((str(r.ingestion_date), r.more) for r in got.collect()) == [("2024-01-07", None)] * 2 + [("2024-01-14", "x"), ("2024-01-21", None)]


def test_csv_values_read_back_exactly(spark):
    # made-up values for the test: padded, quoted, multi-line and NULL-looking text
    path = f"{fresh_dir()}/drop"
    values = [("007", " x ", "NULL", "line1\r\nline2 \"quoted\""), (None, " ", "\t", "")]
    spark.createDataFrame(values, "a string, b string, c string, d string").write.options(
        header="true", quoteAll="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
    back = {tuple(r) for r in layers.read_raw_csv(spark, path).collect()}
    assert back == {("007", " x ", "NULL", "line1\r\nline2 \"quoted\""), (None, " ", "\t", None)}


def _drop_zone(spark, root_dir: str, scale: str = "sf0.001") -> dict:
    sources = {}
    for t in ("encounters", "patients", "conditions", "procedures", "notes"):
        df = read_table(spark, export_root(scale), t)
        cols = [c for c in df.columns if c not in ("_ingestion_timestamp", "_source_path", "ingestion_date")]
        path = f"{root_dir}/drop-zone/{t}"
        df.select(*cols).write.options(
            header="true", quoteAll="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
        ).csv(path)
        sources[t] = path + "/"
    codes = f"{root_dir}/codes"
    read_table(spark, export_root(scale), "icd10_codes").write.option("header", "true").csv(codes)
    return {"sources": sources, "codes": codes}


def _write_csv(path: str, name: str, text: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{name}", "w") as f:
        f.write(text)
    return path


def test_columns_are_read_by_name(spark):
    drop = f"{fresh_dir()}/encounters"
    _write_csv(drop, "a.csv", "Id,START\n1,2020\n")
    _write_csv(drop, "b.csv", "Id,START,REASONCODE\n2,2021,x\n")
    _write_csv(drop, "c 1.csv", "START,Id\n2022,3\n")
    want = {("1", "2020", None), ("2", "2021", "x"), ("3", "2022", None)}
    assert {tuple(r) for r in layers.read_raw_csv(spark, drop).select("Id", "START", "REASONCODE").collect()} == want
    work = fresh_dir()
    for _again in range(2):
        query = ingest_new_files(spark, drop, f"{work}/bronze", f"{work}/checkpoint", max_files_per_trigger=2)
        query.awaitTermination()
        assert query.exception() is None
    stored = spark.read.option("mergeSchema", "true").parquet(f"{work}/bronze").select("Id", "START", "REASONCODE")
    assert sorted(map(str, stored.collect())) == sorted(map(str, layers.read_raw_csv(spark, drop).select(*stored.columns).collect()))


def test_large_new_files_load_the_same_rows(spark):
    drop = f"{fresh_dir()}/notes"
    # made-up notes for the test, some of which span lines
    _write_csv(drop, "large.csv", "encounter_id,note_text\n" + "".join(f'{i},"line {i}\nsays ""yes"""\n' for i in range(200)))
    _write_csv(drop, "small.csv", "note_text,encounter_id\nshort,a\n")
    work = fresh_dir()
    query = ingest_new_files(spark, drop, f"{work}/bronze", f"{work}/checkpoint", large_file=1000)
    query.awaitTermination()
    assert query.exception() is None
    stored = spark.read.parquet(f"{work}/bronze").select("encounter_id", "note_text")
    assert sorted(map(tuple, stored.collect())) == sorted([("a", "short"), *((str(i), f'line {i}\nsays "yes"') for i in range(200))])


def test_tables_without_files_load_no_rows(spark):
    work = fresh_dir()
    zone = _drop_zone(spark, work)
    os.makedirs(f"{work}/empty")
    zone["sources"] |= {"patients": f"{work}/empty/", "procedures": f"{work}/absent/"}
    layout = StorageLayout(f"{work}/store")
    audit = {(r["stage"], r["item"]): r["rows"] for r in run_all_layers(spark, zone["sources"], layout, "2024-01-07", zone["codes"]).collect()}
    assert audit["bronze", "patients"] == audit["bronze", "procedures"] == 0
    assert audit["bronze", "notes"] > 0 and audit["gold", "total"] > 0
    with pytest.raises(FileNotFoundError):
        ingest_raw(spark, {"notes": f"{work}/absent/"}, layout.bronze, "2024-01-14")


def test_one_layer_runs_by_itself(spark):
    work = fresh_dir()
    zone = _drop_zone(spark, work)
    layout = StorageLayout(f"{work}/store")
    run_all_layers(spark, zone["sources"], layout, "2024-01-07", zone["codes"])
    before = current_parts(spark, layout.silver)
    assert run_layer(spark, "gold", layout, "2024-01-07").rows["total"] > 0
    assert current_parts(spark, layout.silver) == before
    for table in ("encounters", "patients", "conditions", "procedures"):
        layers.write_bronze_batch(layers.read_all_batches(spark, layout.bronze, table), layout.bronze, table, "2024-01-10")
    with pytest.raises(FileNotFoundError, match="notes"):
        run_layer(spark, "silver", layout, "2024-01-10", code_list_csv=zone["codes"])
    for layer in ("bronze", "silver", "gold"):
        with pytest.raises(Exception):
            run_layer(spark, layer, layout, "2024-01-14", {"notes": f"{work}/absent"}, zone["codes"])


def test_failed_rewrite_keeps_the_snapshot(spark):
    root = f"{fresh_dir()}/silver"
    df = spark.createDataFrame([("a",), ("b",)], "Id string")
    layers.write_silver_snapshot({"encounters": df, "notes": df}, root, "2024-03-01")
    failing = df.select(F.raise_error(F.lit("stopped")).cast("string").alias("Id"))
    for day in ("2024-03-01", "2024-03-08"):
        with pytest.raises(Exception, match="stopped"):
            layers.write_silver_snapshot({"encounters": df.limit(1), "notes": failing}, root, day)
    assert [layers.read_silver_snapshot(spark, root, "2024-03-01", x).count() for x in ("encounters", "notes")] == [2, 2]
    with pytest.raises(FileNotFoundError):
        layers.read_silver_snapshot(spark, root, "2024-03-08", "encounters")


def test_damaged_records_are_set_aside_with_their_text(spark):
    # made-up exports with records that lack a field or have one too many
    work = fresh_dir()
    _write_csv(f"{work}/notes", "a.csv", 'encounter_id,note_text\n1,"two\nlines"\n2\n3,x,LOST\n"4","a ""b"", c\nd","e"\n5,\n')
    _write_csv(f"{work}/notes", "b.csv", "note_text,encounter_id,more\nx,6,y\nx,7\n")
    _write_csv(f"{work}/patients", "a.csv", "Id,ZIP\n1,007\n")
    sources = {name: f"{work}/{name}" for name in ("notes", "patients", "procedures")}
    report = ingest_raw(spark, sources, f"{work}/bronze", "2024-01-07").collect()
    assert sorted((r.table_name, r.rows, r.rejected) for r in report) == [("notes", 3, 4), ("patients", 1, 0), ("procedures", 0, 0)]
    kept = layers.read_all_batches(spark, f"{work}/bronze", "notes").select("encounter_id", "note_text", "more")
    assert sorted(map(tuple, kept.collect())) == [("1", "two\nlines", None), ("5", None, None), ("6", "x", "y")]
    rejected = read_rejected_records(spark, f"{work}/bronze").collect()
    want = [(1, "2"), (2, "x,7"), (3, '"4","a ""b"", c\nd","e"'), (3, "3,x,LOST")]
    assert sorted((r.fields, r.record) for r in rejected) == want and {r.table_name for r in rejected} == {"notes"}
    ingest_raw(spark, {"patients": f"{work}/patients"}, f"{work}/bronze", "2024-01-07")
    assert read_rejected_records(spark, f"{work}/bronze").count() == 0


def _silver_rows(spark, layout: StorageLayout, day: str) -> list:
    tables = read_silver(spark, layout.silver, day).items()
    return [sorted(map(str, table.select(*sorted(table.columns)).collect())) for _name, table in tables]


def test_snapshots_clean_new_batches_only_and_equal_full_ones(spark, monkeypatch):
    work = fresh_dir()
    tables = {name: read_table(spark, export_root("sf0.001"), name) for name in CLINICAL_TABLES}
    codes = read_table(spark, export_root("sf0.001"), "icd10_codes").select("code")
    layout, anew = StorageLayout(f"{work}/a"), StorageLayout(f"{work}/b")

    def load(day: str, at: StorageLayout, source: str | None = None) -> None:
        for name, df in tables.items():
            rows = df.where(F.col("ingestion_date") == (source or day))
            layers.write_bronze_batch(rows if name != "encounters" or day > "2024-02" else rows.drop("REASONCODE"), at.bronze, name, day)

    cleaned: list[int] = []
    monkeypatch.setattr(silver, "clean_notes", lambda notes, f=silver.clean_notes: (cleaned.append(notes.count()), f(notes))[1])
    days = ["2024-01-07", "2023-12-31", "2024-02-11"]
    for day in days:
        load(day, layout)
        run = silver.write_silver(spark, layout.bronze, layout.silver, day, codes)
    notes = {day: tables["notes"].where(F.col("ingestion_date") == day).count() for day in days}
    assert cleaned == [n for n in notes.values() if n]
    silver.write_silver(spark, layout.bronze, layout.silver, "2024-03-01", codes)
    assert cleaned == [n for n in notes.values() if n]
    for day in days:
        load(day, anew)
    assert silver.write_silver(spark, anew.bronze, anew.silver, "2024-02-11", codes) == run
    assert _silver_rows(spark, layout, "2024-02-11") == _silver_rows(spark, anew, "2024-02-11") == _silver_rows(spark, layout, "2024-03-01")
    # a batch loaded again and a shorter code list
    fewer = codes.where("code > 'K'")
    for at in (layout, anew):
        load("2024-01-07", at, "2024-01-14")
    again = silver.write_silver(spark, layout.bronze, layout.silver, "2024-03-08", fewer)
    assert silver.write_silver(spark, anew.bronze, f"{work}/c/silver", "2024-03-08", fewer) == again
    assert _silver_rows(spark, layout, "2024-03-08") == _silver_rows(spark, StorageLayout(f"{work}/c"), "2024-03-08")


def test_stopped_run_goes_on_after_its_last_complete_layer(spark, monkeypatch):
    work = fresh_dir()
    zone = _drop_zone(spark, work)
    layout = StorageLayout(f"{work}/store")
    run = lambda **more: run_all_layers(spark, zone["sources"], layout, "2024-01-07", zone["codes"], **more).collect()
    with monkeypatch.context() as patch:
        patch.setattr(silver, "clean_notes", lambda notes: notes.withColumn("note_text", F.raise_error(F.lit("stopped")).cast("string")))
        with pytest.raises(Exception, match="stopped"):
            run()
    bronze = current_parts(spark, layout.bronze)
    resumed = run(resume=True)
    assert current_parts(spark, layout.bronze) == bronze
    starts = {(r.layer, str(r.batch_date)): r.starts for r in batches_read(spark, layout.root).collect()}
    assert starts == {("bronze", "2024-01-07"): 1, ("silver", "2024-01-07"): 2, ("gold", "2024-01-07"): 1}
    assert sorted(run(resume=True)) == sorted(run()) == sorted(resumed)


def test_every_gold_version_is_registered(spark):
    root = f"{fresh_dir()}/gold"
    gold = spark.createDataFrame([("e1", "p", 1, "v", "o", "n", None, None, "train")], GOLD_SCHEMA)
    for version in ("2024-03-01", "2024-03-08"):
        layers.write_gold_version(gold, root, version)
        catalog.register_gold(spark, root, "gold_versions_test")
    seen = catalog.partition_rows(spark, "gold", "gold_versions_test.training_set", "version", "split").collect()
    assert {(r["partition"], r["rows"]) for r in seen} == {("version=2024-03-01/split=train", 1), ("version=2024-03-08/split=train", 1)}


def test_ingest_counts_rows_and_stamps_lineage(spark):
    work = fresh_dir()
    zone = _drop_zone(spark, work)
    when = datetime(2024, 1, 7, 2, 0, tzinfo=timezone.utc)
    report = {r["table_name"]: r["rows"] for r in ingest_raw(spark, zone["sources"], f"{work}/bronze", "2024-01-07", when).collect()}
    assert report["encounters"] == read_table(spark, export_root("sf0.001"), "encounters").count()
    batch = layers.read_all_batches(spark, f"{work}/bronze", "notes")
    assert batch.select("_source_path").distinct().collect()[0][0] == zone["sources"]["notes"]
    assert batch.select(F.max("_ingestion_timestamp")).first()[0] == batch.select(F.min("_ingestion_timestamp")).first()[0]


def test_run_is_idempotent_and_stops_at_the_first_failure(spark):
    work = fresh_dir()
    zone = _drop_zone(spark, work)
    layout = StorageLayout(f"{work}/store")
    first = sorted(tuple(r) for r in run_all_layers(spark, zone["sources"], layout, "2024-01-07", zone["codes"]).collect())
    again = sorted(tuple(r) for r in run_all_layers(spark, zone["sources"], layout, "2024-01-07", zone["codes"]).collect())
    assert first == again
    with pytest.raises(ValueError):
        run_all_layers(spark, zone["sources"], layout, "2024-01-14", zone["codes"], 0.9, 0.2)
    dates = lambda root: {part.key for part in current_parts(spark, root)}
    assert dates(layout.bronze) == {"2024-01-07"}
    with pytest.raises(Exception):
        run_all_layers(spark, zone["sources"], layout, "2024-01-21", f"{work}/no-such-code-list")
    assert dates(layout.bronze) == {"2024-01-07", "2024-01-21"}
    assert dates(layout.silver) == dates(layout.gold) == {"2024-01-07"}


def test_registration_shows_new_partitions_and_is_repeatable(spark):
    work = fresh_dir()
    df = spark.createDataFrame([("a",), ("b",)], "Id string")
    layers.write_bronze_batch(df, f"{work}/bronze", "encounters", "2024-01-07")
    catalog.register_bronze(spark, f"{work}/bronze", "bronze_reg_test", tables=["encounters"])
    layers.write_bronze_batch(
        df.withColumn("REASONCODE", F.lit("x")), f"{work}/bronze", "encounters", "2024-01-14"
    )
    catalog.register_bronze(spark, f"{work}/bronze", "bronze_reg_test", tables=["encounters"])
    catalog.register_bronze(spark, f"{work}/bronze", "bronze_reg_test", tables=["encounters"])
    seen = spark.sql("SELECT ingestion_date, count(*) AS n, count(REASONCODE) AS r FROM bronze_reg_test.encounters GROUP BY 1")
    assert {(r[0], r[1], r[2]) for r in seen.collect()} == {(date(2024, 1, 7), 2, 0), (date(2024, 1, 14), 2, 2)}
    changes = catalog.schema_changes(spark, f"{work}/bronze", "encounters").collect()
    assert [(r["column_name"], r["change"], r["ingestion_date"]) for r in changes] == [("REASONCODE", "added", date(2024, 1, 14))]


def test_upsert_reapplied_load_changes_nothing(spark):
    root = f"{fresh_dir()}/silver/encounters"
    t1, t2 = datetime(2024, 1, 7, tzinfo=timezone.utc), datetime(2024, 1, 14, tzinfo=timezone.utc)
    schema = "Id string, PATIENT string, START string, ENCOUNTER_CLASS string, _ingestion_timestamp timestamp"
    load1 = spark.createDataFrame([("e1", "p", "2020", "a", t1), ("e2", "p", "2020", "a", t1)], schema)
    load2 = spark.createDataFrame([("e1", "p", "2020", "b", t2), ("e2", None, "2020", "c", t2)], schema)
    upsert.upsert_latest(spark, root, load1)
    upsert.upsert_latest(spark, root, load2)
    after = sorted(tuple(r) for r in upsert.read_current(spark, root).collect())
    upsert.upsert_latest(spark, root, load2)
    assert sorted(tuple(r) for r in upsert.read_current(spark, root).collect()) == after
    assert [r[3] for r in after] == ["b", "a"]


def test_registration_follows_replaced_data(spark):
    work = fresh_dir()
    df = spark.createDataFrame([("a",), ("b",)], "Id string")
    for rows in (df, df.limit(1)):
        layers.write_silver_snapshot({"encounters": rows}, f"{work}/silver", "2024-03-01")
        # a write that stopped before it was recorded
        layers.write_part(df, f"{work}/silver", "encounters", "2024-03-08", layers.WHOLE_TABLE)
        catalog.register_silver(spark, f"{work}/silver", "silver_partial_test", tables=["encounters"])
        seen = spark.sql("SELECT processing_date, count(*) FROM silver_partial_test.encounters GROUP BY 1").collect()
        assert [(str(r[0]), r[1]) for r in seen] == [("2024-03-01", rows.count())]
