"""Bronze layer: land each raw export table as a dated Parquet batch with lineage, and set
aside the records whose fields do not fit their header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.operators.parallelism import run_concurrently
from cohortforge.sources.layers import (
    add_lineage,
    date_text,
    export_files,
    number_of_fields,
    observed,
    read_all_batches,
    read_csv_files,
    record_batches,
    write_batch_part,
)
from cohortforge.sources.manifest import Part
from cohortforge.sources.tables import CLINICAL_TABLES, empty_export

LOAD_REPORT_SCHEMA = "table_name string, ingestion_date date, rows bigint, rejected bigint"
REJECTED_RECORDS = "rejected_records"
_TEXT = "_record_text"


def drop_zone_sources(drop_zone: str, tables: Sequence[str] = CLINICAL_TABLES) -> dict[str, str]:
    """The landing directory of each table: ``<drop_zone>/<table>/``."""
    return {table: f"{drop_zone.rstrip('/')}/{table}/" for table in tables}


def ingest_raw(
    spark: SparkSession,
    sources: Mapping[str, str],
    bronze_root: str,
    ingestion_date: str | date | None = None,
    load_times: Mapping[str, datetime] | datetime | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Load each table's landing directory into ``<bronze_root>/<table>/ingestion_date=D/``.

    ``sources`` maps table names to landing directories (see
    :func:`drop_zone_sources`).  Values stay strings, lineage columns are
    added, and each table is one shuffle-free read-and-write whose rows are
    counted while they are written.  ``load_times`` injects the ingestion
    time (one value, or one per table); by default it is the write time.

    Records with more or fewer fields than their header are not guessed at:
    their text goes to the batch's ``rejected_records`` (see
    :func:`read_rejected_records`) and all others load.  All tables of the
    batch take effect together, after the last one is written.

    Set ``split_files`` for exports of few large files: each is then read by many tasks.

    A table whose directory is empty or absent gets a batch without rows; if
    no table has a file, ``FileNotFoundError`` is raised and nothing written.
    Returns one row per table: table_name, ingestion_date, rows, rejected.
    """
    day = date_text(ingestion_date)
    files = {table: export_files(spark, source) for table, source in sources.items()}
    if not any(files.values()):
        raise FileNotFoundError(f"no export files for {day} in {', '.join(sources.values())}")

    def load(table: str, source: str):
        def run() -> tuple[Part, Part | None]:
            when = load_times.get(table) if isinstance(load_times, Mapping) else load_times
            if not files[table]:
                return write(add_lineage(empty_export(spark, table), source, when), table), None
            records = read_csv_files(spark, files[table], malformed=_TEXT, split_files=split_files)
            checked, seen = observed(records, f"records-{table}", damaged=F.count(_TEXT))
            sound = checked.where(F.col(_TEXT).isNull()).drop(_TEXT)
            batch = write(add_lineage(sound, source, when), table)
            return batch, write(_rejected(records, table), REJECTED_RECORDS) if seen.get["damaged"] else None

        return run

    def write(rows: DataFrame, table: str) -> Part:
        return write_batch_part(rows, bronze_root, table, day)

    written = run_concurrently({table: load(table, source) for table, source in sources.items()})
    rejected = [damaged for _batch, damaged in written.values() if damaged]
    schema = rejected[0].schema if rejected else _rejected(empty_export(spark, "notes").withColumn(_TEXT, F.lit("")), "notes").schema
    together = Part(REJECTED_RECORDS, day, tuple(piece for part in rejected for piece in part.pieces), schema)
    record_batches(spark, bronze_root, [*(batch for batch, _damaged in written.values()), together])
    report = [
        (table, date.fromisoformat(day), batch.rows, damaged.rows if damaged else 0) for table, (batch, damaged) in written.items()
    ]
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def _rejected(records: DataFrame, table: str) -> DataFrame:
    """The damaged records of a table, with what could be read of their values."""
    values = F.array(*(F.col(f"`{name}`") for name in records.columns if name != _TEXT))
    return records.where(F.col(_TEXT).isNotNull()).select(
        F.lit(table).alias("table_name"), number_of_fields(F.col(_TEXT)).alias("fields"), F.col(_TEXT).alias("record"), values.alias("values_read")
    )


def read_rejected_records(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The records that loads set aside: table_name, fields (how many the record has), record
    (its text as in the file), values_read (in header order) and ingestion_date."""
    return read_all_batches(spark, bronze_root, REJECTED_RECORDS)
