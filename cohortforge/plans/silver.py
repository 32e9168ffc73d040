"""Silver layer: validate, deduplicate and clean the exported tables.

Encounters keep the latest valid version of each visit, conditions keep rows
whose normalised code is listed, notes get their text cleaned in place (no
row is dropped), and patients and procedures pass through unchanged.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions.text import normalize_note
from cohortforge.operators.codes import count_invalid_codes, keep_valid_codes
from cohortforge.operators.parallelism import FEW_KEYS, run_concurrently
from cohortforge.operators.quality import (
    ENCOUNTER_REQUIRED,
    all_present,
    keep_latest,
    keep_latest_encounter,
    require_fields,
)
from cohortforge.sources.layers import (
    STORED,
    WHOLE_TABLE,
    bronze_parts,
    date_text,
    observed,
    read_batches,
    write_part,
)
from cohortforge.sources.manifest import Part, Piece, current_parts, join_path, new_stamp, read_parts, record
from cohortforge.sources.tables import CLINICAL_TABLES, LOAD_DATE_COLUMN, ClinicalTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverTables:
    """The five cleaned tables of one silver snapshot."""

    encounters: DataFrame
    patients: DataFrame
    conditions: DataFrame
    procedures: DataFrame
    notes: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in CLINICAL_TABLES]


def clean_notes(notes: DataFrame) -> DataFrame:
    """Replace ``note_text`` by its cleaned form, keeping every row and column."""
    return notes.withColumn("note_text", normalize_note(F.col("note_text")))


def clean_tables(tables: ClinicalTables) -> SilverTables:
    """The silver form of all loads of the exported tables (lazy, nothing is run)."""
    return SilverTables(
        encounters=keep_latest_encounter(tables.encounters),
        patients=tables.patients,
        conditions=keep_valid_codes(tables.conditions, tables.codes),
        procedures=tables.procedures,
        notes=clean_notes(tables.notes),
    )


def silver_audit_counts(encounters: DataFrame, conditions: DataFrame, codes: DataFrame) -> DataFrame:
    """What silver removes: rows missing required fields, duplicate visits, invalid codes."""
    valid = all_present(ENCOUNTER_REQUIRED)
    visits = encounters.agg(
        F.count_if(~valid).alias("missing_required"),
        (F.count_if(valid) - F.count_distinct(F.when(valid, F.col("Id")))).alias("duplicates"),
    ).unpivot([], ["missing_required", "duplicates"], "metric", "rows")
    invalid = count_invalid_codes(conditions, codes).select(F.lit("invalid_codes").alias("metric"), "rows")
    return visits.unionByName(invalid)


@dataclass(frozen=True)
class SilverRun:
    """What one silver run wrote and removed, over all loads."""

    rows: dict[str, int]
    missing_required: int
    duplicates: int
    invalid_codes: int

    def audit(self) -> list[tuple[str, int]]:
        return [
            ("missing_required", self.missing_required),
            ("duplicates", self.duplicates),
            ("invalid_codes", self.invalid_codes),
        ]


def _rules(codes: DataFrame) -> dict[str, str]:
    """For each table that is cleaned batch by batch, a digest of its rules. Batches cleaned by
    other rules (another code list, or another version of the note cleaning) are cleaned again."""
    listed = codes.agg(F.count("code"), F.sum(F.xxhash64("code").cast("decimal(38, 0)"))).first()
    note_rule = hashlib.md5(str(normalize_note(F.col("note_text"))).encode()).hexdigest()
    return {"patients": "", "procedures": "", "conditions": f"{listed[0]}/{listed[1]}", "notes": note_rule}


def _origins(spark: SparkSession, bronze_root: str, batches: Iterable[Part]) -> dict[str, str]:
    """A name for each folder of the batches as it is now. Folders that other tools write may
    change in place, so their names tell which files they hold, of what size and time."""
    folders = [batch.pieces[0].folder for batch in batches if batch.rows]
    names = {folder: folder for folder in folders}
    if plain := [join_path(bronze_root, folder) for folder in folders if "/write=" not in folder]:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(plain)
        digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)"))
        found = files.groupBy(F.regexp_extract("path", "([^/]+/[^/]+)/[^/]+$", 1)).agg(digest).collect()
        names |= {folder: f"{folder}#{state}" for folder, state in found}
    return names


def _cleaned_batches(
    spark: SparkSession, bronze_root: str, silver_root: str, table: str, batches: list[Part], origins: Mapping[str, str], rule: str, codes: DataFrame, known: dict[str, Piece]
) -> tuple[Piece, ...]:
    """The silver rows of each batch. Only batches that no snapshot has cleaned yet are read."""
    source = {batch.key: f"{origins[batch.pieces[0].folder]} {rule}" for batch in batches if batch.rows}
    new = [batch for batch in batches if batch.rows and source[batch.key] not in known]
    found = {key: known[name] for key, name in source.items() if name in known}
    if new:
        rows = read_batches(spark, bronze_root, new)
        if table == "conditions":
            rows = keep_valid_codes(rows, codes)
        elif table == "notes":
            rows = clean_notes(rows)
        folder = f"{table}/write={new_stamp()}"
        counts = {batch.key: F.count_if(F.col(LOAD_DATE_COLUMN) == F.lit(batch.key).cast("date")) for batch in new}
        counted, seen = observed(rows, f"silver-{table}", **counts)
        counted.withColumn("batch", F.col(LOAD_DATE_COLUMN)).write.options(**STORED).partitionBy("batch").parquet(join_path(silver_root, folder))
        found |= {day: Piece(f"{folder}/batch={day}", int(n), source[day]) for day, n in seen.get.items()}
    return tuple(found[day] for day in sorted(found))


def _latest_visits(spark: SparkSession, bronze_root: str, silver_root: str, day: str, batches: list[Part], origins: Mapping[str, str], snapshots: list[Part]) -> Part:
    """The latest valid version of each visit, from the fullest earlier snapshot of batches that
    are all still in effect and from the batches that it lacks."""
    present = {origins[batch.pieces[0].folder]: batch for batch in batches if batch.rows}
    covered = lambda snapshot: set((snapshot.pieces[0].source or "").split())
    earlier = max((x for x in snapshots if x.rows and covered(x) and covered(x) <= set(present)), key=lambda x: len(covered(x)), default=None)
    new = [batch for name, batch in present.items() if earlier is None or name not in covered(earlier)]
    valid = all_present(ENCOUNTER_REQUIRED)
    rows = read_batches(spark, bronze_root, new) if new else read_batches(spark, bronze_root, batches).limit(0)
    seen = rows.agg(F.count_if(valid).alias("valid"), F.count_if(~valid).alias("missing_required")).first().asDict()
    # Ties between versions are broken by the columns in the order that all batches give.
    columns = read_batches(spark, bronze_root, batches).schema

    def alike(visits: DataFrame) -> DataFrame:
        missing = {column.name: F.lit(None).cast(column.dataType) for column in columns if column.name not in visits.columns}
        return visits.withColumns(missing).select(*columns.names)

    visits = alike(require_fields(rows))
    known = alike(read_parts(spark, silver_root, [earlier])) if earlier else None
    if earlier and sum(batch.rows for batch in new) <= FEW_KEYS:
        # Only visits that the new batches mention are compared; all others are copied as they are.
        again = F.broadcast(rows.select(F.col("Id").alias("_again")))
        versions = visits.union(known.join(again, F.col("Id") == F.col("_again"), "left_semi"))
        visits = keep_latest(versions, ["Id"]).union(known.join(again, F.col("Id") == F.col("_again"), "left_anti"))
    else:
        visits = keep_latest(visits.union(known) if earlier else visits, ["Id"])
    part = write_part(visits, silver_root, "encounters", day, WHOLE_TABLE)
    counts = {name: int(n) + (earlier.counts[name] if earlier else 0) for name, n in seen.items()}
    return replace(part, pieces=(replace(part.pieces[0], source=" ".join(sorted(present))),), counts=counts)


def write_silver(spark: SparkSession, bronze_root: str, silver_root: str, processing_date: str | date, codes: DataFrame) -> SilverRun:
    """Clean all bronze batches into the silver snapshot for ``processing_date``.

    The result is that of cleaning everything anew, but work grows with what is new.
    Notes, diagnoses, procedures and patients are cleaned row by row, so each batch is
    cleaned once and its files are shared by later snapshots. Visits are merged into
    those of an earlier snapshot. A batch that was loaded again is cleaned again. The
    five tables take effect together.
    """
    day = date_text(processing_date)
    batches = bronze_parts(spark, bronze_root, CLINICAL_TABLES)
    if lacking := [name for name, found in batches.items() if not found]:
        raise FileNotFoundError(f"no bronze batch of {', '.join(lacking)} in {bronze_root}")
    before = current_parts(spark, silver_root)
    known = {piece.source: piece for part in before for piece in part.pieces if piece.source}
    rules = _rules(codes)
    origins = _origins(spark, bronze_root, (batch for found in batches.values() for batch in found))
    visits = lambda: _latest_visits(spark, bronze_root, silver_root, day, batches["encounters"], origins, [x for x in before if x.table == "encounters"])

    def clean(table: str, rule: str) -> Part:
        pieces = _cleaned_batches(spark, bronze_root, silver_root, table, batches[table], origins, rule, codes, known)
        return Part(table, day, pieces, read_batches(spark, bronze_root, batches[table]).schema)

    cleaned = run_concurrently({"encounters": visits} | {name: (lambda n=name, r=rule: clean(n, r)) for name, rule in rules.items()})
    record(spark, silver_root, cleaned.values())
    rows = {name: cleaned[name].rows for name in CLINICAL_TABLES}
    counts = cleaned["encounters"].counts
    return SilverRun(
        rows=rows,
        missing_required=counts["missing_required"],
        duplicates=counts["valid"] - rows["encounters"],
        invalid_codes=sum(batch.rows for batch in batches["conditions"]) - rows["conditions"],
    )


def silver_parts(spark: SparkSession, silver_root: str, processing_date: str | date) -> dict[str, Part]:
    """What one silver snapshot consists of, by table."""
    day = date_text(processing_date)
    found = {part.table: part for part in current_parts(spark, silver_root) if part.key == day}
    if lacking := set(CLINICAL_TABLES) - set(found):
        raise FileNotFoundError(f"no silver snapshot of {', '.join(sorted(lacking))} for {day} in {silver_root}")
    return {name: found[name] for name in CLINICAL_TABLES}


def read_silver(spark: SparkSession, silver_root: str, processing_date: str | date) -> SilverTables:
    """The five tables of one silver snapshot."""
    found = silver_parts(spark, silver_root, processing_date)
    return SilverTables(*(read_parts(spark, silver_root, [found[name]]) for name in CLINICAL_TABLES))


def clean_bronze_to_silver(
    spark: SparkSession, bronze_root: str, silver_root: str, processing_date: str | date, codes: DataFrame
) -> tuple[DataFrame, SilverRun]:
    """Validate, deduplicate and clean all bronze batches into one dated snapshot.

    Returns the silver row counts per table (table_name, rows) and the run
    details, including the audit figures.
    """
    run = write_silver(spark, bronze_root, silver_root, processing_date, codes)
    for metric, rows in run.audit():
        log.info("silver %s %s: %d", processing_date, metric, rows)
    counts = spark.createDataFrame(
        [(name, run.rows[name]) for name in CLINICAL_TABLES], "table_name string, rows bigint"
    )
    return counts, run
