"""Removing patients from all layers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.operators.features import label_sets, procedure_label_sets
from cohortforge.operators.parallelism import FEW_KEYS, if_few
from cohortforge.plans.run import StorageLayout
from cohortforge.plans.silver import read_silver
from cohortforge.sources.layers import GOLD_TABLE, bronze_parts, read_batches, record_batches, version_rows, write_gold_version, write_part
from cohortforge.sources.manifest import Part, Piece, current_parts, read_parts, record
from cohortforge.sources.tables import CLINICAL_TABLES

REPORT = "layer string, table_name string, rows_removed bigint, rows_left bigint"
FOLDERS_AT_ONCE = 8
# The columns by which a table's rows belong to an erased patient or to an erased visit.
PATIENT_KEYS = {"patients": "Id", "encounters": "PATIENT", "conditions": "PATIENT", "procedures": "PATIENT"}
VISIT_KEYS = {"encounters": "Id", "conditions": "ENCOUNTER", "procedures": "ENCOUNTER", "notes": "encounter_id"}


def _rewritten(spark: SparkSession, root: str, parts: Iterable[Part], keep: Callable[[str, DataFrame], DataFrame], at_once: int) -> dict[str, Piece]:
    """For each folder of the parts, the piece that takes its place. Keys alone are read to find
    the folders that hold erased rows; only these are written again."""

    def rewrite(part: Part, piece: Piece) -> Piece:
        rows = keep(part.table, read_parts(spark, root, [replace(part, pieces=(piece,))]))
        if rows.count() == piece.rows:
            return piece
        return write_part(rows, root, part.table, part.key, piece.folder.rsplit("/", 1)[-1]).pieces[0]

    found = {piece.folder: (part, piece) for part in parts for piece in part.pieces}
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return dict(zip(found, pool.map(lambda x: rewrite(*x), found.values()), strict=True))


def _snapshot(part: Part, cleaned: dict[str, Piece], batches: dict[str, Piece]) -> Part:
    """A silver table of the new pieces. Cleaned batches stay known as those of the new bronze
    folders; visits are merged anew from all batches next time, as their counts have changed."""
    pieces = []
    for piece in part.pieces:
        source = (piece.source or "").split(" ", 1)
        known = part.table != "encounters" and source[0] in batches
        pieces.append(replace(cleaned[piece.folder], source=" ".join([batches[source[0]].folder, *source[1:]]) if known else None))
    return replace(part, pieces=tuple(pieces))


def _relabelled(spark: SparkSession, layout: StorageLayout, version: str, rows: DataFrame, visits: DataFrame, n: int) -> DataFrame:
    """Training rows with the labels of some visits made again from the version's snapshot."""
    silver = read_silver(spark, layout.silver, version)
    of = lambda table: table.join(if_few(visits, n), F.col("ENCOUNTER") == F.col("_visit"), "left_semi")
    diagnoses = label_sets(of(silver.conditions), "ENCOUNTER", "CODE", "_diagnoses").withColumnRenamed("ENCOUNTER", "_visit")
    procedures = procedure_label_sets(of(silver.procedures)).toDF("_visit", "_procedures")
    labels = visits.join(diagnoses, "_visit", "left").join(procedures, "_visit", "left")
    joined = rows.join(if_few(labels, n), F.col("encounter_id") == F.col("_visit"), "left")
    again = lambda new, old: F.when(F.col("_visit").isNotNull(), F.col(new)).otherwise(F.col(old))
    joined = joined.withColumns({"icd10_labels": again("_diagnoses", "icd10_labels"), "cpt_labels": again("_procedures", "cpt_labels")})
    return joined.select(*rows.columns)


def erase_patients(spark: SparkSession, layout: StorageLayout, patients: DataFrame) -> DataFrame:
    """Rewrite every batch, snapshot and training-set version without some patients.

    ``patients`` has a column ``Id``. With a patient go all visits that any row of any
    batch pairs with them, and the diagnoses, procedures, notes and training rows of
    these visits. Keys are compared exactly, and NULL belongs to no one. A diagnosis or
    procedure that names an erased patient under someone else's visit goes too, and the
    labels of that visit are made again. Afterwards silver and gold are what a new build
    from the rows left would give; erasing the same patients again removes nothing.

    Bronze changes last, so an erasure that failed can simply be repeated. Returns rows
    removed and left for each layer and table, over all batches, snapshots and versions.
    The old files are no longer read but still exist: delete the folders that
    ``superseded_folders`` lists for each layer to complete the erasure.
    """
    bronze = bronze_parts(spark, layout.bronze, CLINICAL_TABLES)
    table = lambda name: read_batches(spark, layout.bronze, bronze[name])
    erased = patients.where(F.col("Id").isNotNull()).select(F.col("Id").alias("_key")).distinct().checkpoint()
    patients_gone = erased.count()
    gone = if_few(erased, patients_gone)
    theirs = lambda name: table(name).join(gone, F.col("PATIENT") == F.col("_key"), "left_semi")
    visits = theirs("encounters").where(F.col("Id").isNotNull()).select(F.col("Id").alias("_key")).distinct().checkpoint()
    visits_gone = visits.count()
    gone_visits = if_few(visits, visits_gone)
    # Each folder's job holds these keys in memory.
    at_once = max(1, min(FOLDERS_AT_ONCE, FEW_KEYS // max(1, patients_gone + visits_gone)))
    named = theirs("conditions").select("ENCOUNTER").union(theirs("procedures").select("ENCOUNTER")).distinct()
    touched = named.join(gone_visits, F.col("ENCOUNTER") == F.col("_key"), "left_anti").select(F.col("ENCOUNTER").alias("_visit")).checkpoint()
    touched_visits = touched.count()

    def keep(name: str, rows: DataFrame) -> DataFrame:
        for keys, ids in ((PATIENT_KEYS, gone), (VISIT_KEYS, gone_visits)):
            if name in keys:
                rows = rows.join(ids, F.col(keys[name]) == F.col("_key"), "left_anti")
        return rows

    batches = [part for parts in bronze.values() for part in parts]
    snapshots = [part for part in current_parts(spark, layout.silver) if part.table in CLINICAL_TABLES]
    versions = current_parts(spark, layout.gold, GOLD_TABLE)
    new_batches = _rewritten(spark, layout.bronze, batches, keep, at_once)
    cleaned = _rewritten(spark, layout.silver, snapshots, keep, at_once)
    record(spark, layout.silver, [_snapshot(part, cleaned, new_batches) for part in snapshots if any(cleaned[x.folder] != x for x in part.pieces)])
    removed, left = 0, 0
    for part in versions:
        rows = version_rows(spark, layout.gold, part).drop("write")
        kept = rows.join(gone_visits, F.col("encounter_id") == F.col("_key"), "left_anti")
        changed = rows.join(if_few(touched, touched_visits), F.col("encounter_id") == F.col("_visit"), "left_semi")
        n = kept.count()
        # the older pieces of a version may still hold erased rows that later ones replaced
        if n < part.rows or len(part.pieces) > 1 or not changed.isEmpty():
            write_gold_version(_relabelled(spark, layout, part.key, kept, touched, touched_visits), layout.gold, part.key)
        removed, left = removed + part.rows - n, left + n
    changed = [replace(part, pieces=tuple(new_batches[x.folder] for x in part.pieces)) for part in batches]
    record_batches(spark, layout.bronze, [new for new, old in zip(changed, batches, strict=True) if new != old])

    report = []
    for layer, parts, after in (("bronze", batches, new_batches), ("silver", snapshots, cleaned)):
        for name in CLINICAL_TABLES:
            pieces = [piece for part in parts if part.table == name for piece in part.pieces]
            stays = sum(after[piece.folder].rows for piece in pieces)
            report.append((layer, name, sum(piece.rows for piece in pieces) - stays, stays))
    return spark.createDataFrame([*report, ("gold", GOLD_TABLE, removed, left)], REPORT)
