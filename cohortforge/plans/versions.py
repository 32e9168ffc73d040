"""Training-set versions that share the rows they have in common.

A new version keeps the files of an earlier one and adds the rows of those visits that
have changed since, with a list of these visits. So work grows with what is new, and a
version's rows are still those of a build from its whole snapshot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions.hashing import split_cut_points
from cohortforge.operators.parallelism import if_few
from cohortforge.plans.gold import training_set
from cohortforge.plans.silver import SilverTables, silver_parts
from cohortforge.sources.layers import GOLD_TABLE, REPLACED, version_rows, write_gold_part, written
from cohortforge.sources.manifest import Part, current_parts, join_path, read_parts, record
from cohortforge.sources.tables import CLINICAL_TABLES, LOAD_DATE_COLUMN, TABLE_KEYS

# To be raised whenever the same snapshot gives other training rows than before.
RULES = 1
# A version of more pieces than this, or with more than this share of new rows, is built whole.
MOST_PIECES = 30
MOST_NEW = 0.25


def _made_from(snapshot: Mapping[str, Part], cuts: tuple[int, int]) -> set[str]:
    """Names for all that a version depends on: the rules, the batches that the visits were
    merged from, and the folders of the other tables. None if the batches are not known."""
    batches = {name for piece in snapshot["encounters"].pieces for name in (piece.source or "").split()}
    folders = {piece.folder for name, part in snapshot.items() if name != "encounters" for piece in part.pieces}
    return {f"rules={RULES},{cuts[0]},{cuts[1]}", *batches, *folders} if batches else set()


def _sources(version: Part) -> set[str]:
    return set((version.pieces[-1].source or "").split())


def _changed_visits(spark: SparkSession, silver_root: str, snapshot: Mapping[str, Part], added: Mapping[str, Part], days: list[str]) -> DataFrame:
    """The visits whose training rows may differ: those with a version from one of the new
    batches (of ``days``), with new rows in another table, or of a patient with new rows."""
    visits = read_parts(spark, silver_root, [snapshot["encounters"]])
    found = [visits.where(F.col(LOAD_DATE_COLUMN).isin([F.lit(day).cast("date") for day in days])).select("Id")] if days else []
    for name, part in added.items():
        keys = read_parts(spark, silver_root, [part]).select(F.col(TABLE_KEYS[name]).alias("_key"))
        if name == "patients":
            keys = visits.join(if_few(keys, part.rows), F.col("PATIENT") == F.col("_key"), "left_semi").select("Id")
        found.append(keys)
    none = visits.select("Id").limit(0)
    return reduce(DataFrame.union, found, none).toDF("visit").where(F.col("visit").isNotNull()).distinct()


def write_training_set(
    spark: SparkSession, silver_root: str, gold_root: str, version: str, train_ratio: float = 0.70, val_ratio: float = 0.15
) -> dict[str, int]:
    """Build the training-set version of a snapshot's date; returns rows per split.

    It starts from the earlier version that has most in common with it. All that such a
    version was made from must still be in the snapshot, and its split the same.
    """
    snapshot = silver_parts(spark, silver_root, version)
    tables = SilverTables(*(read_parts(spark, silver_root, [snapshot[name]]) for name in CLINICAL_TABLES))
    present = _made_from(snapshot, split_cut_points(train_ratio, val_ratio))
    usable = [
        x for x in current_parts(spark, gold_root, GOLD_TABLE)
        if x.key != version and _sources(x) and _sources(x) <= present and len(x.pieces) < MOST_PIECES
    ]
    earlier = max(usable, key=lambda x: len(_sources(x)), default=None)
    new = present - _sources(earlier) if earlier else present
    added = {
        name: replace(part, pieces=tuple(x for x in part.pieces if x.folder in new))
        for name, part in snapshot.items() if name != "encounters"
    }
    if earlier is None or any(part.rows > MOST_NEW * snapshot[name].rows for name, part in added.items()):
        part = write_gold_part(training_set(tables, train_ratio, val_ratio), gold_root, version)
    else:
        days = [x.split("#")[0].rsplit("=", 1)[-1] for x in new if x.startswith("encounters/")]
        changed = _changed_visits(spark, silver_root, snapshot, added, days).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            part = _with_changes(spark, gold_root, earlier, version, tables, changed, train_ratio, val_ratio)
        finally:
            changed.unpersist()
    *shared, last = part.pieces
    part = replace(part, pieces=(*(replace(x, source=None) for x in shared), replace(last, source=" ".join(sorted(present)) or None)))
    record(spark, gold_root, [part])
    return part.counts


def _with_changes(
    spark: SparkSession, gold_root: str, earlier: Part, version: str, tables: SilverTables, changed: DataFrame, train_ratio: float, val_ratio: float
) -> Part:
    """An earlier version's pieces and a new one with the present rows of the changed visits."""
    n = changed.count()
    visits = if_few(changed, n)
    of = lambda name: tables.table(name).join(visits, F.col(TABLE_KEYS[name]) == F.col("visit"), "left_semi")
    theirs = replace(tables, **{name: of(name) for name in CLINICAL_TABLES if name != "patients"})
    part = write_gold_part(training_set(theirs, train_ratio, val_ratio), gold_root, version)
    piece = replace(part.pieces[0], replaced=n)
    changed.select("visit", F.lit(written(piece.folder)).alias("replaced_by")).write.parquet(join_path(gold_root, piece.folder, REPLACED))
    gone = version_rows(spark, gold_root, earlier, visits).groupBy("write", "split").count().collect()
    by_write, by_split = Counter(), Counter()
    for write, split, rows in gone:
        by_write[write] += rows
        by_split[split] += rows
    kept = [replace(x, rows=x.rows - by_write[written(x.folder)]) for x in earlier.pieces]
    counts = {split: rows + earlier.counts[split] - by_split[split] for split, rows in part.counts.items()}
    return replace(part, pieces=(*kept, piece), counts=counts)
