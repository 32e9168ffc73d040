"""One dated run through all layers: bronze load, silver cleaning, gold build."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortforge.functions.hashing import split_cut_points
from cohortforge.plans.bronze import ingest_raw
from cohortforge.plans.ledger import COMPLETED, STARTED, Event, completed_layers, note
from cohortforge.plans.silver import write_silver
from cohortforge.plans.versions import write_training_set
from cohortforge.sources.layers import bronze_parts, date_text, read_raw_csv
from cohortforge.sources.tables import CLINICAL_TABLES

AUDIT_SCHEMA = "stage string, item string, rows bigint"
LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class LayerRun:
    """Rows that one layer wrote per table or split, and rows that it removed per check."""

    rows: dict[str, int]
    removed: dict[str, int] | None = None

    @property
    def audit(self) -> dict[str, int]:
        return self.removed or self.rows


@dataclass(frozen=True)
class StorageLayout:
    """Where each layer lives under one storage root."""

    root: str

    def path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")


def _batches_to_read(spark: SparkSession, layer: str, layout: StorageLayout, day: str) -> list[str]:
    """The dates of the batches that a layer reads for a date; raises if that date's own are missing."""
    if layer != "silver":
        return [day]
    dates = {table: {part.key for part in parts} for table, parts in bronze_parts(spark, layout.bronze, CLINICAL_TABLES).items()}
    if lacking := [table for table, found in dates.items() if day not in found]:
        raise FileNotFoundError(f"no bronze batch of {', '.join(lacking)} for {day}")
    return sorted(set().union(*dates.values()))


def run_layer(
    spark: SparkSession,
    layer: str,
    layout: StorageLayout,
    run_date: str | date,
    sources: Mapping[str, str] | None = None,
    code_list_csv: str | None = None,
    train_ratio: float = 0.70,
    val_ratio: float = 0.15,
    load_times: Mapping[str, datetime] | datetime | None = None,
) -> LayerRun:
    """Run one layer for one date, replacing that date's output and nothing else.

    ``bronze`` loads the landing directories in ``sources``; ``silver`` cleans
    all bronze batches present, with ``code_list_csv``; ``gold`` builds the
    training set from the date's snapshot as it stands.  If any of a layer's
    inputs for the date is missing (for silver, the batch of any of the five
    tables), ``FileNotFoundError`` is raised.  Start and completion are noted in
    the ledger (see :mod:`cohortforge.plans.ledger`).  Returns the rows written
    per item and, for silver, what cleaning removed.
    """
    day = date_text(run_date)
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {LAYERS}: {layer!r}")
    if layer == "silver" and code_list_csv is None:
        raise ValueError("the silver layer needs the code list")
    note(spark, layout.root, [Event(day, layer, STARTED, _batches_to_read(spark, layer, layout, day))])
    if layer == "bronze":
        report = ingest_raw(spark, sources or {}, layout.bronze, day, load_times).collect()
        done = LayerRun({r["table_name"]: r["rows"] for r in report})
    elif layer == "silver":
        codes = read_raw_csv(spark, code_list_csv).select("code")
        run = write_silver(spark, layout.bronze, layout.silver, day, codes)
        done = LayerRun(run.rows, dict(run.audit()))
    else:
        rows = write_training_set(spark, layout.silver, layout.gold, day, train_ratio, val_ratio)
        done = LayerRun({split: n for split, n in rows.items() if n > 0} | {"total": sum(rows.values())})
    note(spark, layout.root, [Event(day, layer, COMPLETED, items=done.audit)])
    return done


def run_all_layers(
    spark: SparkSession,
    sources: Mapping[str, str],
    layout: StorageLayout,
    run_date: str | date,
    code_list_csv: str,
    train_ratio: float = 0.70,
    val_ratio: float = 0.15,
    load_times: Mapping[str, datetime] | datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Load the landing directories in ``sources`` as bronze batch D, clean all batches into silver snapshot D,
    build gold version D, and return one audit table (stage, item, rows).

    Layers run in order and an exception stops the run, so a failed layer
    leaves later ones unwritten and its own earlier output in effect.  With
    ``resume``, a run that stopped goes on after its last complete layer,
    whose figures come from the ledger.  Ratios are checked before anything is
    written.  No figure needs the written rows to be read again.
    """
    split_cut_points(train_ratio, val_ratio)
    audit = completed_layers(spark, layout.root, date_text(run_date), LAYERS) if resume else {}
    for layer in LAYERS[len(audit) :]:
        run = run_layer(spark, layer, layout, run_date, sources, code_list_csv, train_ratio, val_ratio, load_times)
        audit[layer] = run.audit
    return spark.createDataFrame([(layer, item, rows) for layer, items in audit.items() for item, rows in items.items()], AUDIT_SCHEMA)
