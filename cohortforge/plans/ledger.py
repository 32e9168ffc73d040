"""The ledger of layered runs: which layers were started and completed for a date, and what
they read."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.sources.manifest import add_entries, join_path, new_stamp, read_entries

LEDGER = "_runs"
STARTED, COMPLETED = "started", "completed"
EVENT = "written_at string, place int, run_date string, layer string, event string, batches array<string>, items map<string, bigint>"


@dataclass(frozen=True)
class Event:
    """A layer's start, with the dates of the batches it reads, or its completion, with the
    figures of its audit."""

    run_date: str
    layer: str
    event: str
    batches: list[str] = field(default_factory=list)
    items: dict[str, int] = field(default_factory=dict)


def note(spark: SparkSession, root: str, events: Iterable[Event]) -> None:
    """Add events to the ledger under a storage root."""
    stamp = new_stamp()
    add_entries(spark, join_path(root, LEDGER), ({"written_at": stamp, "place": place} | asdict(event) for place, event in enumerate(events)))


def completed_layers(spark: SparkSession, root: str, run_date: str, layers: Iterable[str]) -> dict[str, dict[str, int]]:
    """The layers that a resumed run of a date need not repeat, with their audit figures.

    That is each layer, in order, whose last event is its completion, as long as it
    was completed after the layer before it.
    """
    events = read_entries(spark, join_path(root, LEDGER), EVENT).where(F.col("run_date") == run_date).orderBy("written_at", "place").collect()
    last = {row.layer: (number, row) for number, row in enumerate(events)}
    found: dict[str, dict[str, int]] = {}
    before = -1
    for layer in layers:
        number, row = last.get(layer, (-1, None))
        if row is None or row.event != COMPLETED or number < before:
            break
        found[layer], before = row["items"], number
    return found


def batches_read(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, layer and batch that the layer's last run read: run_date, layer, batch_date
    and starts, how often the layer was started for that date."""
    starts = read_entries(spark, join_path(root, LEDGER), EVENT).where(F.col("event") == STARTED).groupBy("run_date", "layer")
    last = starts.agg(F.max_by("batches", F.struct("written_at", "place")).alias("batches"), F.count(F.lit(1)).cast("int").alias("starts"))
    dates = last.select("run_date", "layer", F.explode("batches").alias("batch_date"), "starts")
    return dates.withColumns({name: F.col(name).cast("date") for name in ("run_date", "batch_date")})
