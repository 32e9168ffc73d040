"""Continuous note cleaning into append-only silver notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortforge.plans.silver import clean_notes
from cohortforge.sources.tables import LOAD_DATE_COLUMN


def stream_clean_notes(notes: DataFrame, sink_root: str, checkpoint: str) -> StreamingQuery:
    """Start cleaning a stream of notes rows, appending them to ``sink_root``.

    Every row is kept (a note that cleans to nothing keeps a NULL text) and
    the lineage columns pass through.  The file sink commits each
    micro-batch once, so a restart neither loses nor repeats rows.
    """
    return (
        clean_notes(notes).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(LOAD_DATE_COLUMN)
        .trigger(availableNow=True)
        .start(sink_root)
    )
