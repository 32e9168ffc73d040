"""Incremental loading of drop-zone files with Structured Streaming.

A stream of file names remembers, in its checkpoint, which files it has
passed on.  Each micro-batch reads its files by their own headers and writes
them to a folder named for the micro-batch, so a batch repeated after a
failure replaces its own rows: every exported record lands in bronze exactly
once, across stops and restarts, and a run with no new file writes nothing.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortforge.sources.layers import add_lineage, join_path, read_csv_files
from cohortforge.sources.tables import LOAD_DATE_COLUMN

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LARGE_FILE = 512 << 20


def arriving_files(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the paths and lengths of files arriving under ``source_dir`` (recursively); contents are not read."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir).select("path", "length")


def ingest_new_files(
    spark: SparkSession,
    source_dir: str,
    bronze_table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    ingested_at: datetime | None = None,
    large_file: int = LARGE_FILE,
) -> StreamingQuery:
    """Start loading the CSV files not loaded before into ``bronze_table_root``.

    Rows get the lineage columns (one ingestion time per micro-batch unless
    ``ingested_at`` is given) and lie in ``batch_id=N/ingestion_date=D/``, D
    being the load date in UTC.  Files may differ in their columns, so read the
    table with ``mergeSchema``.  A file of more than ``large_file`` bytes is read by
    many tasks (see :mod:`cohortforge.sources.large_csv`), any other by one.  The
    query runs until every available file is processed, then stops; call
    ``awaitTermination()`` on it.
    """

    def load(files: DataFrame, batch_id: int) -> None:
        groups: dict[bool, list[str]] = {}
        for file in files.collect():
            groups.setdefault(file["length"] > large_file, []).append(file["path"])
        if not groups:
            return
        records = [read_csv_files(spark, paths, split_files=large) for large, paths in groups.items()]
        rows = add_lineage(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), records), source_dir, ingested_at)
        loaded = F.to_utc_timestamp("_ingestion_timestamp", F.current_timezone())
        rows.withColumn(LOAD_DATE_COLUMN, F.to_date(loaded)).write.mode("overwrite").partitionBy(
            LOAD_DATE_COLUMN
        ).parquet(join_path(bronze_table_root, f"batch_id={batch_id}"))

    return (
        arriving_files(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
