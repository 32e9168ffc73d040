"""Latest version per key, maintained by a stateful streaming aggregation.

The state store keeps one row per key: the smallest
``struct(-load_time, remaining columns as text...)``, which is the newest
version with ties broken exactly as :func:`cohortforge.operators.quality.keep_latest`
breaks them.  Each micro-batch emits only the keys whose latest version
changed; they are stored as a change set named after the micro-batch, so a
replayed micro-batch rewrites the same files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from cohortforge.operators.quality import INGESTED_AT, keep_latest, require_fields

BATCH_COLUMN = "batch_id"


def latest_per_key(stream: DataFrame, keys: Sequence[str], order_col: str = INGESTED_AT) -> DataFrame:
    """Streaming (or batch) latest row per key: newest ``order_col``, then smallest other columns."""
    rest = [c for c in stream.columns if c not in set(keys) | {order_col}]
    as_text = [
        (F.col(f"`{c}`") if isinstance(stream.schema[c].dataType, StringType) else F.col(f"`{c}`").cast("string"))
        for c in rest
    ]
    rank = F.struct(
        (-F.unix_micros(F.col(order_col))).alias("__newest"),
        *[t.alias(f"__tie{i}") for i, t in enumerate(as_text)],
        F.struct(*[F.col(f"`{c}`") for c in stream.columns]).alias("__row"),
    )
    winners = stream.groupBy(*keys).agg(F.min(rank).alias("__best"))
    return winners.select(*[F.col(f"__best.__row.`{c}`").alias(c) for c in stream.columns])


def _write_change_set(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def stream_latest_encounters(encounters: DataFrame, changes_root: str, checkpoint: str) -> StreamingQuery:
    """Start deduplicating a stream of encounter rows into per-micro-batch change sets.

    Rows lacking Id, PATIENT or START are dropped first; a backfill loaded
    later wins by load time.  Runs until the available input is consumed.
    """
    latest = latest_per_key(require_fields(encounters), ["Id"])
    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_change_set(changes_root))
        .trigger(availableNow=True)
        .start()
    )


def read_latest(spark: SparkSession, changes_root: str, keys: Sequence[str] = ("Id",)) -> DataFrame:
    """The current table behind a change-set root: each key's row from its newest change set."""
    changes = spark.read.parquet(changes_root)
    newest = keep_latest(changes.select(*keys, BATCH_COLUMN), list(keys), BATCH_COLUMN)
    return changes.join(newest, [*keys, BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)
