"""A silver visits table maintained by merging one load at a time.

Each merge reads the current version, keeps the latest valid version of
every visit among it and the new load, and writes the result as the next
version.  Stored visits that a load does not mention are copied without a
shuffle.  A version becomes current only when its commit record is written
after the data, so an interrupted merge leaves the previous version current
and rerunning it produces the same table.  Reapplying a load changes
nothing, because keeping the latest version is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortforge.operators.quality import keep_latest, require_fields

COMMITS = "_commits"
# The keys of a load are sent to every task if there are no more than this.
KEYS_TO_SEND = 500_000


def _root(path: str) -> str:
    return path.rstrip("/")


def current_version(spark: SparkSession, table_root: str) -> int | None:
    """The newest committed version number, or None for a table never written."""
    try:
        commits = spark.read.parquet(f"{_root(table_root)}/{COMMITS}")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_current(spark: SparkSession, table_root: str, schema: StructType | None = None) -> DataFrame | None:
    """The committed current table (None if nothing is committed yet)."""
    version = current_version(spark, table_root)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{_root(table_root)}/version={version}")


def merge_latest(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest row per key of both; ``current`` has one row per key already.

    If few keys come in, only their rows are dealt out and compared.
    """
    both = lambda stored: keep_latest(stored.unionByName(incoming, allowMissingColumns=True), list(keys))
    arriving = incoming.select(*(F.col(f"`{key}`").alias(f"__key{i}") for i, key in enumerate(keys))).distinct()
    if arriving.count() > KEYS_TO_SEND:
        return both(current)
    comes_in = F.lit(True)
    for i, key in enumerate(keys):
        comes_in &= F.col(f"`{key}`").eqNullSafe(F.col(f"__key{i}"))
    stays, compared = (current.join(F.broadcast(arriving), comes_in, how) for how in ("left_anti", "left_semi"))
    return both(compared).unionByName(stays, allowMissingColumns=True)


def upsert_latest(spark: SparkSession, table_root: str, load: DataFrame, keys=("Id",)) -> int:
    """Merge one load into the table; returns the new version number.

    Incoming rows lacking a required field are ignored; a stored visit is
    replaced when the incoming valid row is newer under the latest-version
    rules (including the tie rule).
    """
    incoming = require_fields(load)
    version = current_version(spark, table_root)
    current = read_current(spark, table_root)
    merged = keep_latest(incoming, list(keys)) if current is None else merge_latest(current, incoming, keys)
    new_version = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(f"{_root(table_root)}/version={new_version}")
    commit = spark.range(1).select(F.lit(new_version).alias("version"))
    commit.write.mode("overwrite").parquet(f"{_root(table_root)}/{COMMITS}/version={new_version}")
    return new_version
