"""Record validation and deduplication: required fields, latest version per
key, and the audit counts of what each check removes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortforge.functions.text import has_text

ENCOUNTER_REQUIRED = ("Id", "PATIENT", "START")
INGESTED_AT = "_ingestion_timestamp"


def all_present(cols: Sequence[str]) -> Column:
    """True when every column is non-NULL (blank or malformed text counts as present)."""
    return F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))


def require_fields(df: DataFrame, cols: Sequence[str] = ENCOUNTER_REQUIRED) -> DataFrame:
    """Keep rows whose ``cols`` are all non-NULL; everything else passes unchanged."""
    return df.where(all_present(cols))


def require_note_text(df: DataFrame, col: str = "note_text") -> DataFrame:
    """Drop rows whose text is NULL, empty or only U+0020 spaces."""
    return df.where(has_text(F.col(col)))


def _as_text(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    return c if isinstance(df.schema[name].dataType, StringType) else c.cast("string")


def latest_version_order(
    df: DataFrame, keys: Sequence[str], order_col: str = INGESTED_AT
) -> list[Column]:
    """Newest first, then the remaining columns (table order) smallest as text, NULL lowest.

    The tie-break makes the survivor among same-load versions deterministic;
    identical rows are interchangeable.
    """
    rest = [c for c in df.columns if c not in set(keys) | {order_col}]
    return [F.col(order_col).desc_nulls_last()] + [_as_text(df, c).asc_nulls_first() for c in rest]


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str = INGESTED_AT) -> DataFrame:
    """Keep one row per key: the latest by ``order_col``, ties broken by the other columns.

    ``row_number() == 1`` lets Spark limit each group inside every map task
    before the shuffle, so even a key holding a large share of the rows
    ships at most one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*latest_version_order(df, keys, order_col))
    return (
        df.withColumn("__version_rank", F.row_number().over(window))
        .where(F.col("__version_rank") == 1)
        .drop("__version_rank")
    )


def keep_latest_encounter(encounters: DataFrame) -> DataFrame:
    """The most recently loaded valid version of each visit.

    Invalid rows are removed first, so a newer version lacking a required
    field never displaces an older valid one.  Recency is load time, so a
    backfill dated earlier but loaded later wins.
    """
    return keep_latest(require_fields(encounters), ["Id"])


def latest_patient_record(patients: DataFrame) -> DataFrame:
    """One current record per patient: the most recently loaded row with an Id."""
    return keep_latest(patients.where(F.col("Id").isNotNull()), ["Id"])


def count_missing_required(df: DataFrame, cols: Sequence[str] = ENCOUNTER_REQUIRED) -> DataFrame:
    """One row: how many rows :func:`require_fields` removes."""
    return df.agg(F.count_if(~all_present(cols)).alias("rows"))


def count_duplicate_encounters(encounters: DataFrame) -> DataFrame:
    """One row: valid encounter rows minus distinct valid Ids (what dedup removes)."""
    valid = require_fields(encounters)
    return valid.agg((F.count(F.lit(1)) - F.count_distinct("Id")).alias("rows"))


def dedup_notes(notes: DataFrame) -> DataFrame:
    """One row per distinct (encounter_id, note_text), NULLs equal: first load time and copies."""
    return notes.groupBy("encounter_id", "note_text").agg(
        F.min(INGESTED_AT).alias("first_loaded"),
        F.count(F.lit(1)).alias("copies"),
    )
