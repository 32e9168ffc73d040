"""Train/val/test assignment and split-level reports over a training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.hashing import hash_bucket, split_of


def assign_split(
    df: DataFrame, key: str, train_ratio: float = 0.70, val_ratio: float = 0.15, out: str = "split"
) -> DataFrame:
    """Add ``out``: the key's stable split.  A NULL key fails the job."""
    return df.withColumn(out, split_of(F.col(key), train_ratio, val_ratio))


def key_buckets(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys with their hash bucket 0-99."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.withColumn("bucket", hash_bucket(F.col(key)))


def split_distribution(gold: DataFrame) -> DataFrame:
    """Rows per split; a split without rows has no row."""
    return gold.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def split_report_ordered(gold: DataFrame) -> DataFrame:
    """:func:`split_distribution` in ascending split-name order."""
    return split_distribution(gold).orderBy("split")


def patient_split_leakage(gold: DataFrame) -> DataFrame:
    """Patients whose rows fall in two or more splits, with those splits and their visits."""
    per_patient = (
        gold.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.sort_array(F.collect_set("split")).alias("splits"),
            F.count_distinct("encounter_id").alias("encounters"),
        )
    )
    return per_patient.where(F.size("splits") >= 2)
