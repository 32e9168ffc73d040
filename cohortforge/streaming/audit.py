"""Running silver audit counts over streams of encounters and conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortforge.functions.codes import normalize_code
from cohortforge.operators.quality import ENCOUNTER_REQUIRED, all_present

AUDIT_METRICS = ("missing_required", "invalid_codes", "rows_in_encounters", "rows_in_conditions")


def audit_flags(encounters: DataFrame, conditions: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per input row: which table it came from and whether a check rejects it.

    Conditions meet the static code list in a stream-static left outer join; an unmatched or NULL code is invalid.
    """
    listed = codes.select(F.col("code").alias("__listed")).where(F.col("__listed").isNotNull()).distinct()
    enc = encounters.select(
        F.lit("encounters").alias("source"), (~all_present(ENCOUNTER_REQUIRED)).alias("rejected")
    )
    cond = conditions.join(listed, normalize_code(F.col("CODE")) == F.col("__listed"), "left").select(
        F.lit("conditions").alias("source"), F.col("__listed").isNull().alias("rejected")
    )
    return enc.unionByName(cond)


def running_audit(flags: DataFrame) -> DataFrame:
    """Cumulative counts as one row per metric."""
    totals = flags.groupBy().agg(
        F.count_if((F.col("source") == "encounters") & F.col("rejected")).alias("missing_required"),
        F.count_if((F.col("source") == "conditions") & F.col("rejected")).alias("invalid_codes"),
        F.count_if(F.col("source") == "encounters").alias("rows_in_encounters"),
        F.count_if(F.col("source") == "conditions").alias("rows_in_conditions"),
    )
    return totals


def _metric_rows(totals: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("rows")) for m in AUDIT_METRICS])
    return totals.select(F.inline(pairs))


def stream_silver_audit(
    encounters: DataFrame, conditions: DataFrame, codes: DataFrame, sink_root: str, checkpoint: str
) -> StreamingQuery:
    """Start keeping running audit counts; each micro-batch rewrites the small result table.

    The counts live in the aggregation's checkpointed state, so they stay
    cumulative across restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _metric_rows(batch).write.mode("overwrite").parquet(sink_root)

    return (
        running_audit(audit_flags(encounters, conditions, codes))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_audit(spark: SparkSession, sink_root: str) -> DataFrame:
    return spark.read.parquet(sink_root)
