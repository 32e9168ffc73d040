"""Cheap approximate statistics over the training set and diagnoses.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) merge partial results from every task, so their
memory is fixed however many rows or hot keys the input has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.codes import normalize_code
from cohortforge.functions.text import code_points
from cohortforge.operators.codes import keep_valid_codes

# Relative standard deviation of the distinct-count sketch; with it, estimates
# fall well inside a 5% relative error.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_split(gold: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patients and visits per split."""
    return gold.groupBy("split").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"),
        F.approx_count_distinct("encounter_id", rsd).cast("double").alias("encounters_estimate"),
    )


def approx_quantiles_per_split(
    gold: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    out: str,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per split and probability q: a value of ``value`` near rank q (NULLs ignored)."""
    probs = list(probabilities)
    per_split = (
        gold.select("split", value.alias("__value"))
        .where(F.col("__value").isNotNull())
        .groupBy("split")
        .agg(F.percentile_approx("__value", probs, accuracy).alias("__quantiles"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("__quantiles").alias("v"))
    return per_split.select("split", F.inline(pairs)).select(
        "split", F.col("q").alias("q"), F.col("v").cast("int").alias(out)
    )


def approx_age_quantiles_per_split(gold: DataFrame, probabilities=(0.25, 0.5, 0.75)) -> DataFrame:
    """Approximate quartiles of patient age per split, repeats counted."""
    return approx_quantiles_per_split(gold, F.col("patient_age"), probabilities, "age")


def approx_note_length_quantiles(gold: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate percentiles of cleaned-note length in code points per split."""
    return approx_quantiles_per_split(gold, code_points(F.col("clinical_note")), probabilities, "chars")


def top_diagnosis_codes(conditions: DataFrame, codes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent validated diagnosis codes after normalisation.

    The number of distinct codes is bounded by the code list, so the counts
    are exact and cost one partially-aggregated shuffle of at most one row
    per code per task; ties at the cut are broken by code.
    """
    valid = keep_valid_codes(conditions.select("CODE"), codes)
    counts = valid.groupBy(normalize_code(F.col("CODE")).alias("code_normalized")).agg(
        F.count(F.lit(1)).alias("rows_estimate")
    )
    return counts.orderBy(F.col("rows_estimate").desc(), F.col("code_normalized")).limit(k)
