"""Per-visit features: patient birth date and age, label sets, notes, and the
projection to training-set column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.codes import normalize_code
from cohortforge.functions.dates import age_at_visit
from cohortforge.operators.codes import keep_valid_codes


def label_sets(df: DataFrame, key: str, code_col: str, alias: str) -> DataFrame:
    """Per key, the distinct non-NULL codes sorted by code point.

    NULL keys form their own group and a group of only NULL codes gives an
    empty list.  ``collect_set`` aggregates partially before the shuffle, so
    a visit with many rows (or a hot key) ships one small set per task.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_set(code_col)).alias(alias))


def diagnosis_label_sets(conditions: DataFrame, codes: DataFrame) -> DataFrame:
    """Per visit, the distinct raw codes of its validated diagnoses (spellings kept apart)."""
    valid = keep_valid_codes(conditions.select("ENCOUNTER", "CODE"), codes)
    return label_sets(valid, "ENCOUNTER", "CODE", "icd10_labels")


def procedure_label_sets(procedures: DataFrame) -> DataFrame:
    """Per visit, the distinct raw procedure codes, unvalidated; all-NULL gives []."""
    return label_sets(procedures.select("ENCOUNTER", "CODE"), "ENCOUNTER", "CODE", "cpt_labels")


def normalized_label_sets(conditions: DataFrame, codes: DataFrame) -> DataFrame:
    """Per visit, validated labels with data and list both normalised, so spellings merge."""
    valid = keep_valid_codes(conditions.select("ENCOUNTER", "CODE"), codes, normalize_list=True)
    normalized = valid.select("ENCOUNTER", normalize_code(F.col("CODE")).alias("label"))
    return label_sets(normalized, "ENCOUNTER", "label", "icd10_labels")


def attach_birthdate(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Each visit with its patient's BIRTHDATE: NULL if unknown, one row per patient row."""
    births = patients.select(F.col("Id").alias("__patient"), "BIRTHDATE")
    joined = encounters.select("Id", "PATIENT", "START").join(
        births, F.col("PATIENT") == F.col("__patient"), "left"
    )
    return joined.select("Id", "PATIENT", "START", "BIRTHDATE")


def age_rows(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Each (visit, patient row) match with the age at visit; unmatched visits are absent."""
    births = patients.select(F.col("Id").alias("__patient"), "BIRTHDATE")
    joined = encounters.select("Id", "PATIENT", "START").join(
        births, F.col("PATIENT") == F.col("__patient"), "inner"
    )
    return joined.select(
        "Id", "START", "BIRTHDATE", age_at_visit(F.col("START"), F.col("BIRTHDATE")).alias("patient_age")
    )


def attach_label_sets(visits: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Visit Ids with both label sets; a visit without rows gets NULL, not []."""
    return (
        visits.select("Id")
        .join(diagnoses, F.col("Id") == F.col("ENCOUNTER"), "left")
        .drop("ENCOUNTER")
        .join(procedures, F.col("Id") == F.col("ENCOUNTER"), "left")
        .select("Id", "icd10_labels", "cpt_labels")
    )


def attach_notes(visits: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per (visit, matching note), raw text; visits without notes keep one NULL row."""
    return visits.select(F.col("Id").alias("encounter_id")).join(
        notes.select(F.col("encounter_id").alias("__note_visit"), "note_text"),
        F.col("encounter_id") == F.col("__note_visit"),
        "left",
    ).select("encounter_id", "note_text")


def select_gold_record(encounters: DataFrame) -> DataFrame:
    """Visit columns under their training-set names, values unchanged."""
    return encounters.select(
        F.col("Id").alias("encounter_id"),
        F.col("PATIENT").alias("patient_id"),
        F.col("ENCOUNTER_CLASS").alias("visit_type"),
        F.col("ORGANIZATION").alias("organization"),
    )
