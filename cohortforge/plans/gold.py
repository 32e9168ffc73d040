"""Gold layer: the machine-learning training set.

One row per kept visit and usable cleaned note, with the patient's age, the
diagnosis and procedure label sets and a stable hash-based split.  Every
join except the patient lookup is keyed on the visit, so the visit side,
both label aggregates and the notes share one hash partitioning and the
joins add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.dates import age_at_visit
from cohortforge.functions.hashing import split_of
from cohortforge.operators.features import label_sets, procedure_label_sets
from cohortforge.operators.quality import latest_patient_record
from cohortforge.plans.silver import SilverTables, clean_tables
from cohortforge.sources.tables import ClinicalTables

GOLD_COLUMNS = (
    "encounter_id",
    "patient_id",
    "patient_age",
    "visit_type",
    "organization",
    "clinical_note",
    "icd10_labels",
    "cpt_labels",
    "split",
)
GOLD_SCHEMA = (
    "encounter_id string, patient_id string, patient_age int, visit_type string, "
    "organization string, clinical_note string, icd10_labels array<string>, "
    "cpt_labels array<string>, split string"
)
SPLIT_KEYS = ("encounter_id", "patient_id")


def training_set(
    silver: SilverTables,
    train_ratio: float = 0.70,
    val_ratio: float = 0.15,
    split_key: str = "encounter_id",
    latest_patient_only: bool = False,
    distinct_notes: bool = False,
) -> DataFrame:
    """Build the training set from silver tables.

    ``silver.encounters`` must hold one row per visit, ``silver.conditions``
    only validated rows and ``silver.notes`` cleaned text.  By default every
    patient row and every note row of a visit yields an output row (export
    copies multiply rows); ``latest_patient_only`` joins only each patient's
    latest record and ``distinct_notes`` keeps one row per distinct cleaned
    note of a visit.  ``split_key`` is ``encounter_id`` or ``patient_id``
    (the latter keeps each patient inside one split).
    """
    if split_key not in SPLIT_KEYS:
        raise ValueError(f"split_key must be one of {SPLIT_KEYS}: {split_key!r}")
    split_column = split_of(F.col(split_key), train_ratio, val_ratio)

    patients = silver.patients
    if latest_patient_only:
        patients = latest_patient_record(patients)
    # Patients grow with the data: Spark picks the join strategy from
    # measured sizes (adaptive execution) instead of a forced broadcast.
    births = patients.select(F.col("Id").alias("__patient"), "BIRTHDATE")

    visits = silver.encounters.select("Id", "PATIENT", "START", "ENCOUNTER_CLASS", "ORGANIZATION")
    aged = visits.join(births, F.col("PATIENT") == F.col("__patient"), "left").select(
        "Id",
        "PATIENT",
        age_at_visit(F.col("START"), F.col("BIRTHDATE")).alias("patient_age"),
        "ENCOUNTER_CLASS",
        "ORGANIZATION",
    )

    # explode(array_compact(array(x))) yields x once when it is non-NULL and
    # nothing otherwise.  Unlike a filter it cannot be pushed below the note
    # cleaning, which would evaluate the cleaning expression twice per note.
    notes = silver.notes.select(
        F.col("encounter_id").alias("__note_visit"),
        F.explode(F.array_compact(F.array(F.col("note_text")))).alias("clinical_note"),
    )
    if distinct_notes:
        digest = F.unhex(F.sha2("clinical_note", 256)).alias("__digest")
        notes = notes.groupBy("__note_visit", digest).agg(F.any_value("clinical_note").alias("clinical_note")).drop("__digest")

    diagnoses = label_sets(silver.conditions.select("ENCOUNTER", "CODE"), "ENCOUNTER", "CODE", "icd10_labels")
    diagnoses = diagnoses.withColumnRenamed("ENCOUNTER", "__dx_visit")
    procedures = procedure_label_sets(silver.procedures).withColumnRenamed("ENCOUNTER", "__px_visit")

    gold = (
        aged.join(notes, F.col("Id") == F.col("__note_visit"), "inner")
        .join(diagnoses, F.col("Id") == F.col("__dx_visit"), "left")
        .join(procedures, F.col("Id") == F.col("__px_visit"), "left")
        .select(
            F.col("Id").alias("encounter_id"),
            F.col("PATIENT").alias("patient_id"),
            "patient_age",
            F.col("ENCOUNTER_CLASS").alias("visit_type"),
            F.col("ORGANIZATION").alias("organization"),
            "clinical_note",
            "icd10_labels",
            "cpt_labels",
        )
    )
    return gold.withColumn("split", split_column)


def build_training_set(
    tables: ClinicalTables,
    train_ratio: float = 0.70,
    val_ratio: float = 0.15,
    split_key: str = "encounter_id",
) -> DataFrame:
    """The training set straight from the exported tables (silver cleaning fused in)."""
    return training_set(clean_tables(tables), train_ratio, val_ratio, split_key)


def build_training_set_deduped(
    tables: ClinicalTables, train_ratio: float = 0.70, val_ratio: float = 0.15
) -> DataFrame:
    """The training set without export copies: latest patient record, distinct cleaned notes."""
    return training_set(
        clean_tables(tables), train_ratio, val_ratio, latest_patient_only=True, distinct_notes=True
    )
