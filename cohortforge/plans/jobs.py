"""Named jobs over an export root.

Each job reads the exported tables it needs from ``root`` (one Parquet
dataset per table, every load included) and returns a lazy DataFrame; the
caller decides whether to show, count or write it.  The functions here only
wire sources to the operators and plans that do the work.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions.codes import normalize_code
from cohortforge.functions.dates import parse_visit_date
from cohortforge.functions.text import collapse_whitespace, normalize_note, strip_boilerplate
from cohortforge.operators import approx, codes, features, histories, model, quality, reports, split, visits
from cohortforge.operators.features import age_rows
from cohortforge.plans import gold
from cohortforge.plans.silver import silver_audit_counts as audit_counts
from cohortforge.sources.tables import ClinicalTables, read_table

# Training-set versions compared by gold_version_diff: before and after this load time.
VERSION_CUTOFF = datetime(2024, 2, 12, tzinfo=timezone.utc)


def _tables(spark: SparkSession, root: str) -> ClinicalTables:
    return ClinicalTables.load(spark, root)


def _training_set(spark: SparkSession, root: str) -> DataFrame:
    return gold.build_training_set(_tables(spark, root))


def _distinct_with(spark: SparkSession, root: str, table: str, col: str, out: str, fn) -> DataFrame:
    values = read_table(spark, root, table).select(col).distinct()
    return values.select(col, fn(F.col(col)).alias(out))


# ---- the training set and its variants ------------------------------------------------


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: one row per kept visit and usable cleaned note, with age, labels and split."""
    return _training_set(spark, root)


def build_training_set_deduped(spark: SparkSession, root: str) -> DataFrame:
    """The training set without export copies (latest patient record, distinct notes)."""
    return gold.build_training_set_deduped(_tables(spark, root))


def split_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """The training set split by patient, so no patient spans two splits."""
    return gold.build_training_set(_tables(spark, root), split_key="patient_id")


def gold_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Visits added, removed or kept between the training set before the cutoff and now."""
    tables = _tables(spark, root)
    before = gold.build_training_set(reports.loaded_before(tables, VERSION_CUTOFF))
    return reports.gold_version_diff(before, gold.build_training_set(tables))


# ---- split and dataset reports ---------------------------------------------------------


def split_distribution(spark: SparkSession, root: str) -> DataFrame:
    return split.split_distribution(_training_set(spark, root))


def split_report_ordered(spark: SparkSession, root: str) -> DataFrame:
    return split.split_report_ordered(_training_set(spark, root))


def patient_split_leakage(spark: SparkSession, root: str) -> DataFrame:
    return split.patient_split_leakage(_training_set(spark, root))


def gold_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.gold_dataset_summary(_training_set(spark, root))


def age_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.age_band_distribution(_training_set(spark, root))


def label_frequencies_per_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_frequencies_per_split(_training_set(spark, root))


def count_written_rows(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    return reports.count_written_rows(tables, gold.build_training_set(tables))


def approx_distinct_patients_per_split(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_per_split(_training_set(spark, root))


def approx_age_quantiles_per_split(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_age_quantiles_per_split(_training_set(spark, root))


def approx_note_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_note_length_quantiles(_training_set(spark, root))


def approx_top_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return approx.top_diagnosis_codes(t.conditions, t.codes)


# ---- silver steps and audits -----------------------------------------------------------


def keep_latest_encounter(spark: SparkSession, root: str) -> DataFrame:
    return quality.keep_latest_encounter(read_table(spark, root, "encounters"))


def latest_patient_record(spark: SparkSession, root: str) -> DataFrame:
    return quality.latest_patient_record(read_table(spark, root, "patients"))


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    return quality.require_fields(read_table(spark, root, "encounters"))


def require_note_text(spark: SparkSession, root: str) -> DataFrame:
    return quality.require_note_text(read_table(spark, root, "notes"))


def count_missing_required(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_missing_required(read_table(spark, root, "encounters"))


def count_duplicate_encounters(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_duplicate_encounters(read_table(spark, root, "encounters"))


def dedup_notes(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedup_notes(read_table(spark, root, "notes"))


def silver_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audit_counts(t.encounters, t.conditions, t.codes)


def keep_valid_codes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return codes.keep_valid_codes(t.conditions, t.codes)


def count_invalid_codes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return codes.count_invalid_codes(t.conditions, t.codes)


def invalid_code_frequencies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return codes.invalid_code_frequencies(t.conditions, t.codes)


def code_list_defects(spark: SparkSession, root: str) -> DataFrame:
    return codes.code_list_defects(read_table(spark, root, "icd10_codes"))


def read_code_list(spark: SparkSession, root: str) -> DataFrame:
    return codes.read_code_list(read_table(spark, root, "icd10_codes"))


# ---- features --------------------------------------------------------------------------


def select_gold_record(spark: SparkSession, root: str) -> DataFrame:
    return features.select_gold_record(read_table(spark, root, "encounters"))


def attach_birthdate(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return features.attach_birthdate(t.encounters, t.patients)


def age_at_visit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return age_rows(t.encounters, t.patients)


def diagnosis_label_sets(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return features.diagnosis_label_sets(t.conditions, t.codes)


def procedure_label_sets(spark: SparkSession, root: str) -> DataFrame:
    return features.procedure_label_sets(read_table(spark, root, "procedures"))


def normalized_label_sets(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return features.normalized_label_sets(t.conditions, t.codes)


def attach_label_sets(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    kept = quality.keep_latest_encounter(t.encounters)
    return features.attach_label_sets(
        kept,
        features.diagnosis_label_sets(t.conditions, t.codes),
        features.procedure_label_sets(t.procedures),
    )


def attach_notes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return features.attach_notes(quality.keep_latest_encounter(t.encounters), t.notes)


# ---- scalar functions over distinct values ---------------------------------------------


def normalize_code_values(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_with(spark, root, "conditions", "CODE", "code_normalized", normalize_code)


def normalize_note_values(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_with(spark, root, "notes", "note_text", "normalized", normalize_note)


def strip_boilerplate_values(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_with(spark, root, "notes", "note_text", "stripped", strip_boilerplate)


def collapse_whitespace_values(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_with(spark, root, "notes", "note_text", "collapsed", collapse_whitespace)


def parse_visit_date_values(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_with(spark, root, "encounters", "START", "visit_date", parse_visit_date)


def hash_bucket_values(spark: SparkSession, root: str) -> DataFrame:
    return split.key_buckets(read_table(spark, root, "encounters"), "Id")


def assign_split_values(spark: SparkSession, root: str) -> DataFrame:
    ids = read_table(spark, root, "encounters").select("Id").where(F.col("Id").isNotNull()).distinct()
    return split.assign_split(ids, "Id")


# ---- data-quality reports --------------------------------------------------------------


def load_volume_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.load_volume_report(_tables(spark, root))


def malformed_date_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.malformed_date_report(_tables(spark, root))


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_child_rows(_tables(spark, root))


def unknown_patient_visits(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.unknown_patient_visits(t.encounters, t.patients)


def negative_age_visits(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.negative_age_visits(t.encounters, t.patients)


def reexported_visit_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.reexported_visit_changes(read_table(spark, root, "encounters"))


def note_cleaning_effect(spark: SparkSession, root: str) -> DataFrame:
    return reports.note_cleaning_effect(read_table(spark, root, "notes"))


def visit_type_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.visit_type_values(read_table(spark, root, "encounters"))


def note_length_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.note_length_outliers(read_table(spark, root, "notes"))


def note_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.note_coverage(t.encounters, t.notes)


def organization_split_balance(spark: SparkSession, root: str) -> DataFrame:
    return reports.organization_split_balance(_training_set(spark, root))


def label_drift_between_versions(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and shares of the training set before the cutoff and now."""
    tables = _tables(spark, root)
    before = gold.build_training_set(reports.loaded_before(tables, VERSION_CUTOFF))
    return reports.label_drift(before, gold.build_training_set(tables))


def implausible_patient_ages(spark: SparkSession, root: str) -> DataFrame:
    births = {name: read_table(spark, root, name) for name in ("patients", "registry_patients")}
    return reports.implausible_ages(read_table(spark, root, "encounters"), births)


def diagnosis_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_cooccurrence(normalized_label_sets(spark, root))


def typed_silver_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.typed_visits(read_table(spark, root, "encounters"))


def visit_history_features(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_history(read_table(spark, root, "encounters"), diagnosis_label_sets(spark, root))


def readmission_rates(spark: SparkSession, root: str) -> DataFrame:
    return visits.readmission_rates(read_table(spark, root, "encounters"))


# ---- patients over time ------------------------------------------------------------------


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's visits, diagnoses and procedures in order."""
    sets = normalized_label_sets(spark, root), procedure_label_sets(spark, root)
    return histories.patient_timeline(read_table(spark, root, "encounters"), *sets)


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Visits joined into stays, so that a transfer between hospitals counts as one."""
    return histories.care_episodes(read_table(spark, root, "encounters"))


def future_diagnosis_targets(spark: SparkSession, root: str) -> DataFrame:
    """Targets for prognosis models: diagnoses first made in the year after a visit."""
    return histories.future_diagnoses(read_table(spark, root, "encounters"), normalized_label_sets(spark, root))


def patient_record_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each patient at any past time."""
    return histories.record_versions(read_table(spark, root, "patients"))


def suggest_code_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Listed codes that rejected diagnosis codes were probably meant to be."""
    return codes.suggest_corrections(read_table(spark, root, "conditions"), read_table(spark, root, "icd10_codes"))


# ---- model -----------------------------------------------------------------------------


def note_label_model(spark: SparkSession, root: str) -> DataFrame:
    """Per diagnosis label: a note classifier fit on train and scored on val."""
    return model.note_label_model(_training_set(spark, root))
