"""Every job returns exactly the rows its DuckDB reference query states."""

from __future__ import annotations

import pytest

from cohortforge.plans import jobs
from cohortforge.plans import reference_sql as sql
from conftest import assert_same_rows, duck, export_root

CASES = {
    "build_training_set": (jobs.build_training_set, sql.TRAINING_SET_SQL),
    "build_training_set_deduped": (jobs.build_training_set_deduped, sql.TRAINING_SET_DEDUPED_SQL),
    "split_by_patient": (jobs.split_by_patient, sql.TRAINING_SET_BY_PATIENT_SQL),
    "gold_version_diff": (jobs.gold_version_diff, sql.VERSION_DIFF_SQL),
    "split_distribution": (jobs.split_distribution, sql.SPLIT_COUNTS_SQL),
    "patient_split_leakage": (jobs.patient_split_leakage, sql.PATIENT_SPLIT_LEAKAGE_SQL),
    "gold_dataset_summary": (jobs.gold_dataset_summary, sql.DATASET_SUMMARY_SQL),
    "age_band_distribution": (jobs.age_band_distribution, sql.AGE_BANDS_SQL),
    "label_frequencies_per_split": (jobs.label_frequencies_per_split, sql.LABEL_FREQUENCIES_SQL),
    "count_written_rows": (jobs.count_written_rows, sql.WRITTEN_ROW_COUNTS_SQL),
    "approx_top_diagnosis_codes": (jobs.approx_top_diagnosis_codes, sql.TOP_DIAGNOSIS_CODES_SQL),
    "keep_latest_encounter": (jobs.keep_latest_encounter, sql.LATEST_ENCOUNTERS_SQL),
    "latest_patient_record": (jobs.latest_patient_record, sql.LATEST_PATIENTS_SQL),
    "require_fields": (jobs.require_fields, sql.REQUIRED_FIELDS_SQL),
    "require_note_text": (jobs.require_note_text, sql.NOTES_WITH_TEXT_SQL),
    "count_missing_required": (jobs.count_missing_required, sql.MISSING_REQUIRED_COUNT_SQL),
    "count_duplicate_encounters": (jobs.count_duplicate_encounters, sql.DUPLICATE_ENCOUNTERS_COUNT_SQL),
    "dedup_notes": (jobs.dedup_notes, sql.NOTE_COPIES_SQL),
    "silver_audit_counts": (jobs.silver_audit_counts, sql.SILVER_AUDIT_SQL),
    "keep_valid_codes": (jobs.keep_valid_codes, sql.VALID_CONDITIONS_SQL),
    "count_invalid_codes": (jobs.count_invalid_codes, sql.INVALID_CODES_COUNT_SQL),
    "invalid_code_frequencies": (jobs.invalid_code_frequencies, sql.INVALID_CODE_FREQUENCIES_SQL),
    "code_list_defects": (jobs.code_list_defects, sql.CODE_LIST_DEFECTS_SQL),
    "read_code_list": (jobs.read_code_list, sql.CODE_LIST_SQL),
    "select_gold_record": (jobs.select_gold_record, sql.GOLD_RECORD_SQL),
    "attach_birthdate": (jobs.attach_birthdate, sql.BIRTHDATES_SQL),
    "age_at_visit": (jobs.age_at_visit, sql.AGES_SQL),
    "diagnosis_label_sets": (jobs.diagnosis_label_sets, sql.DIAGNOSIS_LABELS_SQL),
    "procedure_label_sets": (jobs.procedure_label_sets, sql.PROCEDURE_LABELS_SQL),
    "normalized_label_sets": (jobs.normalized_label_sets, sql.NORMALIZED_LABELS_SQL),
    "attach_label_sets": (jobs.attach_label_sets, sql.VISIT_LABELS_SQL),
    "attach_notes": (jobs.attach_notes, sql.VISIT_NOTES_SQL),
    "normalize_code": (jobs.normalize_code_values, sql.NORMALIZED_CODES_SQL),
    "normalize_note": (jobs.normalize_note_values, sql.NORMALIZED_NOTES_SQL),
    "strip_boilerplate": (jobs.strip_boilerplate_values, sql.STRIPPED_NOTES_SQL),
    "collapse_whitespace": (jobs.collapse_whitespace_values, sql.COLLAPSED_NOTES_SQL),
    "parse_visit_date": (jobs.parse_visit_date_values, sql.VISIT_DATES_SQL),
    "hash_bucket": (jobs.hash_bucket_values, sql.HASH_BUCKETS_SQL),
    "assign_split": (jobs.assign_split_values, sql.SPLITS_SQL),
    "load_volume_report": (jobs.load_volume_report, sql.LOAD_VOLUMES_SQL),
    "malformed_date_report": (jobs.malformed_date_report, sql.MALFORMED_DATES_SQL),
    "orphan_child_rows": (jobs.orphan_child_rows, sql.ORPHAN_ROWS_SQL),
    "unknown_patient_visits": (jobs.unknown_patient_visits, sql.UNKNOWN_PATIENT_VISITS_SQL),
    "negative_age_visits": (jobs.negative_age_visits, sql.NEGATIVE_AGE_VISITS_SQL),
    "reexported_visit_changes": (jobs.reexported_visit_changes, sql.REEXPORTED_VISITS_SQL),
    "note_cleaning_effect": (jobs.note_cleaning_effect, sql.NOTE_CLEANING_EFFECT_SQL),
    "visit_type_values": (jobs.visit_type_values, sql.VISIT_TYPE_VALUES_SQL),
    "note_coverage": (jobs.note_coverage, sql.NOTE_COVERAGE_SQL),
    "note_length_outliers": (jobs.note_length_outliers, sql.NOTE_LENGTH_OUTLIERS_SQL),
    "organization_split_balance": (jobs.organization_split_balance, sql.ORGANIZATION_SPLIT_BALANCE_SQL),
    "label_drift_between_versions": (jobs.label_drift_between_versions, sql.LABEL_DRIFT_SQL),
    "implausible_patient_ages": (jobs.implausible_patient_ages, sql.IMPLAUSIBLE_AGES_SQL),
    "typed_silver_visits": (jobs.typed_silver_visits, sql.TYPED_VISITS_SQL),
    "visit_history_features": (jobs.visit_history_features, sql.VISIT_HISTORY_SQL),
    "readmission_rates": (jobs.readmission_rates, sql.READMISSIONS_SQL),
    "diagnosis_cooccurrence": (jobs.diagnosis_cooccurrence, sql.COOCCURRENCE_SQL),
    "patient_timeline": (jobs.patient_timeline, sql.PATIENT_TIMELINE_SQL),
    "care_episodes": (jobs.care_episodes, sql.CARE_EPISODES_SQL),
    "future_diagnosis_targets": (jobs.future_diagnosis_targets, sql.FUTURE_DIAGNOSES_SQL),
    "patient_record_history": (jobs.patient_record_history, sql.RECORD_VERSIONS_SQL),
    "suggest_code_corrections": (jobs.suggest_code_corrections, sql.CODE_CORRECTIONS_SQL),
}

SCALES = ("sf0.01", "odd")
_CONNECTIONS: dict = {}


def _con(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(scale)
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, query = CASES[name]
    assert_same_rows(job(spark, export_root(scale)), _con(scale), query)
