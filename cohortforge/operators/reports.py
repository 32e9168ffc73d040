"""Data-quality and dataset reports over the exported tables and the training set.

Every report is one or a few aggregations that combine partially inside
each task before shuffling, so hot keys (a busy organisation, a frequent
code, a visit with hundreds of rows) never gather in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.dates import age_at_visit, age_between, parse_visit_date
from cohortforge.functions.text import code_points, normalize_note, trim_whitespace
from cohortforge.operators.quality import INGESTED_AT, keep_latest_encounter, require_fields
from cohortforge.sources.tables import CLINICAL_TABLES, LOAD_DATE_COLUMN, TABLE_KEYS, ClinicalTables, source_columns, union_all


def _count() -> Column:
    return F.count(F.lit(1))


def load_volume_report(tables: ClinicalTables) -> DataFrame:
    """Per table and load: load time, rows, distinct keys and exact repeated rows.

    Rows are compared by a digest of their JSON form, which keeps NULL and
    column boundaries apart, so that note text does not cross the shuffle.
    """
    reports = []
    for name in CLINICAL_TABLES:
        df = tables.table(name)
        key = TABLE_KEYS[name]
        whole_row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        distinct_rows = df.groupBy(
            LOAD_DATE_COLUMN, INGESTED_AT, key, F.unhex(F.sha2(whole_row, 256)).alias("__row")
        ).agg(_count().alias("__copies"))
        reports.append(
            distinct_rows.groupBy(LOAD_DATE_COLUMN).agg(
                F.lit(name).alias("table_name"),
                F.max(INGESTED_AT).alias("loaded_at"),
                F.sum("__copies").alias("rows"),
                F.count_distinct(key).alias("distinct_keys"),
                (F.sum("__copies") - _count()).alias("exact_repeats"),
            )
        )
    return union_all(reports).select(
        "table_name", LOAD_DATE_COLUMN, "loaded_at", "rows", "distinct_keys", "exact_repeats"
    )


DATE_COLUMNS = (("encounters", "START"), ("encounters", "STOP"), ("patients", "BIRTHDATE"), ("patients", "DEATHDATE"))


def malformed_date_report(tables: ClinicalTables) -> DataFrame:
    """Per date column: rows, NULL values, unparsable values and distinct unparsable values."""
    reports = []
    for name in ("encounters", "patients"):
        cols = [c for t, c in DATE_COLUMNS if t == name]
        df = tables.table(name)
        aggs = [_count().alias("rows")]
        for c in cols:
            raw = F.col(c)
            malformed = raw.isNotNull() & parse_visit_date(raw).isNull()
            aggs += [
                F.count_if(raw.isNull()).alias(f"{c}__null"),
                F.count_if(malformed).alias(f"{c}__bad"),
                F.count_distinct(F.when(malformed, raw)).alias(f"{c}__distinct_bad"),
            ]
        per_column = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("rows"),
                F.col(f"{c}__null").alias("null_values"),
                F.col(f"{c}__bad").alias("malformed"),
                F.col(f"{c}__distinct_bad").alias("distinct_malformed"),
            )
            for c in cols
        ]
        reports.append(df.agg(*aggs).select(F.inline(F.array(*per_column))))
    return union_all(reports)


CHILD_TABLES = (("conditions", "ENCOUNTER"), ("procedures", "ENCOUNTER"), ("notes", "encounter_id"))


def orphan_child_rows(tables: ClinicalTables) -> DataFrame:
    """Per child table: rows whose visit key is NULL or matches no visit of any load."""
    visit_ids = tables.encounters.select(F.col("Id").alias("__visit")).where(F.col("__visit").isNotNull()).distinct()
    reports = []
    for name, key in CHILD_TABLES:
        orphans = tables.table(name).select(key).join(visit_ids, F.col(key) == F.col("__visit"), "left_anti")
        reports.append(
            orphans.agg(
                F.lit(name).alias("table_name"),
                _count().alias("rows"),
                F.count_distinct(key).alias("keys"),
            )
        )
    return union_all(reports)


def unknown_patient_visits(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Kept visits whose patient appears in no patients load."""
    known = patients.select(F.col("Id").alias("__patient")).where(F.col("__patient").isNotNull()).distinct()
    kept = keep_latest_encounter(encounters).select("Id", "PATIENT", LOAD_DATE_COLUMN)
    return kept.join(known, F.col("PATIENT") == F.col("__patient"), "left_anti")


def note_cleaning_effect(notes: DataFrame) -> DataFrame:
    """Per load: notes that cleaning empties, changes or leaves alone, and characters removed."""
    cleaned = notes.select(
        LOAD_DATE_COLUMN, F.col("note_text").alias("raw"), normalize_note(F.col("note_text")).alias("clean")
    )
    both = F.col("raw").isNotNull() & F.col("clean").isNotNull()
    return cleaned.groupBy(LOAD_DATE_COLUMN).agg(
        _count().alias("rows"),
        F.count_if(F.col("raw").isNull()).alias("null_in"),
        F.count_if(F.col("raw").isNotNull() & F.col("clean").isNull()).alias("emptied"),
        F.count_if(both & (F.col("raw") != F.col("clean"))).alias("changed"),
        F.count_if(both & (F.col("raw") == F.col("clean"))).alias("unchanged"),
        F.coalesce(
            F.sum(F.when(both, code_points(F.col("raw")) - code_points(F.col("clean")))), F.lit(0)
        ).cast("bigint").alias("chars_removed"),
    )


def negative_age_visits(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Kept visits dated before a birth date recorded for their patient."""
    births = (
        patients.select(F.col("Id").alias("__patient"), parse_visit_date(F.col("BIRTHDATE")).alias("birth_date"))
        .where(F.col("__patient").isNotNull() & F.col("birth_date").isNotNull())
        .distinct()
    )
    kept = keep_latest_encounter(encounters).select(
        "Id", "PATIENT", parse_visit_date(F.col("START")).alias("visit_date")
    )
    return (
        kept.join(births, F.col("PATIENT") == F.col("__patient"), "inner")
        .where(F.col("visit_date") < F.col("birth_date"))
        .select(
            "Id", "PATIENT", "visit_date", "birth_date",
            age_between(F.col("visit_date"), F.col("birth_date")).alias("patient_age"),
        )
    )


def reexported_visit_changes(encounters: DataFrame) -> DataFrame:
    """For visits exported more than once: rows, distinct versions and the columns that changed.

    Versions are counted by first grouping on every source column, so exact
    copies collapse inside each task and the versions of one visit spread
    over many tasks; the second grouping then sees one row per version.
    """
    valid = require_fields(encounters)
    cols = source_columns(valid)
    versions = valid.groupBy(*cols).agg(_count().alias("__copies"))
    changed = {
        c: F.coalesce(
            (F.min(c) != F.max(c)) | ((F.count_if(F.col(c).isNull()) > 0) & (F.count(c) > 0)),
            F.lit(False),
        ).alias(f"__changed_{c}")
        for c in cols
    }
    per_visit = versions.groupBy("Id").agg(
        F.sum("__copies").alias("rows"), _count().alias("versions"), *changed.values()
    )
    names = sorted(cols)  # ascending by code point
    changed_columns = F.array_compact(
        F.array(*[F.when(F.col(f"__changed_{c}"), F.lit(c)) for c in names])
    )
    return per_visit.where(F.col("rows") >= 2).select(
        "Id", "rows", "versions", changed_columns.alias("changed_columns")
    )


def gold_dataset_summary(gold: DataFrame) -> DataFrame:
    """Dataset card figures per split: rows, visits, patients and missing features."""
    return gold.groupBy("split").agg(
        _count().alias("rows"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if(F.col("patient_age").isNull()).alias("null_age"),
        F.count_if(F.col("icd10_labels").isNull()).alias("null_icd10"),
        F.count_if(F.col("cpt_labels").isNull()).alias("null_cpt"),
        F.count_if(F.size("cpt_labels") == 0).alias("empty_cpt"),
    )


def age_band(age: Column) -> Column:
    """'unknown', 'negative', '0-17', '18-39', '40-64' or '65+'."""
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 0, "negative")
        .when(age < 18, "0-17")
        .when(age < 40, "18-39")
        .when(age < 65, "40-64")
        .otherwise("65+")
    )


def age_band_distribution(gold: DataFrame) -> DataFrame:
    """Training-set rows and visits per split and age band."""
    return gold.groupBy("split", age_band(F.col("patient_age")).alias("band")).agg(
        _count().alias("rows"), F.count_distinct("encounter_id").alias("encounters")
    )


def label_frequencies_per_split(gold: DataFrame) -> DataFrame:
    """Per split and diagnosis label: rows carrying it and distinct visits among them."""
    labelled = gold.where(F.col("icd10_labels").isNotNull()).select(
        "split", "encounter_id", F.explode("icd10_labels").alias("label")
    )
    return labelled.groupBy("split", "label").agg(
        _count().alias("rows"), F.count_distinct("encounter_id").alias("encounters")
    )


def gold_version_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per visit in either version: row counts, splits and whether it was added, removed or kept."""

    def per_visit(gold: DataFrame, suffix: str) -> DataFrame:
        return gold.groupBy("encounter_id").agg(
            _count().alias(f"rows_{suffix}"), F.max("split").alias(f"split_{suffix}")
        )

    joined = per_visit(before, "before").join(per_visit(after, "after"), "encounter_id", "full_outer")
    status = (
        F.when(F.col("rows_before").isNull(), "added")
        .when(F.col("rows_after").isNull(), "removed")
        .otherwise("kept")
    )
    return joined.select(
        "encounter_id",
        status.alias("status"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        "split_before",
        "split_after",
    )


def loaded_before(tables: ClinicalTables, cutoff: datetime) -> ClinicalTables:
    """The clinical tables as they stood before ``cutoff`` (load time; the code list stays whole)."""
    return tables.where_all(F.col(INGESTED_AT) < F.lit(cutoff))


def count_written_rows(tables: ClinicalTables, gold: DataFrame) -> DataFrame:
    """Row counts of each table (all loads) and of the training set."""
    frames = [(name, tables.table(name)) for name in CLINICAL_TABLES] + [("gold", gold)]
    return union_all(
        [df.agg(F.lit(name).alias("table_name"), _count().alias("rows")) for name, df in frames]
    )


def canonical_visit_type(c: Column) -> Column:
    """A visit class as lower-case text without outer whitespace (NULL stays NULL)."""
    return F.lower(trim_whitespace(c))


def visit_type_values(encounters: DataFrame) -> DataFrame:
    """Raw ENCOUNTER_CLASS spellings with their canonical class, rows and distinct visits.

    The training set keeps the raw spelling as ``visit_type``; this report
    sizes how much case and padding noise a model would see.
    """
    counts = encounters.groupBy(F.col("ENCOUNTER_CLASS").alias("raw_value")).agg(
        _count().alias("rows"), F.count_distinct("Id").alias("visits")
    )
    return counts.select(
        "raw_value", canonical_visit_type(F.col("raw_value")).alias("visit_type"), "rows", "visits"
    )


def organization_split_balance(gold: DataFrame) -> DataFrame:
    """Training-set rows, visits and patients per organization and split.

    One organization can hold a large share of the visits; this shows how
    it weighs on each split.  The distinct counts are computed by Spark's
    expand-and-regroup plan, which spreads a hot organization over many tasks.
    """
    return gold.groupBy("organization", "split").agg(
        _count().alias("rows"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
    )


def note_coverage(encounters: DataFrame, notes: DataFrame) -> DataFrame:
    """Per organization: kept visits, and how many have a usable, only unusable, or no note.

    A note is usable when it is non-NULL after cleaning.  Notes are reduced
    to one flag row per visit before they meet the visits, so note text
    never crosses the join.
    """
    per_visit = notes.groupBy(F.col("encounter_id").alias("__visit")).agg(
        F.max(normalize_note(F.col("note_text")).isNotNull().cast("int")).alias("__usable")
    )
    kept = keep_latest_encounter(encounters).select("Id", "ORGANIZATION")
    joined = kept.join(per_visit, F.col("Id") == F.col("__visit"), "left")
    return joined.groupBy(F.col("ORGANIZATION").alias("organization")).agg(
        _count().alias("visits"),
        F.count_if(F.col("__usable") == 1).alias("with_usable_note"),
        F.count_if(F.col("__usable") == 0).alias("only_unusable_notes"),
        F.count_if(F.col("__usable").isNull()).alias("without_notes"),
    )


def note_length_outliers(notes: DataFrame, min_chars: int = 20_000) -> DataFrame:
    """Notes whose cleaned text has at least ``min_chars`` code points, per load.

    Long notes decide how much text a model must take in, and a sudden run
    of them in one load points at a broken export.  One row per such notes
    row: load date, visit, raw and cleaned length.
    """
    cleaned = notes.select(
        LOAD_DATE_COLUMN,
        "encounter_id",
        code_points(F.col("note_text")).alias("raw_chars"),
        code_points(normalize_note(F.col("note_text"))).alias("clean_chars"),
    )
    return cleaned.where(F.col("clean_chars") >= F.lit(min_chars))


def label_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per split and diagnosis label, training rows and their share in two versions.

    Every row also counts once under a NULL label, which gives the split's
    total in the same aggregation.
    """
    versions = before.select("split", "icd10_labels", F.lit(True).alias("early")).union(
        after.select("split", "icd10_labels", F.lit(False))
    )
    with_total = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("icd10_labels", F.array().cast("array<string>")))
    counts = versions.select("split", "early", F.explode(with_total).alias("label")).groupBy("split", "label").agg(
        F.count_if("early").alias("rows_before"), F.count_if(~F.col("early")).alias("rows_after")
    )

    def share(rows: str) -> Column:
        total = F.max(F.when(F.col("label").isNull(), F.col(rows))).over(Window.partitionBy("split"))
        return F.when(total > 0, F.col(rows) / total)

    return counts.select(
        "split", "label", "rows_before", "rows_after",
        (F.col("rows_after") - F.col("rows_before")).alias("change"),
        share("rows_before").alias("share_before"),
        share("rows_after").alias("share_after"),
    ).where(F.col("label").isNotNull())


def implausible_ages(encounters: DataFrame, births: Mapping[str, DataFrame], highest: int = 120) -> DataFrame:
    """Kept visits of patients older than ``highest`` by a birth date in one of the tables ``births``."""
    recorded = union_all(
        [t.select(F.col("Id").alias("__patient"), F.lit(name).alias("source_table"), "BIRTHDATE") for name, t in births.items()]
    ).where(F.col("BIRTHDATE").isNotNull()).distinct()
    kept = keep_latest_encounter(encounters).select("Id", "PATIENT", "START")
    aged = kept.join(recorded, F.col("PATIENT") == F.col("__patient")).drop("__patient")
    return aged.withColumn("patient_age", age_at_visit(F.col("START"), F.col("BIRTHDATE"))).where(F.col("patient_age") > highest)


def diagnosis_cooccurrence(label_sets: DataFrame) -> DataFrame:
    """Pairs of diagnosis labels found in one visit: visits with both, and with each.

    ``label_sets`` has one ascending ``icd10_labels`` list per ``ENCOUNTER``.
    """
    sets = label_sets.where(F.col("ENCOUNTER").isNotNull()).select("icd10_labels")
    firsts = sets.select("icd10_labels", F.posexplode("icd10_labels").alias("at", "label_a"))
    later = F.slice("icd10_labels", F.col("at") + 2, F.size("icd10_labels"))
    pairs = firsts.select("label_a", F.explode(later).alias("label_b")).groupBy("label_a", "label_b").agg(_count().alias("visits"))
    single = sets.select(F.explode("icd10_labels").alias("label")).groupBy("label").agg(_count().alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("label").alias(f"label_{side}"), F.col("n").alias(f"visits_{side}")), f"label_{side}")
    return pairs.select("label_a", "label_b", "visits", "visits_a", "visits_b")
