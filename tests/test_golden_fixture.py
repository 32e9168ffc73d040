"""The whole silver-to-gold path on a small hand-made export with every edge case.

All identifiers and texts are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from cohortforge.operators.codes import count_invalid_codes
from cohortforge.operators.quality import count_duplicate_encounters, count_missing_required
from cohortforge.plans.gold import build_training_set
from cohortforge.sources.tables import ClinicalTables

T1 = datetime(2024, 1, 7, 2, 0, tzinfo=timezone.utc)
T2 = datetime(2024, 1, 14, 2, 0, tzinfo=timezone.utc)
ENC = "Id string, PATIENT string, START string, ENCOUNTER_CLASS string, ORGANIZATION string, _ingestion_timestamp timestamp"


@pytest.fixture(scope="module")
def tables(spark):
    encounters = spark.createDataFrame(
        [
            ("e1", "p1", "2020-06-10T08:00:00Z", "ambulatory", "o1", T1),
            ("e1", "p1", "2020-06-10T08:00:00Z", "inpatient", "o1", T2),
            ("e2", "p2", "2020-03-01", "wellness", "o1", T1),
            ("e2", None, "2020-03-01", "emergency", "o1", T2),
            ("e3", "p1", "2020-06-04", "ambulatory", "o1", T1),
            ("e4", "p9", "2021-01-01", "emergency", "o2", T1),
            ("e5", "p2", "2021-05-05", "wellness", "o1", T1),
            ("e11", "p1", "not-a-date", "ambulatory", "o2", T1),
            (None, "p1", "2020-01-01", "wellness", "o1", T1),
            ("e7", "p1", None, "wellness", "o1", T1),
        ],
        ENC,
    )
    patients = spark.createDataFrame([("p1", "1980-06-15"), ("p2", "2000-03-01")], "Id string, BIRTHDATE string")
    codes = spark.createDataFrame([("E119",), ("I10",), ("J45.909",)], "code string")
    conditions = spark.createDataFrame(
        [("e1", "E11.9"), ("e1", "E11.9"), ("e1", "E119"), ("e1", "Z999"), ("e2", " i10 "), ("e4", "J45.909"), ("e4", None)],
        "ENCOUNTER string, CODE string",
    )
    procedures = spark.createDataFrame(
        [("e1", "99213"), ("e1", "99213"), ("e2", None), ("e4", "00100")], "ENCOUNTER string, CODE string"
    )
    notes = spark.createDataFrame(
        [
            ("e1", "  Chest PAIN.\nElectronically signed by Dr X\nFollow  up. "),
            ("e2", "Stable. Printed on 1/2/2024 page 1"),
            ("e2", "Second note"),
            ("e3", "[AUTO-GENERATED] summary"),
            ("e4", "Printed on 2024-01-02"),
            ("e11", "OK\tthen. This document is confidential."),
        ],
        "encounter_id string, note_text string",
    )
    return ClinicalTables(encounters, patients, conditions, procedures, notes, codes)


def _hashable(rows):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows}


def test_gold_rows_exact(tables):
    got = _hashable(build_training_set(tables).collect())
    want = _hashable(
        [
            ("e1", "p1", 40, "inpatient", "o1", "chest pain. follow up.", ["E11.9", "E119"], ["99213"], "train"),
            ("e2", "p2", 20, "wellness", "o1", "second note", [" i10 "], [], "train"),
            ("e2", "p2", 20, "wellness", "o1", "stable.", [" i10 "], [], "train"),
            ("e4", "p9", None, "emergency", "o2", "printed on 2024-01-02", None, ["00100"], "val"),
            ("e11", "p1", None, "ambulatory", "o2", "ok then.", None, None, "test"),
        ]
    )
    assert got == want


def test_audit_counts(tables):
    assert count_missing_required(tables.encounters).first()["rows"] == 3
    assert count_duplicate_encounters(tables.encounters).first()["rows"] == 1
    assert count_invalid_codes(tables.conditions, tables.codes).first()["rows"] == 3
