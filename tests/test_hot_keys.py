"""Results stay exact when one key holds a third of all rows.

The rows are made up for the test.  Adaptive execution's skew thresholds are
lowered so that the hot visit's notes are split over several tasks.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cohortforge.operators.quality import keep_latest_encounter
from cohortforge.plans.gold import build_training_set
from cohortforge.sources.tables import ClinicalTables

T0 = datetime(2024, 1, 7, tzinfo=timezone.utc)
ENC = "Id string, PATIENT string, START string, ENCOUNTER_CLASS string, ORGANIZATION string, _ingestion_timestamp timestamp"
SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_visit_keeps_every_note_and_label(spark, skewed):
    rng = random.Random(11)
    visits = [(f"v{i}", f"p{i % 50}", "2021-05-05", "ambulatory", "org-hot" if i % 5 else "org-b", T0) for i in range(600)]
    notes = [(f"v{rng.randrange(600)}", f"note {i}") for i in range(2000)] + [("v7", f"hot note {i}") for i in range(1000)]
    conditions = [(f"v{rng.randrange(600)}", "E119") for _ in range(1500)] + [("v7", "E11.9")] * 1500
    tables = ClinicalTables(
        spark.createDataFrame(visits, ENC).repartition(6),
        spark.createDataFrame([(f"p{i}", "1980-01-01") for i in range(50)], "Id string, BIRTHDATE string"),
        spark.createDataFrame(conditions, "ENCOUNTER string, CODE string").repartition(6),
        spark.createDataFrame([("v7", "00100")], "ENCOUNTER string, CODE string"),
        spark.createDataFrame(notes, "encounter_id string, note_text string").repartition(6),
        spark.createDataFrame([("E119",)], "code string"),
    )
    gold = build_training_set(tables)
    gold.collect()
    assert "skew=true" in gold._jdf.queryExecution().executedPlan().toString()
    per_visit = {r["encounter_id"]: r["n"] for r in gold.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = {}
    for visit, _ in notes:
        expected[visit] = expected.get(visit, 0) + 1
    assert per_visit == expected
    hot = gold.where("encounter_id = 'v7'").select("icd10_labels", "cpt_labels").distinct().collect()
    # every code here normalises to the listed E119, so all raw spellings of v7 are labels
    assert [(r[0], r[1]) for r in hot] == [(sorted({c for v, c in conditions if v == "v7"}), ["00100"])]


def test_hot_visit_with_thousands_of_versions_keeps_the_latest(spark, skewed):
    rows = [("hot", "p1", "2020-01-01", f"class-{i:05d}", "o", T0 + timedelta(minutes=i % 997)) for i in range(4000)]
    rows += [(f"v{i}", "p2", "2020-01-01", "a", "o", T0) for i in range(4000)]
    df = spark.createDataFrame(rows, ENC).repartition(8)
    latest = keep_latest_encounter(df)
    assert latest.count() == 4001
    newest = max(r[5] for r in rows if r[0] == "hot")
    winner = min(r for r in rows if r[0] == "hot" and r[5] == newest)
    got = latest.where("Id = 'hot'").first()
    assert (got["ENCOUNTER_CLASS"], got["_ingestion_timestamp"].replace(tzinfo=None)) == (
        winner[3],
        winner[5].astimezone(timezone.utc).replace(tzinfo=None),
    )
