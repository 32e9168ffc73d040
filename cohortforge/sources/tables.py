"""Access to the exported tables as Spark DataFrames.

An export root holds one Parquet dataset per table (``<root>/<table>.parquet``)
with every load of that table: the source columns as strings plus the
lineage columns ``_ingestion_timestamp``, ``_source_path`` and
``ingestion_date``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

CLINICAL_TABLES = ("encounters", "patients", "conditions", "procedures", "notes")
CODE_LIST_TABLE = "icd10_codes"
LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_path")
LOAD_DATE_COLUMN = "ingestion_date"

# The visit key of each table: what re-exports and joins are keyed on.
TABLE_KEYS = {
    "encounters": "Id",
    "patients": "Id",
    "conditions": "ENCOUNTER",
    "procedures": "ENCOUNTER",
    "notes": "encounter_id",
}

# The columns that each table's exports have.
EXPORT_COLUMNS = {
    "encounters": (
        "Id", "START", "STOP", "PATIENT", "ORGANIZATION", "PROVIDER", "ENCOUNTER_CLASS", "CODE", "DESCRIPTION",
        "TOTAL_CLAIM_COST", "REASONCODE",
    ),
    "patients": ("Id", "BIRTHDATE", "DEATHDATE", "GENDER", "STATE", "ZIP"),
    "conditions": ("START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"),
    "procedures": ("START", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION", "BASE_COST"),
    "notes": ("encounter_id", "note_text"),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table, every load of it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ClinicalTables:
    """The five clinical tables and the diagnosis code list, all loads together."""

    encounters: DataFrame
    patients: DataFrame
    conditions: DataFrame
    procedures: DataFrame
    notes: DataFrame
    codes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> ClinicalTables:
        """Open all six tables; their file listings and schemas are read concurrently."""
        names = (*CLINICAL_TABLES, CODE_LIST_TABLE)
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            frames = list(pool.map(lambda name: read_table(spark, root, name), names))
        return cls(*frames)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def where_all(self, condition: Column) -> ClinicalTables:
        """Apply one row condition to the five clinical tables (not the code list)."""
        return replace(self, **{name: self.table(name).where(condition) for name in CLINICAL_TABLES})


def source_columns(df: DataFrame) -> list[str]:
    """The exported columns of a table, without lineage and load date."""
    skip = set(LINEAGE_COLUMNS) | {LOAD_DATE_COLUMN}
    return [c for c in df.columns if c not in skip]


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def empty_export(spark: SparkSession, name: str) -> DataFrame:
    """An export of a table without any record."""
    return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS[name]))
