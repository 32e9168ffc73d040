"""SQL catalog registration of the storage layers, and schema-change reporting.

Each layer gets its own database.  Tables are external: they point at the
files the layers wrote, so registering copies nothing and registering again
only refreshes partitions and columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortforge.sources.layers import GOLD_TABLE, REPLACED, REPLACED_COLUMNS, bronze_parts, written
from cohortforge.sources.manifest import current_parts, join_path, merged_schema, read_parts
from cohortforge.sources.tables import CLINICAL_TABLES, LOAD_DATE_COLUMN

GOLD_PARTITIONS = ("version", "split")
PARTITIONS_AT_ONCE = 500


def _ddl(schema: StructType, skip: Sequence[str] = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def _add_missing_columns(spark: SparkSession, table: str, schema: StructType) -> list[str]:
    known = {f.name for f in spark.table(table).schema.fields}
    new = [f for f in schema.fields if f.name not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl(StructType(new))})")
        spark.catalog.refreshTable(table)
    return [f.name for f in new]


def _check_location(spark: SparkSession, table: str, location: str) -> None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    registered = rows[0]["data_type"].removeprefix("file:").rstrip("/") if rows else None
    if registered is not None and registered != location.removeprefix("file:").rstrip("/"):
        raise ValueError(f"{table} is registered over {registered}, not {location}")


def _register(spark: SparkSession, table: str, location: str, schema: StructType, keys: Mapping[str, str], folders: Mapping[tuple, str]) -> None:
    """Make an external table show exactly the given folders, each as one partition.

    ``keys`` gives the partition columns and their types, ``folders`` the location for
    each combination of their values. Of a table that exists, only new partitions are
    added and those no longer in effect taken out (their files stay); new columns are
    added. A name bound to other files is an error rather than a silent reuse.
    """
    if spark.catalog.tableExists(table):
        _check_location(spark, table, location)
        _add_missing_columns(spark, table, schema)
    else:
        columns = ", ".join(f"`{name}` {kind}" for name, kind in keys.items())
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema, tuple(keys))}, {columns}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION '{location}'")
    name = lambda values: "/".join(f"{key}={value}" for key, value in zip(keys, values, strict=True))
    present = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    clause = lambda partition: "PARTITION (" + ", ".join("{}='{}'".format(*x.split("=", 1)) for x in partition.split("/")) + ")"
    wanted = {name(values): folder for values, folder in folders.items()}
    new = [f"{clause(x)} LOCATION '{folder}'" for x, folder in wanted.items() if x not in present]
    old = [clause(x) for x in present - set(wanted)]
    for clauses, verb, between in ((new, "ADD", " "), (old, "DROP", ", ")):
        for start in range(0, len(clauses), PARTITIONS_AT_ONCE):
            spark.sql(f"ALTER TABLE {table} {verb} {between.join(clauses[start : start + PARTITIONS_AT_ONCE])}")
    spark.catalog.refreshTable(table)


def register_bronze(spark: SparkSession, bronze_root: str, database: str = "bronze",
                    tables: Sequence[str] = CLINICAL_TABLES) -> None:
    """Register bronze tables, partitioned by ingestion_date."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, parts in bronze_parts(spark, bronze_root, tables).items():
        folders = {(part.key, written(x.folder)): join_path(bronze_root, x.folder) for part in parts for x in part.pieces if x.rows}
        keys = {LOAD_DATE_COLUMN: "date", "write": "string"}
        _register(spark, f"{database}.{name}", join_path(bronze_root, name), merged_schema(x.schema for x in parts), keys, folders)


def register_silver(spark: SparkSession, silver_root: str, database: str = "silver",
                    tables: Sequence[str] = CLINICAL_TABLES) -> None:
    """Register silver tables, partitioned by processing_date. Snapshots share the files of the
    batches that they have in common."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    known = current_parts(spark, silver_root)
    for name in tables:
        parts = [part for part in known if part.table == name]
        folders = {
            (part.key, x.folder.rsplit("batch=", 1)[-1], written(x.folder)): join_path(silver_root, x.folder)
            for part in parts for x in part.pieces if x.rows
        }
        keys = {"processing_date": "date", "batch": "string", "write": "string"}
        _register(spark, f"{database}.{name}", join_path(silver_root, name), merged_schema(x.schema for x in parts), keys, folders)


def register_gold(spark: SparkSession, gold_root: str, database: str = "gold") -> None:
    """Register every training-set version as ``gold.training_set``, by version and split.

    Versions share files, so the stored rows are the partitioned table ``training_set_rows``.
    ``training_set`` is a view of it without the rows that a version has replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    parts = current_parts(spark, gold_root, GOLD_TABLE)
    schema = merged_schema(x.schema for x in parts)
    location = join_path(gold_root, GOLD_TABLE)
    view, rows, replaced = (f"{database}.{GOLD_TABLE}{x}" for x in ("", "_rows", "_replaced"))
    stored = {unquote(file).rsplit("/", 1)[0] for file in read_parts(spark, gold_root, parts).inputFiles()}
    splits = {(x.folder, folder.rsplit("split=", 1)[-1]) for part in parts for x in part.pieces for folder in stored if f"/{x.folder}/" in folder}
    folders = {
        (part.key, split, written(x.folder)): join_path(gold_root, x.folder, f"split={split}")
        for part in parts for x in part.pieces for folder, split in splits if folder == x.folder
    }
    _register(spark, rows, location, schema, {"version": "string", "split": "string", "write": "string"}, folders)
    lists = {(part.key, written(x.folder)): join_path(gold_root, x.folder, REPLACED) for part in parts for x in part.pieces if x.replaced}
    _register(spark, replaced, location, StructType.fromDDL(REPLACED_COLUMNS), {"version": "string", "write": "string"}, lists)
    if spark.catalog.tableExists(view) and spark.catalog.getTable(view).tableType != "VIEW":
        # registered before versions shared files; this leaves the files alone
        _check_location(spark, view, location)
        spark.sql(f"DROP TABLE {view}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT r.* FROM {rows} r LEFT ANTI JOIN {replaced} x "
        "ON r.version = x.version AND r.encounter_id = x.visit AND r.write < x.replaced_by"
    )


def partition_rows(spark: SparkSession, layer: str, table: str, *partition_cols: str) -> DataFrame:
    """Rows per partition of a registered table, as SQL sees them."""
    name = table.split(".")[-1]
    parts = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in partition_cols]
    return spark.table(table).groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        F.concat_ws("/", *parts).alias("partition"),
        "rows",
    )


def schema_changes(spark: SparkSession, bronze_root: str, table: str) -> DataFrame:
    """Columns added or removed between consecutive bronze batches, in load-date order.

    The schema of each batch is in the manifest, so no data is read. A batch
    without rows says nothing about the export's columns.
    """
    changes = []
    previous: list[str] | None = None
    for batch in bronze_parts(spark, bronze_root, [table])[table]:
        if not batch.rows:
            continue
        columns = batch.schema.names
        if previous is not None:
            changes += [(table, c, "added", batch.key) for c in columns if c not in previous]
            changes += [(table, c, "removed", batch.key) for c in previous if c not in columns]
        previous = columns
    report = spark.createDataFrame(changes, "table_name string, column_name string, change string, day string")
    return report.select("table_name", "column_name", "change", F.col("day").cast("date").alias("ingestion_date"))
