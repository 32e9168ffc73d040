"""Keeping the training set current while all five tables stream in.

The five streams run as one query (a tagged union), so every micro-batch
sees rows of any table in any order.  Each micro-batch

1. appends its rows to a per-table store, ``store/<table>/batch_id=N/bucket=B``,
   where the bucket is a hash of the row's lookup key (the visit, or the
   patient for patient rows), and records (patient, visit) pairs in a
   patient-bucketed index;
2. finds the visits it touches: visit keys of its rows, plus the visits of
   any patient it carries (looked up in the index);
3. rebuilds the training rows of exactly those visits from everything stored
   so far, reading only the buckets those visits (and their patients) fall
   in, and writes them as ``rows/batch_id=N``, listing the touched visits in
   ``touched/batch_id=N``;
4. records itself in ``commits/batch_id=N``, which makes both visible at once.

A visit's current rows are those of the newest committed micro-batch that
touched it, so a revised visit leaves no stale row and a visit that loses its
last note disappears.  Every write is keyed by the micro-batch id and
overwrites, so a micro-batch repeated after a failure rewrites the same files;
one that was committed is not written again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cohortforge.operators.codes import keep_valid_codes
from cohortforge.operators.quality import keep_latest_encounter
from cohortforge.plans.gold import GOLD_SCHEMA, training_set
from cohortforge.plans.silver import SilverTables, clean_notes
from cohortforge.sources.layers import is_missing
from cohortforge.sources.tables import CLINICAL_TABLES, TABLE_KEYS

SOURCE_TAG = "__table"
BATCH = "batch_id"
BUCKET = "bucket"
VISIT_PATIENTS = "visit_patients"
# Store buckets: a micro-batch reads only the buckets its visits fall in.
DEFAULT_BUCKETS = 16


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """The ids of the micro-batches whose output is complete."""
    try:
        return spark.read.schema("batch bigint").parquet(_path(root, "commits")).select("batch")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], "batch bigint")


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def tagged_union(streams: Mapping[str, DataFrame]) -> DataFrame:
    """All table streams as one, each row tagged with its table name."""
    tagged = [streams[t].withColumn(SOURCE_TAG, F.lit(t)) for t in CLINICAL_TABLES]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def _buckets_in(df: DataFrame, key: str, buckets: int) -> list[int]:
    """The distinct buckets of a key column (at most ``buckets`` numbers)."""
    return [r[0] for r in df.select(bucket_of(F.col(key), buckets)).distinct().collect()]


def _stored(spark: SparkSession, store: str, table: str, schema: StructType, buckets: list[int]) -> DataFrame:
    """Stored rows of some buckets; the schema is explicit because a bucket-partitioned
    write of an empty micro-batch leaves no file to infer it from."""
    stored = StructType([*schema.fields, StructField(BUCKET, IntegerType()), StructField(BATCH, IntegerType())])
    df = spark.read.schema(stored).parquet(_path(store, table)).where(F.col(BUCKET).isin(buckets))
    return df.select(*schema.fieldNames())


def rebuild_touched(
    spark: SparkSession, store: str, touched: DataFrame, schemas: Mapping[str, StructType], codes: DataFrame,
    train_ratio: float, val_ratio: float, buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Training rows of the touched visits, from the stored rows of their buckets."""
    visit_buckets = _buckets_in(touched, "Id", buckets)
    ids = touched.select(F.col("Id").alias("__touched"))

    def about_touched(table: str) -> DataFrame:
        key = TABLE_KEYS[table]
        rows = _stored(spark, store, table, schemas[table], visit_buckets)
        return rows.join(ids, F.col(key) == F.col("__touched"), "left_semi")

    visits = keep_latest_encounter(about_touched("encounters")).persist(StorageLevel.MEMORY_AND_DISK)
    their_patients = visits.select(F.col("PATIENT").alias("__patient")).distinct()
    patient_buckets = _buckets_in(their_patients, "__patient", buckets)
    patients = _stored(spark, store, "patients", schemas["patients"], patient_buckets).join(
        their_patients, F.col("Id") == F.col("__patient"), "left_semi"
    )
    silver = SilverTables(
        encounters=visits,
        patients=patients,
        conditions=keep_valid_codes(about_touched("conditions"), codes),
        procedures=about_touched("procedures"),
        notes=clean_notes(about_touched("notes")),
    )
    return training_set(silver, train_ratio, val_ratio), visits


def stream_training_rows(
    streams: Mapping[str, DataFrame],
    codes: DataFrame,
    root: str,
    checkpoint: str,
    train_ratio: float = 0.70,
    val_ratio: float = 0.15,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start maintaining the training set under ``root`` from the five table streams."""
    spark = next(iter(streams.values())).sparkSession
    columns = {t: list(streams[t].columns) for t in CLINICAL_TABLES}
    schemas = {t: streams[t].schema for t in CLINICAL_TABLES}
    schemas[VISIT_PATIENTS] = StructType([StructField("PATIENT", StringType()), StructField("Id", StringType())])
    store = _path(root, "store")

    def append(rows: DataFrame, table: str, key: str, batch_id: int) -> None:
        rows.withColumn(BUCKET, bucket_of(F.col(key), buckets)).write.mode("overwrite").partitionBy(BUCKET).parquet(
            _path(store, table, f"{BATCH}={batch_id}")
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        if not _commits(spark, root).where(F.col("batch") == batch_id).isEmpty():
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table in CLINICAL_TABLES:
                rows = batch.where(F.col(SOURCE_TAG) == table).select(*columns[table])
                append(rows, table, TABLE_KEYS[table], batch_id)
            pairs = batch.where(F.col(SOURCE_TAG) == "encounters").select("PATIENT", "Id").where(
                F.col("PATIENT").isNotNull() & F.col("Id").isNotNull()
            )
            append(pairs.distinct(), VISIT_PATIENTS, "PATIENT", batch_id)

            direct = batch.select(
                F.coalesce(
                    F.when(F.col(SOURCE_TAG) == "encounters", F.col("Id")),
                    F.when(F.col(SOURCE_TAG).isin("conditions", "procedures"), F.col("ENCOUNTER")),
                    F.when(F.col(SOURCE_TAG) == "notes", F.col("encounter_id")),
                ).alias("Id")
            )
            new_patients = batch.where((F.col(SOURCE_TAG) == "patients") & F.col("Id").isNotNull()).select(
                F.col("Id").alias("__patient")
            )
            patient_buckets = _buckets_in(new_patients, "__patient", buckets)
            via_patients = _stored(spark, store, VISIT_PATIENTS, schemas[VISIT_PATIENTS], patient_buckets).join(
                new_patients, F.col("PATIENT") == F.col("__patient"), "left_semi"
            ).select("Id")
            touched_path = _path(root, "touched", f"{BATCH}={batch_id}")
            direct.unionByName(via_patients).where(F.col("Id").isNotNull()).distinct().write.mode(
                "overwrite"
            ).parquet(touched_path)
            touched = spark.read.parquet(touched_path)
            rebuilt, visits = rebuild_touched(spark, store, touched, schemas, codes, train_ratio, val_ratio, buckets)
            try:
                rebuilt.write.mode("overwrite").parquet(_path(root, "rows", f"{BATCH}={batch_id}"))
            finally:
                visits.unpersist()
            commit = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch"))
            commit.coalesce(1).write.mode("overwrite").parquet(_path(root, "commits", f"{BATCH}={batch_id}"))
        finally:
            batch.unpersist()

    return (
        tagged_union(streams)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )


def read_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The current training set: each visit's rows from the newest committed micro-batch that touched it."""
    touched = spark.read.schema(f"Id string, {BATCH} int").parquet(_path(root, "touched"))
    touched = touched.join(_commits(spark, root), F.col(BATCH) == F.col("batch"), "left_semi")
    newest = touched.groupBy(F.col("Id").alias("__visit")).agg(F.max(BATCH).alias("__newest"))
    rows = spark.read.schema(f"{GOLD_SCHEMA}, {BATCH} int").parquet(_path(root, "rows"))
    current = rows.join(
        newest, (F.col("encounter_id") == F.col("__visit")) & (F.col(BATCH) == F.col("__newest")), "left_semi"
    )
    return current.drop(BATCH)
