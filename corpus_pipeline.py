"""From raw documents to a training mix: quality, duplicates, benchmark leaks, personal
data, source weights.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it as Parquet
to the shared checkpoint folder and reads it again for the next one, so a lost executor
costs one stage at most. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.archives import shared_folder
from cohortforge.llm.contamination import find_contamination
from cohortforge.llm.mixing import mix_sources
from cohortforge.llm.near_duplicates import near_duplicate_classes
from cohortforge.llm.personal import replace_personal_data
from cohortforge.llm.quality import score_quality
from cohortforge.llm.queries import MIX_SHARE, SOURCE_WEIGHTS, SURROGATE_KEY, table, trusted_documents


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns as one, so that their names can't meet those of a stage."""
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", others.alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(*(F.col("text" if name == "text" else f"others.`{name}`").alias(name) for name in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or are toxic. Null and empty texts fail;
    repeated rows are judged alike; an empty table stays empty. Columns stay as they are."""
    scored = score_quality(_packed(docs), trusted_documents(spark, root), toxicity=table(spark, root, "labels"))
    return _unpacked(scored.filter("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates, and one row
    of it. Rows with one id but different texts are different documents. Documents without
    an id can't be compared and stay, null texts are alone, and an empty table stays empty.
    Columns stay as they are."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")).alias("key")
    keyed = docs.select(key, F.struct("*").alias("document"))
    ids = docs.select(key, F.col("doc_id").alias("id")).distinct()
    classes = near_duplicate_classes(docs.select(key.alias("doc_id"), "text")).withColumnRenamed("doc_id", "key")
    placed = classes.join(ids, "key").checkpoint()
    firsts = placed.groupBy("class_id").agg(F.min(F.struct("id", "key")).alias("first")).select(F.col("first.key").alias("key"))
    others = placed.join(firsts, "key", "left_anti").select("key")
    alone = F.when(F.col("key").isNull(), F.monotonically_increasing_id())
    left = keyed.join(others, "key", "left_anti").withColumn("alone", alone)
    return left.dropDuplicates(["key", "alone"]).select("document.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts stay, repeated rows
    stay or go together, and an empty table stays empty. Columns stay as they are."""
    key = F.xxhash64("doc_id", "text").alias("key")
    leaks = find_contamination(docs.select(key.alias("doc_id"), "text"), table(spark, root, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("key")).distinct()
    return docs.select(key, F.struct("*").alias("document")).join(leaks, "key", "left_anti").select("document.*")


def replace_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put surrogates in place of personal data. Every row stays; null texts stay null,
    repeated rows change alike, and an empty table stays empty. Other columns stay as they are."""
    return _unpacked(replace_personal_data(_packed(docs), SURROGATE_KEY), docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The words of the mix in its order, each piece with its slot and document."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE).text(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("personal data", replace_private),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs, folder = table(spark, root, "documents"), shared_folder(spark, "corpus")
    for number, (_name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
