"""The corpus jobs over a folder of tables, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.archives import read_archives, shared_folder, write_archives
from cohortforge.llm.contamination import find_contamination
from cohortforge.llm.language import fit_languages, identify_languages
from cohortforge.llm.licences import find_licences
from cohortforge.llm.mixing import mix_sources
from cohortforge.llm.near_duplicates import near_duplicate_classes
from cohortforge.llm.passages import remove_repeated_passages
from cohortforge.llm.personal import replace_personal_data
from cohortforge.llm.phrases import mine_phrases
from cohortforge.llm.quality import score_quality
from cohortforge.llm.search import rank_documents
from cohortforge.llm.substrings import remove_repeated_substrings
from cohortforge.llm.tokens import count_tokens

SOURCE_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5
SURROGATE_KEY = "corpus-release-1"
TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """The labelled documents of good quality without toxic content."""
    return table(spark, root, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the counts of the quality rules and whether it stays."""
    scored = score_quality(table(spark, root, "documents"), trusted_documents(spark, root), toxicity=table(spark, root, "labels"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes removed because 100-byte strings around them occur earlier."""
    return remove_repeated_substrings(table(spark, root, "documents"), with_bytes=False).drop("kept_bytes")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words removed because a smaller document has their 13-word passage."""
    return remove_repeated_passages(table(spark, root, "documents"), with_text=False).drop("kept_text")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the licence that its text is, and those that single lines are."""
    return find_licences(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per page, its record as read back from the archives that all pages are written to."""
    folder = shared_folder(spark, "archives")
    files = write_archives(table(spark, root, "pages"), folder)
    records = read_archives(files, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its main language by a model of the documents outside a held-out quarter."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages", "shares")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words that a mix with weights 3, 1, 2 over the sources takes of it."""
    taken = mix_sources(table(spark, root, "documents"), SOURCE_WEIGHTS, MIX_SHARE).taken()
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(table(spark, root, "documents"), SURROGATE_KEY)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the class of copies and near copies that it is in."""
    return near_duplicate_classes(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item."""
    return find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents with most in common with each benchmark item."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words occur together most above chance."""
    return mine_phrases(table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its tokens and whether it fits a context of 2048. The tokenizer's file
    lies in the folder that TOKENIZER_DIR names."""
    return count_tokens(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
