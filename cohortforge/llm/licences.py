"""Recognising licence texts whatever their layout, by the digest of a canonical form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.licence_texts import LICENCES

# Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "sub license": "sublicense",
    "non-commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "http://": "https://",
}
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright|©|\(c\))[^\p{L}\p{N}\n]*(?:\(c\)|©|c\b|[0-9<\[])[^\n]*$"


def canonical_text(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, equivalent spellings made one,
    and single spaces. Null stays null."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    plain = reduce(lambda x, pair: F.replace(x, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS.items(), plain)
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def text_digest(text: Column) -> Column:
    """The digest of the canonical form; null for null and for texts without a word."""
    form = canonical_text(text)
    return F.when(form != "", F.sha2(form, 256))


def known_digests(spark, licences: Mapping[str, Sequence[str]]) -> DataFrame:
    """(digest, licence) of known texts, which the caller lists, so their number is fixed."""
    rows = [(name, text) for name, texts in licences.items() for text in texts]
    return spark.createDataFrame(rows, "licence string, text string").select(text_digest(F.col("text")).alias("digest"), "licence")


def find_licences(docs: DataFrame, licences: Mapping[str, Sequence[str]] = LICENCES) -> DataFrame:
    """Find the documents that are a known licence text, and those with a line that is one.

    Whole texts and their single lines are canonicalised and digested, and the digests are
    joined to those of the known texts, which ``licences`` lists by identifier. Needs ``doc_id`` and ``text``; other columns are
    ignored. Returns one row per ``doc_id``: ``text_digest``, ``licence`` (of the whole
    text, or null) and ``line_licences`` (a sorted set).

    Rows that share an id, null included, are reported together: the first digest and
    licence in order, and all line licences. A text that is null or has no word has no
    digest and no licence. An empty table gives an empty result.
    """
    known = F.broadcast(known_digests(docs.sparkSession, licences))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: F.length(x) > 0), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part")))
    parts = docs.select("doc_id", F.explode(F.concat(whole, F.coalesce(lines, F.array().cast("array<struct<whole:boolean,part:string>>")))).alias("x"))
    digests = parts.select("doc_id", "x.whole", text_digest(F.col("x.part")).alias("digest"))
    return (
        digests.join(known, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("line_licences"),
        )
    )
