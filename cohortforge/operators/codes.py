"""Diagnosis code validation against the code list, and code-list diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.codes import normalize_code


def code_set(codes: DataFrame, col: str = "code") -> DataFrame:
    """The non-NULL list entries as a one-column ``code`` DataFrame, exactly as written.

    Repeated entries are harmless in the semi and anti joins below, so the
    list is not deduplicated here (that would cost a shuffle).
    """
    return codes.select(F.col(col).alias("code")).where(F.col("code").isNotNull())


def read_code_list(codes: DataFrame, col: str = "code") -> DataFrame:
    """The distinct non-NULL codes of the list, unchanged (no trimming, case or dot change)."""
    return code_set(codes, col).distinct()


def _valid_code_join(df: DataFrame, codes: DataFrame, code_col: str, how: str, normalize_list: bool):
    listed = code_set(codes)
    if normalize_list:
        listed = listed.select(normalize_code(F.col("code")).alias("code"))
    listed = listed.withColumnRenamed("code", "__listed_code")
    return df.join(listed, normalize_code(F.col(code_col)) == F.col("__listed_code"), how)


def keep_valid_codes(
    df: DataFrame, codes: DataFrame, code_col: str = "CODE", normalize_list: bool = False
) -> DataFrame:
    """Keep rows whose normalised code is in the list; the raw code is retained.

    By default the list is used as written, so a dotted or lower-case entry
    matches nothing; ``normalize_list=True`` normalises it too.  NULL codes
    are invalid.  Spark broadcasts the list if its size estimate is below the
    session's threshold, and then the (possibly skewed) diagnosis rows never
    shuffle.
    """
    return _valid_code_join(df, codes, code_col, "left_semi", normalize_list)


def reject_invalid_codes(
    df: DataFrame, codes: DataFrame, code_col: str = "CODE", normalize_list: bool = False
) -> DataFrame:
    """The rows :func:`keep_valid_codes` removes, NULL codes included."""
    return _valid_code_join(df, codes, code_col, "left_anti", normalize_list)


def count_invalid_codes(df: DataFrame, codes: DataFrame, code_col: str = "CODE") -> DataFrame:
    """One row: the number of rows the code check removes."""
    return reject_invalid_codes(df, codes, code_col).agg(F.count(F.lit(1)).alias("rows"))


def invalid_code_frequencies(conditions: DataFrame, codes: DataFrame) -> DataFrame:
    """Rejected diagnosis rows per normalised code: rows, visits and raw spellings."""
    rejected = reject_invalid_codes(conditions, codes)
    return rejected.groupBy(normalize_code(F.col("CODE")).alias("code_normalized")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ENCOUNTER").alias("encounters"),
        F.count_distinct("CODE").alias("spellings"),
    )


def code_list_defects(codes: DataFrame) -> DataFrame:
    """List entries that can never match a normalised code, or that are listed twice."""
    listed = code_set(codes).groupBy("code").agg(F.count(F.lit(1)).alias("listed"))
    matchable = F.col("code") == normalize_code(F.col("code"))
    return (
        listed.withColumn("matchable", matchable)
        .where((F.col("listed") > 1) | ~F.col("matchable"))
        .select("code", "listed", "matchable")
    )


def _one_left_out(text: Column) -> Column:
    """A text and all texts made by leaving out one of its characters."""
    without = lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.when(i == 0, text).otherwise(without(i))))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters turns ``a`` into ``b``."""
    part = lambda i, n: F.substr(a, i, F.lit(n))
    swap = lambda i: F.concat(F.substr(a, F.lit(1), i - 1), part(i + 1, 1), part(i, 1), F.substr(a, i + 2))
    return (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swap(i) == b)


def suggest_corrections(conditions: DataFrame, codes: DataFrame) -> DataFrame:
    """For each rejected diagnosis code, the listed codes at most one typing error away.

    ``errors`` is 0 where only the list's spelling differs, and 1 for a character
    too many, missing or wrong, or two swapped.  Codes that are one error apart
    share a form with one character left out, so they meet in an ordinary join.
    A code with nothing near has a NULL suggestion.
    """
    rejected = reject_invalid_codes(conditions.where(F.col("CODE").isNotNull()), codes)
    rejected = rejected.groupBy(normalize_code(F.col("CODE")).alias("code_normalized")).agg(F.count(F.lit(1)).alias("rows"))
    listed = code_set(codes).select(normalize_code(F.col("code")).alias("suggestion")).distinct()
    # a text longer than any listed code by more than one character has no code near it
    longest = listed.agg(F.max(F.length("suggestion")).alias("n")).scalar()
    short = rejected.where(F.length("code_normalized") <= longest + 1)
    left = short.select("code_normalized", F.explode(_one_left_out(F.col("code_normalized"))).alias("form"))
    right = listed.select("suggestion", F.explode(_one_left_out(F.col("suggestion"))).alias("form"))
    pairs = left.join(right, "form").select("code_normalized", "suggestion").distinct()
    a, b = F.col("code_normalized"), F.col("suggestion")
    errors = F.when(a == b, 0).when((F.levenshtein(a, b) == 1) | _swapped(a, b), 1)
    near = pairs.withColumn("errors", errors).where(F.col("errors").isNotNull())
    fewest = F.min("errors").over(Window.partitionBy("code_normalized"))
    best = near.withColumn("fewest", fewest).where(F.col("errors") == F.col("fewest")).drop("fewest")
    return rejected.join(best, "code_normalized", "left").select("code_normalized", "rows", "suggestion", "errors")
