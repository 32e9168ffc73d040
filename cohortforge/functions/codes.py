"""Diagnosis code normalisation as a native Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortforge.functions.text import trim_whitespace


def normalize_code(c: Column) -> Column:
    """Normalise a raw diagnosis code: delete dots, trim whitespace, upper-case.

    ``'\\te11.9\\u00a0'`` becomes ``'E119'``; inner whitespace stays; NULL
    stays NULL.  Exports disagree about dots and case, so both spellings of a
    code meet the same list entry after this.
    """
    return F.upper(trim_whitespace(F.translate(c, ".", "")))
