"""Date parsing and age arithmetic on exported string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading sign is not part of the accepted layouts, although Spark's own
# string-to-date cast would read it as an era.
_SIGNED = r"^[\x{00}-\x{20}\x{7F}-\x{9F}]*[+-]"


def parse_visit_date(c: Column) -> Column:
    """The calendar date written at the start of an ISO date or timestamp.

    Accepts ``YYYY``, ``YYYY-M[M]`` and ``YYYY-M[M]-D[D]`` (years of 4 to 7
    digits; a missing month or day is 1), the last optionally followed by
    ``T`` or a space and any further text such as a time and offset, which
    is ignored.  Surrounding whitespace and control characters are removed.
    Impossible dates, other layouts (``03/04/2019``, ``20210405``), words
    and blanks give NULL instead of failing the job.
    """
    return F.when(~F.regexp_like(c, F.lit(_SIGNED)), c.try_cast("date"))


def age_at_visit(visit: Column, birth: Column) -> Column:
    """Whole days from birth to visit divided by 365, truncated toward zero.

    Both arguments are raw strings parsed with :func:`parse_visit_date`.
    This is not calendar age: leap days make it rise a few days early, and it
    is negative when the birth follows the visit by a year or more.
    """
    return age_between(parse_visit_date(visit), parse_visit_date(birth))


def age_between(visit_date: Column, birth_date: Column) -> Column:
    """:func:`age_at_visit` on columns that are already dates."""
    return (F.datediff(visit_date, birth_date) / F.lit(365)).cast("int")
