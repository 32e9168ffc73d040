"""Column-level building blocks: ``Column -> Column`` functions with no Python per row."""

from cohortforge.functions.codes import normalize_code
from cohortforge.functions.dates import age_at_visit, age_between, parse_visit_date
from cohortforge.functions.hashing import hash_bucket, split_cut_points, split_of
from cohortforge.functions.text import (
    BOILERPLATE_PHRASES,
    WHITESPACE_CHARS,
    collapse_whitespace,
    has_text,
    normalize_note,
    strip_boilerplate,
    trim_whitespace,
)

__all__ = [
    "BOILERPLATE_PHRASES",
    "WHITESPACE_CHARS",
    "age_at_visit",
    "age_between",
    "collapse_whitespace",
    "has_text",
    "hash_bucket",
    "normalize_code",
    "normalize_note",
    "parse_visit_date",
    "split_cut_points",
    "split_of",
    "strip_boilerplate",
    "trim_whitespace",
]
