"""Clinical note cleaning as native Spark column expressions.

Notes arrive with boilerplate (confidentiality notices, signature and print
lines, generator tags) and irregular whitespace.  Cleaning lower-cases the
text, cuts every boilerplate phrase together with the rest of its line, then
collapses whitespace.  Everything here is a ``Column -> Column`` function that
stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters treated as whitespace: Python's str.isspace() set, which is
# wider than both Java's \s and Spark's trim().
WHITESPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Boilerplate phrases, in the order they are removed.  Each is a regular
# expression; a match deletes the phrase and the rest of its line.
BOILERPLATE_PHRASES = (
    r"this document is confidential",
    r"electronically signed by",
    r"printed on \d{1,2}/\d{1,2}/\d{4}",
    r"\[auto-generated\]",
)

# i: ignore case; U: Unicode-aware \d and case matching.
_PHRASE_FLAGS = "(?iU)"
# The rest of the line: only '\n' ends a line ('\r', U+0085, U+2028 and U+2029 do not).
_REST_OF_LINE = "[^\n]*"


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace (the full Unicode set)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def boilerplate_pattern(phrases: Sequence[str] = BOILERPLATE_PHRASES) -> str:
    """One regular expression deleting any phrase with the rest of its line.

    Deleting the phrases one after another and deleting the leftmost match of
    their alternation give the same text, because each deletion runs to the
    end of the line; one pass over the note is cheaper than one per phrase.
    Phrases must not match a line break.
    """
    if not phrases:
        raise ValueError("at least one boilerplate phrase is required")
    return _PHRASE_FLAGS + "(?:" + "|".join(f"(?:{p})" for p in phrases) + ")" + _REST_OF_LINE


def strip_boilerplate(c: Column, phrases: Sequence[str] = BOILERPLATE_PHRASES) -> Column:
    """Lower-case and trim a note, then cut each boilerplate phrase to end of line.

    The result may be empty; NULL stays NULL.  A phrase starting mid-line
    removes the real text after it on that line, and a phrase written with
    irregular spacing is not recognised.
    """
    lowered = trim_whitespace(F.lower(c))
    return F.regexp_replace(lowered, boilerplate_pattern(phrases), "")


def collapse_whitespace(c: Column) -> Column:
    """Turn each whitespace run into one space, trim, and make '' NULL.

    Every whitespace character is first mapped to U+0020 with a character
    translation, so the remaining regular expression only looks for runs of
    spaces, which is much cheaper than testing a wide character class.
    """
    spaces = F.translate(c, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    collapsed = F.trim(F.regexp_replace(spaces, "  +", " "))
    return F.nullif(collapsed, F.lit(""))


def normalize_note(c: Column, phrases: Sequence[str] = BOILERPLATE_PHRASES) -> Column:
    """Clean a clinical note: strip boilerplate, then collapse whitespace.

    The order matters: collapsing first would remove the line ends that bound
    each deletion.  A note of only boilerplate or whitespace becomes NULL.
    """
    return collapse_whitespace(strip_boilerplate(c, phrases))


def has_text(c: Column) -> Column:
    """True when a note is non-NULL and not empty after trimming spaces.

    Only U+0020 is trimmed here, so a note of tabs or line breaks counts as
    text; cleaned notes never contain those.
    """
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def code_points(c: Column) -> Column:
    """Number of Unicode code points in a string (NULL for NULL)."""
    return F.char_length(c)
