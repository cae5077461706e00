"""Column expressions for raw listing text.

Every function here maps Columns to Columns, so the work stays inside the JVM
and inside whole-stage code generation (or, for the array lambdas, at least
inside the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw values that mean "missing" in every text column of a raw listing drop.
NULL_TOKENS = ("", "N/A", "NA", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A")

# Unicode whitespace as Python's str.isspace() sees it.  Java's (?U)\s covers the
# White_Space property; Python also treats the four separators U+001C..U+001F
# as whitespace, so they are added explicitly.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_WHITESPACE_RUN = r"(?U)" + WHITESPACE_CLASS + "+"
_EDGE_WHITESPACE = r"(?U)^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"

# A word for title-casing is a run of cased letters; anything else (digits,
# hyphens, apostrophes, uncased scripts such as Arabic) separates words.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"
_CASE_RUNS = "([" + _CASED + "]+|[^" + _CASED + "]+)"

UNTITLED = "Untitled Listing"
UNKNOWN = "Unknown"


def null_if_token(col: Column | str) -> Column:
    """Null when the raw value is one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_ws(col: Column | str) -> Column:
    """Trim Unicode whitespace (tabs, no-break spaces, ...) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


# Text that is printable ASCII with single inner spaces needs no
# whitespace work; checking that is a cheap linear scan.
_NEEDS_WS_WORK = r"[^\x21-\x7e ]|  |^ | $"
_BLANK = r"(?U)^[\s\x1c-\x1f]*$"


def collapse_ws(col: Column | str) -> Column:
    """Replace each run of Unicode whitespace by one space and trim."""
    c = F.col(col) if isinstance(col, str) else col
    return _bind(
        c,
        lambda v: F.when(
            v.rlike(_NEEDS_WS_WORK), F.trim(F.regexp_replace(v, _WHITESPACE_RUN, " "))
        ).otherwise(v),
    )


def _bind(value: Column, body) -> Column:
    """Evaluate `value` once and use it several times in `body`."""
    return F.element_at(F.transform(F.array(value), body), 1)


def title_case(col: Column | str) -> Column:
    """Title-case like Python's str.title(): a cased letter that follows any
    uncased character starts a word, every other cased letter is lower-cased.

    Spark's initcap only starts words after a space, so the text is split
    into runs of cased and uncased characters and each run is initcapped
    alone (measured faster than spacing out non-letters around initcap)."""
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_CASE_RUNS), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def clean_text(col: Column | str, default: str = UNKNOWN) -> Column:
    """Null tokens → null; collapse whitespace, trim, title-case; null or blank
    gives `default`."""
    value = null_if_token(col)
    return F.when(value.isNull() | value.rlike(_BLANK), F.lit(default)).otherwise(
        title_case(collapse_ws(value))
    )


def is_missing_text(col: Column | str) -> Column:
    """True when the value is null, a null token, or only whitespace."""
    value = null_if_token(col)
    return value.isNull() | (strip_ws(value) == "")


def url_key(col: Column | str) -> Column:
    """The case-insensitive identity of a listing URL: trimmed and lower-cased."""
    return F.lower(strip_ws(col))
