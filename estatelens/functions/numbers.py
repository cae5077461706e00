"""Column expressions that turn number text into doubles and decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.functions.text import strip_ws

# Plain decimal or exponent notation with an optional sign: 4200000,
# 4200000.00, 4.2e6, -5, .5.  Spark's own cast also takes 12d, 0x1p3, NaN and
# Infinity, which must stay null, so the text is checked first.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# What is left of card text after keeping only digits and dots must look like
# this to parse; 1.200.000 and a lone dot do not.
DIGITS_AND_DOT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Arabic-Indic (U+0660..U+0669) and Eastern Arabic-Indic (U+06F0..U+06F9)
# digits, mapped in order onto 0-9.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
EASTERN_ARABIC_INDIC_DIGITS = "۰۱۲۳۴۵۶۷۸۹"


def finite_or_null(c: Column) -> Column:
    """Null out NaN and infinities (a huge exponent overflows to infinity)."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), None).otherwise(c)


def parse_plain_number(col: Column | str) -> Column:
    """Strict number parsing of raw listing fields; anything else is null.

    No missing-value token matches the pattern, so tokens need no separate
    test; padded text is trimmed only when the plain text does not match."""
    c = F.col(col) if isinstance(col, str) else col
    text = strip_ws(c)
    return finite_or_null(
        F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double")).when(
            text.rlike(PLAIN_NUMBER), text.try_cast("double")
        )
    )


def parse_card_number(col: Column | str) -> Column:
    """Loose number parsing of listing-card text: map Arabic-Indic digits,
    keep only digits and dots, then parse.  There are no units, signs or
    ranges: '95 m2' gives 952 and '3-4' gives 34."""
    c = F.col(col) if isinstance(col, str) else col
    mapped = F.translate(
        F.translate(c, ARABIC_INDIC_DIGITS, "0123456789"),
        EASTERN_ARABIC_INDIC_DIGITS,
        "0123456789",
    )
    kept = F.regexp_replace(mapped, r"[^0-9.]", "")
    return finite_or_null(F.when(kept.rlike(DIGITS_AND_DOT), kept.try_cast("double")))


def half_away_cents_mean(sum_cents: str, n: str) -> Column:
    """Exact mean of integer cents rounded half away from zero, as decimal(14,2).

    `sum_cents` and `n` name bigint columns.  Integral division keeps the
    arithmetic exact; a decimal average would round to 6 places first and a
    final round to 2 places could then be a cent off."""
    cents = F.expr(
        f"CASE WHEN {sum_cents} >= 0 THEN (2 * {sum_cents} + {n}) div (2 * {n}) "
        f"ELSE -((-2 * {sum_cents} + {n}) div (2 * {n})) END"
    )
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(14,2)")


def to_cents(col: Column | str) -> Column:
    """decimal(x,2) money → exact integer cents (bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * 100).cast("bigint")
