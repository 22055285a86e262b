"""Column expressions that turn raw extract text into typed values.

Every rule here is a built-in Spark expression, so parsing stays inside whole-stage code generation
and never leaves the JVM. A value that does not follow its rule becomes null instead of raising,
because the extract is known to carry malformed text and every row must be kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of every raw value.
WHITE_SPACE = " \t\n\r\f\u000b"

# Tokens that the export writes for a missing value, after trimming.
MISSING_TOKENS = ("", "NA", "NaN")

# An integer: optional sign and digits, or a number whose fraction is all zeros (123.0).
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# A decimal number written with a point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A day as YYYY-MM-DD, alone or followed by a space and a time of day HH:MM:SS.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

NANOS_PER_DAY = 86_400_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The value with white space removed at both ends; null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_missing(c: Column | str) -> Column:
    """True when the raw value is null or, once trimmed, empty, ``NA`` or ``NaN``."""
    t = trimmed(c)
    return t.isNull() | t.isin(*MISSING_TOKENS)


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with the missing-value tokens turned into null. Case is kept."""
    t = trimmed(c)
    return F.when(~t.isin(*MISSING_TOKENS), t)


def parse_bigint(c: Column | str) -> Column:
    """A 64-bit integer from text: sign and digits, or a zero fraction; anything else is null.

    Plain integers take the direct cast; the pattern is only tested on the rare values the cast
    refuses, such as ``123.0``.
    """
    t = clean_text(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.coalesce(t.try_cast("bigint"), F.when(t.rlike(INTEGER_PATTERN), whole.try_cast("bigint")))


def _decimal(t: Column) -> Column:
    # Only digits, points and signs may remain; the cast then rejects any malformed arrangement,
    # while exponents, ``Infinity`` and type suffixes never reach it.
    return F.when(F.translate(t, "0123456789.+-", "") == "", t.try_cast("double"))


def parse_double(c: Column | str) -> Column:
    """A double from a decimal number written with a point; anything else is null."""
    return _decimal(clean_text(c))


def parse_decimal_comma(c: Column | str) -> Column:
    """A double from a decimal number written with a point or a comma; anything else is null."""
    return _decimal(F.translate(clean_text(c), ",", "."))


def parse_day(c: Column | str) -> Column:
    """The calendar day of ``YYYY-MM-DD`` text, with an optional time of day that is ignored.

    Impossible days such as 2025-02-30 and every other layout give null.
    """
    t = clean_text(c)
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def epoch_nanos_to_date(c: Column | str) -> Column:
    """The UTC calendar day that contains an instant given as nanoseconds since 1970-01-01.

    Integer floor division, so a time of day never moves the day and -1 falls on 1969-12-31; the
    value never passes through a floating-point number.
    """
    nanos = _col(c).cast("bigint")
    per_day = F.lit(NANOS_PER_DAY).cast("decimal(20,0)")
    # Subtracting the non-negative remainder leaves an exact multiple of a day, so the decimal
    # quotient is an exact whole number of days.
    whole_days = (nanos.cast("decimal(20,0)") - F.pmod(nanos, F.lit(NANOS_PER_DAY))) / per_day
    return F.date_from_unix_date(whole_days.cast("int"))


def normalize_name(name: str) -> str:
    """A header trimmed of white space and lower-cased; inner characters stay."""
    return name.strip().lower()
