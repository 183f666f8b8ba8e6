"""Column expressions shared by the audit operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted bill date layouts; the time part is dropped.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy/MM/dd", "yyyy-MM-dd HH:mm:ss")

# Plain decimal numbers: sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$"


# White space removed from both ends of labels and numbers (plain ``trim`` keeps tabs).
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def clean_label(col: Column | str) -> Column:
    """Strip white space and lower-case; null stays null."""
    return F.lower(strip_ws(col))


def parse_bill_date(col: Column | str) -> Column:
    """Parse bill date text by the layout it matches; anything else is null.

    The layouts are mutually exclusive and parsed strictly (two-digit months and
    days, no trailing text, real calendar dates).  Their separators tell them apart, so
    each text is parsed once; a failed attempt costs much more than a successful one.
    """
    text = strip_ws(col)
    iso, month_first, slashes, with_time = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in DATE_FORMATS]
    return F.to_date(F.when(F.substring(text, 3, 1) == "/", month_first).when(text.contains("/"), slashes)
                     .when(text.contains(":"), with_time).otherwise(iso))


def iso_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else is null instead of an error."""
    return F.to_date(F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit("yyyy-MM-dd")))


def parse_number(col: Column | str) -> Column:
    """Parse plain decimal text to a finite double; junk, NaN and infinities are null."""
    text = strip_ws(col)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def round_half_even(col: Column | str, places: int) -> Column:
    """Round half to even and normalise ``-0.0`` to ``0.0``."""
    return F.bround(F.col(col) if isinstance(col, str) else col, places) + F.lit(0.0)


def month_key(date_col: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def month_key_of(year: Column | str, month: Column | str) -> Column:
    """``yyyy-MM`` text from year and month numbers."""
    return F.format_string("%04d-%02d", F.col(year) if isinstance(year, str) else year,
                           F.col(month) if isinstance(month, str) else month)


def number_text(col: Column | str, places: int) -> Column:
    """Shortest text of a value already rounded to ``places`` decimals, with at least one decimal.

    ``0.5`` prints as ``0.5``, ``1.0`` as ``1.0`` and ``1.258`` as ``1.258``: the same text a
    Python ``repr`` of the rounded float gives for report-sized magnitudes.
    """
    c = F.col(col) if isinstance(col, str) else col
    fixed = F.format_string(f"%.{places}f", c)
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(c.isNull(), F.lit("None")).otherwise(F.regexp_replace(trimmed, r"\.$", ".0"))


def severity_label(impact: Column) -> Column:
    """Severity from an impact score: high at 0.75, medium at 0.45."""
    return F.when(impact >= 0.75, "high").when(impact >= 0.45, "medium").otherwise("low")


def confidence_label(support: Column) -> Column:
    """Confidence from a support score: high at 0.8, medium at 0.5."""
    return F.when(support >= 0.8, "high").when(support >= 0.5, "medium").otherwise("low")


def cap1(col: Column) -> Column:
    """Cap a score at 1."""
    return F.least(col, F.lit(1.0))


def exact_sum(value: Column) -> Column:
    """Sum as a double that does not depend on row order; null without values.

    Values that fit are summed as decimals.  One too large for that is added as a double,
    so it changes only its own group's sum.
    """
    fits = value.try_cast("decimal(28,6)")
    small, large = F.sum(fits), F.sum(F.when(fits.isNull(), value))
    return F.when(large.isNull(), small.cast("double")).otherwise(F.coalesce(small.cast("double"), F.lit(0.0)) + large)
