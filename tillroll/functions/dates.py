"""Date columns: strict ISO parsing, month, quarter and year labels, UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def iso_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text to a date; any other layout or an impossible day gives NULL.

    The pattern guard keeps this strict even where a lenient datetime parser is configured.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def month_label(date: Column | str) -> Column:
    """``YYYY-MM`` of a date, NULL for a NULL date."""
    return F.date_format(date, "yyyy-MM")


def year_label(date: Column | str) -> Column:
    """Four-digit year text of a date, NULL for a NULL date."""
    return F.date_format(date, "yyyy")


def quarter_label(date: Column | str) -> Column:
    """``Q1`` to ``Q4`` by calendar month; a NULL date falls to ``Q4``."""
    q = F.quarter(date)
    return F.concat(F.lit("Q"), F.coalesce(q, F.lit(4)).cast("string"))


def month_index(date: Column | str) -> Column:
    """Whole months since 0000-01: ``year * 12 + month - 1``."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_index(index: Column) -> Column:
    """``YYYY-MM`` text of a month index built by :func:`month_index`."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))
