"""Text labels used by reports and dashboard panels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discount band labels, in band order; the dash is U+2013.
NO_DISCOUNT = "No Discount"
UP_TO_10 = "1–10%"
UP_TO_20 = "11–20%"
OVER_20 = "20%+"

ELLIPSIS = "…"


def discount_band(discount: Column | str) -> Column:
    """Band of a discount fraction by the first matching rule.

    0 is 'No Discount'; up to 0.10 (inclusive, negatives too) '1–10%'; up to 0.20
    '11–20%'; anything else, NULL included, '20%+'.
    """
    d = F.col(discount) if isinstance(discount, str) else discount
    return (
        F.when(d == 0, F.lit(NO_DISCOUNT))
        .when(d <= F.lit(0.10).cast("decimal(5,4)"), F.lit(UP_TO_10))
        .when(d <= F.lit(0.20).cast("decimal(5,4)"), F.lit(UP_TO_20))
        .otherwise(F.lit(OVER_20))
    )


def shorten(text: Column | str, max_chars: int = 28) -> Column:
    """The text if at most ``max_chars`` characters, else its first ``max_chars`` plus '…'."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.length(c) > max_chars, F.concat(F.substring(c, 1, max_chars), F.lit(ELLIPSIS))).otherwise(c)


def percent_label(pct: Column, places: int = 1) -> Column:
    """``20.0%``: the value with exactly ``places`` decimals and a percent sign."""
    return F.concat(pct.cast(f"decimal(38,{places})").cast("string"), F.lit("%"))
