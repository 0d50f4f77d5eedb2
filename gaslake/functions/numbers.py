"""Numbers written in the exports' locale: dot thousands separators, decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def locale_number_text(text: Column) -> Column:
    """Spaces trimmed, every '.' removed and ',' turned into '.'."""
    return F.replace(F.replace(F.trim(text), F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def parse_locale_number(text: Column) -> Column:
    """'14.000,50' -> 14000.5; empty text and anything unparseable give null.

    Opt-in only: '12.5' reads as 125, because the dot is a thousands separator.
    """
    cleaned = locale_number_text(text)
    return F.when(cleaned.rlike(DECIMAL_TEXT_PATTERN), cleaned.try_cast("double"))


def locale_number_ok(text: Column) -> Column:
    """True when the text is empty after trimming or parses as a number."""
    return (F.trim(text) == "") | parse_locale_number(text).isNotNull()
