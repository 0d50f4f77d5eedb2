"""Calendar days, months and ISO 8601 text, independent of the session zone.

Raw ``gas_day`` values are instants.  The calendar date they stand for
depends on a zone, and Spark's ``to_date`` would use the session zone, so
these helpers compute dates from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
UTC = "UTC"
MARKET_ZONE = "Europe/Istanbul"

# ISO 8601 calendar date, optionally followed by a time and an offset.
ISO_DAY_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
ISO_DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ISO_HAS_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"
# Day-first dotted date of the delimited exports: d.M.yyyy.
DOTTED_DAY_PATTERN = r"^\d{1,2}\.\d{1,2}\.\d{4}$"


def calendar_date(ts: Column | str, zone: str = UTC) -> Column:
    """Calendar date of an instant as seen in ``zone``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    local = ts if zone == UTC else F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(F.floor(F.unix_micros(local) / MICROS_PER_DAY).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def instant_month(ts: Column | str, zone: str = UTC) -> Column:
    """First day of the calendar month of an instant in ``zone``."""
    return month_start(calendar_date(ts, zone))


def parse_iso_instant(text: Column) -> Column:
    """Instant of an ISO 8601 date or timestamp; date-only or zone-less means UTC.

    Anything else, including impossible dates, gives null.
    """
    zoned = (
        F.when(text.rlike(ISO_DATE_ONLY_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(ISO_HAS_OFFSET_PATTERN), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(ISO_DAY_PATTERN), zoned.try_cast("timestamp"))


def parse_day_text(text: Column) -> Column:
    """Date of ``yyyy-MM-dd`` or ``d.M.yyyy`` text; null for anything else."""
    iso = F.when(text.rlike(ISO_DATE_ONLY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    dotted = F.when(text.rlike(DOTTED_DAY_PATTERN), F.try_to_date(text, "d.M.yyyy"))
    return F.coalesce(iso, dotted)


def midnight_in_zone(day: Column, zone: str) -> Column:
    """Instant of local midnight of ``day`` in ``zone``."""
    utc_midnight = F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)
    return F.to_utc_timestamp(utc_midnight, zone)


def iso_utc_seconds(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` in UTC, fractions of a second dropped."""
    micros = F.unix_micros(ts)
    seconds = micros - F.pmod(micros, F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(seconds / MICROS_PER_DAY).cast("int"))
    secs_of_day = F.pmod(seconds, F.lit(MICROS_PER_DAY)) / 1_000_000
    clock = F.format_string(
        "%02d:%02d:%02d",
        (secs_of_day / 3600).cast("int"),
        (F.pmod(secs_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs_of_day, F.lit(60)).cast("int"),
    )
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock, F.lit("+00:00"))
