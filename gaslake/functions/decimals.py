"""Fixed-scale measures of the mart and exact arithmetic on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MART_TYPE = "decimal(38,10)"
# One digit narrower, so that a difference of two values still fits at scale 10.
NARROW_TYPE = "decimal(37,10)"


def to_mart_decimal(value: Column | str) -> Column:
    """A double at the mart's fixed scale.

    The cast reads the double's shortest decimal spelling and rounds half away
    from zero at ten places.  NaN, infinities and out-of-range values become
    null instead of failing the job.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(value), value.try_cast(MART_TYPE))


def exact_difference(a: Column, b: Column) -> Column:
    """``a - b`` on mart decimals without losing the tenth decimal place."""
    return (a.cast(NARROW_TYPE) - b.cast(NARROW_TYPE)).cast(MART_TYPE)


def percent_change(change: Column, base: Column) -> Column:
    """``change / base * 100`` as a double; null when base is null or zero."""
    return F.when(base != 0, change.cast("double") / base.cast("double") * F.lit(100.0))
