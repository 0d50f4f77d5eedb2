"""Versions of a raw feed: every load of a gas-day instant is a version.

Loads are ordered by ``created_dt`` ascending with a missing load time after
all others, then by ``id`` (byte order) so that rows of one load never tie.

Two shapes of work appear here:

* one row per instant (first or last version, audits).  These are top-1 or
  aggregate plans, which Spark reduces on the map side before the shuffle,
  so an over-polled instant costs one row per input partition.
* one row per load (``version_rank``, ``revision_history``,
  ``raw_change_points``).  A single window partitioned by instant would put
  an over-polled instant into one task, so ``number_loads`` cuts the table
  into slices along the whole load order, numbers rows inside a slice and
  adds the counts of the instant's earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaslake.operators.positions import SLICE, running_sums, sliced, with_neighbours

KEY = "gas_day"


def load_order(keep: str = "first") -> list[Column]:
    """Sort order that puts the kept version first.

    ``first``: oldest load first, a missing load time last, then ``id``.
    ``last``: newest load first, a missing load time counting as newest,
    then ``id`` descending.
    """
    if keep == "first":
        return [F.col("created_dt").asc_nulls_last(), F.col("id").asc()]
    if keep == "last":
        return [F.col("created_dt").desc_nulls_first(), F.col("id").desc()]
    raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")


def load_key() -> Column:
    """A struct that sorts ascending in load order, for ``min_by``/``max_by``."""
    return F.struct(
        F.col("created_dt").isNull().alias("late"),
        F.col("created_dt").alias("created_dt"),
        F.col("id").alias("id"),
    )


def pick_version(raw: DataFrame, keep: str = "first", key: str | list[str] = KEY) -> DataFrame:
    """The whole kept row of every instant (or other ``key``), nulls included.

    ``row_number() = 1`` becomes a WindowGroupLimit that also runs before the
    shuffle, so each input partition sends at most one row per instant.
    """
    w = Window.partitionBy(key).orderBy(*load_order(keep))
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_version(raw: DataFrame) -> DataFrame:
    """First-loaded row per instant; later corrections never win."""
    return pick_version(raw, "first")


def last_version(raw: DataFrame) -> DataFrame:
    """Last-loaded row per instant, so corrections win."""
    return pick_version(raw, "last")


def number_loads(raw: DataFrame, values: Sequence[str] = (), key: str = KEY) -> DataFrame:
    """Add ``rn`` (1, 2, ... in load order per instant) and ``prev_<v>``.

    ``prev_<v>`` is the value of column ``v`` in the previous load of the
    same instant, null for the first.  Slices of the load order hold near
    equal rows however the instants are spread, so no task grows with an
    over-polled instant.
    """
    rows = sliced(raw, [F.col(key), *load_order("first")], "loads")
    in_slice = Window.partitionBy(key, SLICE).orderBy(*load_order("first"))
    local = rows.select(
        "*",
        F.row_number().over(in_slice).alias("_local_rn"),
        *[F.lag(v).over(in_slice).alias(f"_local_prev_{v}") for v in values],
    )
    last_of_slice = F.max_by(F.struct(*[F.col(v) for v in values] or [F.lit(0)]), load_key())
    stats = rows.groupBy(key, SLICE).agg(F.count(F.lit(1)).alias("_n"), last_of_slice.alias("_last"))
    earlier = Window.partitionBy(key).orderBy(SLICE)
    stats = stats.select(
        key,
        SLICE,
        F.coalesce(
            F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(earlier).alias("_prev_last"),
    )
    prev = [
        F.when(F.col("_local_rn") == 1, F.col(f"_prev_last.{v}"))
        .otherwise(F.col(f"_local_prev_{v}"))
        .alias(f"prev_{v}")
        for v in values
    ]
    return local.join(stats, [key, SLICE]).select(
        *raw.columns,
        (F.col("_offset") + F.col("_local_rn")).cast("int").alias("rn"),
        *prev,
    )


def version_rank(raw: DataFrame) -> DataFrame:
    """Number the loads of each gas-day instant, oldest first."""
    return number_loads(raw).select("id", "gas_day", "created_dt", "rn")


def differs(a: Column, b: Column) -> Column:
    """True when two values differ; null against null does not differ."""
    return ~a.eqNullSafe(b)


def revision_history(prices: DataFrame) -> DataFrame:
    """How the lira price of each instant changed from load to load."""
    numbered = number_loads(prices, ["ref_price_tl_tcm"])
    return numbered.select(
        "id",
        "gas_day",
        "rn",
        "ref_price_tl_tcm",
        F.col("prev_ref_price_tl_tcm").alias("prev_price_tl"),
        F.when(F.col("rn") == 1, F.lit(False))
        .otherwise(differs(F.col("ref_price_tl_tcm"), F.col("prev_ref_price_tl_tcm")))
        .alias("changed"),
    )


def raw_change_points(prices: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the first load of each instant and every load that changed a value.

    The kept rows are unchanged input rows, the first row of every instant is
    among them, and a first-version mart built from them equals one built from
    the whole history.
    """
    numbered = number_loads(prices, list(measures))
    changed = F.lit(False)
    for m in measures:
        changed = changed | differs(F.col(m), F.col(f"prev_{m}"))
    return numbered.where((F.col("rn") == 1) | changed).select(*prices.columns)


def revision_audit(
    raw: DataFrame, measures: Sequence[str], reported: dict[str, str]
) -> DataFrame:
    """First against last load of every instant, as one aggregate.

    ``reported`` maps a measure to the stem of its output columns
    (``first_<stem>``, ``last_<stem>``).  ``revised`` is true when any
    measure differs between the first and the last load.
    """
    row = F.struct(*[F.col(m) for m in measures])
    agg = raw.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by(row, load_key()).alias("_first"),
        F.max_by(row, load_key()).alias("_last"),
    )
    revised = F.lit(False)
    for m in measures:
        revised = revised | differs(F.col(f"_first.{m}"), F.col(f"_last.{m}"))
    cols = [KEY, "n_versions"]
    for m, stem in reported.items():
        cols += [F.col(f"_first.{m}").alias(f"first_{stem}"), F.col(f"_last.{m}").alias(f"last_{stem}")]
    return agg.select(*cols, revised.alias("revised"))


def price_revision_audit(prices: DataFrame) -> DataFrame:
    """Which price corrections never reached a first-version mart."""
    measures = ["ref_price_eur_tcm", "ref_price_tl_tcm", "ref_price_usd_tcm", "ref_price_usd_mmbtu"]
    out = revision_audit(prices, measures, {"ref_price_tl_tcm": "tl", "ref_price_eur_tcm": "eur"})
    return out.select("gas_day", "n_versions", "first_tl", "last_tl", "first_eur", "last_eur", "revised")


def volume_revision_audit(volumes: DataFrame) -> DataFrame:
    """First against last volume per instant, with the distinct values seen."""
    out = revision_audit(volumes, ["trade_volume"], {"trade_volume": "volume"})
    distinct = volumes.groupBy(KEY).agg(F.count_distinct("trade_volume").alias("n_values"))
    return out.join(distinct, KEY).select(
        "gas_day", "n_versions", "first_volume", "last_volume", "n_values", "revised"
    )


def revision_settling(prices: DataFrame, measures: Sequence[str]) -> DataFrame:
    """How long corrections kept arriving for each price instant.

    Per instant: n_loads, n_changes (later loads whose prices differ from the
    load before), first_loaded (load time of the first load), last_changed
    (load time of the last load that changed a value, the first load if
    none did) and settle_hours between the two.  The spread of settle_hours
    tells how far back a load must reach to pick up corrections.
    """
    numbered = number_loads(prices, list(measures))
    changed = F.lit(False)
    for m in measures:
        changed = changed | differs(F.col(m), F.col(f"prev_{m}"))
    marked = numbered.withColumn("_changed", (F.col("rn") > 1) & changed)
    point = F.when((F.col("rn") == 1) | F.col("_changed"), F.struct("rn", "created_dt"))
    per_instant = marked.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count(F.when(F.col("_changed"), 1)).alias("n_changes"),
        F.min(point).alias("_first"),
        F.max(point).alias("_last"),
    )
    hours = (F.unix_micros("_last.created_dt") - F.unix_micros("_first.created_dt")).cast("double") / 3_600_000_000.0
    return per_instant.select(
        KEY, "n_loads", "n_changes",
        F.col("_first.created_dt").alias("first_loaded"),
        F.col("_last.created_dt").alias("last_changed"),
        hours.alias("settle_hours"),
    )


def polling_waste(raw: DataFrame, feed: str, measures: Sequence[str]) -> DataFrame:
    """Loads that repeated the previous load's values, per instant and hour of load.

    An over-polled gas day collects many loads within an hour; the share
    of repeats tells how much of that polling brought nothing new.  The
    first load of an instant is never a repeat; loads without a load time
    are grouped under a null hour.
    """
    numbered = number_loads(raw, list(measures))
    same = F.lit(True)
    for m in measures:
        same = same & ~differs(F.col(m), F.col(f"prev_{m}"))
    repeat = (F.col("rn") > 1) & same
    return numbered.groupBy(KEY, F.date_trunc("hour", "created_dt").alias("load_hour")).agg(
        F.count(F.lit(1)).alias("n_loads"), F.count(F.when(repeat, 1)).alias("n_repeats")
    ).select(F.lit(feed).alias("feed"), KEY, "load_hour", "n_loads", "n_repeats")


def revision_reversals(prices: DataFrame, by: Sequence[str], measure: str = "ref_price_tl_tcm") -> DataFrame:
    """Corrections that were later taken back, per value of ``by`` and instant.

    Loads that repeat a price form one step, and loads without one are passed
    over.  A step is a correction taken back if the steps before and after it
    have the same price.  Steps are read along slices of the load order, so an
    instant that was polled again and again spans as many tasks as it needs.
    """
    keys, order = [*by, KEY], [*by, KEY, *load_order("first")]
    loads = prices.where(F.col(measure).isNotNull() & ~F.isnan(measure)).select(*keys, "created_dt", "id", F.col(measure).alias("price"))
    placed = running_sums(sliced(loads, order, "steps"), order, {"earlier": F.lit(1)}, keys)
    marked = with_neighbours(placed, keys, load_key(), F.struct("price")).drop("next")
    starts = marked.where(F.col("previous").isNull() | (F.col("previous.price") != F.col("price"))).withColumnRenamed(
        "previous", "before")
    steps = with_neighbours(starts, keys, load_key(), F.struct("price", "earlier", "created_dt"))
    return steps.where(F.col("before.price") == F.col("next.price")).select(
        *keys, F.col("id").alias("first_id"), F.col("before.price").alias("price_before"), F.col("price").alias("price_taken_back"),
        (F.col("next.earlier") - F.col("earlier")).alias("n_rows"), F.col("created_dt").alias("corrected_at"),
        F.col("next.created_dt").alias("reversed_at"))
