"""Landed API responses: dedup, validation, quarantine and typed records.

A response is a batch: it loads whole or not at all.  Each landing is
parsed and checked inside its own task (``functions.records``).  Repeated
landings are whole-row copies, so they give identical verdicts and items;
instead of shuffling raw bodies to remove them first, each job removes
them from its own narrow output (verdicts keyed by ``response_id``, items
keyed by ``response_id`` and position), which moves far fewer bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaslake.frames import where_once
from gaslake.functions.days import calendar_date, parse_iso_instant
from gaslake.functions.records import (
    MODELS,
    FeedModel,
    day_instant,
    day_text,
    feed_item_reason,
    first_bad_item,
    item_reason,
    items_of,
    measure_value,
    parsed_body,
    response_reason,
)
from gaslake.session import keep_last_of_repeated_keys


def dedup_responses(responses: DataFrame) -> DataFrame:
    """Each response once: repeated landings are whole-row copies."""
    return responses.dropDuplicates(["response_id"])


def checked_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``_items``, the first failing rule and its item position.

    ``reason`` is the response-level reason if any, else the reason of the
    first failing item; ``bad_pos`` is that item's 0-based position.
    """
    keep_last_of_repeated_keys(responses.sparkSession)
    parsed = responses.withColumn("_parsed", parsed_body(F.col("body")))
    parsed = parsed.withColumn("_items", items_of(F.col("_parsed")))
    level = response_reason(F.col("http_status"), F.col("body"), F.col("_parsed"), F.col("_items"))
    bad = first_bad_item(F.col("feed"), F.col("_items"))
    return parsed.withColumn("_bad", F.when(level.isNull(), bad)).select(
        "*",
        F.coalesce(level, F.col("_bad.reason")).alias("reason"),
        F.col("_bad.pos").cast("int").alias("bad_pos"),
    ).drop("_bad")


ITEM_KEY = ["response_id", "pos"]


def validate_records(responses: DataFrame) -> DataFrame:
    """Verdict per distinct response: accepted, or the first reason it fails."""
    checked = checked_responses(responses)
    return checked.select(
        "response_id",
        "feed",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(F.col("_items").isNotNull(), F.size("_items")).cast("int").alias("n_items"),
    ).dropDuplicates(["response_id"])


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Rejected distinct responses with the reason and first failing item."""
    return rejected_of(checked_responses(responses))


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Responses that fail before any item is read, with the API's error text."""
    checked = checked_responses(responses)
    level = response_reason(F.col("http_status"), F.col("body"), F.col("_parsed"), F.col("_items"))
    message = F.try_variant_get(F.col("_parsed"), "$.errors[0].errorMessage", "string")
    failing = checked.select("*", level.alias("_level"), message.alias("_message"))
    return where_once(failing, F.col("_level").isNotNull()).select(
        "response_id", "run_id", "feed", "http_status", "received_at",
        F.col("_level").alias("reason"), F.col("_message").alias("error_message"),
    ).dropDuplicates(["response_id"])


def exploded_items(checked: DataFrame, keep: Column | None = None) -> DataFrame:
    """One row per item (``pos``, ``_item``) of the rows where ``keep`` holds."""
    items = F.col("_items") if keep is None else F.when(keep, F.col("_items"))
    exploded = checked.select("*", F.posexplode_outer(items).alias("pos", "_item"))
    return exploded.where(F.col("pos").isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def json_items_explode(responses: DataFrame) -> DataFrame:
    """One row per element of every landed body's ``items`` array, as JSON text.

    Every landing is exploded, repeated ones included.  A body without an
    items array gives one row with error ``no_items``; an empty array none.
    """
    keep_last_of_repeated_keys(responses.sparkSession)
    items = items_of(parsed_body(F.col("body")))
    elements = F.transform(
        items,
        lambda x, i: F.struct(
            i.cast("int").alias("pos"), F.to_json(x).alias("item"), F.lit(None).cast("string").alias("error")
        ),
    )
    missing = F.array(F.struct(
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("item"),
        F.lit("no_items").alias("error"),
    ))
    rows = responses.select("response_id", "feed", F.explode(F.coalesce(elements, missing)).alias("r"))
    return rows.select("response_id", "feed", "r.pos", "r.item", "r.error")


def record_quarantine(responses: DataFrame) -> DataFrame:
    """Every item breaking the record model, with its position, text and reason."""
    items = exploded_items(checked_responses(responses))
    judged = items.select("response_id", "feed", "pos", "_item",
                          feed_item_reason(F.col("feed"), F.col("_item")).alias("reason"))
    return where_once(judged, F.col("reason").isNotNull()).select(
        "response_id", "feed", "pos", F.to_json("_item").alias("item"), "reason"
    ).dropDuplicates(ITEM_KEY)


def typed_records(responses: DataFrame, model: FeedModel) -> DataFrame:
    """Items of one feed mapped to the typed record, unvalidated."""
    items = exploded_items(checked_responses(responses.where(F.col("feed") == model.feed)))
    return items.select(
        "response_id",
        "pos",
        day_text(F.col("_item"), model).alias("gas_day_text"),
        *[measure_value(F.col("_item"), key).alias(col) for key, col in model.measures.items()],
    ).dropDuplicates(ITEM_KEY)


def new_row_id() -> Column:
    """A fresh random identifier for a raw row."""
    return F.expr("uuid()")


def accepted_items(responses: DataFrame, model: FeedModel) -> DataFrame:
    """Items of accepted responses of one feed, typed, before audit columns.

    Columns: response_id, run_id, pos, received_at, gas_day and the feed's measures.
    """
    return accepted_items_of(checked_responses(responses.where(F.col("feed") == model.feed)), model)


def accepted_items_of(checked: DataFrame, model: FeedModel) -> DataFrame:
    """``accepted_items`` from landings already passed through ``checked_responses``.

    Each (response_id, pos) appears once, however often the response landed.
    """
    items = exploded_items(checked, (F.col("feed") == model.feed) & F.col("reason").isNull())
    return items.select(
        "response_id",
        "run_id",
        "pos",
        "received_at",
        day_instant(F.col("_item"), model).alias("gas_day"),
        *[measure_value(F.col("_item"), key).alias(col) for key, col in model.measures.items()],
    ).dropDuplicates(ITEM_KEY)


def rejected_of(checked: DataFrame) -> DataFrame:
    """Rejected responses with reason and failing position, each response once."""
    return where_once(checked, F.col("reason").isNotNull()).select(
        "response_id", "feed", "reason", F.col("bad_pos").alias("pos")
    ).dropDuplicates(["response_id"])


def with_audit_columns(items: DataFrame) -> DataFrame:
    """A new unique ``id`` per row and the response's arrival as ``created_dt``."""
    return items.withColumn("id", new_row_id()).withColumn("created_dt", F.col("received_at"))


def raw_rows(responses: DataFrame, model: FeedModel) -> DataFrame:
    """Rows a load appends to the feed's raw table: validated, typed, audited."""
    audited = with_audit_columns(accepted_items(responses, model))
    return audited.select("gas_day", *model.columns, "id", "created_dt")


def response_window_check(responses: DataFrame) -> DataFrame:
    """Whether each response returned only days inside the window it asked for."""
    checked = where_once(checked_responses(responses), F.col("_items").isNotNull())
    request = F.try_parse_json(F.col("request_body"))

    def bound(key: str) -> Column:
        return calendar_date(parse_iso_instant(F.try_variant_get(request, f"$.{key}", "string")))

    def day_of(feed: Column, item: Column) -> Column:
        out = None
        for name, model in MODELS.items():
            out = (F.when if out is None else out.when)(feed == name, calendar_date(day_instant(item, model)))
        return out

    days = F.filter(F.transform("_items", lambda x: day_of(F.col("feed"), x)), lambda d: d.isNotNull())
    with_days = checked.select(
        "response_id", "feed", bound("startDate").alias("requested_start"),
        bound("endDate").alias("requested_end"),
        F.size("_items").cast("bigint").alias("n_items"), days.alias("_days"),
    )
    outside = F.filter(
        "_days", lambda d: (d < F.col("requested_start")) | (d > F.col("requested_end"))
    )
    return with_days.select(
        "response_id", "feed", "requested_start", "requested_end", "n_items",
        F.array_min("_days").alias("first_day"), F.array_max("_days").alias("last_day"),
        F.size(outside).cast("bigint").alias("n_outside"),
    ).dropDuplicates(["response_id"])


__all__ = [
    "accepted_items", "accepted_items_of", "checked_responses", "dedup_responses", "exploded_items", "item_reason",
    "json_items_explode", "raw_rows", "record_quarantine", "rejected_of", "rejected_responses",
    "response_quarantine", "response_window_check", "typed_records", "validate_records", "with_audit_columns",
]
