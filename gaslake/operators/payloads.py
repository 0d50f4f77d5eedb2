"""What the API really sends: keys, JSON types and text formats of the landed items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaslake.functions.records import items_of, parsed_body
from gaslake.session import keep_last_of_repeated_keys, new_work_path


def json_type(value: Column) -> Column:
    """Type of a VARIANT that was parsed from JSON, by its JSON name."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean").when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object").otherwise("number")
    )


def text_shape(text: Column) -> Column:
    """A text with every run of digits written as one 9, so 2025-03-01 and 2026-11-30 look alike."""
    return F.regexp_replace(text, "[0-9]+", "9")


def payload_profile(responses: DataFrame) -> DataFrame:
    """How often each key of a feed's items comes with which type and text format, and since when.

    Every distinct response with an items array counts once, whatever its
    status.  ``share`` is the part of all items of the feed, also those that
    are no objects.  Bodies are read once and never shuffled: what leaves a
    task is one row per response, key, type and format.  Repeated landings
    are whole copies, so counts are divided by the number of landings.  The
    profile is written once, so that the items of a feed are looked up there
    instead of bringing all of its formats together in one task.
    """
    keep_last_of_repeated_keys(responses.sparkSession)
    # Beside its keys, each item gives one entry without a key, which counts the items themselves.
    entries = F.explode(F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))),
        F.coalesce(F.map_entries(F.try_variant_get("_item", "$", "map<string,variant>")), F.array())))
    items = responses.select(
        "response_id", "feed", "received_at", F.explode(items_of(parsed_body(F.col("body")))).alias("_item"))
    seen = items.select("response_id", "feed", "received_at", entries.alias("_e"))
    value = F.col("_e.value")
    kinds = seen.select(
        "response_id", "feed", "received_at", F.col("_e.key").alias("key"),
        F.when(F.col("_e.key").isNotNull(), json_type(value)).alias("json_type"),
        F.when(F.schema_of_variant(value) == "STRING", text_shape(F.try_variant_get(value, "$", "string")))
        .alias("shape"))
    by = ["feed", "key", "json_type", "shape"]
    per_response = kinds.groupBy("response_id", *by).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("received_at"))
    landings = responses.groupBy("response_id").agg(F.count(F.lit(1)).alias("landings"))
    profile = per_response.join(landings, "response_id").groupBy(*by).agg(
        F.sum(F.expr("n div landings")).alias("n_items"), F.count(F.lit(1)).alias("n_responses"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    path = new_work_path(responses.sparkSession, "payload-profile")
    profile.write.parquet(path)
    profile = responses.sparkSession.read.schema(profile.schema).parquet(path)
    # One row per feed; a null feed is a feed of its own.
    items_of_feed = profile.where("key is null").select(F.col("feed").alias("_feed"), F.col("n_items").alias("_all"))
    found = profile.where("key is not null").join(items_of_feed, F.col("feed").eqNullSafe(F.col("_feed")))
    return found.select(
        *by, "n_items", (F.col("n_items") / F.col("_all")).alias("share"), "n_responses", "first_received",
        "last_received")
