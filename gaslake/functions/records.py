"""Feed record models and JSON item checks as column expressions.

A landed body is parsed once into a VARIANT; its ``items`` array is checked
and mapped with higher-order functions (``transform``/``filter``), so a
response is validated inside one task without exploding and regrouping it.

The record model follows the feed's API: every model key is required but
may be null; the day must be a string holding an ISO 8601 date or
timestamp; a measure may be null, a JSON number, or a string holding a
decimal number ('12.5'; '1,5' is rejected).  Other keys are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaslake.functions.days import parse_iso_instant

PRICE_FEED = "daily-reference-price"
VOLUME_FEED = "total-trade-volume"

NUMERIC_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Response-level reasons, in the order they are checked.
HTTP_STATUS, NO_BODY, NOT_JSON, NO_ITEMS = "http_status", "no_body", "not_json", "no_items"
# Item-level reasons, in the order they are checked.
MISSING_KEY, BAD_DAY, BAD_NUMBER = "missing_key", "bad_day", "bad_number"


@dataclass(frozen=True)
class FeedModel:
    """API keys of one feed and the raw columns they fill."""

    feed: str
    day_key: str
    measures: dict[str, str]

    @property
    def keys(self) -> list[str]:
        return [self.day_key, *self.measures]

    @property
    def columns(self) -> list[str]:
        return list(self.measures.values())


PRICES = FeedModel(
    PRICE_FEED,
    "date",
    {
        "grfEur": "ref_price_eur_tcm",
        "grfTl": "ref_price_tl_tcm",
        "grfUsd": "ref_price_usd_tcm",
        "grfUsdMmBtu": "ref_price_usd_mmbtu",
    },
)
VOLUMES = FeedModel(VOLUME_FEED, "gasDay", {"tradeVolume": "trade_volume"})
MODELS = {PRICE_FEED: PRICES, VOLUME_FEED: VOLUMES}


def _field(item: Column, key: str) -> Column:
    return F.variant_get(item, f"$.{key}", "variant")


def _is_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")


def _text(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def measure_value(item: Column, key: str) -> Column:
    """A measure as a double: a JSON number or a numeric string, else null."""
    value = _field(item, key)
    text = _text(value)
    return (
        F.when(_is_number(value), F.try_variant_get(value, "$", "double"))
        .when(text.rlike(NUMERIC_TEXT_PATTERN), F.trim(text).try_cast("double"))
    )


def day_text(item: Column, model: FeedModel) -> Column:
    """The day as sent when it is a JSON string, else null."""
    return _text(_field(item, model.day_key))


def day_instant(item: Column, model: FeedModel) -> Column:
    """Instant of the item's day; null when the day is not an ISO 8601 string."""
    return parse_iso_instant(day_text(item, model))


def item_facts(item: Column, model: FeedModel) -> Column:
    """Per model key: its variant type (null when absent) and its text if a string.

    Each key is looked up once; the rules below only read this struct.
    """
    fields = []
    for i, key in enumerate(model.keys):
        value = _field(item, key)
        fields.append(F.schema_of_variant(value).alias(f"t{i}"))
        fields.append(F.try_variant_get(value, "$", "string").alias(f"s{i}"))
    return F.struct(*fields)


def reason_from_facts(facts: Column, model: FeedModel) -> Column:
    """First rule broken, read from ``item_facts``: missing key, bad day, bad number."""
    kinds = [facts[f"t{i}"] for i in range(len(model.keys))]
    texts = [facts[f"s{i}"] for i in range(len(model.keys))]
    missing = F.lit(False)
    for kind in kinds:
        missing = missing | kind.isNull()
    day_ok = (kinds[0] == "STRING") & parse_iso_instant(texts[0]).isNotNull()
    bad_number = F.lit(False)
    for kind, text in zip(kinds[1:], texts[1:]):
        numeric = kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
        ok = (kind == "VOID") | numeric | ((kind == "STRING") & text.rlike(NUMERIC_TEXT_PATTERN))
        bad_number = bad_number | ~F.coalesce(ok, F.lit(False))
    return (
        F.when(missing, F.lit(MISSING_KEY))
        .when(~F.coalesce(day_ok, F.lit(False)), F.lit(BAD_DAY))
        .when(bad_number, F.lit(BAD_NUMBER))
    )


def item_reason(item: Column, model: FeedModel) -> Column:
    """First rule an item breaks, or null when it fits the model."""
    return reason_from_facts(item_facts(item, model), model)


def feed_item_reason(feed: Column, item: Column) -> Column:
    """``item_reason`` under the model of the row's feed."""
    out = None
    for name, model in MODELS.items():
        out = (F.when if out is None else out.when)(feed == name, item_reason(item, model))
    return out


# Follows the body inside the array that it is parsed in (see parsed_body).
BODY_END = "end of response body"


def parsed_body(body: Column) -> Column:
    """The body as a VARIANT; null when it is not one complete JSON value.

    The parser stops after the first complete value, so it would accept a
    body with text behind it.  Parsed as the first of exactly two elements of
    an array, the body must be one value that ends where the body ends.
    """
    pair = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{BODY_END}"]'))), "$", "array<variant>")
    whole = (F.size(pair) == 2) & F.coalesce(
        F.try_variant_get(F.try_element_at(pair, F.lit(2)), "$", "string") == BODY_END, F.lit(False))
    return F.when(whole, F.try_element_at(pair, F.lit(1)))


def items_of(parsed: Column) -> Column:
    """The ``items`` array of a parsed body; null when there is none."""
    return F.try_variant_get(parsed, "$.items", "array<variant>")


def response_reason(http_status: Column, body: Column, parsed: Column, items: Column) -> Column:
    """First response-level rule a landed response breaks, or null."""
    return (
        F.when(http_status != 200, F.lit(HTTP_STATUS))
        .when(body.isNull(), F.lit(NO_BODY))
        .when(parsed.isNull(), F.lit(NOT_JSON))
        .when(items.isNull(), F.lit(NO_ITEMS))
    )


def item_reasons(items: Column, model: FeedModel) -> Column:
    """Array of (pos, reason) per item: facts are extracted once per item, then judged."""
    facts = F.transform(items, lambda x: item_facts(x, model))
    return F.transform(facts, lambda f, i: F.struct(i.alias("pos"), reason_from_facts(f, model).alias("reason")))


def first_bad_item(feed: Column, items: Column) -> Column:
    """Struct ``(pos, reason)`` of the first failing item, or null."""
    checked = None
    for name, model in MODELS.items():
        checked = (F.when if checked is None else checked.when)(feed == name, item_reasons(items, model))
    return F.try_element_at(F.filter(checked, lambda r: r["reason"].isNotNull()), F.lit(1))
