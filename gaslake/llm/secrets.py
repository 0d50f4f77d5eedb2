r"""Find credentials in texts, and the parts of credentials that are split up.

Three kinds of secret are clear on their own: values assigned to a name like
``password``, access key ids, and long hexadecimal strings.  Identifiers,
key-like strings and endpoints are weak signs; they are reported only when
their complement stands nearby: an identifier and a secret within one scope,
or an endpoint within the scope of both.

Built-in functions only.  Spark returns a pattern's matches but not their
positions; those follow from the text between matches, which ``split`` gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# kind: (pattern, group whose length counts, least length, part of a credential it can be)
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
}
WEAK = {
    "identifier": (r"""(?i)(?:client|user|account|login)[_-]?(?:id|name)?["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
                   1, 3, "identifier"),
    "keylike": (r"[A-Za-z0-9+/_=-]{32,}", 0, 32, "secret"),
    "endpoint": (r"""https?://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}""", 0, 1, "endpoint"),
}
KINDS = {**BASE, **WEAK}
# Most characters between the end of one part and the start of another that belongs to it.
SCOPE = 200


def _matches(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """Every match as (kind's order, number, characters since the match before, length, long enough)."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.transform(
        F.arrays_zip(between.alias("gap"), found.alias("all"), value.alias("value")),
        lambda x, i: F.struct(
            F.lit(order).alias("kind"), i.alias("number"), F.length(x["gap"]).alias("gap"),
            F.length(x["all"]).alias("size"), (F.length(x["value"]) >= least).alias("valid")))
    # The last piece is the text behind the last match.
    return F.when(text.rlike(pattern), F.filter(rows, lambda x: x["size"].isNotNull()))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of secrets in every whole text, as (doc_id, spans).

    ``spans`` is an array of (start, kind, end), sorted, in characters with
    an exclusive end; ``kind`` is a position in KINDS.  Matches of one kind
    do not overlap; spans of different kinds may.  Every document gets a row;
    null and empty texts have no spans, and an empty table gives an empty
    result.  Rows that share a doc_id are separate documents, a null doc_id is
    one like any other, and other columns are ignored.  Weak parts are linked
    if at most ``scope`` characters lie between them.
    """
    kinds = list(KINDS.values())
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:int,number:int,gap:int,size:int,valid:boolean>>")
    found = F.concat(*[F.coalesce(_matches(text, i, p, g, n), none) for i, (p, g, n, _) in enumerate(kinds)])
    # The text's hash tells documents with one id apart; rows repeated as a whole become one before they are shuffled.
    # That shuffle also serves the running lengths, the scopes and the final list; no text is moved.
    doc = ["doc_id", "text_hash"]
    searched = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), found.alias("found")).groupBy(*doc).agg(
        F.any_value("found").alias("found"), F.count(F.lit(1)).alias("copies"))
    pieces = searched.select(*doc, "copies", F.explode_outer("found").alias("m")).select(*doc, "copies", "m.*")
    so_far = Window.partitionBy(*doc, "kind").orderBy("number")
    placed = pieces.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).withColumn(
        "start", F.col("end") - F.col("size"))
    placed = placed.withColumn("role", F.element_at(F.array(*[F.lit(r) for *_, r in kinds]), F.col("kind") + 1))
    # The nearest part before a span is the one that ends last, the nearest behind it the one that starts first.
    before, behind = (Window.partitionBy(*doc).orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                      for o in (F.asc("start"), F.desc("start")))
    near = []
    for role in ("identifier", "secret"):
        is_role = F.col("valid") & (F.col("role") == role)
        gap = F.least(F.col("start") - F.max(F.when(is_role, F.col("end"))).over(before),
                      F.min(F.when(is_role, F.col("start"))).over(behind) - F.col("end"))
        near.append(F.coalesce(gap <= scope, F.lit(False)).alias(f"near_{role}"))
    placed = placed.select("*", *near)
    linked = (
        (F.col("kind") < len(BASE))
        | ((F.col("role") == "identifier") & F.col("near_secret"))
        | ((F.col("role") == "secret") & F.col("near_identifier"))
        | ((F.col("role") == "endpoint") & F.col("near_secret") & F.col("near_identifier"))
    )
    span = F.when(F.col("valid") & linked, F.struct("start", "kind", "end"))
    merged = placed.groupBy(*doc).agg(F.array_sort(F.collect_list(span)).alias("spans"), F.max("copies").alias("copies"))
    return merged.select("doc_id", "spans", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(name) for name in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
