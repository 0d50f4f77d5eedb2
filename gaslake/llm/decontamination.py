"""Find benchmark passages in documents.

A prefix-filtered join on words, made of built-in functions only:

* every benchmark item is cut into windows of consecutive words;
* words are ranked by how often the whole corpus uses them;
* a window found in a document must share all its words with it, so one word
  is a sufficient prefix: the window is joined on its rarest word alone;
* a match gives the window's place in the document, must leave room for the
  whole window there, and counts only if all words are equal in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaslake.llm.identity import identified
from gaslake.session import new_work_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Rows of the benchmark's words or windows that are broadcast at once (about 30 MB of windows).
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """A text's words in their own case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _broadcast_blocks(table: DataFrame, key: str, rows: int) -> list[DataFrame]:
    """The table in parts of about ``rows`` rows, each to be broadcast; all parts together are the table."""
    n = max(1, -(-table.count() // rows))
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == b) if n > 1 else table) for b in range(n)]


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(passage, item_id) for every run of ``window`` words; a shorter item is one window, an empty one none."""
    lowered = words(F.translate("text", UPPER, LOWER))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        benchmark.select("item_id", lowered.alias("words")).where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("passage"))
        .distinct()
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """All places where documents repeat a benchmark window.

    Returns (doc_id, start, n, item_id): words start to start + n - 1 of the
    document, counted from 0, are a window of the item.  Letters A-Z match in
    either case.  Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "benchmark-windows")
    benchmark_windows(benchmark, window).write.parquet(path)
    items = spark.read.parquet(path)
    passages = items.select("passage").distinct()
    spread = passages.select("passage", F.posexplode("passage").alias("place", "token")).withColumn(
        "token", F.lower("token"))

    corpus = docs.select("doc_id", words(F.col("text")).alias("words"))
    used = corpus.select(F.explode("words").alias("word")).select(F.lower("word").alias("token"))
    counts_path = new_work_path(spark, "benchmark-words")
    _union([
        used.join(part, "token").groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
        for part in _broadcast_blocks(spread.select("token").distinct(), "token", broadcast_rows)
    ]).write.parquet(counts_path)
    # A window with a word that no document uses occurs nowhere.
    rarest = spread.join(spark.read.parquet(counts_path), "token").groupBy("passage").agg(
        F.min(F.struct("uses", "place", "token")).alias("first"), F.count(F.lit(1)).alias("used"))
    rarest = rarest.where(F.col("used") == F.size("passage"))
    prefixes = rarest.select(
        F.col("first.token").alias("token"), F.col("first.place").alias("place"),
        F.size("passage").alias("n"), F.concat_ws(" ", "passage").alias("passage"))

    at = corpus.select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
    at = at.withColumn("token", F.lower("word"))
    start = F.col("pos") - F.col("place")
    found_path = new_work_path(spark, "benchmark-passages")
    _union([
        at.join(part, (at["token"] == part["token"]) & (start >= 0) & (start + F.col("n") <= F.size("words"))
                & (F.translate(F.concat_ws(" ", F.slice("words", start + 1, F.col("n"))), UPPER, LOWER)
                   == F.col("passage")))
        .select("doc_id", start.alias("start"), "n", "passage")
        for part in _broadcast_blocks(prefixes, "passage", broadcast_rows)
    ]).write.parquet(found_path)
    names = items.select(F.concat_ws(" ", "passage").alias("passage"), "item_id")
    return spark.read.parquet(found_path).join(names, "passage").select("doc_id", "start", "n", "item_id")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with the benchmark.

    Returns a row per input row: doc_id, n_words, n_hit (words inside any repeated
    window), item_ids (the items found, sorted as text) and contaminated.
    An empty benchmark leaves every document clean.  Rows that share a doc_id,
    or have none, are judged by their own texts.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = identified(docs.select("doc_id", "text"))
    path = new_work_path(spark, "benchmark-hits")
    find_passages(docs, benchmark, window).write.parquet(path)
    found = spark.read.parquet(path)
    covered = found.select("doc_id", F.explode(F.expr("sequence(start, start + n - 1)")).alias("pos")).distinct()
    hits = covered.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    items = found.select("doc_id", "item_id").distinct().groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("item_ids"))
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits, "doc_id", "left").join(items, "doc_id", "left")
        .select("doc_id.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("item_ids", none).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"))
    )
