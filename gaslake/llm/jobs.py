"""Corpus jobs: each applies one operator to the tables of a folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding, label), each as ``<name>.parquet``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaslake.llm import language, quality, toxicity
from gaslake.llm.byte_pairs import decode_texts, encode_texts, read_vocabulary
from gaslake.llm.decontamination import contamination
from gaslake.llm.embeddings import near_vectors
from gaslake.llm.labelled import fold, labelled_sample
from gaslake.llm.mixing import mix
from gaslake.llm.phrases import collocations
from gaslake.llm.secrets import BASE, KINDS, find_secrets, span_text
from gaslake.llm.sharding import assign_shards
from gaslake.llm.simhash import near_duplicates
from gaslake.tables import table_path

# Labelled texts per label value that a classifier is fitted to.
SAMPLE_PER_LABEL = 2_000
SAMPLE_PER_TOXICITY = 1_500
SAMPLE_PER_LANGUAGE = 500
# Texts that all languages share if there are many, and the least that each of them gets.
SAMPLE_OF_LANGUAGES = 4_000
LEAST_PER_LANGUAGE = 8


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; one fold in five is held out of training."""
    docs, held_out = _read(spark, tables_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    labels = _read(spark, tables_dir, "labels").where(~held_out)
    rows = labelled_sample(docs, labels, "toxic", SAMPLE_PER_TOXICITY).collect()
    model = toxicity.train([r["text"] for r in rows], [r["label"] for r in rows])
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Trees:
    """Fit quality trees to a bounded sample of labelled documents."""
    rows = quality.described(labelled_sample(docs, labels, "quality", SAMPLE_PER_LABEL, whole=True)).collect()
    found = np.array([r["statistics"] for r in rows], np.float64).reshape(-1, len(quality.FEATURES))
    return quality.train(found, np.array([r["label"] for r in rows], np.float64))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; one fold in four is held out of training."""
    docs, held_out = _read(spark, tables_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = quality_model(docs, _read(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link near-duplicate embeddings of the same label."""
    return near_vectors(_read(spark, tables_dir, "embeddings"), 0.98)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten-word passages of the benchmark."""
    found = contamination(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; one fold in five is held out of training.

    If no document of the other folds has a language and a text, nothing can
    be learned, and every document is "und" with a score of 0.
    """
    docs, held_out = _read(spark, tables_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    known = docs.where(~held_out & F.col("lang").isNotNull())
    share = SAMPLE_OF_LANGUAGES // max(known.select("lang").distinct().count(), 1)
    per_language = max(LEAST_PER_LANGUAGE, min(SAMPLE_PER_LANGUAGE, share))
    rows = labelled_sample(known, known, "lang", per_language, values=None).collect()
    if not rows:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = language.train([r["text"] for r in rows], [r["label"] for r in rows])
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixing_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay in a mix that gives smaller sources, languages and topics more weight."""
    return mix(_read(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "sampled", "weight")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in two bits at most."""
    return near_duplicates(_read(spark, tables_dir, "documents"), shingle=3, bits=2)


def shard_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of sixteen shards of near equal bytes."""
    return assign_shards(_read(spark, tables_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find credentials, and linked parts of credentials, in every document."""
    found = find_secrets(_read(spark, tables_dir, "documents"))

    def count_of(kind: str) -> Column:
        order = list(KINDS).index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == order)).cast("long").alias(f"n_{kind}")

    counts = [count_of(kind) for kind in BASE]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return found.select("doc_id", *counts, F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a byte-pair vocabulary, decode it again, and give digests of both."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(_read(spark, tables_dir, "documents"), vocabulary)
    return decode_texts(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two thousand phrases of two or three words that hold together best, per language."""
    return collocations(_read(spark, tables_dir, "documents"), least=10, longest=3, top=2_000, inside_percent=50)
