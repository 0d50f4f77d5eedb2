"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the documents that the one before kept and returns the ones
it keeps, with their columns; mixing adds each document's weight in the mix,
and the last stage its shard and slot.
Rows that share a doc_id but not a text are separate documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaslake.llm.decontamination import contamination
from gaslake.llm.identity import identified, identity
from gaslake.llm.jobs import quality_model
from gaslake.llm.mixing import mix
from gaslake.llm.quality import score_quality
from gaslake.llm.sharding import assign_shards
from gaslake.llm.simhash import near_duplicates
from gaslake.session import new_work_path
from gaslake.tables import table_path

IDENTITY = "_identity"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; if no document has a label, all stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    if labels.where("quality is not null").join(docs.select("doc_id"), "doc_id", "left_semi").isEmpty():
        return docs
    model = quality_model(docs, labels)
    return _only(docs, score_quality(identified(docs), model).where("predicted = 1"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and repeated rows once."""
    first = near_duplicates(identified(docs), shingle=3, bits=2).where("doc_id = component_id")
    return _only(docs, first, once=True)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _only(docs, contamination(identified(docs), benchmark, 10).where("not contaminated"))


def keep_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that smaller sources, languages and topics gain weight.

    Adds ``weight``, how often each document counts, in the place of any
    column of that name; all other columns stay as they are.
    """
    own = {name: f"_own_{name}" for name in ("topic", "tokens", "probability", "sampled") if name in docs.columns}
    mixed = mix(docs.withColumnsRenamed(own)).where("sampled")
    columns = [F.col(own.get(name, name)).alias(name) for name in docs.columns if name != "weight"]
    return mixed.select(*columns, "weight")


def add_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document and its slot there; rows repeated as a whole share a slot."""
    places = assign_shards(identified(docs), 16).select(F.col("doc_id").alias(IDENTITY), "shard", "slot")
    docs = docs.drop("shard", "slot")
    found = docs.withColumn(IDENTITY, identity()).join(places.dropDuplicates([IDENTITY]), IDENTITY)
    return found.select(*docs.columns, "shard", "slot")


def _only(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """Whole rows of the documents whose identities are kept; with ``once``, repeated rows a single time."""
    found = docs.withColumn(IDENTITY, identity()).join(
        kept.select(F.col("doc_id").alias(IDENTITY)), IDENTITY, "left_semi")
    # The join has already brought equal identities together, so this needs no further shuffle.
    return (found.dropDuplicates([IDENTITY]) if once else found).select(*docs.columns)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", keep_mix),
    ("sharding", add_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each stage's result is written once."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
