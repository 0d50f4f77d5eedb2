"""Small keyed tables kept current by streaming aggregates.

An update-mode aggregate emits, per micro-batch, the keys whose value
changed.  ``upsert_version`` writes a new version of the table with those
keys replaced; readers take the newest version.  A version is named by its
batch id and staged before it is renamed into place, so a replayed batch
finds it written and a reader never sees a partial version.  These tables
hold one row per calendar key (a date, or a feed and a date), so a version
is small however much data streams through.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaslake.plans.storage import filesystem, path_exists, rename_path


def _versions(spark: SparkSession, root: str) -> list[str]:
    fs, folder = filesystem(spark, root)
    if not fs.exists(folder):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(folder) if str(s.getPath().getName()).startswith("v-"))


def latest_version(spark: SparkSession, root: str, below: str | None = None) -> str | None:
    names = [n for n in _versions(spark, root) if below is None or n < below]
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def version_name(batch_id: int) -> str:
    return f"v-{batch_id:012d}"


def write_version(spark: SparkSession, rows: DataFrame, root: str, batch_id: int) -> None:
    """Write ``rows`` as version ``batch_id``, unless it is there already."""
    name = version_name(batch_id)
    target = f"{root.rstrip('/')}/{name}"
    if path_exists(spark, target):
        return
    staged = f"{root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    if not rename_path(spark, staged, target):
        raise RuntimeError(f"could not publish {target}")


def upsert_version(spark: SparkSession, changes: DataFrame, root: str, keys: Sequence[str], batch_id: int) -> None:
    """Write version ``batch_id``: the previous version with ``changes`` merged in by key."""
    previous = latest_version(spark, root, below=version_name(batch_id))
    merged = changes
    if previous is not None:
        kept = spark.read.schema(changes.schema).parquet(previous).join(changes.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(changes)
    write_version(spark, merged, root, batch_id)


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest version, or an empty frame of ``schema`` before the first batch."""
    latest = latest_version(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)
