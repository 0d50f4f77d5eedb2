"""Session-level helpers: where jobs keep their working tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``.  Where the session names
    none, the job falls back to a ``_gaslake`` folder under the SQL warehouse
    directory, which is shared storage on a cluster, and registers it as the
    checkpoint folder so that ``DataFrame.checkpoint()`` works too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_gaslake"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run's table or checkpoint."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last value counting, as most JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
