"""Table layouts written by the pipelines, and how they change atomically.

Raw tables are Parquet folders with one ``load_id=<id>`` subfolder per
load.  A load is written to a staging folder first and then renamed into
place, a single directory rename, so readers see either none or all of its
rows.  A load id that is already present is not written again, which makes
replays of the same load a no-op.

A published mart is a folder of immutable versions plus a small
``_current`` pointer naming the live one.  A new version is written
completely before the pointer is replaced, so a reader sees the old mart
or the new one, never an empty or partial one, and a failed build leaves
the old mart live.

An update of some dates is written as a small folder of its own.  The
pointer then lists it after the folders that were live, and a reader takes
each date from the last of them that has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMN = "load_id"
POINTER = "_current"
# Updates beside a mart's full version before it is written as one again.
MOST_UPDATES = 16


def filesystem(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = filesystem(spark, src)
    _, d = filesystem(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def load_path(table: str, load_id: str) -> str:
    return f"{table.rstrip('/')}/{LOAD_COLUMN}={load_id}"


def append_load(spark: SparkSession, rows: DataFrame, table: str, load_id: str | None = None) -> bool:
    """Append ``rows`` to ``table`` as one load, all or nothing.

    Columns are matched by name against the rows' own schema.  Returns False
    when ``load_id`` is already present (a replay), True when written.
    """
    load_id = load_id or uuid.uuid4().hex
    target = load_path(table, load_id)
    if path_exists(spark, target):
        return False
    staging = f"{table.rstrip('/')}/_staging/{load_id}-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(staging)
    if not rename_path(spark, staging, target):
        raise RuntimeError(f"could not move load {load_id} into {table}")
    return True


def append_new_responses(spark: SparkSession, rows: DataFrame, table: str) -> str | None:
    """Append the rows of responses that ``table`` does not hold yet, as one load.

    Rows carry the ``response_id`` and ``run_id`` they came from, which are
    stored with them, so a late response of a run that was loaded before is
    appended and a repeated call adds nothing.  Returns the load's id, or
    None if there was nothing new.
    """
    known = read_origins(spark, table).select("response_id").distinct()
    load_id = uuid.uuid4().hex
    staging = f"{table.rstrip('/')}/_staging/{load_id}"
    rows.join(known, "response_id", "left_anti").write.parquet(staging)
    if spark.read.schema(rows.schema).parquet(staging).isEmpty():
        fs, folder = filesystem(spark, staging)
        fs.delete(folder, True)
        return None
    if not rename_path(spark, staging, load_path(table, load_id)):
        raise RuntimeError(f"could not move load {load_id} into {table}")
    return load_id


def read_origins(spark: SparkSession, table: str, columns: list[T.StructField] | None = None) -> DataFrame:
    """Rows of a table with the response and run they came from, and further ``columns``.

    Both ids are null for rows that were loaded without them.
    """
    ids = [T.StructField("response_id", T.LongType()), T.StructField("run_id", T.LongType())]
    schema = T.StructType([*ids, *(columns or []), T.StructField(LOAD_COLUMN, T.StringType())])
    return spark.read.schema(schema).parquet(table)


def ensure_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty raw table folder if it is missing.

    An empty folder reads as an empty table under the declared ``schema``.
    """
    fs, folder = filesystem(spark, table)
    if not fs.exists(folder):
        fs.mkdirs(folder)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one piece: staged beside ``path``, then renamed onto it."""
    fs, target = filesystem(spark, path)
    _, staged = filesystem(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(staged, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.mkdirs(target.getParent())
    if not fs.rename(staged, target):
        raise RuntimeError(f"could not write {path}")


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, source = filesystem(spark, path)
    stream = fs.open(source)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_loads(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a raw table written by ``append_load``, in ``schema``'s columns."""
    with_load = T.StructType(list(schema.fields) + [T.StructField(LOAD_COLUMN, T.StringType())])
    return spark.read.schema(with_load).parquet(table).select(*schema.fieldNames())


def build_time() -> datetime:
    """Now, truncated to whole seconds, as the version stamp of a build."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def publish_mart(
    spark: SparkSession, mart: DataFrame, root: str, ts: datetime | None = None, order: Sequence[str] = ("gas_day",),
) -> str:
    """Write ``mart`` as a new version stamped ``ts`` and make it current; returns the version folder."""
    return publish_version(spark, mart.withColumn("ts", F.lit(ts or build_time()).cast("timestamp")), root, order)


def publish_version(spark: SparkSession, mart: DataFrame, root: str, order: Sequence[str] = ("gas_day",)) -> str:
    """Write ``mart`` as it is as a new version and make it current.

    Rows are stored sorted by ``order`` so Parquet statistics prune ranges of
    its columns.  Returns the version folder.
    """
    version = _write_version(mart, root, order)
    _point_to(spark, root, [version])
    return version


def publish_update(spark: SparkSession, rows: DataFrame, root: str, most_updates: int = MOST_UPDATES) -> None:
    """Put ``rows``, at most one per gas day, in the place of the live mart's rows of those days.

    Only these rows are written, until ``most_updates`` updates lie beside the
    full version: the next one writes the whole mart again, with the columns
    of ``rows``, so readers never merge more folders than that.  Days can be
    added or replaced, not removed.
    """
    live = [*current_folders(spark, root), _write_version(rows, root, ("gas_day",))]
    if len(live) - 1 > most_updates:
        publish_version(spark, _newest_rows(spark, live, rows.schema), root)
    else:
        _point_to(spark, root, live)


def _write_version(mart: DataFrame, root: str, order: Sequence[str]) -> str:
    version = f"{root.rstrip('/')}/v-{build_time().strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    mart.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(version)
    return version


def _point_to(spark: SparkSession, root: str, folders: Sequence[str]) -> None:
    # Pointers are never overwritten: each publish adds a file named by its
    # time, and the greatest name is current.  The file is staged and renamed
    # into the pointer folder, so it appears complete or not at all.
    root = root.rstrip("/")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    write_small_text(spark, f"{root}/{POINTER}/{stamp}-{uuid.uuid4().hex[:8]}", "\n".join(folders))


def current_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the live mart: its full version and the updates since; none before the first publish."""
    fs, folder = filesystem(spark, f"{root.rstrip('/')}/{POINTER}")
    if not fs.exists(folder):
        return []
    names = sorted(
        str(status.getPath().getName()) for status in fs.listStatus(folder)
        if not str(status.getPath().getName()).endswith(".tmp")
    )
    return read_small_text(spark, f"{root.rstrip('/')}/{POINTER}/{names[-1]}").splitlines() if names else []


def read_current_mart(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The live mart; an empty DataFrame of ``schema`` before the first publish."""
    folders = current_folders(spark, root)
    return _newest_rows(spark, folders, schema) if folders else spark.createDataFrame([], schema)


def _newest_rows(spark: SparkSession, folders: Sequence[str], schema: T.StructType) -> DataFrame:
    """Each gas day's row from the last of the folders that has it."""
    parts = [spark.read.schema(schema).parquet(folder) for folder in folders]
    if len(parts) == 1:
        return parts[0]
    rows = reduce(DataFrame.union, [part.withColumn("_part", F.lit(i)) for i, part in enumerate(parts)])
    newest = rows.groupBy("gas_day").agg(F.max_by(F.struct(*schema.fieldNames()), "_part").alias("_row"))
    return newest.select("_row.*")
