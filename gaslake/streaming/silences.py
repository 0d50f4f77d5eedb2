"""Alarms for feeds that have stopped delivering usable responses.

For every feed the stream keeps the stretches of time over which usable
responses kept coming.  A late response can lengthen a stretch or join two, so
the order of arrival does not matter, and a repeated one changes nothing.  The
gaps between stretches are the silences; the last one is open until the feed
resumes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaslake.operators import records
from gaslake.streaming.keyed import latest_version, version_name, write_version
from gaslake.streaming.responses import run_to_end

STRETCHES = "feed string, begins timestamp, ends timestamp"
ALARMS = "feed string, silent_since timestamp, alarm_at timestamp, resumed_at timestamp"
MAX_SILENCE = timedelta(hours=25)


def joined_stretches(stretches: DataFrame, max_silence: timedelta) -> DataFrame:
    """Stretches of a feed that lie no more than ``max_silence`` apart, as one."""
    along = Window.partitionBy("feed").orderBy("begins", "ends")
    reached = F.max("ends").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("begins") > reached + F.lit(max_silence)), 1).otherwise(0)
    return stretches.withColumn("_begins", begins).withColumn("_no", F.sum("_begins").over(along)).groupBy("feed", "_no").agg(
        F.min("begins").alias("begins"), F.max("ends").alias("ends")).drop("_no")


def heard(responses: DataFrame, max_silence: timedelta) -> DataFrame:
    """Stretches covered by a batch of responses, and the latest time of any, under a null feed.

    Times within one slot of the length ``max_silence`` lie close enough to
    form a stretch, so a busy feed sends a row per slot and input partition.
    """
    checked = records.checked_responses(responses)
    usable = F.when(F.col("reason").isNull(), F.col("feed"))
    micros = int(max_silence.total_seconds() * 1_000_000)
    times = checked.select(F.explode(F.array_distinct(F.array(usable, F.lit(None).cast("string")))).alias("feed"), "received_at")
    return times.groupBy("feed", F.when(F.col("feed").isNotNull(), F.floor(F.unix_micros("received_at") / micros))).agg(
        F.min("received_at").alias("begins"), F.max("received_at").alias("ends")).select("feed", "begins", "ends")


def silences(stretches: DataFrame, max_silence: timedelta) -> DataFrame:
    """The alarms that a table of joined stretches gives.

    An open silence is listed once any response, usable or not, has been
    received after its alarm was due.
    """
    latest = stretches.agg(F.max("ends")).scalar()
    resumed = F.lead("begins").over(Window.partitionBy("feed").orderBy("begins"))
    gaps = stretches.where(F.col("feed").isNotNull()).select(
        "feed", F.col("ends").alias("silent_since"), (F.col("ends") + F.lit(max_silence)).alias("alarm_at"),
        resumed.alias("resumed_at"))
    return gaps.where(F.col("resumed_at").isNotNull() | (latest > F.col("alarm_at")))


def silence_alarms(spark: SparkSession, table: str, max_silence: timedelta = MAX_SILENCE) -> DataFrame:
    """The alarms as of the last batch: one row per silence, with the time the feed resumed, if it has."""
    stored = latest_version(spark, table)
    if stored is None:
        return spark.createDataFrame([], ALARMS)
    return silences(spark.read.schema(STRETCHES).parquet(stored), max_silence)


def watch_feeds(
    stream: DataFrame, table: str, checkpoint: str, max_silence: timedelta = MAX_SILENCE, on_alarms=None,
) -> None:
    """Follow a stream of landed responses and keep the stretches of every feed in ``table``.

    ``on_alarms(alarms, batch_id)`` is called after each batch with all alarms
    that stand, so a feed that is still silent is reported while it is.  A
    batch that is run again after a stop finds its version written.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = heard(batch, max_silence)
        stored = latest_version(spark, table, below=version_name(batch_id))
        if stored is not None:
            new = new.unionByName(spark.read.schema(STRETCHES).parquet(stored))
        write_version(spark, joined_stretches(new, max_silence), table, batch_id)
        if on_alarms is not None:
            on_alarms(silence_alarms(spark, table, max_silence), batch_id)

    run_to_end(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start())
