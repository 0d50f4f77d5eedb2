"""Raw tables checked against the market's own file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.functions.days import MARKET_ZONE, calendar_date
from gaslake.functions.records import FeedModel
from gaslake.operators.versions import load_key
from gaslake.sources.delimited import delimited_records


def export_reconcile(exports: DataFrame, raw: DataFrame, model: FeedModel, feed: str) -> DataFrame:
    """Days and measures of one feed where the newest export and the last load disagree.

    The newest accepted export of a date counts, and its last line for that
    date; the raw side is the last-loaded row whose instant falls on the date
    in the market's zone.  ``status`` is not_loaded where the raw table has no
    such row, else differs.  Both sides are single aggregates, so an
    over-polled day is reduced before the shuffle.  Dates that no accepted
    export lists are not judged.
    """
    values = F.struct(*model.columns)
    dated = delimited_records(exports.where(F.col("feed") == model.feed), model.columns).join(
        exports.select("export_id", "exported_at"), "export_id")
    exported = dated.groupBy(calendar_date("gas_day").alias("gas_day")).agg(
        F.max_by(F.struct("export_id", values.alias("values")), F.struct("exported_at", "export_id", "line_no"))
        .alias("_export"))
    loaded = raw.groupBy(calendar_date("gas_day", MARKET_ZONE).alias("gas_day")).agg(
        F.max_by(values, load_key()).alias("_raw"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_export.values.{m}").alias("export_value"),
                 F.col(f"_raw.{m}").alias("raw_value"))
        for m in model.columns])).alias("_m")
    status = F.when(F.col("_raw").isNull(), "not_loaded").when(
        ~F.col("_m.export_value").eqNullSafe(F.col("_m.raw_value")), "differs")
    compared = exported.join(loaded, "gas_day", "left").select("gas_day", "_raw", "_export.export_id", pairs)
    return compared.withColumn("status", status).where(F.col("status").isNotNull()).select(
        F.lit(feed).alias("feed"), "gas_day", "_m.measure", "status", "_m.export_value", "_m.raw_value", "export_id")
