"""Semicolon-separated exports of a feed: one file per row of text.

Each file is split into lines and fields with array functions inside its
own row, so files are parsed in parallel without a shuffle.  A leading
byte-order mark is dropped, CRLF and LF both end a line, and blank lines are
skipped.  The first remaining line is the header of API keys; there is no
quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaslake.frames import where_once
from gaslake.functions.days import MICROS_PER_DAY, parse_day_text
from gaslake.functions.numbers import locale_number_ok, parse_locale_number
from gaslake.functions.records import MODELS

SEPARATOR = ";"
BOM_PATTERN = r"^\x{FEFF}"  # one leading byte-order mark
FIELD_COUNT, BAD_DAY, BAD_NUMBER = "field_count", "bad_day", "bad_number"


def read_delimited_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as rows of (file_name, content), one row per whole file."""
    return spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file_name"), F.col("value").alias("content")
    )


def _lines(content: Column) -> Column:
    text = F.regexp_replace(content, BOM_PATTERN, "")
    raw = F.split(text, "\n", -1)
    numbered = F.transform(
        raw, lambda line, i: F.struct((i + 1).cast("int").alias("line_no"), F.regexp_replace(line, "\r$", "").alias("line"))
    )
    return F.filter(numbered, lambda x: x["line"] != "")


def _split_files(exports: DataFrame) -> DataFrame:
    """Adds ``header`` and ``_body`` (data lines with their numbers), computed once per file.

    Later filters only read generator outputs, so Catalyst cannot push them
    below this projection and split every file again for each use.
    """
    lines = _lines(F.col("content"))
    header = F.split(F.try_element_at(lines, F.lit(1))["line"], SEPARATOR, -1)
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return exports.select("*", header.alias("header"), body.alias("_body"))


def scan_lines(exports: DataFrame) -> DataFrame:
    """One row per data line: the header's fields and the line's fields.

    Keeps the input columns and adds ``line_no`` (position in the file,
    counting every line), ``line``, ``header`` and ``fields``.
    """
    files = _split_files(exports)
    rows = files.select("*", F.explode_outer("_body").alias("_l")).where(F.col("_l").isNotNull())
    return rows.select(
        *exports.columns, F.col("_l.line_no").alias("line_no"), F.col("_l.line").alias("line"),
        "header", F.split(F.col("_l.line"), SEPARATOR, -1).alias("fields"),
    )


def delimited_scan(exports: DataFrame) -> DataFrame:
    return scan_lines(exports).select("export_id", "line_no", "header", "fields")


def day_texts(exports: DataFrame) -> DataFrame:
    """First field of every data line."""
    return scan_lines(exports).select(F.col("fields")[0].alias("day_text"))


def value_texts(exports: DataFrame) -> DataFrame:
    """Every field after the first of every data line."""
    lines = scan_lines(exports)
    rest = F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0)))
    return lines.select(F.explode(rest).alias("value_text"))


def line_reason(fields: Column, header: Column) -> Column:
    """First reason a data line cannot become a record, or null."""
    rest = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    bad_numbers = F.exists(rest, lambda v: ~locale_number_ok(v))
    return (
        F.when(F.size(fields) != F.size(header), F.lit(FIELD_COUNT))
        .when(parse_day_text(fields[0]).isNull(), F.lit(BAD_DAY))
        .when(bad_numbers, F.lit(BAD_NUMBER))
    )


def reject_lines(exports: DataFrame) -> DataFrame:
    """Every data line that cannot become a record, with its reason."""
    lines = scan_lines(exports)
    judged = lines.select("export_id", "file_name", "line_no", "line",
                          line_reason(F.col("fields"), F.col("header")).alias("reason"))
    return where_once(judged, F.col("reason").isNotNull())


def delimited_records(exports: DataFrame, measures: list[str]) -> DataFrame:
    """Records of files without a bad line; a file with one bad line gives none.

    Whole files are checked inside their own row with ``exists``, so a
    rejected file costs no shuffle.  Columns: export_id, feed, line_no, gas_day
    (midnight UTC) and ``measures``, each filled from the header key of its
    feed's model and null otherwise.
    """
    files = _split_files(exports)
    has_bad = F.exists("_body", lambda x: line_reason(F.split(x["line"], SEPARATOR, -1), F.col("header")).isNotNull())
    judged = files.select("export_id", "feed", "header", "_body", has_bad.alias("_has_bad"))
    lines = F.explode_outer(F.when(~F.col("_has_bad"), F.col("_body"))).alias("_l")
    good = judged.select("export_id", "feed", "header", lines).where(F.col("_l").isNotNull())
    good = good.withColumn("fields", F.split(F.col("_l.line"), SEPARATOR, -1))
    day = parse_day_text(F.col("fields")[0])
    gas_day = F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)
    values = []
    for column in measures:
        value = None
        for feed, model in MODELS.items():
            for key, col in model.measures.items():
                if col != column:
                    continue
                pos = F.array_position(F.col("header"), F.lit(key)).cast("int")
                pick = F.when(pos > 0, parse_locale_number(F.try_element_at(F.col("fields"), pos)))
                value = (F.when if value is None else value.when)(F.col("feed") == feed, pick)
        values.append((value if value is not None else F.lit(None)).cast("double").alias(column))
    return good.select("export_id", "feed", F.col("_l.line_no").alias("line_no"), gas_day.alias("gas_day"), *values)


def first_bad_lines(exports: DataFrame) -> DataFrame:
    """Rejected files with their first failing line and its reason."""
    bad = reject_lines(exports)
    first = bad.groupBy("export_id").agg(F.min_by(F.struct("line_no", "line", "reason"), F.col("line_no")).alias("_f"))
    return first.select("export_id", "_f.line_no", "_f.line", "_f.reason")
