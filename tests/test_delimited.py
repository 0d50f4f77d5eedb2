"""Delimited exports: lines, day-first dates and locale numbers, on made-up files."""

import datetime as dt

from pyspark.sql import functions as F

from gaslake.sources import delimited
from gaslake.tables import DELIMITED_EXPORTS, SCHEMAS

EXPORTED = dt.datetime(2025, 3, 5, 6, 0)


def exports(spark, files):
    rows = [(i, feed, f"file{i}.csv", EXPORTED, content) for i, (feed, content) in enumerate(files, start=1)]
    return spark.createDataFrame(rows, SCHEMAS[DELIMITED_EXPORTS])


def test_lines_fields_and_records(spark):
    # Made-up export with a byte-order mark, CRLF, a blank line and odd spacing.
    content = "\ufeffgasDay;tradeVolume\r\n01.03.2025;14.000,50\r\n\r\n2025-03-02; 7 \r\n3.3.2025;\n"
    df = exports(spark, [("total-trade-volume", content)])
    scan = delimited.delimited_scan(df).orderBy("line_no").collect()
    assert [(r.line_no, r.fields) for r in scan] == [
        (2, ["01.03.2025", "14.000,50"]), (4, ["2025-03-02", " 7 "]), (5, ["3.3.2025", ""])]
    assert scan[0].header == ["gasDay", "tradeVolume"]
    recs = delimited.delimited_records(df, ["trade_volume"]).orderBy("gas_day").collect()
    assert [(r.gas_day, r.trade_volume) for r in recs] == [
        (dt.datetime(2025, 3, 1), 14000.5), (dt.datetime(2025, 3, 2), 7.0), (dt.datetime(2025, 3, 3), None)]


def test_a_bad_line_rejects_the_file(spark):
    good = "gasDay;tradeVolume\n01.03.2025;1\n"
    bad = "gasDay;tradeVolume\n01.03.2025;1\nToplam;2\n31.02.2025;1\n02.03.2025;1;9\n03.03.2025;x\n"
    df = exports(spark, [("total-trade-volume", good), ("total-trade-volume", bad)])
    reasons = [(r.export_id, r.line_no, r.reason) for r in delimited.reject_lines(df).orderBy("line_no").collect()]
    assert reasons == [(2, 3, "bad_day"), (2, 4, "bad_day"), (2, 5, "field_count"), (2, 6, "bad_number")]
    assert {r.export_id for r in delimited.delimited_records(df, ["trade_volume"]).collect()} == {1}
    first = delimited.first_bad_lines(df).collect()
    assert [(r.export_id, r.line_no, r.line) for r in first] == [(2, 3, "Toplam;2")]


def test_export_files_from_a_folder(spark, scratch_dir):
    # Made-up export files written as plain text, one per file.
    files = {"volume_2025-03.csv": "gasDay;tradeVolume\r\n01.03.2025;1.500,25\r\n",
             "volume_2025-04.csv": "﻿gasDay;tradeVolume\n2025-04-01;7\nToplam;7\n"}
    for name, text in files.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    raw = delimited.read_delimited_files(spark, scratch_dir)
    assert sorted(r.file_name for r in raw.collect()) == sorted(files)
    exports = raw.select(F.monotonically_increasing_id().alias("export_id"), F.lit("total-trade-volume").alias("feed"),
                         "file_name", F.lit(EXPORTED).alias("exported_at"), "content")
    recs = delimited.delimited_records(exports, ["trade_volume"]).collect()
    assert [(r.gas_day, r.trade_volume) for r in recs] == [(dt.datetime(2025, 3, 1), 1500.25)]
