"""Delimited exports against a plain-Python reading of the same files, on the sample tables."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from gaslake.sources import delimited

HEADER_COLUMNS = {"grfEur": "ref_price_eur_tcm", "grfTl": "ref_price_tl_tcm", "grfUsd": "ref_price_usd_tcm",
                  "grfUsdMmBtu": "ref_price_usd_mmbtu", "tradeVolume": "trade_volume"}
COLUMNS = list(HEADER_COLUMNS.values())


def parse_day(text):
    for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{1,2}\.\d{1,2}\.\d{4}$", "%d.%m.%Y")):
        if re.match(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def parse_number(text):
    cleaned = text.strip(" ").replace(".", "").replace(",", ".")
    if cleaned == "":
        return None, True
    if re.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)$", cleaned):
        return float(cleaned), True
    return None, False


def read_file(content):
    content = content[1:] if content.startswith("\ufeff") else content
    lines = [(i + 1, line[:-1] if line.endswith("\r") else line) for i, line in enumerate(content.split("\n"))]
    lines = [(n, line) for n, line in lines if line != ""]
    header = lines[0][1].split(";")
    out, bad = [], []
    for n, line in lines[1:]:
        fields = line.split(";")
        if len(fields) != len(header):
            bad.append((n, "field_count"))
            continue
        day = parse_day(fields[0])
        if day is None:
            bad.append((n, "bad_day"))
            continue
        values = [parse_number(f) for f in fields[1:]]
        if not all(ok for _, ok in values):
            bad.append((n, "bad_number"))
            continue
        row = dict.fromkeys(COLUMNS)
        for key, (v, _) in zip(header[1:], values):
            if key in HEADER_COLUMNS:
                row[HEADER_COLUMNS[key]] = v
        out.append((day, *[row[c] for c in COLUMNS]))
    return out, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_exports_match_plain_python(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/delimited_exports.parquet"
    files = pq.read_table(path).to_pylist()
    want_rows, want_bad = [], []
    for f in files:
        rows, bad = read_file(f["content"])
        want_bad += [(f["export_id"], n, reason) for n, reason in bad]
        if not bad:
            want_rows += [(f["export_id"], *r) for r in rows]
    df = spark.read.parquet(path)
    got_bad = [(r.export_id, r.line_no, r.reason) for r in delimited.reject_lines(df).collect()]
    assert sorted(got_bad) == sorted(want_bad)
    got_rows = [(r.export_id, r.gas_day, *[r[c] for c in COLUMNS]) for r in delimited.delimited_records(df, COLUMNS).collect()]
    assert sorted(got_rows, key=repr) == sorted(want_rows, key=repr)
