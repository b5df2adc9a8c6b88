"""CSV export parsing against a plain Python parser of the same lines."""

from __future__ import annotations

import csv
import io
import os

import duckdb

from shoplens.schema import EVENT_COLUMNS
from shoplens.sources.csv import parse_export_lines
from shoplens.sources.tables import read_csv_lines


def _decimal(text):
    import re

    if text is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return float(text)
    return None


def brute_force(lines):
    """Parse the lines file by file with Python's csv module."""
    by_file = {}
    for file_name, line_number, line in lines:
        by_file.setdefault(file_name, []).append((line_number, line))
    out = []
    for file_name, rows in by_file.items():
        rows.sort()
        header = rows[0][1].rstrip("\r").lstrip("﻿")
        names = header.split(",")
        for line_number, line in rows[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text.strip() == "" or text.lstrip("﻿") == header:
                continue
            fields = next(csv.reader(io.StringIO(text)), [])
            rec = {}
            for c in EVENT_COLUMNS:
                v = fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
                rec[c] = None if v == "" else v
            rec["price"] = _decimal(rec["price"])
            out.append((file_name, line_number) + tuple(rec[c] for c in EVENT_COLUMNS))
    return out


def _stored_lines(tables):
    path = os.path.join(tables, "event_csv_lines.parquet")
    return duckdb.connect().execute(f"SELECT file_name, line_number, line FROM read_parquet('{path}')").fetchall()


def _compare(got, want):
    key = lambda r: (r[0], r[1])
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, (g, w)


def test_stored_exports_match_python_parser(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        tables = os.path.join(data_dir, scale)
        got = [tuple(r) for r in parse_export_lines(read_csv_lines(spark, tables)).collect()]
        _compare(got, brute_force(_stored_lines(tables)))


def test_quirks(spark):
    # Made-up export lines: a byte-order mark, a file without category_code,
    # quoted commas and quotes, short and long lines, CR endings, blanks and a repeated header.
    full = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    old = "event_time,event_type,product_id,category_id,brand,price,user_id,user_session"
    lines = [
        ("a.csv", 1, "﻿" + full),
        ("a.csv", 2, 't1,view,1,2,x.y,"acme, inc",35.5,u,s'),
        ("a.csv", 3, 't2,cart,1,2,"","brand""q",n/a,u,s\r'),
        ("a.csv", 4, ""),
        ("a.csv", 5, full),
        ("a.csv", 6, "t3,view,1"),
        ("a.csv", 7, "t4,view,1,2,a,b,12.0,u,s,extra"),
        ("b.csv", 1, old + "\r"),
        ("b.csv", 2, "t5,purchase,9,8,zed,$40.00,u9,s9\r"),
        ("b.csv", 3, "t6,purchase,9,8,zed,12,u9,s9\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_number int, line string")
    got = [tuple(r) for r in parse_export_lines(df).collect()]
    _compare(got, brute_force(lines))
    rows = {r[1]: r for r in got if r[0] == "a.csv"}
    assert rows[2][7] == "acme, inc" and rows[2][8] == 35.5
    assert rows[3][6] is None and rows[3][7] == 'brand"q' and rows[3][8] is None
    assert set(rows) == {2, 3, 6, 7}
    b = [r for r in got if r[0] == "b.csv"]
    assert all(r[6] is None for r in b) and sorted(r[8] for r in b if r[8] is not None) == [12.0]
