"""Capture files are read alike from a folder, from a table of lines, and by Python's csv module."""

from __future__ import annotations

import csv
import io
import json
import math
import os
from collections import Counter

import pytest
from conftest import duck

from flowrank.plans import meter
from flowrank.sources import captures as sc
from test_outputs import newest


def number(text: str | None) -> float | None:
    try:
        return float((text or "").strip())
    except ValueError:
        return None


def comparable(row) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def expected(files: dict[str, list[tuple[int, str]]]) -> tuple[list[str], dict[int, tuple]]:
    """Columns and rows by line id, read file by file with Python's csv module."""
    columns, rows = None, {}
    for path in sorted(files):
        (_, header), *lines = files[path]
        names = [n.strip() for n in next(csv.reader([header.rstrip("\r")]))]
        columns = columns or names
        for line_id, line in lines:
            if line.strip():
                fields = next(csv.reader(io.StringIO(line.rstrip("\r"))))
                by_name = dict(reversed(list(zip(names, fields))))
                rows[line_id] = (path.rsplit("/", 1)[-1].split(".pcap")[0],
                                 *[number(by_name.get(c)) for c in columns if c != "label"], by_name.get("label") or None)
    return columns, {k: comparable(v) for k, v in rows.items()}


def files_of(tables: str) -> dict[str, list[tuple[int, str]]]:
    found = {}
    for path, line_id, text in duck(tables).sql(
            "SELECT file_path, line_id, text FROM capture_lines WHERE file_path LIKE '%.csv' ORDER BY line_no").fetchall():
        found.setdefault(path, []).append((line_id, text))
    return found


def test_lines_become_rows_as_in_their_files(spark, tables):
    columns, want = expected(files_of(tables))
    df = meter.capture_folder_ingest(spark, tables)
    assert df.columns == ["record_id", "_day", *[c for c in columns if c != "label"], "label"]
    got = df.collect()
    assert len(got) == len(want) and {r[0]: comparable(r[1:]) for r in got} == want
    folder = newest(spark, "captures")
    days = {d[5:] for d in os.listdir(f"{folder}/raw") if d.startswith("_day=")}
    assert days == {r[0] for r in want.values()}
    counts = {(r.counted, r._day, r.label): r.rows for r in spark.read.json(f"{folder}/manifest").collect()}
    assert {k[1]: n for k, n in counts.items() if k[0] == "day"} == Counter(r[0] for r in want.values())
    assert {k[2]: n for k, n in counts.items() if k[0] == "label"} == Counter(r[-1] for r in want.values())
    assert counts["all", None, None] == len(want)


def test_report_of_columns_ignores_order_and_padding(spark, tables):
    files = {p: {n.strip() for n in lines[0][1].split(",")} for p, lines in files_of(tables).items()}
    first = files[min(files)]
    got = {r.file: r for r in meter.meter_schema_reconcile(spark, tables).collect()}
    assert {p: (set(r.missing), set(r.extra), r.matches) for p, r in got.items()} == {
        p: (first - names, names - first, names == first) for p, names in files.items()}
    assert any(r.missing for r in got.values()) and any(r.extra for r in got.values())


def test_a_folder_gives_the_same_table(spark, tables, tmp_path):
    files = files_of(tables)
    for path, lines in files.items():
        os.makedirs(tmp_path / "in" / os.path.dirname(path), exist_ok=True)
        (tmp_path / "in" / path).write_bytes("".join(text + "\n" for _, text in lines).encode())
    (tmp_path / "in" / "notes.txt").write_text("no capture")
    columns, want = expected(files)
    got = meter.load_capture_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert got.columns == ["record_id", "_day", *[c for c in columns if c != "label"], "label"]
    assert Counter(comparable(r[1:]) for r in got.collect()) == Counter(want.values())


@pytest.mark.parametrize("line", ['a,"b, ""c""",', '"",x,"""",', ",,", "", '"open, b', 'x"y"z,"q"\r', '"' + "a" * 50_000 + '",1'])
def test_fields_of_a_line(spark, line):
    got = spark.createDataFrame([(line,)], "t string").select(sc.csv_fields(sc.F.col("t"))).first()[0]
    want = next(csv.reader([line.rstrip("\r")]), [""]) or [""]
    assert got == (want if line != '"open, b' else ['"open', " b"])
    assert json.dumps(got)
