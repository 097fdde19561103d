"""CSV files of any layout against a plain reading of the same bytes."""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile

import duckdb

from tableflow.plans.landing import csv_import_untyped


def sort_of(value):
    if not value:
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63:
        return 1
    return 2 if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value) else 3


def plain_report(files):
    found = []
    for path, data in files:
        if data[:2] != b"PK":
            sources = [(None, data)] if path.endswith(".csv") else []
        else:
            sources = []
            try:
                archive = zipfile.ZipFile(io.BytesIO(data))
            except zipfile.BadZipFile:
                continue
            for name in archive.namelist():
                try:
                    sources += [(name, archive.read(name))] if name.endswith(".csv") else []
                except Exception:
                    continue
        for member, raw in sources:
            text = raw.decode(errors="replace")
            csv.field_size_limit(1 << 30)
            rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            if text.startswith("<") or not rows:
                continue
            for i, name in enumerate(rows[0]):
                counts = [0, 0, 0, 0]
                for row in rows[1:]:
                    counts[sort_of(row[i] if i < len(row) else "")] += 1
                kind = "string" if counts[3] or not counts[1] + counts[2] else "double" if counts[2] else "bigint"
                found.append((path, member, i + 1, name, *counts, kind))
    return sorted(found, key=str)


def test_report_equals_plain_reading(spark, sf001):
    table = os.path.join(sf001, "arrived_files.parquet")
    files = [(p, bytes(c)) for p, c in duckdb.sql(f"SELECT path, content FROM read_parquet('{table}')").fetchall()]
    assert sorted((tuple(r) for r in csv_import_untyped(spark, sf001).collect()), key=str) == plain_report(files)


def archive(**members):
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w", zipfile.ZIP_DEFLATED) as out:
        for name, text in members.items():
            out.writestr(f"{name}.csv", text)
    return raw.getvalue()
