"""CSV files cut into many parts give the rows that a reader of the whole file gives."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from liftlens.sources.csv_exports import read_csv_folder
from liftlens.sources.csv_records import read_csv_records


@pytest.fixture
def small_parts(spark):
    """Files are cut every few hundred bytes, so many values lie across a cut."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def made_up_rows(seed: int, n: int) -> list[list[str]]:
    picks = random.Random(seed)
    parts = ["rail", "\n", "\r\n", '"', ",", ";", "é", " ", '"\n"', "x" * 40]
    return [[str(i), "".join(picks.choices(parts, k=picks.randrange(12))) + "."] for i in range(n)]


def test_a_large_file_is_read_in_parts(spark, small_parts, tmp_path):
    expected = {}
    for name, separator, end in (("a", ",", "\n"), ("b", ";", "\r\n")):
        rows = made_up_rows(len(separator + end), 300)
        rows[7][1] = 'one long value, "quoted"\n' * 60  # longer than several parts
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, delimiter=separator, lineterminator=end).writerows([["id", "note"], *rows])
        expected |= {(name, int(i)): note for i, note in rows}
    table = read_csv_folder(spark, str(tmp_path))
    assert dict(table.dtypes) == {"id": "bigint", "note": "string", "source_file": "string"}
    found = table.collect()
    assert len(found) == len(expected)
    assert {(r.source_file, r.id): r.note for r in found} == expected
    assert read_csv_records(spark, str(tmp_path)).select("path", "part").distinct().count() > 20


def test_stray_quotes_headers_and_absent_columns(spark, small_parts, tmp_path):
    # Made-up files: one with a single quote mark, one with a byte order mark and a broken header.
    (tmp_path / "inches.csv").write_text('id,size\n1,5"\n2,n/a\n\n3,7\n')
    (tmp_path / "marked.csv").write_bytes('﻿"id";"last\r\nname"\r\n4;"x;y"\r\n'.encode())
    (tmp_path / "headless.csv").write_text("")
    found = read_csv_folder(spark, str(tmp_path)).orderBy("id")
    assert found.columns == ["id", "size", "last\r\nname", "source_file"]
    assert [tuple(r) for r in found.collect()] == [
        (1, '5"', None, "inches"), (2, None, None, "inches"), (3, "7", None, "inches"), (4, None, "x;y", "marked")
    ]


def test_records_keep_their_text(spark, small_parts, tmp_path):
    out = io.StringIO(newline="")
    rows = made_up_rows(3, 200)
    csv.writer(out, lineterminator="\n").writerows(rows)
    (tmp_path / "a.csv").write_bytes(out.getvalue().encode())
    records = [r.record for r in read_csv_records(spark, str(tmp_path)).orderBy("part", "line").collect()]
    assert "\n".join(records) + "\n" == out.getvalue()
    assert read_csv_records(spark, str(tmp_path)).where(F.col("record").contains("\n")).count() > 50
