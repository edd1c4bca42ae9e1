"""The code trend over arriving mails."""

from __future__ import annotations

import datetime as dt

from liftlens.streaming import jobs


def test_code_trend_searches_each_text_once(spark, tmp_path, capsys):
    # mails made up for the test; the last two have no date or no unit
    rows = [
        ("a", "Date: 2025-01-02\nUP-7\nError Identification nr: 1\nError Identification nr: 1\nWarning Identification nr: 3\n"),
        ("b", "Date: 2025-01-09\nUP-8\nError Identification nr: 1\n"),
        ("c", "Date: unknown\nUP-8\nError Identification nr: 1\n"),
        ("d", "Date: 2025-01-09\nError Identification nr: 1\n"),
    ]
    mails = spark.createDataFrame(rows, "file_name string, text string")
    mails.write.parquet(str(tmp_path / "mails"))
    query = jobs.code_trend(spark, str(tmp_path / "mails"), mails.schema, ["E1", "W3"], str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    month = dt.date(2025, 1, 1)
    found = jobs.read_code_trend(spark, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, found)) == [(month, "error", "E1", 2), (month, "warning", "W3", 1)]
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    # the pattern of the date header stands in one projection, and in no filter
    assert plan.count("^Date:") == 1
