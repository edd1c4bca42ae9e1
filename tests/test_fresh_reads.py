"""Jobs see the tables as they are now, and times do not depend on the session zone."""

import datetime as dt

from pyspark.sql import functions as F

from liftlens.functions.time import elapsed_days, format_ts, parse_text_timestamp
from liftlens.plans.common import statuses
from liftlens.sources.csv_exports import type_text_columns
from liftlens.sources.tables import read_table


def test_appended_and_replaced_rows_are_seen(spark, tmp_path):
    path, schema = str(tmp_path / "status_codes.parquet"), "code string, key string, label string, line_no long"
    spark.createDataFrame([("1", "a", "New", 1)], schema).write.parquet(path)
    assert read_table(spark, str(tmp_path), "status_codes").count() == 1
    assert [r.label for r in statuses(spark, str(tmp_path)).collect()] == ["New"]
    spark.createDataFrame([("2", "b", "Final", 2)], schema).write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), "status_codes").count() == 2
    assert sorted(r.label for r in statuses(spark, str(tmp_path)).collect()) == ["Final", "New"]


def test_days_and_text_across_a_clock_change(spark):
    start, end = dt.datetime(2025, 3, 28, 2, 30), dt.datetime(2025, 3, 30, 2, 30)
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Amsterdam"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = df.select(elapsed_days(F.col("a"), F.col("b")), format_ts(F.col("b"))).first()
            assert tuple(row) == (2.0, "2025-03-30 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_numbers_and_valid_seconds_are_typed(spark):
    df = spark.createDataFrame([("12d", "1.5"), ("5f", "-2e3")], "part string, minutes string")
    assert dict(type_text_columns(df).dtypes) == {"part": "string", "minutes": "double"}
    texts = spark.createDataFrame([("2025-01-01 10:15:60",), ("2025-01-01 10:15:59",)], "t string")
    assert [r[0] is None for r in texts.select(parse_text_timestamp(F.col("t"))).collect()] == [True, False]
