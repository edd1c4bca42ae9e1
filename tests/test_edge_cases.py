"""Edge cases of the operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftlens.functions.text import float_text
from liftlens.operators import process as P
from liftlens.operators import status_analytics as SA
from liftlens.operators.enrich import bridge_lists
from liftlens.operators.filters import ReportFilter, apply_report_filter, date_bound
from liftlens.operators import profile
from liftlens.operators.profile import duplicate_rows
from liftlens.operators.schema import infer_timestamps

D = dt.datetime


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame(
        [(31, "OPEN", "Open"), (30, "FINAL", "Final"), (35, "FINAL_B", "Final"), (40, "REOPENED", "Reopened")],
        "code long, key string, label string",
    )


def test_timestamp_inference_share_and_day_first(spark):
    df = spark.createDataFrame(
        [("2024-01-02", "x", "01-02-2024", "01-02-2024"), ("2024-01-03", "y", None, "13-02-2024"), ("2024-01-04", "z", None, None),
         ("junk", "2024-01-05", None, None), ("junk", "2024-01-06", None, None)],
        "date_a string, date_b string, date_c string, date_d string",
    )
    out = infer_timestamps(df)
    types = dict(out.dtypes)
    assert types["date_a"] == "timestamp_ntz" and types["date_b"] == "string"
    rows = out.collect()
    assert rows[0]["date_c"] == D(2024, 1, 2)
    assert (rows[0]["date_d"], rows[1]["date_d"]) == (D(2024, 2, 1), D(2024, 2, 13))
    assert rows[3]["date_a"] is None


def test_upper_date_bound_is_the_start_of_the_day(spark):
    df = spark.createDataFrame([(D(2025, 3, 4, 0, 0),), (D(2025, 3, 4, 10, 15),)], "CreatedAt timestamp_ntz")
    form = ReportFilter(ranges={"CreatedAt": (None, date_bound(dt.date(2025, 3, 4)))})
    assert [r.CreatedAt for r in apply_report_filter(df, form).collect()] == [D(2025, 3, 4)]
    whole_day = ReportFilter(ranges={"CreatedAt": (None, date_bound(dt.date(2025, 3, 4), end_of_day=True))})
    assert apply_report_filter(df, whole_day).count() == 2


def test_text_search_is_a_regex_and_null_never_matches(spark):
    df = spark.createDataFrame([("MOTOR",), (None,), ("rotor",)], "CauseMalfunction string")
    form = ReportFilter(text={"CauseMalfunction": "  mo.or "})
    assert [r[0] for r in apply_report_filter(df, form).collect()] == ["MOTOR"]
    assert apply_report_filter(df, ReportFilter(text={"CauseMalfunction": "  "})).count() == 3


def test_bridge_ids_sort_as_text(spark):
    links = spark.createDataFrame([(1, 9), (1, 10), (1, 9)], "SR_ID long, ChairLift_ID long")
    row = bridge_lists(None, None, links).first()
    assert row.chairlift_ids == "10, 9" and row.log_types is None


def test_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a long, b string")
    assert duplicate_rows(df).first()[0] == 1


def test_lead_time_statistics(spark, dim):
    created = D(2025, 1, 1)
    leads = [-1, 1, 2, 3, 10]
    rows = [(30, created, created + dt.timedelta(days=d)) for d in leads] + [(31, created, created + dt.timedelta(days=5))]
    df = spark.createDataFrame(rows, "StatusFlag_ID long, CreatedAt timestamp_ntz, UpdatedAt timestamp_ntz")
    for approx in (False, True):
        r = SA.lead_time_stats(df, dim, approx=approx).first()
        assert r.n == 4 and r.mean_days == pytest.approx(4.0)
        if not approx:
            assert (r.median_days, r.p90_days) == (pytest.approx(2.5), pytest.approx(7.9))
    empty = SA.lead_time_stats(df.where(F.lit(False)), dim).first()
    assert tuple(empty) == (0, None, None, None)


def test_old_work_in_progress_boundary_and_open_closed(spark, dim):
    as_of = D(2026, 3, 1)
    rows = [(31, as_of - dt.timedelta(days=30), None), (31, as_of - dt.timedelta(days=30, seconds=1), None), (40, None, None), (30, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "StatusFlag_ID long, CreatedAt timestamp_ntz, UpdatedAt timestamp_ntz")
    k = P.wip_kpis(df, dim, as_of).first()
    assert (k.total, k.wip, k.old_wip, k.median_lead_days) == (5, 3, 1, None)
    oc = P.open_closed_counts(df.where(F.col("StatusFlag_ID").isNull() | F.col("StatusFlag_ID").isin(30, 40)), dim).first()
    assert (oc.open, oc.closed) == (1, 2)


def test_cumulative_counts_carry_through_empty_months(spark, dim):
    rows = [(31, D(2025, 1, 3)), (31, D(2025, 3, 3)), (30, D(2025, 2, 3))]
    df = spark.createDataFrame(rows, "StatusFlag_ID long, CreatedAt timestamp_ntz")
    cum = {(r.month, r.status_label): r.cumulative for r in SA.status_cumulative(SA.status_by_month_dense(df, dim)).collect()}
    assert cum[(dt.date(2025, 2, 1), "Open")] == 1 and cum[(dt.date(2025, 3, 1), "Open")] == 2
    assert cum[(dt.date(2025, 1, 1), "Final")] == 0 and cum[(dt.date(2025, 3, 1), "Final")] == 1


def test_forecast_floor_and_minimum_months(spark):
    three = spark.createDataFrame([(dt.date(2025, 1, 1), 20), (dt.date(2025, 2, 1), 10), (dt.date(2025, 3, 1), 1)], "month date, n long")
    assert SA.forecast_next_month(three).first().forecast == 0
    two = three.where(F.col("month") < dt.date(2025, 3, 1))
    r = SA.forecast_next_month(two).first()
    assert r.forecast is None and r.month == dt.date(2025, 3, 1)
    assert SA.forecast_series(two, SA.forecast_next_month(two)).where(F.col("series") == "forecast").count() == 0


def test_month_over_month_text(spark):
    monthly = spark.createDataFrame([(dt.date(2025, 11, 1), 9), (dt.date(2026, 1, 1), 9)], "month date, n long")
    r = SA.month_over_month(monthly).first()
    assert (r.difference, r.change_text) == (0, "+0 vs Nov 2025")
    one = SA.month_over_month(monthly.where(F.col("n") < 0).unionByName(monthly.limit(1))).first()
    assert one.previous_month is None and one.change_text is None


def test_inferred_timestamps_ignore_the_session_zone(spark):
    # 02:30 on 30 March 2025 does not exist in Amsterdam (clocks jump to 03:00).
    df = spark.createDataFrame([("2025-03-30 02:30:00",), ("30-03-2025 02:30:15.25",)], "created string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        rows = [r[0] for r in infer_timestamps(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows == [D(2025, 3, 30, 2, 30), D(2025, 3, 30, 2, 30, 15, 250000)]


def test_date_filters_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(D(2025, 3, 30, 2, 30),), (D(2025, 3, 30, 1, 0),)], "CreatedAt timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = apply_report_filter(df, ReportFilter(ranges={"CreatedAt": (D(2025, 3, 30, 2, 30), None)})).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.CreatedAt for r in got] == [D(2025, 3, 30, 2, 30)]


def test_value_filters_by_text_form(spark):
    df = spark.createDataFrame([(7, " 7 "), (8, "8.0"), (None, "x")], "Location_ID long, code string")
    by_value = ReportFilter(text_values={"Location_ID": ["7.0", 8.0], "code": [7, "8"]})
    assert sorted(r.Location_ID for r in apply_report_filter(df, by_value).collect()) == [7, 8]
    assert apply_report_filter(df, ReportFilter(values={"Location_ID": []})).count() == 3


def test_float_text_matches_python_repr(spark):
    values = [9999.0, -15.0, 0.0, -0.5, 1e7, 123456789.125, 0.0005, 0.0001, 1e-5, 1.5e16, 1e16, 9.99e15, 2.5e-7, 145.4, 1e300, float("inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(float_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in values]


def test_duplicates_tell_nulls_apart_and_limits_are_exact(spark):
    rows = [("x", None, 1.5), (None, "x", 1.5), ("x", None, 1.5), ("", "x", 0.0), ("", "x", -0.0), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    assert profile.duplicate_rows(df).first()[0] == len(rows) - df.distinct().count() == 3
    assert profile.duplicate_rows(df.limit(0)).first()[0] == 0
    # the number of values stands at, below and above the limit, also within one task
    counts = spark.range(6000).selectExpr("cast(id % 50 as string) at", "cast(id % 51 as string) above", "cast(null as string) none", "cast(id as string) each")
    found = {r["column"]: r.n_distinct for r in profile.low_cardinality_columns(counts.repartition(7), 50).collect()}
    assert found == {"at": 50, "none": 0}
