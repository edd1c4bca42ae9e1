"""Histories, repeated faults, mail links and quarantine on small made-up rows."""

from __future__ import annotations

import datetime as dt

from liftlens.operators import history as H
from liftlens.operators.quarantine import broken_rules
from liftlens.plans import bundles, history, process
from liftlens.plans.common import reports


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def test_status_that_returns_starts_a_new_period(spark):
    dim = spark.createDataFrame([(1, "O", "Open"), (2, "F", "Final")], "code long, key string, label string")
    rows = [
        (7, at(1), 1, "a"), (7, at(1), 1, "a"), (7, at(2), 1, "b"), (7, at(4), 2, "b"), (7, at(4), 1, "a"), (7, at(5, 12), 1, "c"),
        (7, None, 2, "c"), (8, at(1), None, "a"),
    ]
    df = spark.createDataFrame(rows, "SR_ID long, UpdatedAt timestamp_ntz, StatusFlag_ID long, source_file string")
    found = sorted(map(tuple, H.status_history(df, dim).collect()), key=str)
    assert found == [
        (7, "Final", at(4), at(5, 12), 1.5), (7, "Open", at(1), at(4), 3.0), (7, "Open", at(5, 12), None, None),
        (8, "<NA>", at(1), None, None),
    ]


def test_change_log_compares_each_export_with_the_one_before(spark):
    rows = [
        (7, "a", at(1), 1, 45.0, "x"), (7, "a", at(1), 1, 45.0, "x"), (7, "a", None, 9, 1.0, "z"),  # the dated row counts
        (7, "c", at(2), 1, None, "X"), (7, "c", at(2), None, 3.0, "y"), (7, "d", at(2), 1, None, "X"), (8, "b", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "SR_ID long, source_file string, UpdatedAt timestamp_ntz, StatusFlag_ID long, RepairTime double, note string")
    found = sorted(map(tuple, H.change_log(df).collect()))
    assert found == [
        (7, "c", "RepairTime", "a", "45.0", None),
        (7, "c", "UpdatedAt", "a", "2025-03-01 00:00:00", "2025-03-02 00:00:00"),
        (7, "c", "note", "a", "x", "X"),
    ]
    assert H.change_log(df.limit(0)).count() == 0


def test_repeat_faults_within_and_across_days(spark):
    reports = spark.createDataFrame(
        [(1, at(1), 5), (1, at(2), 5), (2, at(1, 12), 5), (3, at(4), 6), (4, None, 5), (5, at(9), 5), (6, at(9), None)],
        "SR_ID long, CreatedAt timestamp_ntz, ProblemObservation_ID long",
    )
    links = spark.createDataFrame([(1, 9), (1, 9), (2, 9), (3, 9), (4, 9), (5, 8), (6, 9), (None, 9)], "SR_ID long, ChairLift_ID long")
    titles = spark.createDataFrame([(5, "Rack"), (6, "Rack")], "id long, title string")
    assert [tuple(r) for r in H.repeat_faults(reports, links, titles).collect()] == [("Rack", 2, 1, 50.0, (0.5 + 2.5) / 2)]


def test_mail_takes_the_latest_report_before_it(spark):
    reports = spark.createDataFrame([(1, at(1)), (2, at(3, 8)), (3, at(3, 8)), (4, at(3, 20))], "SR_ID long, CreatedAt timestamp_ntz")
    links = spark.createDataFrame([(n, 9) for n in (1, 2, 3, 4)], "SR_ID long, ChairLift_ID long")
    mails = spark.createDataFrame(
        [("same time", 9, at(3, 8)), ("next day", 9, at(4)), ("between", 9, at(3, 7)), ("too early", 9, dt.datetime(2025, 2, 1)), ("other", 5, at(9))],
        "file_name string, up_number long, date timestamp_ntz",
    )
    found = {r.file_name: (r.SR_ID, r.days) for r in H.link_mails(mails, reports, links).collect()}
    assert found == {
        "same time": (3, 0.0), "next day": (4, 4 / 24), "between": (1, 2 + 7 / 24), "too early": (None, None), "other": (None, None)
    }


def test_null_fields_break_no_rule(spark):
    columns = ["StatusFlag_ID", "Location_ID", "ProductStatus_ID", "ProblemObservation_ID", "InternalObservation_ID", "ExternalObservation_ID"]
    schema = ", ".join(f"{c} long" for c in columns) + ", CreatedAt timestamp_ntz, UpdatedAt timestamp_ntz"
    rows = [(None,) * 8, (1, 1, 1, 1, 1, 1, at(1), at(1)), (2, 1, 1, 1, 2, 2, at(2), at(1))]
    one = spark.createDataFrame([(1, "x")], "id long, title string")
    dims = dict.fromkeys(("locations", "product_statuses", "observations"), one)
    found = broken_rules(spark.createDataFrame(rows, schema), one.withColumnRenamed("id", "code"), dims).collect()
    assert sorted(r.reasons for r in found) == [[], [], ["unknown_observation", "unknown_status", "updated_before_created"]]


def test_quarantined_and_accepted_rows_are_all_rows(spark, odd_dir, tmp_path):
    out = str(tmp_path / "checked")
    bad = history.report_quarantine(spark, odd_dir, out)
    everything = spark.read.parquet(out).select(reports(spark, odd_dir).columns)
    assert 0 < bad.count() < everything.count()
    assert everything.exceptAll(reports(spark, odd_dir)).count() == 0 == reports(spark, odd_dir).exceptAll(everything).count()


def test_dashboard_sections_hold_every_cell(spark, odd_dir):
    rows = [tuple(r) for r in bundles.service_dashboard_bundle(spark, odd_dir).collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    assert {r[0] for r in rows} >= {"duplicate_rows", "missingness", "wip_kpis", "yearly_scorecard"}
    kpis = process.wip_kpis(spark, odd_dir).first().asDict()
    assert {r[2]: r[3] for r in rows if r[0] == "wip_kpis"} == kpis
    card = {(r.metric, "target"): r.target for r in process.yearly_scorecard(spark, odd_dir).collect()}
    assert card.items() <= {(r[1], r[2]): r[4] for r in rows if r[0] == "yearly_scorecard"}.items()
