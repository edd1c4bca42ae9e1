"""Folder catalog, union by name, calendar columns and filter-form defaults."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from liftlens.functions.time import calendar_columns
from liftlens.operators.filters import ReportFilter, apply_report_filter, with_data_bounds
from liftlens.operators.process import distinct_asset_tokens
from liftlens.plans import enrichment, process
from liftlens.plans.exports import lookup_refresh
from liftlens.operators.schema import union_with_source
from liftlens.operators.status_analytics import forecast_next_month, monthly_counts
from liftlens.sources.catalog import folder_catalog
from liftlens.sources.lookup_files import load_latest_lookups
from tests.test_mixed_files import HEADER, workbook


def test_folder_catalog_later_file_wins_and_skips(spark):
    root = tempfile.mkdtemp(prefix="catalog-", dir=spark.conf.get("spark.checkpoint.dir"))
    # Made-up export files.
    files = {
        "a.csv": "id;name\n1;x\n2;y\n",
        "b.csv": "id,updated_when\n7,2025-01-02 03:04:05\n8,\n",
        "~$a.csv": "lock",
        "status_mapping.csv": "code,key,label\n1,A,a\n",
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    cat = folder_catalog(spark, root)
    assert sorted(cat) == ["a", "b"]
    assert [tuple(r) for r in cat["a"].orderBy("id").collect()] == [(1, "x"), (2, "y")]
    b = cat["b"].orderBy("id").collect()
    assert b[0]["updated_when"] == dt.datetime(2025, 1, 2, 3, 4, 5) and b[1]["updated_when"] is None


def test_union_with_source_reconciles_types(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([(2.5, 3)], "id double, extra int")
    c = spark.createDataFrame([("z",)], "id string")
    out = union_with_source({"a": a, "b": b, "c": c}).orderBy("source_file").collect()
    assert [(r.id, r.name, r.extra, r.source_file) for r in out] == [("1", "x", None, "a"), ("2.5", None, 3, "b"), ("z", None, None, "c")]


def test_calendar_columns(spark):
    df = spark.createDataFrame([("2025-03-04 10:15:00",), ("garbage",), (None,)], "t string")
    rows = calendar_columns(df, "t").collect()
    assert rows[0].t == dt.datetime(2025, 3, 4, 10, 15) and rows[0].t_month == dt.date(2025, 3, 1) and rows[0].t_year == 2025
    assert rows[1].t is None and rows[2].t_month is None


def test_data_bounds_and_empty_label_selection(spark, data_root):
    d = os.path.join(data_root, "odd")
    r = spark.read.parquet(os.path.join(d, "service_reports.parquet"))
    filled = with_data_bounds(ReportFilter(), r)
    kept = apply_report_filter(r, filled).count()
    expected = r.where(F.col("RepairTime").isNotNull() & F.col("CreatedAt").isNotNull() & F.col("UpdatedAt").isNotNull())
    upper_c = r.agg(F.max("CreatedAt")).first()[0]
    upper_u = r.agg(F.max("UpdatedAt")).first()[0]
    def day(t):
        return dt.datetime(t.year, t.month, t.day)

    expected = expected.where((F.col("CreatedAt") <= day(upper_c)) & (F.col("UpdatedAt") <= day(upper_u)))
    assert kept == expected.count()
    dim = spark.createDataFrame([(41, "OPEN", "Open")], "code long, key string, label string")
    none = ReportFilter(status_labels=[], empty_labels_select_none=True)
    assert apply_report_filter(r, none, dim).count() == 0
    assert apply_report_filter(r, ReportFilter(status_labels=[]), dim).count() == r.count()


def test_distinct_asset_tokens_match_linked_count(spark, data_root):
    d = os.path.join(data_root, "odd")
    by_tokens = distinct_asset_tokens(enrichment.report_enrichment(spark, d)).first()["assets"]
    assert by_tokens == process.distinct_assets(spark, d).first()["assets"]
    # Made-up id lists: blanks and no-id tokens are not stairlifts.
    df = spark.createDataFrame([("1, 2", 5), ("2,nan", 5), ("  ", None), (None, 6)], "chairlift_ids string, Location_ID long")
    assert distinct_asset_tokens(df).first()["assets"] == 2
    none = spark.createDataFrame([(" , NONE", 5), (None, 6)], "chairlift_ids string, Location_ID long")
    assert distinct_asset_tokens(none).first()["assets"] == 2


def test_monthly_counts_fill_gaps(spark):
    # Made-up creation times: January 10 rows, February 14, May 15.
    rows = [(dt.datetime(2025, 1, 5),)] * 10 + [(dt.datetime(2025, 2, 9),)] * 14 + [(dt.datetime(2025, 5, 20),)] * 15
    df = spark.createDataFrame(rows, "CreatedAt timestamp_ntz")
    sparse = sorted(tuple(r) for r in monthly_counts(df).collect())
    assert [n for _, n in sparse] == [10, 14, 15]
    dense = sorted(tuple(r) for r in monthly_counts(df, fill_gaps=True).collect())
    assert [(m.month, n) for m, n in dense] == [(1, 10), (2, 14), (3, 0), (4, 0), (5, 15)]
    fc = forecast_next_month(monthly_counts(df)).first()
    assert (fc.month, fc.forecast) == (dt.date(2025, 6, 1), 18)


def test_a_folder_of_parts_is_one_lookup_copy(spark, tmp_path):
    old, new = tmp_path / "old", tmp_path / "new" / "iso_location_202602161022.csv"
    old.mkdir()
    new.mkdir(parents=True)
    (old / "iso_location_202501010000.csv").write_text("id,title\n1,a\n")
    os.utime(old / "iso_location_202501010000.csv", (1, 1))
    for part in range(2):
        (new / f"part-{part}.csv").write_text(f"id,title\n{part},b\n")
    found = load_latest_lookups(spark, [str(old), str(tmp_path / "new")])
    assert sorted(row.id for row in found["iso_location"].collect()) == [0, 1]


def test_the_newest_lookup_copy_may_be_a_workbook(spark, odd_dir):
    found = {r.stem: r for r in lookup_refresh(spark, odd_dir).collect()}
    assert {stem: r.path for stem, r in found.items()} == {
        "link_report_asset": "lookups/link_report_asset.xlsx", "link_report_log_type": "lookups/service/link_report_log_type.csv",
        "location": "lookups/location.xlsx", "log_type": "lookups/service/datasheets/log_type.csv",
        "observation": "lookups/service/datasheets/observation.csv", "product_status": "lookups/service/product_status.csv",
    }
    assert found["location"].rows > 10 and found["location"].columns >= 2


def test_a_workbook_in_a_lookup_folder_is_loaded(spark, tmp_path):
    (tmp_path / "iso_location_1.csv").write_text("id,title\n1,a\n")
    os.utime(tmp_path / "iso_location_1.csv", (1, 1))
    (tmp_path / "iso_location_2.xlsx").write_bytes(workbook(HEADER + '<row r="2"><c r="A2"><v>7</v></c></row>'))
    assert [r.id for r in load_latest_lookups(spark, [str(tmp_path)])["iso_location"].collect()] == [7]
