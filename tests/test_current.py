"""Current-state table: choice of the current snapshot, versions, idempotent merges."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftlens.operators.current import current_rows, merge_current
from liftlens.plans.current import current_reports
from liftlens.sources.current_table import merge_exports, read_current
from liftlens.sources.tables import REPORT_COLUMNS

_MIN = dt.datetime.min


def _rank_key(row: dict):
    u, s = row["UpdatedAt"], row["StatusFlag_ID"]
    return (u is not None and not pd.isna(u), u if u is not None and not pd.isna(u) else _MIN, row["source_file"] or "", s is not None and not pd.isna(s), s if s is not None and not pd.isna(s) else 0)


def _check(actual_rows, raw: pd.DataFrame):
    groups = collections.defaultdict(list)
    for rec in raw.to_dict("records"):
        groups[rec["SR_ID"]].append(rec)
    assert len(actual_rows) == len(groups)
    for r in actual_rows:
        cands = groups[r["SR_ID"]]
        assert r["versions"] == len(cands)
        best = max(_rank_key(c) for c in cands)
        tied = [c for c in cands if _rank_key(c) == best]
        got = {c: r[c] for c in REPORT_COLUMNS}

        def same(c):
            return all((pd.isna(c[k]) and got[k] is None) or c[k] == got[k] for k in REPORT_COLUMNS)

        assert any(same(c) for c in tied), f"report {r['SR_ID']} is not one of its most current snapshots"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_current_reports_job(spark, data_root, which):
    d = os.path.join(data_root, which)
    raw = pd.read_parquet(os.path.join(d, "service_reports.parquet"))
    df = current_reports(spark, d)
    assert df.columns == [*REPORT_COLUMNS, "versions"]
    _check(df.collect(), raw)


def test_merging_exports_one_by_one_and_again_is_idempotent(spark, data_root):
    d = os.path.join(data_root, "odd")
    reports = spark.read.parquet(os.path.join(d, "service_reports.parquet"))
    raw = reports.toPandas()
    table = tempfile.mkdtemp(prefix="current-", dir=spark.conf.get("spark.checkpoint.dir"))
    exports = sorted(raw["source_file"].unique(), reverse=True)  # newest first: older ones must not win
    for name in exports:
        merge_exports(spark, table, reports.where(F.col("source_file") == name))
    once = sorted(tuple(r) for r in read_current(spark, table).collect())
    for name in exports[:5]:
        merge_exports(spark, table, reports.where(F.col("source_file") == name))
    again = sorted(tuple(r) for r in read_current(spark, table).collect())
    assert once == again
    _check(read_current(spark, table).collect(), raw)


def test_merge_current_is_order_independent(spark):
    # Made-up snapshots of two reports; the second snapshot of report 1 is older.
    schema = "SR_ID long, StatusFlag_ID long, UpdatedAt timestamp_ntz, source_file string"
    a = spark.createDataFrame([(1, 41, dt.datetime(2025, 2, 1), "sr_export_202502"), (2, None, None, "sr_export_202501")], schema)
    b = spark.createDataFrame([(1, 40, dt.datetime(2025, 1, 1), "sr_export_202501"), (2, 42, None, "sr_export_202501")], schema)
    cols = ["SR_ID", "StatusFlag_ID", "UpdatedAt", "source_file"]
    merged = merge_current(current_rows(a, cols), b).orderBy("SR_ID").collect()
    assert [(r.SR_ID, r.StatusFlag_ID, r.versions) for r in merged] == [(1, 41, 2), (2, 42, 2)]
