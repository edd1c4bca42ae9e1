"""Report bundles write the same tables as the standalone jobs."""

from __future__ import annotations

import os
import tempfile

from liftlens.plans import bundles, status
from tests.compare import assert_rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_status_dashboard_bundle_sections(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="dash-", dir=spark.conf.get("spark.checkpoint.dir"))
    index = {r.section: r.rows for r in bundles.status_dashboard_bundle(spark, d, out).collect()}
    assert set(index) >= {"workload", "status_age", "lead_time_stats", "forecast", "status_cumulative"}

    def read(name):
        return _rows(spark.read.parquet(f"{out}/{name}"))

    assert_rows_equal(read("workload"), _rows(status.department_workload(spark, d)))
    assert_rows_equal(read("status_age"), _rows(status.status_age(spark, d)))
    assert_rows_equal(read("forecast"), _rows(status.forecast_next_month(spark, d)))
    assert_rows_equal(read("status_cumulative"), _rows(status.status_cumulative(spark, d)))
