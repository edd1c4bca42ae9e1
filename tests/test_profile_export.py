"""The written per-dataset profiles equal the single-table profiles of each dataset."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from liftlens.operators import profile as PR
from liftlens.plans.profiling import profile_export
from tests.compare import assert_rows_equal


def test_profile_export_per_dataset(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="profiles-", dir=spark.conf.get("spark.checkpoint.dir"))
    index = {(r.table, r.dataset): r.rows for r in profile_export(spark, d, out).collect()}
    reports = spark.read.parquet(os.path.join(d, "service_reports.parquet"))
    datasets = sorted(r[0] for r in reports.select("source_file").distinct().collect())
    assert {k[1] for k in index if k[0] == "summary"} == set(datasets)
    for name in datasets[:3]:
        one = reports.where(F.col("source_file") == name).drop("source_file")
        miss = spark.read.parquet(f"{out}/missingness").where(F.col("dataset") == name).select("column", "missing", "missing_pct")
        assert_rows_equal([tuple(r) for r in miss.collect()], [tuple(r) for r in PR.missingness(one).collect()])
        num = spark.read.parquet(f"{out}/numeric_summary").where(F.col("dataset") == name).drop("dataset")
        expected = [tuple(r) for r in PR.numeric_summary(one).collect() if r["count"] > 0]
        assert_rows_equal([tuple(r) for r in num.collect()], expected, rel=1e-9, abs_=1e-6)
        top = spark.read.parquet(f"{out}/top_values").where(F.col("dataset") == name).drop("dataset")
        assert_rows_equal([tuple(r) for r in top.collect()], [tuple(r) for r in PR.categorical_top_values(one).collect()])
    assert index[("total_missingness", None)] == len(reports.columns) - 1
