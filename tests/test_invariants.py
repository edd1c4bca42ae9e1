"""Invariants that hold on any input."""

from __future__ import annotations

import datetime as dt
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from liftlens.functions.text import normalize_key, normalize_label
from liftlens.operators import process as P
from liftlens.operators import status_analytics as SA
from liftlens.plans import enrichment
from liftlens.plans.common import departments, statuses
from tests.compare import assert_rows_equal


def test_enrichment_keeps_rows_and_counts_add_up(spark, data_root):
    d = os.path.join(data_root, "odd")
    reports = spark.read.parquet(os.path.join(d, "service_reports.parquet"))
    dim = statuses(spark, d)
    assert enrichment.report_enrichment(spark, d).count() == reports.count()
    oc = P.open_closed_counts(reports, dim).first()
    assert oc.open + oc.closed == reports.count()
    last = SA.status_cumulative(SA.status_by_month_dense(reports, dim))
    final = {r.status_label: r.cumulative for r in last.groupBy("status_label").agg(F.max_by("cumulative", "month").alias("cumulative")).collect()}
    dated = {r.status_label: r.n for r in SA.status_by_month(reports, dim).groupBy("status_label").agg(F.sum("n").alias("n")).collect()}
    assert final == dated


def test_repartitioning_changes_no_result(spark, data_root):
    d = os.path.join(data_root, "odd")
    reports = spark.read.parquet(os.path.join(d, "service_reports.parquet"))
    dim, depts = statuses(spark, d), departments(spark, d)
    shuffled = reports.repartition(5, F.xxhash64("SR_ID", "source_file", "UpdatedAt"))
    as_of = dt.datetime(2026, 3, 1)
    for op in (
        lambda r: SA.department_workload(r, dim, depts),
        lambda r: SA.status_age(r, dim, as_of),
        lambda r: SA.lead_time_stats(r, dim),
        lambda r: P.wip_kpis(r, dim, as_of),
    ):
        assert_rows_equal([tuple(x) for x in op(shuffled).collect()], [tuple(x) for x in op(reports).collect()])


def _py_key(v):
    if v is None:
        return None
    s = v.strip()
    m = re.fullmatch(r"([+-]?)([0-9]+)(\.0*)?", s)
    if not m:
        return s
    n = int(m.group(2))
    return ("-" if m.group(1) == "-" and n != 0 else "") + str(n)


def _py_label(v):
    kept = "".join(ch for ch in v.lower() if ch.isalnum() or ch.isspace())
    return " ".join(kept.split())


KEY_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\s{0,2}[+-]?[0-9]{1,25}(\.0{0,3})?\s{0,2}", fullmatch=True),
    st.from_regex(r"\s?[0-9]{1,3}\.[0-9]{1,2}", fullmatch=True),
    st.text(alphabet="ab 7.-+\t", max_size=6),
)
LABEL_TEXT = st.text(alphabet=st.sampled_from(list("Ab c-d_e'f\tÉé1 2Ωß!")), max_size=12)


@settings(max_examples=3, deadline=None)
@given(st.lists(KEY_TEXT, min_size=1, max_size=60))
def test_normalize_key_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_key(F.col("v"))).collect()]
    assert got == [_py_key(v) for v in values]


@settings(max_examples=3, deadline=None)
@given(st.lists(LABEL_TEXT, min_size=1, max_size=60))
def test_normalize_label_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_label(F.col("v"))).collect()]
    assert got == [_py_label(v) for v in values]
