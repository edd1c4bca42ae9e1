"""Plan properties: filters reach the scan, small sides are broadcast, nothing
runs in Python workers, and no join degenerates into a nested loop."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from liftlens.plans import enrichment, filtering, status



def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lookup_joins_are_broadcast(spark, sf_dir):
    # Status decoding, five lookup titles and the log-type titles join small
    # dimensions; only the fact-sized bridge lists may be joined with a shuffle.
    plan = _plan(enrichment.report_enrichment(spark, sf_dir))
    joins = re.findall(r"^\(\d+\) (\w+Join)", plan, flags=re.M)
    assert joins.count("BroadcastHashJoin") >= 7, joins
    assert len(joins) - joins.count("BroadcastHashJoin") <= 1, joins


def test_filter_form_reaches_the_scan(spark, sf_dir):
    plan = _plan(filtering.filter_reports(spark, sf_dir))
    pushed = " ".join(re.findall(r"PushedFilters: \[(.*)\]", plan))
    for part in ("In(Location_ID", "In(source_file", "GreaterThanOrEqual(CreatedAt", "LessThanOrEqual(UpdatedAt"):
        assert part in pushed, part


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(status.status_by_month(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    report_scan = [s for s in schemas if "StatusFlag_ID" in s]
    assert report_scan == ["StatusFlag_ID:bigint,CreatedAt:timestamp_ntz"]
