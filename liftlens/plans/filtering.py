"""Report filter jobs: the filter form, text search, facets and the preview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlens.operators.filters import ReportFilter, apply_report_filter, filter_facets as _filter_facets
from liftlens.operators.filters import preview_with_missing_status as _preview
from liftlens.plans.common import reports, statuses

# The standard filter form: first-half 2025 exports, final reports at two sites,
# created from 2025 on and updated up to the start of 31 January 2026.
STANDARD_FORM = ReportFilter(
    sources=[f"sr_export_2025{m:02d}" for m in range(1, 7)],
    status_labels=["Final"],
    values={"Location_ID": [3, 7]},
    ranges={"CreatedAt": (dt.datetime(2025, 1, 1), None), "UpdatedAt": (None, dt.datetime(2026, 1, 31))},
)

# Text search: battery complaints (English or Dutch) in report codes ending in 7.
STANDARD_SEARCH = {"DescriptionMalfunction": "batter(y|ij)", "SRCode": r"^sr-\d*7$"}


def filter_reports(spark: SparkSession, data_dir: str, form: ReportFilter = STANDARD_FORM) -> DataFrame:
    """Report rows passing the filter form, with their original columns."""
    return apply_report_filter(reports(spark, data_dir), form, statuses(spark, data_dir))


def filter_text(spark: SparkSession, data_dir: str, queries: dict[str, str] | None = None) -> DataFrame:
    """Report rows matching every regular-expression query (case-insensitive)."""
    form = ReportFilter(text=queries if queries is not None else STANDARD_SEARCH)
    return apply_report_filter(reports(spark, data_dir), form)


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options and bounds of the filter form."""
    return _filter_facets(reports(spark, data_dir), statuses(spark, data_dir))


def preview_with_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open reports created in the first half of 2025, plus all reports with missing status."""
    r = reports(spark, data_dir)
    form = ReportFilter(status_labels=["Open"], ranges={"CreatedAt": (dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 30))})
    return _preview(apply_report_filter(r, form, statuses(spark, data_dir)), r)
