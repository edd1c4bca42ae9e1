"""Process KPI jobs of the service-report dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlens.operators import process as P
from liftlens.plans.common import DEFAULT_AS_OF, reports, statuses
from liftlens.plans.enrichment import lookup_dims
from liftlens.sources import tables as T


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_dims(spark, data_dir, ("observations",))["observations"]


def open_closed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports in progress (open) and all others (closed)."""
    return P.open_closed_counts(reports(spark, data_dir), statuses(spark, data_dir))


def wip_kpis(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Total, work in progress, old work in progress and median lead time."""
    return P.wip_kpis(reports(spark, data_dir), statuses(spark, data_dir), as_of)


def warranty_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that mention warranty in a comment field."""
    return P.warranty_cases(reports(spark, data_dir))


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stairlifts concerned by the reports."""
    return P.distinct_assets(reports(spark, data_dir), T.read_table(spark, data_dir, T.REPORT_ASSETS))


def top_problem_text(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """The most frequent problem categories as one display string."""
    return P.top_problem_text(reports(spark, data_dir), _observations(spark, data_dir), top_n)


def top_problems_per_status(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most frequent problem categories within each status label."""
    return P.top_problems_per_status(reports(spark, data_dir), statuses(spark, data_dir), _observations(spark, data_dir), k)


def wip_bottlenecks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent problem categories among work in progress."""
    return P.wip_bottlenecks(reports(spark, data_dir), statuses(spark, data_dir), _observations(spark, data_dir), k)


def top_values(spark: SparkSession, data_dir: str, column: str = "CauseMalfunction", k: int = 20) -> DataFrame:
    """The most frequent values of one report column (malfunction cause by default)."""
    return P.top_values(reports(spark, data_dir), column, k)


def yearly_scorecard(spark: SparkSession, data_dir: str, previous_year: int = 2024, target_year: int = 2025) -> DataFrame:
    """Year-on-year complaints scorecard."""
    return P.yearly_scorecard(
        reports(spark, data_dir),
        statuses(spark, data_dir),
        _observations(spark, data_dir),
        T.read_table(spark, data_dir, T.REPORT_ASSETS),
        previous_year,
        target_year,
    )


def report_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per normalised error code, with whether it is a known fault code and its title."""
    return P.report_error_codes(reports(spark, data_dir), T.read_table(spark, data_dir, T.FAULT_CODES))
