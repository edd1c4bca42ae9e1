"""Status dashboard jobs: workload, distributions, trends, ageing, lead times, forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.text import normalize_key

from liftlens.operators import status_analytics as sa
from liftlens.operators.departments import parse_department_rules, resolve_aliases
from liftlens.operators.statuses import status_dimension as _status_dimension
from liftlens.plans.common import DEFAULT_AS_OF, departments, reports, statuses
from liftlens.sources import tables as T


def status_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned status map: one key and label per integer status code."""
    return _status_dimension(T.read_table(spark, data_dir, T.STATUS_CODES)).select("code", "key", "label")


def status_department_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One department per normalised status name, spelling aliases resolved."""
    rules = parse_department_rules(T.read_table(spark, data_dir, T.DEPARTMENT_RULES))
    return resolve_aliases(spark, rules).select("status_name", "department")


def department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished reports per department, and how many of them are open."""
    return sa.department_workload(reports(spark, data_dir), statuses(spark, data_dir), departments(spark, data_dir))


def status_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per raw status code, with decoded key and label."""
    return sa.status_inventory(reports(spark, data_dir), statuses(spark, data_dir))


def status_distribution(
    spark: SparkSession,
    data_dir: str,
    created_from: dt.datetime = dt.datetime(2025, 1, 1),
    created_to: dt.datetime = dt.datetime(2025, 12, 31),
) -> DataFrame:
    """Reports per status label: all of them, and those created in the chosen range."""
    return sa.status_distribution(reports(spark, data_dir), statuses(spark, data_dir), created_from, created_to)


def status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per creation month and status label."""
    return sa.status_by_month(reports(spark, data_dir), statuses(spark, data_dir))


def status_by_month_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly status counts on the full grid of observed months and labels."""
    return sa.status_by_month_dense(reports(spark, data_dir), statuses(spark, data_dir))


def status_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of reports per label over the months."""
    return sa.status_cumulative(sa.status_by_month_dense(reports(spark, data_dir), statuses(spark, data_dir)))


def status_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days since the last update of unfinished reports, per label (exact percentiles)."""
    return sa.status_age(reports(spark, data_dir), statuses(spark, data_dir), as_of)


def status_age_approx(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``status_age`` with approximate percentiles for very large inputs."""
    return sa.status_age(reports(spark, data_dir), statuses(spark, data_dir), as_of, approx=True)


def department_status_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days since the last update of unfinished reports, per department."""
    return sa.department_status_age(reports(spark, data_dir), statuses(spark, data_dir), departments(spark, data_dir), as_of)


def lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead time of finished reports: count, mean, median and p90 in days."""
    return sa.lead_time_stats(reports(spark, data_dir), statuses(spark, data_dir))


def lead_time_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lead_time_stats`` with approximate percentiles."""
    return sa.lead_time_stats(reports(spark, data_dir), statuses(spark, data_dir), approx=True)


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished reports per lead time in tenths of a day."""
    return sa.lead_time_histogram(reports(spark, data_dir), statuses(spark, data_dir))


def per_asset_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct locations, and reports and error codes per location."""
    return sa.per_asset_rates(reports(spark, data_dir))


def monthly_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.monthly_counts(reports(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest month's report count and its change against the previous month."""
    return sa.month_over_month(monthly_report_counts(spark, data_dir))


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's report count from a straight-line fit through the monthly counts."""
    return sa.forecast_next_month(monthly_report_counts(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history and a two-point forecast line."""
    monthly = monthly_report_counts(spark, data_dir)
    return sa.forecast_series(monthly, sa.forecast_next_month(monthly))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw status codes with their normalised key text (``41.0`` and `` 41 `` give ``41``)."""
    codes = T.read_table(spark, data_dir, T.STATUS_CODES)
    return codes.select("line_no", F.col("code").alias("raw"), normalize_key(F.col("code")).alias("key_text"))
