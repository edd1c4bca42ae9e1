"""The current-report job: merge every export into the current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlens.plans.common import reports
from liftlens.session import new_output_dir
from liftlens.sources.current_table import merge_exports, read_current


def current_reports(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current row per report, after upserting all exports into the table.

    The table lives in the shared work folder unless ``table_dir`` is given.
    """
    table = table_dir or new_output_dir(spark, "current_reports")
    merge_exports(spark, table, reports(spark, data_dir))
    return read_current(spark, table)
