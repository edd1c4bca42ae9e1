"""Profiling jobs over the service-report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.operators import profile as PR
from liftlens.operators import schema as SC
from liftlens.plans.common import reports
from liftlens.session import new_output_dir
from liftlens.sources.profile_export import write_profiles

# Fields the service process depends on, for the data-quality check.
PROCESS_FIELDS = ["StatusFlag_ID", "CreatedAt", "UpdatedAt", "ProblemObservation_ID", "RepairTime", "ReasonNoFollowUpAction"]


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, duplicates, missing cells and column type counts."""
    return PR.dataset_summary(reports(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows in the unioned exports."""
    return PR.duplicate_rows(reports(spark, data_dir))


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share of every report column."""
    return PR.missingness(reports(spark, data_dir))


def process_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of the fields the process depends on."""
    r = reports(spark, data_dir)
    fields = [f for f in PROCESS_FIELDS if f in r.columns]
    return PR.missingness(r, fields, name_col="field").select("field", "missing_pct")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of every numeric report column."""
    return PR.numeric_summary(reports(spark, data_dir))


def column_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns per type class of the report table (schema only)."""
    return SC.column_type_counts(reports(spark, data_dir))


def low_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns usable as categories (at most 50 distinct values)."""
    return PR.low_cardinality_columns(reports(spark, data_dir))


def categorical_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five values of every low-cardinality text column."""
    return PR.categorical_top_values(reports(spark, data_dir))


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve columns with the most missing values."""
    return PR.top_missing_columns(reports(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month of each timestamp column."""
    return PR.monthly_volume(reports(spark, data_dir), ["CreatedAt", "UpdatedAt"])


def numeric_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair times numbered in report order, for a value-by-position chart."""
    order = [F.col("SR_ID"), F.col("source_file"), F.col("UpdatedAt"), F.col("RepairTime")]
    return PR.numeric_sequence(reports(spark, data_dir), "RepairTime", order)


def select_by_type(spark: SparkSession, data_dir: str, cls: str = SC.NUMERIC, exclude=("StatusFlag_ID",)) -> DataFrame:
    """The report columns of one type class (numeric without the status by default)."""
    return SC.select_by_type(reports(spark, data_dir), cls, exclude)


def profile_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile every export of the report table and write the profile tables."""
    return write_profiles(spark, reports(spark, data_dir), out_dir or new_output_dir(spark, "profiles"))
