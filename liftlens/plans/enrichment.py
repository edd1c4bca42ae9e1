"""Enrichment jobs: the decoded, titled report table and the role view of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.text import or_missing
from liftlens.functions.time import month_start
from liftlens.operators.lookups import add_title

from liftlens.operators.enrich import enrich_reports
from liftlens.operators.schema import resolve_roles as _resolve_roles
from liftlens.plans.common import lookup, reports, statuses
from liftlens.sources import tables as T


def lookup_dims(spark: SparkSession, data_dir: str, names=("locations", "product_statuses", "observations", "log_types")) -> dict[str, DataFrame]:
    return {n: lookup(spark, data_dir, n) for n in names}


def report_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report row with status, lookup titles, log types and stairlift ids."""
    return enrich_reports(
        reports(spark, data_dir),
        statuses(spark, data_dir),
        lookup_dims(spark, data_dir),
        T.read_table(spark, data_dir, T.REPORT_LOG_TYPES),
        T.read_table(spark, data_dir, T.REPORT_ASSETS),
    )


def resolve_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched reports with columns bound to and renamed as logical roles."""
    return _resolve_roles(report_enrichment(spark, data_dir))


def location_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per location and creation month with the location title (``<NA>`` when unknown).

    Counted per (location id, month) first; the title join then touches one
    row per pair, and a busy location only adds partial-aggregate rows.
    """
    r = reports(spark, data_dir).where(F.col("CreatedAt").isNotNull())
    counts = r.groupBy("Location_ID", month_start(F.col("CreatedAt")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    titled = add_title(counts, lookup_dims(spark, data_dir, ("locations",))["locations"], "Location_ID", "location_title")
    return titled.select("Location_ID", "month", or_missing(F.col("location_title")).alias("location_title"), "n")
