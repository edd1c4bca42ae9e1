"""Current state of service reports: one row per report from many export snapshots.

A report is re-exported with each later update. The current row is the one
with the latest ``UpdatedAt`` (NULL earliest), then the greatest export name,
then the greatest status code (NULL lowest); ``versions`` counts all rows of
the report. Choosing by ``max_by`` over an explicit ordering key makes the
result independent of arrival order, so merges can run in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.sources.tables import REPORT_COLUMNS

KEY = "SR_ID"


def recency_key() -> Column:
    """Ordering key of snapshots of one report (larger is more current)."""
    updated = F.col("UpdatedAt")
    status = F.col("StatusFlag_ID")
    return F.struct(
        updated.isNotNull().alias("has_updated"),
        F.coalesce(updated, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("updated"),
        F.coalesce(F.col("source_file"), F.lit("")).alias("source"),
        status.isNotNull().alias("has_status"),
        F.coalesce(status, F.lit(0)).alias("status"),
    )


def current_rows(snapshots: DataFrame, columns: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """One row per report: the most current snapshot's columns plus ``versions``.

    ``weight`` names a column holding how many rows a snapshot row stands for
    (for merging already-reduced rows); without it each row counts once. The
    aggregate is algebraic, so Spark combines partial results map-side.
    """
    cols = columns or [c for c in REPORT_COLUMNS if c in snapshots.columns]
    other = [c for c in cols if c != KEY]
    w = F.col(weight) if weight else F.lit(1)
    best = F.max_by(F.struct(*[F.col(c) for c in other]), recency_key())
    agg = snapshots.groupBy(KEY).agg(best.alias("_row"), F.sum(w).cast("long").alias("versions"))
    return agg.select(KEY, *[F.col(f"_row.{c}").alias(c) for c in other], "versions")


def merge_current(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots into a current table: newer snapshots replace, new ids are added."""
    cols = [c for c in current.columns if c != "versions"]
    reduced = current_rows(snapshots, cols).withColumnRenamed("versions", "_w")
    both = current.withColumnRenamed("versions", "_w").unionByName(reduced)
    return current_rows(both, cols, weight="_w")
