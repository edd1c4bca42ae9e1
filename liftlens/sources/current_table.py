"""The current-report table on storage, merged export by export.

Layout under the table folder:

* ``exports/source_file=<name>/`` holds, per export, one reduced row per report
  (its most current snapshot in that export and how many rows it had). Each
  merge overwrites only the partitions of the exports it carries, so applying
  the same export again changes nothing.
* ``current/`` holds one row per report, rebuilt from all exports after each
  merge and clustered by report id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.operators.current import KEY, current_rows, recency_key
from liftlens.sources.tables import REPORT_COLUMNS


def merge_exports(spark: SparkSession, table_dir: str, rows: DataFrame, num_partitions: int | None = None) -> None:
    """Upsert whole exports (all rows of each ``source_file`` in ``rows``) into the table."""
    cols = [c for c in REPORT_COLUMNS if c in rows.columns]
    per_export = (
        rows.groupBy("source_file", KEY)
        .agg(
            F.max_by(F.struct(*[F.col(c) for c in cols if c not in (KEY, "source_file")]), recency_key()).alias("_row"),
            F.count(F.lit(1)).alias("_w"),
        )
        .select(KEY, "_row.*", "source_file", "_w")
    )
    # Rebalance by export: few files per export partition, and adaptive
    # execution splits an export that holds a large share of the rows.
    (
        per_export.hint("rebalance", "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(f"{table_dir}/exports")
    )
    exports = spark.read.schema(per_export.schema).parquet(f"{table_dir}/exports")
    current = current_rows(exports, cols, weight="_w")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    current.repartition(n, KEY).sortWithinPartitions(KEY).write.mode("overwrite").parquet(f"{table_dir}/current")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per report with ``versions``."""
    return spark.read.parquet(f"{table_dir}/current")
