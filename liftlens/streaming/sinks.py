"""Idempotent micro-batch sinks.

A micro-batch that fails after writing is replayed with the same batch id
after a restart. Each batch is written as the partition ``batch_id=<id>`` with
dynamic partition overwrite, so a replay replaces exactly its own earlier
output and nothing else; the committer publishes a partition only when the
write job succeeds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch result as partition ``batch_id=<id>``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(out_dir)
    )


def read_all_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All written batches, with their ``batch_id``."""
    full = f"{schema}, {BATCH} long"
    try:
        return spark.read.schema(full).parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], full)


def read_latest_batch(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The rows of the latest batch (for sinks that write their whole result per batch)."""
    batches = read_all_batches(spark, out_dir, schema)
    latest = batches.agg(F.max(BATCH).alias(BATCH))
    return batches.join(latest, BATCH).drop(BATCH)
