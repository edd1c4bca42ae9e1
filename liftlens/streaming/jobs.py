"""Streaming jobs over arriving export rows and mail files.

* ``status_counts``: running report counts per status label.
* ``code_trend``: monthly mails per error and warning code, late mails included.
* ``mail_records``: one record per arriving mail, appended exactly once.
* ``current_reports``: streaming upsert of the current row per report.

Aggregations keep their state in Spark's state store under the checkpoint, so
counts survive stops and restarts. Aggregates with few groups (labels, months
times codes) are written whole per batch; the current-report upsert writes only
the reports a batch changed and is resolved to the newest batch per report on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from liftlens.functions.time import month_start
from liftlens.operators import mail as ML
from liftlens.operators.current import KEY, current_rows
from liftlens.operators.statuses import decode_status
from liftlens.sources.tables import REPORT_COLUMNS
from liftlens.streaming.sinks import BATCH, read_all_batches, read_latest_batch, write_batch

STATUS_COUNTS_SCHEMA = "status_label string, n long"
CODE_TREND_SCHEMA = "month date, kind string, code string, n long"


def _source(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(df: DataFrame, checkpoint_dir: str, mode: str, batch_fn=None, sink_dir: str | None = None, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").start(sink_dir)


def status_counts(
    spark: SparkSession,
    source_dir: str,
    report_schema: StructType,
    status_dim: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of report rows per status label (stream-static broadcast decode)."""
    rows = _source(spark, source_dir, report_schema, max_files).select("StatusFlag_ID")
    counts = decode_status(rows, status_dim).groupBy("status_label").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, checkpoint_dir, "complete", lambda df, bid: write_batch(df, bid, out_dir), available_now=available_now)


def read_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_batch(spark, out_dir, STATUS_COUNTS_SCHEMA)


def code_trend(
    spark: SparkSession,
    source_dir: str,
    mail_schema: StructType,
    known_codes: Sequence[str],
    out_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Monthly mails per error and warning code, kept for every month (no watermark),
    so a mail dated months back still counts in its own month."""
    mails = _source(spark, source_dir, mail_schema, max_files)
    pairs = F.array(
        F.struct(F.lit("error").alias("kind"), F.col("errors").alias("codes")),
        F.struct(F.lit("warning").alias("kind"), F.col("warnings").alias("codes")),
    )
    # no filter, which would move down to the texts and search them again for every use of the date
    per_kind = ML.mail_records(mails, known_codes).select(month_start(F.col("date")).alias("month"), F.inline(F.when(ML.is_valid(), pairs)))
    rows = per_kind.select("month", "kind", F.explode("codes").alias("code"))
    trend = rows.groupBy("month", "kind", "code").agg(F.count(F.lit(1)).alias("n"))
    return _start(trend, checkpoint_dir, "complete", lambda df, bid: write_batch(df, bid, out_dir), available_now=available_now)


def read_code_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_batch(spark, out_dir, CODE_TREND_SCHEMA)


def mail_records(
    spark: SparkSession,
    source_dir: str,
    mail_schema: StructType,
    known_codes: Sequence[str],
    out_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one record per arriving mail to a Parquet table (exactly once via the
    file sink's commit log)."""
    mails = _source(spark, source_dir, mail_schema, max_files)
    return _start(ML.mail_records(mails, known_codes), checkpoint_dir, "append", sink_dir=out_dir, available_now=available_now)


def read_mail_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed records (the reader follows the sink's commit log)."""
    return spark.read.parquet(out_dir)


def current_reports(
    spark: SparkSession,
    source_dir: str,
    report_schema: StructType,
    out_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Streaming upsert of the current row per report.

    The state store holds, per report, the most current snapshot so far and the
    number of rows; each batch writes the reports it changed. Arrival order
    does not matter: an older snapshot never wins over a newer one.
    """
    rows = _source(spark, source_dir, report_schema, max_files)
    cols = [c for c in REPORT_COLUMNS if c in rows.columns]
    current = current_rows(rows, cols)
    return _start(current, checkpoint_dir, "update", lambda df, bid: write_batch(df, bid, out_dir), available_now=available_now)


def read_current_reports(spark: SparkSession, out_dir: str, report_schema: StructType) -> DataFrame:
    """Latest written row per report across the batches."""
    cols = [c for c in REPORT_COLUMNS if c in report_schema.fieldNames()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report_schema.fields if f.name in cols) + ", versions long"
    changes = read_all_batches(spark, out_dir, schema)
    latest = changes.groupBy(KEY).agg(F.max_by(F.struct(*[c for c in cols if c != KEY], "versions"), F.col(BATCH)).alias("_r"))
    return latest.select(KEY, "_r.*")
