"""Jobs on histories and on the checks before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.operators import history as H
from liftlens.operators.mail import valid_mails
from liftlens.operators.quarantine import broken_rules
from liftlens.plans.common import lookup, reports, statuses
from liftlens.plans.enrichment import lookup_dims
from liftlens.plans.mail import store_mail_records
from liftlens.session import new_output_dir
from liftlens.sources import tables as T


def report_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods that each report spent in one status, with their length in days."""
    return H.status_history(reports(spark, data_dir), statuses(spark, data_dir))


def report_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report and export, the fields that it changed, with their old and new values."""
    return H.change_log(reports(spark, data_dir))


def repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per problem category, how many stairlifts report it again and after how many days."""
    links = T.read_table(spark, data_dir, T.REPORT_ASSETS)
    return H.repeat_faults(reports(spark, data_dir), links, lookup(spark, data_dir, T.OBSERVATIONS))


def mail_report_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated mail of a stairlift with the latest report created for that lift before it."""
    mails = valid_mails(store_mail_records(spark, data_dir))
    return H.link_mails(mails, reports(spark, data_dir), T.read_table(spark, data_dir, T.REPORT_ASSETS))


def report_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the reports into accepted and quarantined rows; return the latter with their reasons.

    Both parts are written in one pass, below ``accepted=true`` and ``accepted=false`` of the output
    folder.
    """
    out = out_dir or new_output_dir(spark, "checked-reports")
    dims = lookup_dims(spark, data_dir, (T.LOCATIONS, T.PRODUCT_STATUSES, T.OBSERVATIONS))
    checked = broken_rules(reports(spark, data_dir), statuses(spark, data_dir), dims)
    checked = checked.withColumn("accepted", F.size("reasons") == 0)
    checked.write.partitionBy("accepted").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).where(~F.col("accepted")).drop("accepted")
