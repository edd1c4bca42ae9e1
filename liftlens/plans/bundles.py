"""Report bundles: one run of a dashboard, as one long table or written as a folder of tables.

A written bundle computes its figures over the population the dashboard uses for
them, writes one Parquet table per section under the report folder, and
returns an index ``(section, rows, path)`` read back from what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.operators import mail as ML
from liftlens.operators import status_analytics as SA
from liftlens.operators.filters import ReportFilter, apply_report_filter, date_bound
from liftlens.operators.statuses import decode_status, is_final
from liftlens.functions.text import MISSING_LABEL
from liftlens.functions.time import format_ts
from liftlens.operators.schema import NUMERIC, type_class
from liftlens.plans import process, profiling, status
from liftlens.plans.common import DEFAULT_AS_OF, departments, fault_code_list, reports, statuses
from liftlens.session import new_output_dir
from liftlens.sources import tables as T

# Labels treated as a missing status when the "show missing" switch is off.
MISSING_LABELS = (MISSING_LABEL, "nan", "None")


def write_sections(spark: SparkSession, sections: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each section as a Parquet table and return the index of what was written."""
    for name, df in sections.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("section"), "rows", F.lit(f"{out_dir}/{name}").alias("path")
        )
        for name in sections
    ]
    index = parts[0]
    for p in parts[1:]:
        index = index.unionByName(p)
    return index


def as_metrics(df: DataFrame, section: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per row and non-key column of ``df``: ``section, item, metric, value, text``.

    ``item`` holds the key values joined by ``|``. Numbers are in ``value``, anything else is in
    ``text``; the other one is NULL.
    """
    kinds = {field.name: type_class(field.dataType) for field in df.schema.fields}

    def text(name: str) -> Column:
        return format_ts(F.col(name)) if dict(df.dtypes)[name].startswith("timestamp") else F.col(name).cast("string")

    item = F.concat_ws("|", *[F.coalesce(text(key), F.lit(MISSING_LABEL)) for key in keys])
    metrics = [
        F.struct(
            F.lit(name).alias("metric"),
            (F.col(name) if kind == NUMERIC else F.lit(None)).cast("double").alias("value"),
            (F.lit(None).cast("string") if kind == NUMERIC else text(name)).alias("text"),
        )
        for name, kind in kinds.items()
        if name not in keys
    ]
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*metrics)))


def service_dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service-report dashboard as one long table: overview, trend, KPIs, scorecard and field quality."""
    sections = [
        (profiling.duplicate_rows, []),
        (profiling.missingness, ["column"]),
        (status.status_inventory, ["status_code"]),
        (status.status_by_month_dense, ["month", "status_label"]),
        (process.wip_kpis, []),
        (process.yearly_scorecard, ["metric"]),
        (process.wip_bottlenecks, ["rank"]),
        (process.top_problems_per_status, ["status_label", "rank"]),
        (profiling.process_field_quality, ["field"]),
    ]
    parts = [as_metrics(job(spark, data_dir), job.__name__, keys) for job, keys in sections]
    return reduce(DataFrame.unionByName, parts)


def status_dashboard_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    created_from: dt.date | None = None,
    created_to: dt.date | None = None,
    status_labels: Sequence[str] | None = None,
    include_final: bool = True,
    include_missing: bool = True,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The status dashboard: rates, month trend and forecast over the date-filtered
    reports; workload, ageing and lead times over the date- and status-filtered
    reports; distribution and monthly trends over the chart population (the
    final switch applies there only)."""
    out = out_dir or new_output_dir(spark, "status-dashboard")
    dim = statuses(spark, data_dir)
    depts = departments(spark, data_dir)
    dated = apply_report_filter(
        reports(spark, data_dir), ReportFilter(ranges={"CreatedAt": (date_bound(created_from), date_bound(created_to))})
    )
    selected = apply_report_filter(dated, ReportFilter(status_labels=status_labels, empty_labels_select_none=True), dim) if status_labels is not None else dated
    chart = selected
    if not include_final:
        chart = decode_status(chart, dim, key_col="_k", label_col="_l").where(~is_final(F.col("_l"))).drop("_k", "_l")
    monthly = SA.monthly_counts(dated)
    distribution = SA.status_distribution(chart, dim, None, None).select("status_label", F.col("n_full").alias("n"))
    by_month = SA.status_by_month(chart, dim)
    if not include_missing:
        distribution = distribution.where(~F.col("status_label").isin(list(MISSING_LABELS)))
    sections = {
        "rates": SA.per_asset_rates(dated),
        "month_over_month": SA.month_over_month(monthly),
        "forecast": SA.forecast_next_month(monthly),
        "forecast_series": SA.forecast_series(monthly, SA.forecast_next_month(monthly)),
        "workload": SA.department_workload(selected, dim, depts),
        "status_distribution": distribution,
        "status_by_month": by_month,
        "status_cumulative": SA.status_cumulative(SA.status_by_month_dense(chart, dim)),
        "status_age": SA.status_age(selected, dim, as_of),
        "lead_time_stats": SA.lead_time_stats(selected, dim),
        "lead_time_histogram": SA.lead_time_histogram(selected, dim),
    }
    return write_sections(spark, sections, out)


def mail_issue_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_from: dt.datetime | None = None,
    date_to: dt.datetime | None = None,
    unit_from: int = 1,
    unit_to: int | None = None,
    company: str | None = None,
) -> DataFrame:
    """The periodic mail issue report: KPIs, code distributions, top codes,
    monthly trends and the list of mails with errors.

    The mail records are extracted once and stored as a table in the report
    folder; every section reads that table.
    """
    out = out_dir or new_output_dir(spark, "mail-report")
    mails = T.read_table(spark, data_dir, T.SUPPORT_MAILS)
    known = fault_code_list(spark, data_dir)
    ML.mail_records(mails, known).write.mode("overwrite").parquet(f"{out}/mail_records")
    records = spark.read.parquet(f"{out}/mail_records")
    selected = ML.valid_mails(ML.filter_mails(records, date_from, date_to, unit_from, unit_to, company))
    distribution = ML.code_distribution(selected, T.read_table(spark, data_dir, T.FAULT_CODES))
    sections = {
        "kpis": ML.mail_kpis(selected),
        "code_distribution": distribution,
        "top_codes": ML.top_codes(distribution),
        "code_trend": ML.code_trend(selected),
        "top_code_trend": ML.top_code_trend(selected),
        "mail_flag_trend": ML.mail_flag_trend(selected),
        "mails_with_errors": ML.mails_with_codes(selected, "error"),
    }
    return write_sections(spark, sections, out)
