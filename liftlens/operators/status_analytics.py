"""Status reporting: distributions, monthly trends, workload, ageing, lead times,
month-over-month change and a linear forecast.

Counting operators aggregate by the raw status code first and decode the few
resulting rows, so the fact table never passes through string building.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.text import round_half_even
from liftlens.functions.time import elapsed_days, month_start, ts_literal
from liftlens.operators.combine import one_row
from liftlens.operators.departments import assign_department
from liftlens.operators.ranking import approximate_quantiles, exact_quantiles
from liftlens.operators.statuses import decode_status, is_final, is_unfinished

STATUS = "StatusFlag_ID"
CREATED = "CreatedAt"
UPDATED = "UpdatedAt"

PERCENTILES = {"median_days": 0.5, "p90_days": 0.9}


def status_inventory(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows per raw status code (NULL is one group) with the decoded key and label."""
    counts = reports.groupBy(F.col(STATUS)).agg(F.count(F.lit(1)).alias("n"))
    decoded = decode_status(counts, dim)
    return decoded.select(
        F.col(STATUS).alias("status_code"), "status_key", "status_label", "n"
    )


def status_distribution(
    reports: DataFrame, dim: DataFrame, created_from: dt.datetime | None, created_to: dt.datetime | None
) -> DataFrame:
    """Rows per status label, for the whole table and for rows created in a range.

    Both bounds are inclusive; a NULL ``CreatedAt`` never counts as in range.
    """
    c = F.col(CREATED)
    in_range = F.lit(True)
    if created_from is not None:
        in_range = in_range & (c >= ts_literal(created_from))
    if created_to is not None:
        in_range = in_range & (c <= ts_literal(created_to))
    per_code = reports.groupBy(F.col(STATUS)).agg(
        F.count(F.lit(1)).alias("n_full"), F.count_if(F.coalesce(in_range, F.lit(False))).alias("n_filtered")
    )
    return (
        decode_status(per_code, dim)
        .groupBy("status_label")
        .agg(F.sum("n_full").alias("n_full"), F.sum("n_filtered").alias("n_filtered"))
    )


def monthly_counts(reports: DataFrame, ts_col: str = CREATED, fill_gaps: bool = False) -> DataFrame:
    """``(month, n)``: rows per calendar month of a non-null timestamp.

    Months without rows are absent; with ``fill_gaps`` every month from the
    first to the last observed one is present, empty ones with 0. The
    calendar is generated from the two bounds (one row), not from the data.
    """
    counts = (
        reports.where(F.col(ts_col).isNotNull())
        .groupBy(month_start(F.col(ts_col)).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if not fill_gaps:
        return counts
    calendar = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return calendar.join(counts, "month", "left").select("month", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def status_by_month(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """``(month, status_label, n)`` for the pairs that occur, by creation month."""
    per_code = (
        reports.where(F.col(CREATED).isNotNull())
        .groupBy(month_start(F.col(CREATED)).alias("month"), F.col(STATUS))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        decode_status(per_code, dim)
        .groupBy("month", "status_label")
        .agg(F.sum("n").alias("n"))
    )


def status_by_month_dense(reports: DataFrame, dim: DataFrame, drop_zeros: bool = False) -> DataFrame:
    """Status counts on the grid of observed months times observed labels, 0 filled in.

    The months (a few per year of data) are a literal list that each label's row is expanded over, so
    no Cartesian join is planned.
    """
    counts = status_by_month(reports, dim)
    months = sorted(r.month for r in counts.select("month").distinct().collect())
    if not months:
        return reports.sparkSession.createDataFrame([], "month date, status_label string, n long")
    per_label = counts.groupBy("status_label").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"))
    grid = per_label.select(F.explode(F.array(*map(F.lit, months))).alias("month"), "status_label", "by_month")
    dense = grid.select("month", "status_label", F.coalesce(F.col("by_month")[F.col("month")], F.lit(0)).cast("long").alias("n"))
    return dense.where(F.col("n") > 0) if drop_zeros else dense


def status_cumulative(dense: DataFrame) -> DataFrame:
    """Running total per label over the dense month grid (carried through empty months)."""
    w = Window.partitionBy("status_label").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select("month", "status_label", F.sum("n").over(w).cast("long").alias("cumulative"))


def department_workload(reports: DataFrame, dim: DataFrame, departments: DataFrame) -> DataFrame:
    """Unfinished work per department: status neither final nor missing.

    ``total_workload`` counts the rows, ``open_count`` those whose label is
    exactly ``open`` in any case. Rows are counted per raw code first.
    """
    per_code = reports.groupBy(F.col(STATUS)).agg(F.count(F.lit(1)).alias("n"))
    labelled = decode_status(per_code, dim).where(is_unfinished(F.col("status_label")))
    with_dept = assign_department(labelled, departments)
    is_open = F.lower(F.col("status_label")) == "open"
    return with_dept.groupBy("department").agg(
        F.sum("n").alias("total_workload"),
        F.coalesce(F.sum(F.when(is_open, F.col("n"))), F.lit(0)).cast("long").alias("open_count"),
    )


def _age_rows(reports: DataFrame, dim: DataFrame, as_of: dt.datetime) -> DataFrame:
    decoded = decode_status(reports.select(STATUS, UPDATED), dim)
    return decoded.where(is_unfinished(F.col("status_label")) & F.col(UPDATED).isNotNull()).select(
        "status_label", elapsed_days(F.col(UPDATED), ts_literal(as_of)).alias("age")
    )


def _summarise(rows: DataFrame, group_cols: list[str], value: str, approx: bool, digits: int | None) -> DataFrame:
    """n, mean, median and p90 of ``value`` per group (exact by default)."""
    basic = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_days"))
    q = (approximate_quantiles if approx else exact_quantiles)(rows, group_cols, value, PERCENTILES)
    out = basic.join(q, group_cols, "left")
    stats = ["mean_days", "median_days", "p90_days"]
    if digits is not None:
        out = out.withColumns({s: round_half_even(F.col(s), digits) for s in stats})
    return out.select(*group_cols, "n", *stats)


def status_age(reports: DataFrame, dim: DataFrame, as_of: dt.datetime, approx: bool = False) -> DataFrame:
    """Days since the last update of unfinished reports, per status label.

    n, mean, median and p90, rounded half to even at 1 decimal. With
    ``approx=True`` the percentiles are values within 1% of n in rank.
    """
    return _summarise(_age_rows(reports, dim, as_of), ["status_label"], "age", approx, 1)


def department_status_age(reports: DataFrame, dim: DataFrame, departments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``status_age`` rows summarised per department instead of per label."""
    rows = assign_department(_age_rows(reports, dim, as_of), departments)
    return _summarise(rows, ["department"], "age", False, 1)


def lead_time_rows(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """Final rows with both timestamps and a lead time (created to updated) of at least 0 days."""
    decoded = decode_status(reports.select(STATUS, CREATED, UPDATED), dim)
    lead = elapsed_days(F.col(CREATED), F.col(UPDATED))
    return (
        decoded.where(is_final(F.col("status_label")) & F.col(CREATED).isNotNull() & F.col(UPDATED).isNotNull())
        .select(lead.alias("lead"))
        .where(F.col("lead") >= 0)
    )


def lead_time_stats(reports: DataFrame, dim: DataFrame, approx: bool = False) -> DataFrame:
    """One row: n, mean, median and p90 of lead times in days, unrounded.

    With no rows n is 0 and the statistics NULL.
    """
    rows = lead_time_rows(reports, dim)
    basic = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("lead").alias("mean_days"))
    q = (approximate_quantiles if approx else exact_quantiles)(rows, [], "lead", PERCENTILES)
    return one_row(basic, q).select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean_days", "median_days", "p90_days"
    )


def lead_time_histogram(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """Lead times rounded half to even to 0.1 day, counted per value."""
    return (
        lead_time_rows(reports, dim)
        .groupBy(round_half_even(F.col("lead"), 1).alias("days"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Error-code column of a report export: the first of these names that exists.
ERROR_COLUMNS = ("ErrorCode", "Error_Code", "ErrorCode_ID", "ErrorCodeId", "FaultCode", "Fault_Code")


def per_asset_rates(reports: DataFrame, asset_col: str = "Location_ID", error_col: str | None = None) -> DataFrame:
    """Distinct assets, and reports and error codes per asset.

    The error column is ``error_col`` or the first of ``ERROR_COLUMNS`` present;
    without one the error rate is NULL.

    Rates are NULL without assets; the error rate is also NULL when no row has
    an error code. ``count_distinct`` deduplicates map-side, so a hot asset id
    is not gathered into one task.
    """
    err = error_col or next((c for c in ERROR_COLUMNS if c in reports.columns), None)
    agg = reports.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.col(err)) if err else F.lit(0).cast("long")).alias("errors"),
        F.count_distinct(F.col(asset_col)).alias("assets"),
    )
    assets = F.col("assets")
    return agg.select(
        assets,
        F.try_divide(F.col("rows").cast("double"), F.nullif(assets, F.lit(0))).alias("reports_per_asset"),
        F.try_divide(F.nullif(F.col("errors"), F.lit(0)).cast("double"), F.nullif(assets, F.lit(0))).alias(
            "errors_per_asset"
        ),
    )


def month_over_month(monthly: DataFrame) -> DataFrame:
    """The latest month's count and its change against the previous observed month.

    ``change_text`` reads like ``+3 vs Jan 2026``; with one month the previous
    month, difference and text are NULL. Works on the monthly rows (one per month).
    """
    last_two = monthly.orderBy(F.col("month").desc()).limit(2)
    agg = last_two.agg(
        F.max("month").alias("last_month"),
        F.max_by("n", "month").alias("last_count"),
        F.count(F.lit(1)).alias("k"),
        F.min("month").alias("_prev"),
        F.min_by("n", "month").alias("_prev_n"),
    )
    has_prev = F.col("k") >= 2
    diff = F.col("last_count") - F.col("_prev_n")
    return agg.where(F.col("k") >= 1).select(
        "last_month",
        F.col("last_count").cast("long").alias("last_count"),
        F.when(has_prev, F.col("_prev")).alias("previous_month"),
        F.when(has_prev, diff).cast("long").alias("difference"),
        F.when(
            has_prev, F.concat(F.format_string("%+d", diff), F.lit(" vs "), F.date_format(F.col("_prev"), "MMM yyyy"))
        ).alias("change_text"),
    )


def forecast_next_month(monthly: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares line through the monthly counts at x = 0..n-1, evaluated at n.

    Rounded half to even and floored at 0; NULL with fewer than ``min_months``
    months. The month is the one after the last observed month. The positional
    window runs over the monthly rows only (one per month).
    """
    indexed = monthly.select("month", F.col("n").cast("double").alias("y"), (F.row_number().over(Window.orderBy("month")) - 1).cast("double").alias("x"))
    fit = indexed.agg(
        F.count(F.lit(1)).alias("k"),
        F.max("month").alias("last_month"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    pred = F.col("intercept") + F.col("slope") * F.col("k")
    rounded = F.rint(pred)
    return fit.where(F.col("k") >= 1).select(
        F.add_months(F.col("last_month"), 1).alias("month"),
        F.when(F.col("k") >= min_months, F.when(rounded < 0, F.lit(0.0)).otherwise(rounded)).cast("long").alias("forecast"),
    )


def forecast_series(monthly: DataFrame, forecast: DataFrame) -> DataFrame:
    """Monthly history (series ``actual``) plus a two-point ``forecast`` series:
    the last actual month with its count, and the forecast month."""
    actual = monthly.select("month", F.lit("actual").alias("series"), F.col("n").cast("long").alias("n"))
    last = monthly.orderBy(F.col("month").desc()).limit(1)
    fc = forecast.where(F.col("forecast").isNotNull())
    start = last.join(fc.select(F.col("month").alias("_fm")), F.add_months(F.col("month"), 1) == F.col("_fm"), "left_semi")
    start = start.select("month", F.lit("forecast").alias("series"), F.col("n").cast("long").alias("n"))
    end = fc.select("month", F.lit("forecast").alias("series"), F.col("forecast").alias("n"))
    return actual.unionByName(start).unionByName(end)
