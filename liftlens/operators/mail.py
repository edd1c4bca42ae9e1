"""Support-mail records and the fault-code reports built on them.

``mail_records`` is a narrow projection (no shuffle): one record per mail with
its date, unit, company and code lists. Reports explode the code lists and
aggregate; code titles come from the small fault-code dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions import mail as M
from liftlens.functions.text import pct
from liftlens.functions.time import month_start, ts_literal
from liftlens.operators.ranking import rank_within

RECORD_COLUMNS = ["file_name", "date", "up_number", "company", "errors", "warnings", "safeties"]
# Code-list column of each reported kind.
KIND_LISTS = {"error": "errors", "warning": "warnings", "safety": "safeties"}
MAX_KNOWN_CODES = 100_000


def known_codes(fault_codes: DataFrame, max_codes: int = MAX_KNOWN_CODES) -> list[str]:
    """The known fault codes, a bounded dimension, as a list for in-expression lookups."""
    rows = fault_codes.select("code").where(F.col("code").isNotNull()).distinct().limit(max_codes + 1).collect()
    if len(rows) > max_codes:
        raise ValueError(f"more than {max_codes} fault codes")
    return [r[0] for r in rows]


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin rows over all cores when the scan yields fewer partitions.

    Extraction costs far more CPU than reading; a small table stored as one or
    two row groups would otherwise keep most cores idle. Large inputs already
    have more splits than cores and are left as they are (no shuffle). A stream
    is always spread, as its batches can be single files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(cores)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def mail_records(mails: DataFrame, known: Sequence[str] | None) -> DataFrame:
    """One record per mail ``(file_name, text)``.

    Errors and warnings keep only codes in ``known``; safety codes are not
    checked. Lists are distinct, in first-seen order, and never NULL.
    """
    known_e = [c for c in known if c.startswith("E")] if known is not None else None
    known_w = [c for c in known if c.startswith("W")] if known is not None else None
    checks = {"E": known_e, "W": known_w, "S": None}
    norm = spread_over_cores(mails).select("file_name", M.normalized_text(F.col("text")).alias("_t"))
    t = F.col("_t")
    # First projection: every regex over the whole text, once per mail.
    scanned = norm.select(
        "file_name",
        M.header_value(t, "Date").alias("_date"),
        M.header_value(t, "From").alias("_from"),
        M.unit_number(F.col("file_name"), t).alias("up_number"),
        *[M.logged_codes(t, p, checks[p]).alias(f"_log{p}") for p in checks],
        *[M.block_runs(M.compact_block(t, p)).alias(f"_runs{p}") for p in checks],
    )
    # Second projection: parse the short extracted values.
    codes = {p: M.prefer_logged(F.col(f"_log{p}"), M.compact_codes(F.col(f"_runs{p}"), p, checks[p])) for p in checks}
    return scanned.select(
        "file_name",
        M.mail_date(F.col("_date")).alias("date"),
        "up_number",
        M.mail_company(F.col("_from")).alias("company"),
        codes["E"].alias("errors"),
        codes["W"].alias("warnings"),
        codes["S"].alias("safeties"),
    )


def bitmask_records(mails: DataFrame) -> DataFrame:
    """Per mail, the E and W compact blocks read as bit masks of active codes."""
    t = M.normalized_text(F.col("text"))
    runs = spread_over_cores(mails).select("file_name", *[M.block_runs(M.compact_block(t, p)).alias(f"_runs{p}") for p in ("E", "W")])
    return runs.select(
        "file_name", M.bitmask_codes(F.col("_runsE"), "E").alias("error_bits"), M.bitmask_codes(F.col("_runsW"), "W").alias("warning_bits")
    )


def is_valid(min_unit: int = 1) -> Column:
    """Whether a record has a date and a unit number of at least ``min_unit``."""
    return F.col("date").isNotNull() & (F.col("up_number") >= min_unit)


def valid_mails(records: DataFrame, min_unit: int = 1) -> DataFrame:
    """The valid records. For stored ones: over mails still to be extracted, the filter would move down to
    the texts and search them again for every use of a value."""
    return records.where(is_valid(min_unit))


def filter_mails(
    records: DataFrame,
    date_from: dt.datetime | None,
    date_to: dt.datetime | None,
    unit_from: int = 1,
    unit_to: int | None = None,
    company: str | None = None,
) -> DataFrame:
    """Records in an inclusive date range and unit range, optionally of one company.

    NULL dates and units drop out; the unit lower bound is at least 1.
    """
    d = F.col("date")
    u = F.col("up_number")
    cond = d.isNotNull() & u.isNotNull() & (u >= max(1, unit_from))
    if date_from is not None:
        cond = cond & (d >= ts_literal(date_from))
    if date_to is not None:
        cond = cond & (d <= ts_literal(date_to))
    if unit_to is not None:
        cond = cond & (u <= unit_to)
    if company is not None:
        cond = cond & (F.col("company") == company)
    return records.where(cond)


def mail_kpis(valid: DataFrame) -> DataFrame:
    """Mails, mails with any error and mails with any warning."""
    return valid.agg(
        F.count(F.lit(1)).alias("mails"),
        F.count_if(F.size("errors") > 0).alias("mails_with_errors"),
        F.count_if(F.size("warnings") > 0).alias("mails_with_warnings"),
    )


def _code_rows(valid: DataFrame, kinds: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """``(extra..., kind, code)``: one row per mail and listed code."""
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(KIND_LISTS[k]).alias("codes")) for k in kinds])
    per_kind = valid.select(*extra, F.inline(pairs))
    return per_kind.select(*[c for c in per_kind.columns if c not in ("kind", "codes")], "kind", F.explode("codes").alias("code"))


def titles_dimension(fault_codes: DataFrame) -> DataFrame:
    """``(code, title)`` of the known codes."""
    return fault_codes.select("code", "title")


def code_distribution(valid: DataFrame, fault_codes: DataFrame, kinds: Sequence[str] = ("error", "warning", "safety")) -> DataFrame:
    """Per kind and code: mails mentioning it, its title (``Unknown`` if absent)
    and its share of the kind's total, rounded half to even at 2 decimals."""
    counts = _code_rows(valid, kinds).groupBy("kind", "code").agg(F.count(F.lit(1)).alias("n"))
    titled = counts.join(titles_dimension(fault_codes).withColumnRenamed("title", "_title"), "code", "left")
    total = F.sum("n").over(Window.partitionBy("kind"))
    return titled.select(
        "kind", "code", "n", F.coalesce(F.col("_title"), F.lit("Unknown")).alias("title"), pct(F.col("n"), total).alias("pct")
    )


def top_codes(distribution: DataFrame, k: int = 12, pie_k: int = 10) -> DataFrame:
    """The ``k`` most mentioned codes per kind, and shares within the top ``pie_k``."""
    ranked = rank_within(distribution, ["kind"], [F.col("n").desc(), F.col("code")], k)
    pie_total = F.sum(F.when(F.col("rank") <= pie_k, F.col("n"))).over(Window.partitionBy("kind"))
    return ranked.select(
        "kind",
        F.col("rank").cast("int").alias("rank"),
        "code",
        "title",
        "n",
        "pct",
        F.when(F.col("rank") <= pie_k, pct(F.col("n"), pie_total)).alias("top10_pct"),
    )


def code_trend(valid: DataFrame, kinds: Sequence[str] = ("error", "warning")) -> DataFrame:
    """Mails per month, kind and code, for the pairs that occur."""
    rows = _code_rows(valid, kinds, [month_start(F.col("date")).alias("month")])
    return rows.groupBy("month", "kind", "code").agg(F.count(F.lit(1)).alias("n"))


def top_code_trend(valid: DataFrame, kinds: Sequence[str] = ("error", "warning"), k: int = 8, dense: bool = True) -> DataFrame:
    """Monthly mails of the ``k`` most mentioned codes per kind, 0 for months without them.

    With ``dense=False`` (the on-screen form, usually ``k=5``) only the months in
    which a code occurs are listed.

    The top codes (at most ``k`` per kind) become one conditional count each in
    a single monthly aggregation, so every month with a valid mail appears
    without a Cartesian grid.
    """
    totals = _code_rows(valid, kinds).groupBy("kind", "code").agg(F.count(F.lit(1)).alias("n"))
    top = rank_within(totals, ["kind"], [F.col("n").desc(), F.col("code")], k).select("kind", "code").collect()
    spark = valid.sparkSession
    if not top:
        return spark.createDataFrame([], "month date, kind string, code string, n long")
    monthly = valid.groupBy(month_start(F.col("date")).alias("month")).agg(
        *[F.count_if(F.array_contains(F.col(KIND_LISTS[r["kind"]]), r["code"])).alias(f"c{i}") for i, r in enumerate(top)]
    )
    cells = F.array(*[F.struct(F.lit(r["kind"]).alias("kind"), F.lit(r["code"]).alias("code"), F.col(f"c{i}").alias("n")) for i, r in enumerate(top)])
    out = monthly.select("month", F.inline(cells)).select("month", "kind", "code", F.col("n").cast("long").alias("n"))
    return out if dense else out.where(F.col("n") > 0)


def mail_flag_trend(valid: DataFrame) -> DataFrame:
    """Per month, mails with any error and with any warning, as ``(month, type, n)``."""
    monthly = valid.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.count_if(F.size("errors") > 0).alias("errors"), F.count_if(F.size("warnings") > 0).alias("warnings")
    )
    return monthly.select("month", F.inline(F.array(
        F.struct(F.lit("errors").alias("type"), F.col("errors").alias("n")),
        F.struct(F.lit("warnings").alias("type"), F.col("warnings").alias("n")),
    )))


def mails_with_codes(valid: DataFrame, kind: str = "error") -> DataFrame:
    """Mails with at least one code of a kind: codes as ``E8, E4`` and numbers as ``8, 4``."""
    lst = F.col(KIND_LISTS[kind])
    return valid.where(F.size(lst) > 0).select(
        "file_name",
        "date",
        "up_number",
        "company",
        F.array_join(lst, ", ").alias("codes"),
        F.array_join(F.transform(lst, lambda c: F.substring(c, 2, 1_000_000)), ", ").alias("numbers"),
    )


def code_reference(fault_codes: DataFrame) -> DataFrame:
    """Every known code with its number and title, ranked by code text (E0, E1, E10, ...).

    The ranking window runs over the fault-code dimension only.
    """
    return fault_codes.select(
        F.row_number().over(Window.orderBy("code")).cast("int").alias("position"),
        F.substring(F.col("code"), 2, 1_000_000).try_cast("int").alias("nr"),
        "code",
        "title",
    )


def asset_fault_history(reports: DataFrame, asset_links: DataFrame, records: DataFrame) -> DataFrame:
    """Per stairlift unit: its reports, first report creation, mails, last mail and mailed error codes.

    Units come from the report bridge and from mails with a unit of at least 1.
    Each side is reduced to one row per unit before a full outer join; a hot
    unit only adds partial-aggregate rows. Error codes are deduplicated per
    (unit, code) first, so a unit's list is bounded by the known codes.
    """
    first_per_report = reports.groupBy("SR_ID").agg(F.min("CreatedAt").alias("created"))
    links = asset_links.select("SR_ID", F.col("ChairLift_ID").alias("unit")).distinct()
    hits = links.join(first_per_report.withColumn("_hit", F.lit(True)), "SR_ID", "left")
    report_side = hits.groupBy("unit").agg(
        F.count_if(F.coalesce(F.col("_hit"), F.lit(False))).alias("reports"), F.min("created").alias("first_created")
    )
    mails = records.where(F.col("up_number") >= 1)
    mail_side = mails.groupBy(F.col("up_number").alias("unit")).agg(
        F.count(F.lit(1)).alias("mails"), F.max("date").alias("last_mail")
    )
    codes = (
        mails.select(F.col("up_number").alias("unit"), F.explode("errors").alias("code"))
        .distinct()
        .groupBy("unit")
        .agg(F.array_sort(F.collect_list("code")).alias("error_codes"))
    )
    both = report_side.join(mail_side, "unit", "full_outer").join(codes, "unit", "left")
    return both.select(
        F.col("unit").cast("long").alias("unit"),
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
        "first_created",
        F.coalesce("mails", F.lit(0)).cast("long").alias("mails"),
        "last_mail",
        F.coalesce("error_codes", F.array().cast("array<string>")).alias("error_codes"),
    )
