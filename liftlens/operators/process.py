"""Process KPIs over service reports: open and closed, work in progress, lead
times, distinct stairlifts, warranty cases, top problems and the yearly
complaints scorecard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.functions.text import MISSING_LABEL, is_blank, or_missing, strip_ws
from liftlens.functions.time import elapsed_days, ts_literal
from liftlens.operators.combine import one_row
from liftlens.operators.enrich import add_titles
from liftlens.operators.ranking import exact_quantiles, rank_within, top_k
from liftlens.operators.statuses import decode_status, is_wip

STATUS = "StatusFlag_ID"
CREATED = "CreatedAt"
UPDATED = "UpdatedAt"
PROBLEM = "ProblemObservation_ID"

# Comment fields searched for warranty mentions, and the pattern (English or Dutch).
WARRANTY_FIELDS = ("FinanceComment", "ReasonNoFollowUpAction", "Solution", "CauseMalfunction")
WARRANTY_PATTERN = "(?iu)garant|warranty"
# Tokens of a comma-separated id list that mean "no id".
NO_ID_TOKENS = ("nan", "none", "<na>")


def _labelled_counts(reports: DataFrame, dim: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    per_code = reports.groupBy(F.col(STATUS), *[F.col(c) for c in extra]).agg(F.count(F.lit(1)).alias("n"))
    return decode_status(per_code, dim)


def open_closed_counts(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """Open = label matches open/repair/waiting; closed = every other row (missing status too)."""
    labelled = _labelled_counts(reports, dim)
    wip = F.sum(F.when(is_wip(F.col("status_label")), F.col("n")).otherwise(0))
    agg = labelled.agg(F.coalesce(wip, F.lit(0)).cast("long").alias("open"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"))
    return agg.select("open", (F.col("total") - F.col("open")).alias("closed"))


def wip_kpis(reports: DataFrame, dim: DataFrame, as_of: dt.datetime, old_after_days: float = 30.0) -> DataFrame:
    """Total, work in progress, old work in progress and the median lead time.

    Old: created more than ``old_after_days`` before ``as_of``. The median lead
    time covers all rows with both timestamps, negative leads included, and is
    exact (see ``exact_quantiles``).
    """
    decoded = decode_status(reports.select(STATUS, CREATED, UPDATED), dim)
    wip = is_wip(F.col("status_label"))
    old = wip & F.coalesce(elapsed_days(F.col(CREATED), ts_literal(as_of)) > old_after_days, F.lit(False))
    counts = decoded.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(wip).alias("wip"), F.count_if(old).alias("old_wip")
    )
    leads = reports.select(elapsed_days(F.col(CREATED), F.col(UPDATED)).alias("lead"))
    med = exact_quantiles(leads, [], "lead", {"median_lead_days": 0.5})
    return one_row(counts, med).select("total", "wip", "old_wip", "median_lead_days")


def warranty_match(fields: Sequence[str] = WARRANTY_FIELDS, pattern: str = WARRANTY_PATTERN) -> Column:
    """A row mentions warranty in any of the fields (NULL fields never match)."""
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.coalesce(F.col(f).rlike(pattern), F.lit(False))
    return cond


def warranty_cases(reports: DataFrame, fields: Sequence[str] = WARRANTY_FIELDS) -> DataFrame:
    """Number of rows mentioning warranty in any comment field (each row once)."""
    present = [f for f in fields if f in reports.columns]
    return reports.agg(F.count_if(warranty_match(present)).alias("warranty_cases"))


def asset_tokens(ids_text: Column) -> Column:
    """The usable ids of a comma-separated id list: trimmed, no blanks or no-id tokens."""
    tokens = F.transform(F.split(ids_text, ","), lambda t: strip_ws(t))
    return F.filter(tokens, lambda t: (t != "") & ~F.lower(t).isin(list(NO_ID_TOKENS)))


def distinct_asset_tokens(enriched: DataFrame, ids_col: str = "chairlift_ids", fallback_col: str = "Location_ID") -> DataFrame:
    """Distinct stairlifts from a comma-separated id column (one row).

    Tokens are trimmed; blanks and ``nan``, ``none``, ``<na>`` (any case) are
    not ids. Without any token the distinct non-null ``fallback_col`` values
    count, and 0 when those are absent too. Tokens are exploded and
    deduplicated map-side, so a frequent id costs one row per partition.
    """
    tokens = enriched.select(F.lit(1).alias("kind"), F.explode(asset_tokens(F.col(ids_col))).alias("v"))
    parts = [tokens]
    if fallback_col in enriched.columns:
        parts.append(enriched.where(F.col(fallback_col).isNotNull()).select(F.lit(2).alias("kind"), F.col(fallback_col).cast("string").alias("v")))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    agg = both.distinct().agg(F.count_if(F.col("kind") == 1).alias("a"), F.count_if(F.col("kind") == 2).alias("b"))
    return agg.select(F.when(F.col("a") > 0, F.col("a")).otherwise(F.col("b")).cast("long").alias("assets"))


def distinct_assets(reports: DataFrame, asset_links: DataFrame, group_col: str | None = None) -> DataFrame:
    """Distinct stairlifts that the reports concern, optionally per group.

    The stairlift ids of a report are its linked ``ChairLift_ID`` values, so
    the count is the distinct ids of bridge rows whose report occurs (a
    semi-join; no id list is built). When there are none, the distinct
    ``Location_ID`` values count instead, and 0 when those are absent too.
    Distinct values are removed map-side first, so a hot id costs one row.
    """
    g = [group_col] if group_col else []
    report_keys = reports.select("SR_ID", *g).distinct()
    linked = asset_links.select("SR_ID", F.col("ChairLift_ID").cast("string").alias("v")).join(report_keys, "SR_ID")
    linked = linked.where(F.col("v").isNotNull() & (strip_ws(F.col("v")) != "")).select(*g, F.lit(1).alias("kind"), strip_ws(F.col("v")).alias("v"))
    locs = reports.where(F.col("Location_ID").isNotNull()).select(*g, F.lit(2).alias("kind"), F.col("Location_ID").cast("string").alias("v"))
    both = linked.unionByName(locs).distinct()
    agg = both.groupBy(*g).agg(F.count_if(F.col("kind") == 1).alias("a"), F.count_if(F.col("kind") == 2).alias("b"))
    # Without groups the aggregate is global: exactly one row, 0 when there is no id at all.
    return agg.select(*g, F.when(F.col("a") > 0, F.col("a")).otherwise(F.col("b")).cast("long").alias("assets"))


def problem_counts(reports: DataFrame, observations: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per (groups, problem title): counted per problem id first, titled after."""
    per_id = reports.groupBy(*[F.col(c) for c in group_cols], F.col(PROBLEM)).agg(F.count(F.lit(1)).alias("n"))
    titled = add_titles(per_id, {"observations": observations}, (("problem_category_title", PROBLEM, "observations"),))
    return titled.groupBy(*group_cols, "problem_category_title").agg(F.sum("n").alias("n"))


def top_problem_texts(reports: DataFrame, observations: DataFrame, sizes: Sequence[int], group_col: str | None = None) -> DataFrame:
    """``top_<n>`` columns: for each n in ``sizes``, the n most frequent problem
    titles as ``title (count)`` joined by `` | `` (``-`` when there is none).

    Titles are trimmed; NULL, blank and ``<NA>`` are left out; ties go to the
    title first in code-point order. One ranking serves every size.
    """
    g = [group_col] if group_col else []
    counts = problem_counts(reports, observations, g)
    t = strip_ws(F.col("problem_category_title"))
    counts = counts.where(~is_blank(F.col("problem_category_title")) & (t != MISSING_LABEL)).groupBy(*g, t.alias("title")).agg(F.sum("n").alias("n"))
    ranked = rank_within(counts, g, [F.col("n").desc(), F.col("title")], max(sizes))
    items = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.format_string("%s (%d)", F.col("title"), F.col("n")).alias("item"))))
    agg = ranked.groupBy(*g).agg(items.alias("_items"))
    # A global aggregate always yields one row; no title gives an empty text, shown as "-".
    texts = {
        f"top_{n}": F.coalesce(F.nullif(F.array_join(F.transform(F.slice(F.col("_items"), 1, n), lambda x: x["item"]), " | "), F.lit("")), F.lit("-"))
        for n in sizes
    }
    return agg.select(*g, *[c.alias(name) for name, c in texts.items()])


def top_problem_text(reports: DataFrame, observations: DataFrame, top_n: int = 3, group_col: str | None = None) -> DataFrame:
    """The ``top_n`` most frequent problem titles as ``title (count)`` joined by `` | ``.

    Titles are trimmed; NULL, blank and ``<NA>`` are left out; ties go to the
    title first in code-point order; ``-`` when there is none.
    """
    g = [group_col] if group_col else []
    return top_problem_texts(reports, observations, [top_n], group_col).select(*g, F.col(f"top_{top_n}").alias("top_problems"))


def top_problems_per_status(reports: DataFrame, dim: DataFrame, observations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent problem titles (NULL as ``<NA>``) per status label."""
    counts = problem_counts(reports, observations, [STATUS])
    labelled = decode_status(counts, dim).groupBy("status_label", or_missing(F.col("problem_category_title")).alias("problem")).agg(
        F.sum("n").alias("n")
    )
    ranked = rank_within(labelled.where(F.col("n") > 0), ["status_label"], [F.col("n").desc(), F.col("problem")], k)
    return ranked.select("status_label", "rank", "problem", F.col("n").cast("long").alias("n"))


def wip_bottlenecks(reports: DataFrame, dim: DataFrame, observations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent problem titles (NULL as ``<NA>``) among work in progress."""
    labelled = _labelled_counts(reports, dim, [PROBLEM]).where(is_wip(F.col("status_label")))
    titled = add_titles(labelled, {"observations": observations}, (("problem_category_title", PROBLEM, "observations"),))
    counts = titled.groupBy(or_missing(F.col("problem_category_title")).alias("problem")).agg(F.sum("n").cast("long").alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("problem")], k).select("rank", "problem", "n")


def top_values(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of a column (exact text, NULL as ``<NA>``)."""
    counts = df.groupBy(or_missing(F.col(column)).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("value")], k).select("rank", "value", "n")


SCORECARD_METRICS = ("reports", "open", "closed", "top_cause", "warranty_cases", "top_3_causes")


def yearly_scorecard(
    reports: DataFrame,
    dim: DataFrame,
    observations: DataFrame,
    asset_links: DataFrame,
    previous_year: int = 2024,
    target_year: int = 2025,
) -> DataFrame:
    """Complaints scorecard of two creation years: one text row per metric.

    Metrics: reports, open, closed, top cause, warranty cases and the top three
    causes. A year without rows gives 0 and ``-``. The reports target is the
    number of distinct stairlifts in the target year (all years if that is 0).
    """
    spark = reports.sparkSession
    years = [previous_year, target_year]
    yr = reports.where(F.col(CREATED).isNotNull()).withColumn("_year", F.year(F.col(CREATED)))
    in_years = yr.where(F.col("_year").isin(years))
    decoded = decode_status(in_years.select(STATUS, "_year", *WARRANTY_FIELDS), dim)
    per_year = decoded.groupBy("_year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(is_wip(F.col("status_label"))).alias("open"),
        F.count_if(warranty_match()).alias("warranty_cases"),
    ).withColumn("closed", F.col("reports") - F.col("open"))
    tops = top_problem_texts(in_years, observations, [1, 3], "_year").select(
        "_year", F.col("top_1").alias("top_cause"), F.col("top_3").alias("top_3_causes")
    )
    base = spark.createDataFrame([(y,) for y in years], "_year int")
    full = base.join(per_year, "_year", "left").join(tops, "_year", "left")
    text = full.select(
        "_year",
        *[F.coalesce(F.col(m), F.lit(0)).cast("string").alias(m) for m in ("reports", "open", "closed", "warranty_cases")],
        *[F.coalesce(F.nullif(F.col(m), F.lit("")), F.lit("-")).alias(m) for m in ("top_cause", "top_3_causes")],
    )
    cells = text.select(
        "_year",
        F.explode(F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(m).alias("metric"), F.col(m).alias("v")) for i, m in enumerate(SCORECARD_METRICS)])).alias("c"),
    ).select("_year", "c.ord", "c.metric", "c.v")
    wide = cells.groupBy("ord", "metric").agg(
        F.max(F.when(F.col("_year") == previous_year, F.col("v"))).alias("previous"),
        F.max(F.when(F.col("_year") == target_year, F.col("v"))).alias("target_year"),
    )
    assets_target = distinct_assets(in_years.where(F.col("_year") == target_year), asset_links)
    assets_all = distinct_assets(reports, asset_links).withColumnRenamed("assets", "all_assets")
    both = one_row(assets_target, assets_all)
    target = both.select(
        F.lit(0).alias("ord"),
        F.lit(SCORECARD_METRICS[0]).alias("metric"),
        F.when(F.col("assets") > 0, F.col("assets")).otherwise(F.col("all_assets")).cast("string").alias("target"),
    )
    # Attach the target to its metric row by union and aggregation (no join on a constant).
    rows = wide.unionByName(target, allowMissingColumns=True).groupBy("ord", "metric").agg(
        F.max("previous").alias("previous"), F.max("target_year").alias("target_year"), F.max("target").alias("target")
    )
    return rows.select("ord", "metric", "previous", "target_year", F.coalesce(F.col("target"), F.lit("-")).alias("target")).orderBy("ord").drop("ord")


def normalized_error_code(c: Column) -> Column:
    """``E`` and the number for codes written like ``E7``, `` e07`` or ``E 7``; other text
    trimmed and upper-cased; NULL and blank give NULL."""
    t = F.upper(strip_ws(c))
    digits = F.regexp_extract(t, r"^E\s*0*([0-9]+)$", 1)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).when(digits != "", F.concat(F.lit("E"), digits)).otherwise(t)


def report_error_codes(reports: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Reports per normalised error code, whether the code is a known fault code, and its title.

    Counted per normalised code first; the known codes (a small dimension) are
    joined to the counted rows only.
    """
    counts = (
        reports.select(normalized_error_code(F.col("ErrorCode")).alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    known = fault_codes.select(F.col("code").alias("_code"), F.col("title")).where(F.col("_code").startswith("E"))
    return counts.join(known, counts["code"] == known["_code"], "left").select(
        "code", "reports", F.col("_code").isNotNull().alias("known"), "title"
    )
