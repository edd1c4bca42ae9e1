"""The report filter form, filter facets and the missing-status preview."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.functions.text import float_text, key_text, normalize_key
from liftlens.functions.time import format_ts, ts_literal
from liftlens.operators.statuses import decode_status


def in_range(c: Column, lo=None, hi=None) -> Column:
    """Inclusive range test with optional bounds; NULL never passes a set bound."""
    parts = []
    if lo is not None:
        parts.append(c >= (ts_literal(lo) if isinstance(lo, dt.datetime) else F.lit(lo)))
    if hi is not None:
        parts.append(c <= (ts_literal(hi) if isinstance(hi, dt.datetime) else F.lit(hi)))
    if not parts:
        return F.lit(True)
    return parts[0] & parts[1] if len(parts) == 2 else parts[0]


def date_bound(day: dt.date | dt.datetime | None, end_of_day: bool = False) -> dt.datetime | None:
    """Midnight at the start of ``day``; with ``end_of_day`` the last microsecond of it.

    Dashboards pass calendar days; by default the upper bound is the start of
    the day, so later times on that day fall outside.
    """
    if day is None:
        return None
    if isinstance(day, dt.datetime):
        start = day.replace(hour=0, minute=0, second=0, microsecond=0)
    else:
        start = dt.datetime(day.year, day.month, day.day)
    return start + dt.timedelta(days=1, microseconds=-1) if end_of_day else start


def text_match(c: Column, query: str) -> Column:
    """Case-insensitive (Unicode) regular-expression search; NULL never matches."""
    return F.coalesce(c.cast("string").rlike("(?iu)" + query), F.lit(False))


@dataclass
class ReportFilter:
    """The report filter form. Unset fields filter nothing, NULLs included.

    Value filters keep rows whose value is in the list (an empty list keeps all);
    ``text_values`` compare by text form instead, so ``7``, ``7.0`` and `` 7 ``
    select the same id;
    ranges are inclusive and drop NULLs once set; text queries are regular
    expressions, trimmed, blank ones ignored, all combined with AND. For the
    status labels ``None`` keeps all rows and an empty list keeps all as well,
    unless ``empty_labels_select_none`` is set (the status dashboard's rule).
    """

    sources: Sequence[str] | None = None
    status_labels: Sequence[str] | None = None
    values: Mapping[str, Sequence] = field(default_factory=dict)
    text_values: Mapping[str, Sequence] = field(default_factory=dict)
    ranges: Mapping[str, tuple] = field(default_factory=dict)
    text: Mapping[str, str] = field(default_factory=dict)
    source_col: str = "source_file"
    label_col: str = "status_label"
    empty_labels_select_none: bool = False

    def predicate(self, columns: Sequence[str]) -> Column:
        """The form as one conjunction; each part stays a separate conjunct so that
        Catalyst can push the ones on raw columns into the scan (NULL drops a row)."""
        present = set(columns)
        parts: list[Column] = []
        if self.sources and self.source_col in present:
            parts.append(F.col(self.source_col).isin(list(self.sources)))
        if self.status_labels is not None and self.label_col in present:
            if self.status_labels:
                parts.append(F.col(self.label_col).isin(list(self.status_labels)))
            elif self.empty_labels_select_none:
                parts.append(F.lit(False))
        for col, vals in self.values.items():
            if vals and col in present:
                parts.append(F.col(col).isin(list(vals)))
        for col, vals in self.text_values.items():
            if vals and col in present:
                wanted = sorted({key_text(v) for v in vals if v is not None})
                parts.append(normalize_key(F.col(col)).isin(wanted))
        for col, (lo, hi) in self.ranges.items():
            if col in present and (lo is not None or hi is not None):
                parts.append(in_range(F.col(col), lo, hi))
        for col, q in self.text.items():
            q = (q or "").strip()
            if q and col in present:
                parts.append(text_match(F.col(col), q))
        cond = F.lit(True)
        for part in parts:
            cond = cond & part
        return cond

    def needs_labels(self) -> bool:
        return bool(self.status_labels) or (self.status_labels is not None and self.empty_labels_select_none)


def apply_report_filter(reports: DataFrame, flt: ReportFilter, status_dim: DataFrame | None = None) -> DataFrame:
    """Rows passing the form, with their original columns.

    A status-label filter decodes the status with a broadcast join; all other
    predicates stay on raw columns, so Catalyst pushes them into the scan.
    """
    if flt.needs_labels() and flt.label_col not in reports.columns:
        if status_dim is None:
            raise ValueError("a status-label filter needs the status dimension")
        labelled = decode_status(reports, status_dim, label_col=flt.label_col, key_col="__status_key")
        return labelled.where(flt.predicate(labelled.columns)).select(*reports.columns)
    return reports.where(flt.predicate(reports.columns))


def with_data_bounds(form: ReportFilter, reports: DataFrame, columns=("RepairTime", "CreatedAt", "UpdatedAt")) -> ReportFilter:
    """The form with every unset range replaced by the column's own minimum and maximum.

    This reproduces a filter form whose range widgets start at the data's
    bounds: rows with NULL in those columns then drop out. Date bounds become
    midnights (the upper one at the start of its day). A repair range whose
    bounds are equal is left unset.
    """
    present = [c for c in columns if c in reports.columns and c not in form.ranges]
    if not present:
        return form
    row = reports.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(present)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(present)]).first()
    ranges = dict(form.ranges)
    for i, c in enumerate(present):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        if isinstance(lo, dt.datetime):
            ranges[c] = (date_bound(lo), date_bound(hi))
        elif lo != hi:
            ranges[c] = (lo, hi)
    return ReportFilter(**{**form.__dict__, "ranges": ranges})


def filter_facets(
    reports: DataFrame,
    status_dim: DataFrame | None,
    categories: Sequence[str] = ("StatusFlag_ID", "IsActive", "source_file"),
    ranges: Sequence[str] = ("RepairTime", "CreatedAt", "UpdatedAt"),
    label_col: str | None = "status_label",
) -> DataFrame:
    """Options and bounds of the filter form as ``(column, value, lo, hi)``.

    Category columns give one row per distinct non-null value (as text); range
    columns one row with their minimum and maximum as text. The status label
    is decoded from the distinct status codes only.
    """
    present = [c for c in categories if c in reports.columns]
    cells = reports.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in present])).alias("cell")
    ).select("cell.column", "cell.value")
    cat_rows = cells.where(F.col("value").isNotNull()).distinct()
    parts = [cat_rows]
    if label_col and status_dim is not None and "StatusFlag_ID" in reports.columns:
        codes = reports.select("StatusFlag_ID").distinct()
        labels = decode_status(codes, status_dim, label_col="value", key_col="__k").select(
            F.lit(label_col).alias("column"), "value"
        ).distinct()
        parts.append(labels)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("column", "value", F.lit(None).cast("string").alias("lo"), F.lit(None).cast("string").alias("hi"))
    rng = [c for c in ranges if c in reports.columns]
    if rng:
        def text(c: str, v: Column) -> Column:
            kind = dict(reports.dtypes)[c]
            if kind.startswith("timestamp"):
                return format_ts(v)
            return float_text(v) if kind in ("double", "float") else v.cast("string")

        agg = reports.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(rng)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(rng)])
        bounds = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column"),
                            text(c, F.col(f"lo{i}")).alias("lo"),
                            text(c, F.col(f"hi{i}")).alias("hi"),
                        )
                        for i, c in enumerate(rng)
                    ]
                )
            ).alias("b")
        ).select("b.column", F.lit(None).cast("string").alias("value"), "b.lo", "b.hi")
        out = out.unionByName(bounds.where(F.col("lo").isNotNull()))
    return out


def preview_with_missing_status(filtered: DataFrame, before_filters: DataFrame, status_col: str = "StatusFlag_ID") -> DataFrame:
    """Filtered rows plus every row with a missing status as it stood before filtering.

    When at least one row is added, duplicates are removed from the whole
    result (NULL equals NULL); otherwise the filtered rows are returned as they
    are. The emptiness test reads at most one row.
    """
    added = before_filters.where(F.col(status_col).isNull()).select(*filtered.columns)
    if added.isEmpty():
        return filtered
    return filtered.unionByName(added).distinct()
