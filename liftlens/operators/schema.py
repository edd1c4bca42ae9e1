"""Schema-driven operators: type classes, role binding, typed projection,
union by column name, and timestamp inference for text columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlens.functions.time import DAY_FIRST_FORMATS, MONTH_FIRST_FORMATS, parse_text_timestamp

NUMERIC = "numeric"
DATETIME = "datetime"
TEXT = "text"

# Logical roles of a service report and their candidate columns, in order.
ROLE_CANDIDATES: dict[str, tuple[str, ...]] = {
    "id": ("SR_ID", "SignatureServiceReport_ID", "Signature_ID"),
    "report_code": ("SRCode",),
    "stairlift_id": ("location_title", "Location_ID", "chairlift_ids"),
    "status": ("StatusFlag_ID", "ProductStatus_ID"),
    "problem_category": ("problem_category_title", "ProblemObservation_ID"),
    "internal_observation": ("internal_observation_title", "InternalObservation_ID"),
    "external_observation": ("external_observation_title", "ExternalObservation_ID"),
    "product_status": ("product_status_title", "ProductStatus_ID"),
    "malfunction_description": ("DescriptionMalfunction",),
    "malfunction_cause": ("CauseMalfunction",),
    "solution": ("Solution",),
    "track_trace_number": ("TrackTraceNumber",),
    "repair_time_minutes": ("RepairTime",),
    "finance_comment": ("FinanceComment",),
    "follow_up_reason": ("ReasonNoFollowUpAction",),
    "log_types": ("log_types",),
    "created_at": ("CreatedAt",),
    "updated_at": ("UpdatedAt",),
    "is_active": ("IsActive",),
}

# Lower-cased name fragments that mark a text column as a timestamp candidate.
TIMESTAMP_HINTS = ("date", "datum", "tijd", "time", "signed", "created", "updated")


def type_class(dtype: T.DataType) -> str:
    """numeric (integers, floats, decimals), datetime (timestamps, dates) or text."""
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DATETIME
    return TEXT


def columns_of_class(df: DataFrame, cls: str, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if type_class(f.dataType) == cls and f.name not in skip]


def select_by_type(df: DataFrame, cls: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Project the columns of one type class, optionally leaving some out."""
    return df.select(*columns_of_class(df, cls, exclude))


def column_type_counts(df: DataFrame) -> DataFrame:
    """Number of columns per type class (from the schema alone, no scan)."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        c = type_class(f.dataType)
        counts[c] = counts.get(c, 0) + 1
    return df.sparkSession.createDataFrame(sorted(counts.items()), "type_class string, n long")


def bind_roles(columns: Sequence[str], candidates: Mapping[str, Sequence[str]] = ROLE_CANDIDATES) -> dict[str, str]:
    """Role -> bound column: a column named like the role, else the first existing candidate."""
    present = set(columns)
    bound = {}
    for role, cands in candidates.items():
        if role in present:
            bound[role] = role
            continue
        for c in cands:
            if c in present:
                bound[role] = c
                break
    return bound


def resolve_roles(df: DataFrame, candidates: Mapping[str, Sequence[str]] = ROLE_CANDIDATES) -> DataFrame:
    """One column per bound role, in role order, holding the bound column's values."""
    bound = bind_roles(df.columns, candidates)
    return df.select(*[F.col(col).alias(role) for role, col in bound.items()])


def _widen(types: list[T.DataType]) -> T.DataType:
    if all(t == types[0] for t in types):
        return types[0]
    if all(isinstance(t, T.NumericType) for t in types):
        if all(isinstance(t, T.IntegralType) for t in types):
            return T.LongType()
        return T.DoubleType()
    if all(isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)) for t in types):
        return T.TimestampNTZType()
    return T.StringType()


def union_with_source(datasets: Mapping[str, DataFrame], source_col: str = "source_file") -> DataFrame:
    """Union-all by column name with the dataset name added; absent columns are NULL.

    Conflicting types are reconciled first: integers widen to long, mixed
    numbers to double, other conflicts to text, so the union never fails at run
    time.
    """
    if not datasets:
        raise ValueError("no datasets to union")
    seen: dict[str, list[T.DataType]] = {}
    for df in datasets.values():
        for f in df.schema.fields:
            seen.setdefault(f.name, []).append(f.dataType)
    target = {name: _widen(ts) for name, ts in seen.items()}
    out = None
    for name, df in datasets.items():
        typed = df.select(*[F.col(c).cast(target[c]).alias(c) for c in df.columns]).withColumn(source_col, F.lit(name))
        out = typed if out is None else out.unionByName(typed, allowMissingColumns=True)
    return out


def infer_timestamps(
    df: DataFrame,
    hints: Sequence[str] = TIMESTAMP_HINTS,
    min_share: float = 0.6,
    month_first: Sequence[str] = MONTH_FIRST_FORMATS,
    day_first: Sequence[str] = DAY_FIRST_FORMATS,
) -> DataFrame:
    """Parse text columns whose lower-cased name holds a hint into timestamps.

    Each candidate is read month-first and day-first; it is converted when the
    better reading parses at least ``min_share`` of its non-null values, the
    day-first reading only if strictly better. Unparsed values become NULL.
    One aggregate pass measures all candidates; all-NULL columns stay text.
    Values are read as naive wall-clock times, whatever the session time zone.
    """
    cands = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and any(h in f.name.lower() for h in hints)
    ]
    if not cands:
        return df
    aggs = []
    for i, c in enumerate(cands):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.count(parse_text_timestamp(col, month_first)).alias(f"m{i}"),
            F.count(parse_text_timestamp(col, day_first)).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs).first()
    replace = {}
    for i, c in enumerate(cands):
        n, m, d = stats[f"n{i}"], stats[f"m{i}"], stats[f"d{i}"]
        if not n:
            continue
        use_day = d > m
        best = d if use_day else m
        if best / n >= min_share:
            replace[c] = parse_text_timestamp(F.col(f"`{c}`"), day_first if use_day else month_first)
    return df.withColumns(replace) if replace else df
