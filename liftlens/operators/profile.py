"""Profiling of tables of unknown shape: summaries, duplicates, missingness,
numeric distributions, cardinality, top values and monthly volume.

Wide statistics are computed in one pass (one ``agg`` or one unpivot) rather
than one scan per column, and distinct counts deduplicate map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.functions.text import or_missing, pct
from liftlens.functions.time import month_start
from liftlens.operators.ranking import exact_quantiles, global_positions, rank_within
from liftlens.operators.schema import DATETIME, NUMERIC, TEXT, columns_of_class

# Distribution points of the numeric summary.
SUMMARY_PERCENTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

def _unpivot(df: DataFrame, columns: Sequence[str], value_type: str = "string") -> DataFrame:
    """``(column, value)`` rows, one per input row and column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns])
    return df.select(F.inline(cells))


def null_count_expr(columns: Sequence[str]) -> Column:
    """Number of NULL cells of a row among ``columns``."""
    return sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))


def fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that tell rows apart: equal rows share them, NULL being equal to NULL.

    Two hashes read the values in opposite order. Which values are NULL is part of both, since hashes
    pass over NULLs. Among a trillion different rows, the chance that any two agree is below 1e-14.
    """
    columns = list(columns)
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns]) if columns else F.lit("")
    return F.struct(
        F.xxhash64(nulls, *[F.col(c) for c in columns]).alias("forward"), F.xxhash64(*[F.col(c) for c in reversed(columns)], nulls).alias("backward")
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows minus distinct rows over ``columns`` (NULL equals NULL); one row.

    Only fingerprints are grouped, so long texts stay where they are.
    """
    prints = df.select(fingerprint(columns or df.columns).alias("_print"))
    grouped = prints.groupBy("_print").agg(F.count(F.lit(1)).alias("_k"))
    return grouped.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def dataset_summary(df: DataFrame, dataset_col: str = "source_file") -> DataFrame:
    """One row per dataset: rows, columns, duplicate rows and missing cells (with
    shares rounded half to even at 2 decimals, 0 for no rows) and the number of
    numeric, datetime and text columns among the dataset's other columns.

    One shuffle groups the rows' fingerprints (copies collapse map-side); the per-row
    counts then roll up to the few datasets.
    """
    cols = [c for c in df.columns if c != dataset_col]
    k = len(cols)
    prints = df.select(F.col(dataset_col).alias("dataset"), fingerprint(cols).alias("_print"), null_count_expr(cols).alias("_nulls"))
    grouped = prints.groupBy("dataset", "_print").agg(F.count(F.lit(1)).alias("_k"), F.first("_nulls").alias("_nulls"))
    per = grouped.groupBy("dataset").agg(
        F.sum("_k").alias("rows"),
        F.sum(F.col("_k") - 1).alias("duplicate_rows"),
        F.sum(F.col("_k") * F.col("_nulls")).alias("missing_cells"),
    )
    sub = df.select(*cols)
    n_num, n_dt, n_txt = (len(columns_of_class(sub, c)) for c in (NUMERIC, DATETIME, TEXT))
    return per.select(
        "dataset",
        F.col("rows").cast("long").alias("rows"),
        F.lit(k).cast("long").alias("columns"),
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"),
        pct(F.col("duplicate_rows"), F.col("rows")).alias("duplicate_pct"),
        F.col("missing_cells").cast("long").alias("missing_cells"),
        pct(F.col("missing_cells"), F.col("rows") * k).alias("missing_pct"),
        F.lit(n_num).cast("long").alias("numeric_columns"),
        F.lit(n_dt).cast("long").alias("datetime_columns"),
        F.lit(n_txt).cast("long").alias("text_columns"),
    )


def missingness(df: DataFrame, columns: Sequence[str] | None = None, name_col: str = "column") -> DataFrame:
    """Missing (NULL) count and share per column, from one aggregate pass."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)])
    return agg.select("_rows", F.inline(cells)).select(
        name_col, F.col("missing").cast("long").alias("missing"), pct(F.col("missing"), F.col("_rows")).alias("missing_pct")
    )


def top_missing_columns(df: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` columns with the most missing values (ties by name), ranked from 1."""
    m = missingness(df).where(F.col("missing") > 0)
    return rank_within(m, [], [F.col("missing").desc(), F.col("column")], k).select("rank", "column", "missing", "missing_pct")


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, p5, p25, p50, p75, p95, max.

    The percentiles are exact and interpolated; a column without values has count 0.
    """
    cols = list(columns or columns_of_class(df, NUMERIC))
    spark = df.sparkSession
    long_form = _unpivot(df, cols, "double")
    basic = long_form.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long_form, ["column"], "value", SUMMARY_PERCENTILES)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _ord int")
    out = names.join(basic, "column", "left").join(q, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        *SUMMARY_PERCENTILES.keys(),
        "max",
    )


def few_values(df: DataFrame, columns: Sequence[str], at_most: int) -> DataFrame:
    """``(column, value)``: the distinct non-null texts of each column, as far as they matter.

    A task stops collecting a column's values once it has more than ``at_most``. So a column with more
    values than that still shows more here, and all others show every one.
    """

    def collect(batches):
        import pyarrow as pa

        found: dict[str, set] = {column: set() for column in columns}
        for batch in batches:
            for column, values in found.items():
                if len(values) <= at_most:
                    new = (value for value in batch.column(column).unique().to_pylist() if value is not None)
                    for value in new:
                        values.add(value)
                        if len(values) > at_most:
                            break
        pairs = [(column, value) for column, values in found.items() for value in values]
        yield pa.RecordBatch.from_arrays([pa.array(side, pa.string()) for side in (zip(*pairs, strict=True) if pairs else ([], []))], ["column", "value"])

    texts = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return texts.mapInArrow(collect, "column string, value string").distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str], at_most: int) -> DataFrame:
    """``(column, n_distinct)`` of the columns with at most so many distinct non-null values, exactly."""
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, n_distinct long")
    counts = few_values(df, columns, at_most).groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(counts, "column", "left").select("column", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
    return out.where(F.col("n_distinct") <= at_most)


def low_cardinality_columns(df: DataFrame, limit: int = 50) -> DataFrame:
    """Text columns with at most ``limit`` distinct non-null values (exact text)."""
    return distinct_counts(df, columns_of_class(df, TEXT), at_most=limit)


def categorical_top_values(df: DataFrame, max_cardinality: int = 20, top_n: int = 5) -> DataFrame:
    """For text columns with 1..``max_cardinality`` distinct values: the ``top_n``
    values (NULL as ``<NA>``) with count, share of all rows and distinct count."""
    card = distinct_counts(df, columns_of_class(df, TEXT), at_most=max_cardinality).where(F.col("n_distinct") >= 1)
    cols = [r["column"] for r in card.collect()]
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "column string, rank int, value string, n long, pct double, n_distinct long")
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = _unpivot(df, cols).groupBy("column", or_missing(F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_within(counts, ["column"], [F.col("n").desc(), F.col("value")], top_n)
    rows_total = total.first()["_rows"]
    return ranked.join(card, "column").select(
        "column",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("n").cast("long").alias("n"),
        pct(F.col("n"), F.lit(rows_total)).alias("pct"),
        "n_distinct",
    )


def monthly_volume(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per calendar month for each timestamp column (NULLs left out)."""
    cols = list(columns or columns_of_class(df, DATETIME))
    return (
        _unpivot(df, cols, "timestamp_ntz")
        .where(F.col("value").isNotNull())
        .groupBy("column", month_start(F.col("value")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def numeric_sequence(df: DataFrame, value_col: str, order_by: Sequence[Column]) -> DataFrame:
    """The non-null values of a column numbered from 0 in a fixed row order.

    Positions come from a distributed range sort, not a single-partition window.
    """
    vals = df.where(F.col(value_col).isNotNull())
    keyed = vals.select(*[c.alias(f"_o{i}") for i, c in enumerate(order_by)], F.col(value_col).alias("value"))
    order = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order_by))]
    pos = global_positions(keyed, order)
    return pos.select(F.col("_pos").alias("position"), F.col("value").cast("double").alias("value"))


def missingness_by(df: DataFrame, group_col: str) -> DataFrame:
    """``missingness`` per dataset: ``(dataset, column, missing, missing_pct)`` in one pass."""
    cols = [c for c in df.columns if c != group_col]
    agg = df.groupBy(F.col(group_col).alias("dataset")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)])
    return agg.select("dataset", "_rows", F.inline(cells)).select(
        "dataset", "column", F.col("missing").cast("long").alias("missing"), pct(F.col("missing"), F.col("_rows")).alias("missing_pct")
    )


def numeric_summary_by(df: DataFrame, group_col: str) -> DataFrame:
    """``numeric_summary`` per dataset (columns without values in a dataset are absent)."""
    cols = columns_of_class(df.drop(group_col), NUMERIC)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    long_form = df.select(F.col(group_col).alias("dataset"), F.inline(cells)).where(F.col("value").isNotNull())
    basic = long_form.groupBy("dataset", "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long_form, ["dataset", "column"], "value", SUMMARY_PERCENTILES)
    return basic.join(q, ["dataset", "column"], "left").select(
        "dataset", "column", "count", "mean", "std", "min", *SUMMARY_PERCENTILES.keys(), "max"
    )


def categorical_top_values_by(df: DataFrame, group_col: str, max_cardinality: int = 20, top_n: int = 5) -> DataFrame:
    """``categorical_top_values`` per dataset, from one value-count aggregation."""
    cols = columns_of_class(df.drop(group_col), TEXT)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])
    counts = df.select(F.col(group_col).alias("dataset"), F.inline(cells)).groupBy("dataset", "column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    card = counts.groupBy("dataset", "column").agg(
        F.count(F.col("value")).alias("n_distinct"), F.sum("n").alias("_rows")
    ).where((F.col("n_distinct") >= 1) & (F.col("n_distinct") <= max_cardinality))
    labelled = counts.join(card, ["dataset", "column"]).select(
        "dataset", "column", or_missing(F.col("value")).alias("value"), "n", "n_distinct", "_rows"
    )
    ranked = rank_within(labelled, ["dataset", "column"], [F.col("n").desc(), F.col("value")], top_n)
    return ranked.select(
        "dataset", "column", F.col("rank").cast("int").alias("rank"), "value", "n", pct(F.col("n"), F.col("_rows")).alias("pct"), "n_distinct"
    )
