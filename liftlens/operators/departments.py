"""Department rules: which department handles which status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.text import normalize_label, strip_ws

# Department of a status that no rule names.
UNKNOWN_DEPARTMENT = "Onbekend"

# Spelling pairs (variant, canonical) between the rule file and the status labels.
DEFAULT_ALIASES: tuple[tuple[str, str], ...] = (
    ("back to dealer with next order", "back to dealer"),
    ("tear down", "teardown"),
)


def parse_department_rules(rules: DataFrame) -> DataFrame:
    """``(status_name, department)`` from rule lines ``(line_no, line)``.

    A rule line holds ``=``; the left side of the first ``=`` is split on commas
    and each part normalised (blanks dropped); the department is the trimmed
    right side. Lines without ``=`` are prose and ignored. A later ``line_no``
    wins per name.
    """
    parts = F.split(F.col("line"), "=", 2)
    exploded = rules.where(F.col("line").contains("=")).select(
        "line_no",
        strip_ws(parts.getItem(1)).alias("department"),
        F.explode(F.split(parts.getItem(0), ",")).alias("raw_name"),
    )
    named = exploded.select("line_no", "department", normalize_label(F.col("raw_name")).alias("status_name"))
    return (
        named.where(F.col("status_name") != "")
        .groupBy("status_name")
        .agg(F.max_by("department", "line_no").alias("department"))
    )


def resolve_aliases(spark: SparkSession, mapping: DataFrame, aliases: Sequence[tuple[str, str]] = DEFAULT_ALIASES) -> DataFrame:
    """Apply spelling aliases to a ``(status_name, department)`` mapping.

    For each (variant, canonical) pair: if the canonical has a department the
    variant takes it, otherwise the canonical takes the variant's. All pairs
    read the mapping as parsed, so they do not chain; a later pair wins a name.
    """
    if not aliases:
        return mapping
    pairs = spark.createDataFrame(
        [(i, v, c) for i, (v, c) in enumerate(aliases)], "pair long, variant string, canonical string"
    ).select("pair", normalize_label(F.col("variant")).alias("variant"), normalize_label(F.col("canonical")).alias("canonical"))
    m_c = mapping.select(F.col("status_name").alias("canonical"), F.col("department").alias("c_dept"))
    m_v = mapping.select(F.col("status_name").alias("variant"), F.col("department").alias("v_dept"))
    resolved = (
        pairs.join(m_c, "canonical", "left")
        .join(m_v, "variant", "left")
        .select(
            "pair",
            F.when(F.col("c_dept").isNotNull(), F.col("variant")).otherwise(F.col("canonical")).alias("status_name"),
            F.coalesce("c_dept", "v_dept").alias("department"),
        )
        .where(F.col("department").isNotNull())
        .groupBy("status_name")
        .agg(F.max_by("department", "pair").alias("department"))
    )
    kept = mapping.join(resolved.select("status_name"), "status_name", "left_anti")
    return kept.unionByName(resolved)


def department_map(spark: SparkSession, rules: DataFrame, aliases: Sequence[tuple[str, str]] = DEFAULT_ALIASES) -> DataFrame:
    """The resolved ``(status_name, department)`` map."""
    return resolve_aliases(spark, parse_department_rules(rules), aliases)


def assign_department(df: DataFrame, departments: DataFrame, label_col: str = "status_label", out_col: str = "department") -> DataFrame:
    """Add the department of each row's normalised status label (``Onbekend`` when none)."""
    d = departments.select(F.col("status_name").alias("__name"), F.col("department").alias("__dept"))
    joined = df.join(d, normalize_label(F.col(label_col)) == F.col("__name"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__dept"), F.lit(UNKNOWN_DEPARTMENT))).drop("__name", "__dept")
