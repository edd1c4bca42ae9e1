"""Status codes: the cleaned status dimension and status decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.functions.text import MISSING_LABEL, is_blank, key_as_long, strip_ws

# Key and label given to a missing status, and prefixes for codes the map lacks.
UNKNOWN_KEY = "UNKNOWN"
UNMAPPED_KEY_PREFIX = "STATUS_"
UNMAPPED_LABEL_PREFIX = "status_"

# Labels counted as work in progress (matched on the lower-cased label).
WIP_PATTERN = "open|repair|waiting"
FINAL_LABEL = "final"


def status_dimension(status_codes: DataFrame) -> DataFrame:
    """``(code long, key, label)`` from a raw mapping ``(code, key, label, line_no)``.

    Fields are trimmed; a row with a NULL or blank field, or a code that is not
    an integer (``41.0`` counts as 41), is dropped on its own; per code the row
    with the largest ``line_no`` wins.
    """
    code = key_as_long(F.col("code"))
    return (
        status_codes.where(~is_blank(F.col("code")) & ~is_blank(F.col("key")) & ~is_blank(F.col("label")))
        .select(code.alias("code"), strip_ws(F.col("key")).alias("key"), strip_ws(F.col("label")).alias("label"), "line_no")
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.max_by(F.struct("key", "label"), F.col("line_no")).alias("kl"))
        .select("code", F.col("kl.key").alias("key"), F.col("kl.label").alias("label"))
    )


def decode_status(
    df: DataFrame,
    dim: DataFrame,
    status_col: str = "StatusFlag_ID",
    key_col: str = "status_key",
    label_col: str = "status_label",
    unmapped_label_prefix: str = UNMAPPED_LABEL_PREFIX,
) -> DataFrame:
    """Add the status key and label of each row's raw status code.

    A NULL status gives ``UNKNOWN`` and ``<NA>``; a code ``c`` missing from the
    map gives ``STATUS_c`` and ``status_c``. The dimension is small, so Spark
    plans a broadcast hash join and the fact side is never shuffled.
    """
    d = dim.select(F.col("code").alias("__code"), F.col("key").alias("__key"), F.col("label").alias("__label"))
    s = F.col(status_col)
    joined = df.join(d, s == F.col("__code"), "left")
    code_text = s.cast("string")
    return joined.withColumns(
        {
            key_col: F.when(s.isNull(), F.lit(UNKNOWN_KEY))
            .when(F.col("__key").isNotNull(), F.col("__key"))
            .otherwise(F.concat(F.lit(UNMAPPED_KEY_PREFIX), code_text)),
            label_col: F.when(s.isNull(), F.lit(MISSING_LABEL))
            .when(F.col("__label").isNotNull(), F.col("__label"))
            .otherwise(F.concat(F.lit(unmapped_label_prefix), code_text)),
        }
    ).drop("__code", "__key", "__label")


def is_wip(label: Column) -> Column:
    """Work in progress: the lower-cased label contains open, repair or waiting."""
    return F.coalesce(F.lower(label).rlike(WIP_PATTERN), F.lit(False))


def is_final(label: Column) -> Column:
    """The label is ``final`` in any case."""
    return F.coalesce(F.lower(label) == FINAL_LABEL, F.lit(False))


def is_unfinished(label: Column) -> Column:
    """Neither final (any case) nor the missing-status label ``<NA>``."""
    return ~is_final(label) & (label != MISSING_LABEL)
