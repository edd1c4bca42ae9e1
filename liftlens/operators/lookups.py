"""Lookup cleaning and joins with small dimensions.

Dimensions are joined without broadcast hints: Spark broadcasts a side only
when its size estimate (the scanned file bytes, carried through filters and
aggregates) is below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-checks the actual size at run time. Beyond the threshold the
join falls back to a shuffle join, so a lookup that grows never overloads
executors, and no extra job is spent on counting rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.functions.text import is_blank, strip_ws

def clean_lookup(raw: DataFrame, id_col: str, title_col: str = "Title", order_col: str = "line_no") -> DataFrame:
    """One trimmed title per id: NULL ids and NULL or blank titles are dropped, the
    row with the largest ``order_col`` wins. Returns ``(id, title)``."""
    return (
        raw.where(F.col(id_col).isNotNull() & ~is_blank(F.col(title_col)))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max_by(strip_ws(F.col(title_col)), F.col(order_col)).alias("title"))
    )


def add_title(df: DataFrame, dim: DataFrame, key: Column | str, out_col: str) -> DataFrame:
    """Left-join one ``(id, title)`` dimension and add its title as ``out_col`` (NULL on a miss)."""
    key_col = F.col(key) if isinstance(key, str) else key
    d = dim.select(F.col("id").alias(f"__{out_col}_id"), F.col("title").alias(out_col))
    return df.join(d, key_col == F.col(f"__{out_col}_id"), "left").drop(f"__{out_col}_id")
