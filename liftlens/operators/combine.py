"""Combining single-row results without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Exactly one row from frames of at most one row each, column by column.

    The frames are unioned by name (missing columns are NULL) and reduced with
    ``max``, so a headline row is assembled without a join: joining one-row
    frames on a constant would be planned as a nested-loop join.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])
