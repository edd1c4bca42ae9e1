"""Checks of service-report exports before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBSERVATION_COLUMNS = ("ProblemObservation_ID", "InternalObservation_ID", "ExternalObservation_ID")


def broken_rules(reports: DataFrame, status_dim: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every report row with ``reasons``: the sorted names of the rules that it breaks, empty if none.

    ``unknown_*`` rules: the code or id is not in its cleaned lookup. ``updated_before_created``: the
    update time is the earlier one. A NULL field breaks no rule.
    """
    known = {
        "StatusFlag_ID": status_dim.select(F.col("code").alias("id")),
        "Location_ID": dims["locations"],
        "ProductStatus_ID": dims["product_statuses"],
        **dict.fromkeys(OBSERVATION_COLUMNS, dims["observations"]),
    }
    checked = reports
    for column, dim in known.items():
        found = dim.select(F.col("id").alias(f"_known_{column}"))
        checked = checked.join(found, F.col(column) == F.col(f"_known_{column}"), "left")

    def unknown(*columns: str) -> F.Column:
        missed = F.lit(False)
        for column in columns:
            missed = missed | (F.col(column).isNotNull() & F.col(f"_known_{column}").isNull())
        return missed

    rules = {
        "unknown_location": unknown("Location_ID"),
        "unknown_observation": unknown(*OBSERVATION_COLUMNS),
        "unknown_product_status": unknown("ProductStatus_ID"),
        "unknown_status": unknown("StatusFlag_ID"),
        "updated_before_created": F.col("UpdatedAt") < F.col("CreatedAt"),
    }
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return checked.select(*reports.columns, reasons.alias("reasons"))
