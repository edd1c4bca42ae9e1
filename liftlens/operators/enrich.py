"""Report enrichment: status, lookup titles, and the two many-to-many bridges.

Lookups are small, so Spark broadcasts them (size-checked by the planner). The bridges are as large
as the reports, so they are first reduced to one row per report (partial
aggregation before the shuffle) and then joined on the report id; both bridges
share one aggregation, so the enrichment adds a single shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.operators.lookups import add_title, clean_lookup
from liftlens.operators.statuses import decode_status

# Title columns added from lookups: (output column, report id column, lookup name).
TITLE_COLUMNS = (
    ("location_title", "Location_ID", "locations"),
    ("product_status_title", "ProductStatus_ID", "product_statuses"),
    ("problem_category_title", "ProblemObservation_ID", "observations"),
    ("internal_observation_title", "InternalObservation_ID", "observations"),
    ("external_observation_title", "ExternalObservation_ID", "observations"),
)

# Id column of each lookup table.
LOOKUP_ID = {
    "locations": "Location_ID",
    "product_statuses": "ProductStatus_ID",
    "observations": "Observation_ID",
    "log_types": "LogType_ID",
}

ENRICHED_COLUMNS = [
    "status_key",
    "status_label",
    "location_title",
    "product_status_title",
    "problem_category_title",
    "internal_observation_title",
    "external_observation_title",
    "log_types",
    "chairlift_ids",
]


def lookup_dimensions(lookups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean each raw lookup into ``(id, title)``."""
    return {name: clean_lookup(raw, LOOKUP_ID[name]) for name, raw in lookups.items()}


def add_titles(reports: DataFrame, dims: dict[str, DataFrame], which=TITLE_COLUMNS) -> DataFrame:
    """Add the lookup titles (NULL on a miss or a missing table or column)."""
    out = reports
    for col, key, name in which:
        if name in dims and key in reports.columns:
            out = add_title(out, dims[name], key, col)
        else:
            out = out.withColumn(col, F.lit(None).cast("string"))
    return out


def bridge_lists(log_links: DataFrame | None, log_dim: DataFrame | None, asset_links: DataFrame | None) -> DataFrame | None:
    """One row per linked report: ``log_types`` and ``chairlift_ids`` as sorted, comma-joined text.

    Log types are the distinct cleaned titles (unknown types dropped), sorted
    in code-point order. Stairlift ids are the distinct ids as text, sorted as
    text (``10`` before ``9``). A report without links of a kind gets NULL.
    """
    parts = []
    if log_links is not None and log_dim is not None:
        titled = log_links.join(
            log_dim.select(F.col("id").alias("LogType_ID"), F.col("title").alias("value")), "LogType_ID"
        )
        parts.append(titled.select("SR_ID", F.lit(0).alias("kind"), "value"))
    if asset_links is not None:
        parts.append(asset_links.select("SR_ID", F.lit(1).alias("kind"), F.col("ChairLift_ID").cast("string").alias("value")))
    if not parts:
        return None
    links = parts[0]
    for p in parts[1:]:
        links = links.unionByName(p)
    # Deduplicate (report, kind, value) first: repeated links collapse map-side.
    distinct_links = links.where(F.col("value").isNotNull()).distinct()

    def joined(kind: int) -> F.Column:
        values = F.collect_list(F.when(F.col("kind") == kind, F.col("value")))
        return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ", "))

    return distinct_links.groupBy("SR_ID").agg(joined(0).alias("log_types"), joined(1).alias("chairlift_ids"))


def enrich_reports(
    reports: DataFrame,
    status_dim: DataFrame | None,
    dims: dict[str, DataFrame],
    log_links: DataFrame | None = None,
    asset_links: DataFrame | None = None,
) -> DataFrame:
    """All report columns plus status key and label, five titles, log types and stairlift ids.

    Keeps every report row (left joins on unique keys), so the row count is unchanged.
    """
    out = decode_status(reports, status_dim) if status_dim is not None else reports
    out = add_titles(out, dims)
    lists = bridge_lists(log_links, dims.get("log_types"), asset_links)
    if lists is None:
        out = out.withColumns({"log_types": F.lit(None).cast("string"), "chairlift_ids": F.lit(None).cast("string")})
    else:
        out = out.join(lists, "SR_ID", "left")
    return out.select(*reports.columns, *ENRICHED_COLUMNS)
