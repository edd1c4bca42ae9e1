"""Lookup files kept in several folders: pick the newest copy of each and load it.

Lookup exports, CSV files or workbooks, are dropped into more than one folder over time. For every
known file stem the copy with the latest modification time wins; on equal
times the folder listed first wins, then the path. Only file metadata is
listed (the ``binaryFile`` source does not read contents unless asked). A copy
is one file or, as Spark writes large tables, a folder of parts with a file's name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlens.functions.files import file_stem, uri_to_path
from liftlens.sources.csv_exports import read_csv_folder
from liftlens.sources.mixed_files import read_workbooks

# Stems of the lookup and bridge exports of the service system.
KNOWN_LOOKUP_STEMS = (
    "iso_link_sr_chairlift",
    "iso_link_sr_log_type",
    "iso_location",
    "iso_observation",
    "iso_product_status",
    "msg_log_type",
)


def list_files(spark: SparkSession, folders: Sequence[str], pattern: str = "*.{csv,xlsx}", part_folder: str = r"\.csv$") -> DataFrame:
    """``(path, modified, folder_rank)`` of the matching files; missing folders are skipped.

    A folder of parts whose name matches ``part_folder`` counts as one file, as new as its newest part.
    """
    parts = []
    for rank, folder in enumerate(folders):
        try:
            listing = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{pattern}")
        except AnalysisException:
            continue
        path = uri_to_path(F.col("path"))
        parent = F.regexp_extract(path, "([^/]*)/[^/]*$", 1)
        is_part = parent.rlike(part_folder) & (parent != PurePosixPath(folder).name)
        copy = F.when(is_part, F.regexp_replace(path, "/[^/]*$", "")).otherwise(path)
        files = listing.groupBy(copy.alias("path")).agg(F.max("modificationTime").alias("modified"))
        parts.append(files.withColumn("folder_rank", F.lit(rank)))
    if not parts:
        return spark.createDataFrame([], "path string, modified timestamp, folder_rank int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_copies(listing: DataFrame, stems: Iterable[str] | None = KNOWN_LOOKUP_STEMS, exact: bool = False) -> DataFrame:
    """The newest file per stem: ``(stem, path, modified, folder_rank)``.

    A stem matches a file stem exactly with ``exact``, else as its prefix
    (exports carry a time stamp: ``iso_location_202602161022``). Office lock
    files (``~$...``) are ignored. The window runs over the file listing only.
    """
    stem = file_stem(F.col("path"))
    files = listing.withColumn("_file_stem", stem).where(~F.col("_file_stem").startswith("~$"))
    if stems is None:
        files = files.withColumn("stem", F.col("_file_stem"))
    else:
        known = list(stems)
        match = F.lit(None).cast("string")
        for s in sorted(known, key=len):
            cond = F.col("_file_stem") == s if exact else F.col("_file_stem").startswith(s)
            match = F.when(cond, F.lit(s)).otherwise(match)
        files = files.withColumn("stem", match).where(F.col("stem").isNotNull())
    w = Window.partitionBy("stem").orderBy(F.col("modified").desc(), F.col("folder_rank"), F.col("path"))
    return files.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).select("stem", "path", "modified", "folder_rank")


def load_latest_lookups(spark: SparkSession, folders: Sequence[str], stems: Iterable[str] | None = KNOWN_LOOKUP_STEMS) -> dict[str, DataFrame]:
    """Stem -> typed DataFrame of the newest copy of each lookup file."""
    chosen = latest_copies(list_files(spark, folders), stems).collect()
    return {r["stem"]: read_copy(spark, r["path"]).drop("source_file") for r in chosen}


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    """One lookup file, or folder of parts, as a typed table."""
    return read_workbooks(spark, [path]) if path.lower().endswith(".xlsx") else read_csv_folder(spark, [path])
