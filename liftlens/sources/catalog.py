"""A folder of exports as a catalog: one lazily read, typed table per file stem."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.files import uri_to_path
from liftlens.sources.csv_exports import read_csv_folder
from liftlens.sources.mixed_files import read_workbooks

# File-name prefixes that are not datasets: office lock files and the status mapping.
SKIPPED_PREFIXES = ("~$", "status_mapping")


def folder_catalog(spark: SparkSession, folder: str, patterns: Sequence[str] = ("*.csv", "*.xlsx"), skip: Sequence[str] = SKIPPED_PREFIXES) -> dict[str, DataFrame]:
    """Stem -> typed DataFrame for every CSV or workbook in ``folder``.

    Files are taken in path order and a later file with the same stem wins.
    Only file names are listed on the driver (no contents); each table is a
    lazy scan.
    """
    paths: list[str] = []
    for pattern in patterns:
        listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(uri_to_path(F.col("path")).alias("path"))
        paths += [r["path"] for r in listing.collect()]
    chosen: dict[str, str] = {}
    for path in sorted(paths):
        name = path.rsplit("/", 1)[-1]
        if any(name.startswith(p) for p in skip):
            continue
        stem = name.rsplit(".", 1)[0]
        chosen[stem] = path
    out = {}
    for stem, path in chosen.items():
        df = read_workbooks(spark, [path]) if path.endswith(".xlsx") else read_csv_folder(spark, [path])
        out[stem] = df.drop("source_file")
    return out
