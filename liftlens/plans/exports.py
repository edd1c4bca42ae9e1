"""Export jobs: dealer exports loaded from a file share, and a selection of reports written as one CSV file."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.operators.filters import ReportFilter, apply_report_filter
from liftlens.plans.common import reports, statuses
from liftlens.session import new_output_dir, stored_table
from liftlens.sources.csv_exports import read_exported_csv, write_single_csv
from liftlens.sources.lookup_files import latest_copies
from liftlens.sources.mixed_files import data_files, file_rows, read_files, typed_table
from liftlens.sources.tables import EXPORT_FILES, read_table

# Columns of a dealer's export workbook, and those that only the CSV exports have.
DEALER_COLUMNS = ["SR_ID", "SRCode", "StatusFlag_ID", "Location_ID", "DescriptionMalfunction", "RepairTime", "CreatedAt", "UpdatedAt"]
CSV_ONLY_COLUMNS = ["Part_Code", "Remark", "Remark_1"]

# The lookups on the file share, and the folders that hold copies of them, the preferred one first.
SHARED_LOOKUPS = ["link_report_asset", "link_report_log_type", "location", "log_type", "observation", "product_status"]
LOOKUP_FOLDERS = ["lookups/service/datasheets", "lookups/service", "lookups"]

# The export form: reports created in 2024-2025 that are open, in repair or
# waiting on a return, active, with a repair time of 0 to 480 minutes.
EXPORT_FORM = ReportFilter(
    status_labels=["Open", "Repair", "Waiting on return"],
    values={"IsActive": [1]},
    ranges={"CreatedAt": (dt.datetime(2024, 1, 1), dt.datetime(2025, 12, 31)), "RepairTime": (0, 480)},
)


def filtered_report_export(spark: SparkSession, data_dir: str, path: str | None = None, form: ReportFilter = EXPORT_FORM) -> DataFrame:
    """Write the selected reports as one UTF-8 CSV file and return the file read back."""
    selected = apply_report_filter(reports(spark, data_dir), form, statuses(spark, data_dir))
    target = path or new_output_dir(spark, "report-export") + ".csv"
    write_single_csv(selected, target)
    return read_exported_csv(spark, target, selected)


def _dealer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files directly in the folder ``exports`` of the file share."""
    return read_table(spark, data_dir, EXPORT_FILES).where(F.col("path").rlike("^exports/[^/]+$")).select("path", "content")


def _stored(table: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    path = out_dir or new_output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def mixed_export_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all dealer exports, CSV files and workbooks alike, into one typed table with source names."""
    table = read_files(data_files(_dealer_files(spark, data_dir)))
    return _stored(table.select(*DEALER_COLUMNS, *CSV_ONLY_COLUMNS, "source_file"), out_dir, "dealer-exports")


def workbook_export_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the first sheet of every dealer workbook into one typed table with source names."""
    workbooks = data_files(_dealer_files(spark, data_dir).where(F.lower("path").endswith(".xlsx")))
    return _stored(read_files(workbooks).select(*DEALER_COLUMNS, "source_file"), out_dir, "dealer-workbooks")


def latest_lookups(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The newest copy of each lookup on the file share as a typed table, and which copies these are."""
    files = read_table(spark, data_dir, EXPORT_FILES)
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    rank = F.array_position(F.lit(LOOKUP_FOLDERS), folder)
    listing = files.where((rank > 0) & F.lower("path").rlike(r"\.(csv|xlsx)$")).select("path", "modified", rank.alias("folder_rank"))
    chosen = stored_table(latest_copies(listing, SHARED_LOOKUPS, exact=True), "lookup-choice")
    rows = stored_table(file_rows(files.join(chosen.select("path"), "path", "left_semi").select("path", "content")), "lookup-rows")
    return {stem: typed_table(rows.where(F.col("source_file") == stem)).drop("source_file") for stem in SHARED_LOOKUPS}, chosen


def lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest copy of each lookup on the file share and tell which one it is and what it holds."""
    tables, chosen = latest_lookups(spark, data_dir)
    sizes = [table.agg(F.lit(stem).alias("stem"), F.count("*").alias("rows"), F.lit(len(table.columns)).cast("long").alias("columns")) for stem, table in tables.items()]
    return chosen.join(reduce(DataFrame.unionByName, sizes), "stem").select("stem", "path", "modified", "rows", "columns")
