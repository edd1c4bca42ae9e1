"""The service-analytics tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERVICE_REPORTS = "service_reports"
REPORT_LOG_TYPES = "report_log_types"
REPORT_ASSETS = "report_assets"
SUPPORT_MAILS = "support_mails"
LOCATIONS = "locations"
OBSERVATIONS = "observations"
PRODUCT_STATUSES = "product_statuses"
LOG_TYPES = "log_types"
STATUS_CODES = "status_codes"
DEPARTMENT_RULES = "department_rules"
FAULT_CODES = "fault_codes"
EXPORT_FILES = "export_files"

_AUDIT = "CreatedBy_ID long, CreatedAt timestamp_ntz, UpdatedBy_ID long, UpdatedAt timestamp_ntz, IsActive long, line_no long"
# Columns of each table. Stated here, as Spark would otherwise read a file to find them at every use.
SCHEMAS = {
    SERVICE_REPORTS: (
        "SR_ID long, SRCode string, StatusFlag_ID long, Location_ID long, ProblemObservation_ID long, "
        "InternalObservation_ID long, ExternalObservation_ID long, ProductStatus_ID long, DescriptionMalfunction string, "
        "CauseMalfunction string, Solution string, TrackTraceNumber string, RepairTime double, FinanceComment string, "
        "ReasonNoFollowUpAction string, ErrorCode string, CreatedAt timestamp_ntz, UpdatedAt timestamp_ntz, IsActive long, "
        "source_file string"
    ),
    REPORT_LOG_TYPES: "SR_ID long, LogType_ID long",
    REPORT_ASSETS: "SR_ID long, ChairLift_ID long",
    SUPPORT_MAILS: "file_name string, text string",
    LOCATIONS: f"Location_ID long, Title string, {_AUDIT}",
    OBSERVATIONS: f"Observation_ID long, Title string, Variant long, {_AUDIT}",
    PRODUCT_STATUSES: f"ProductStatus_ID long, Title string, {_AUDIT}",
    LOG_TYPES: "LogType_ID long, Title string, line_no long",
    STATUS_CODES: "code string, key string, label string, line_no long",
    DEPARTMENT_RULES: "line_no long, line string",
    FAULT_CODES: "code string, title string",
    EXPORT_FILES: "path string, modified timestamp_ntz, content binary",
}
# Columns of a service-report export, in export order.
REPORT_COLUMNS = [column.split()[0] for column in SCHEMAS[SERVICE_REPORTS].split(", ")]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table as its files are now; filters and projections reach the Parquet reader."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
