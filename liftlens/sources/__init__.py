"""Sources and sinks: Parquet tables, CSV export folders, lookup files, mail files."""
