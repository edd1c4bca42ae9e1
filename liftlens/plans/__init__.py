"""Jobs: each reads the tables under a data folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet dataset
per table (see ``liftlens.sources.tables``). The parameters that a dashboard
user would pick (dates, labels, thresholds) are keyword arguments with the
defaults of the standard report.
"""
