"""Profile export: the profile tables of every dataset written to one folder.

Written tables (Parquet, per-dataset tables partitioned by ``dataset``):

* ``summary``: one row per dataset (rows, duplicates, missing cells, types);
* ``missingness``, ``numeric_summary``, ``top_values``: per dataset;
* ``total_missingness``: missingness of all datasets together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.operators import profile as PR


def write_profiles(spark: SparkSession, datasets: DataFrame, out_dir: str, dataset_col: str = "source_file") -> DataFrame:
    """Write all profile tables of ``datasets`` (rows tagged by ``dataset_col``).

    Returns an index ``(table, dataset, rows)`` read back from the written files.
    """
    tables = {
        "summary": PR.dataset_summary(datasets, dataset_col),
        "missingness": PR.missingness_by(datasets, dataset_col),
        "numeric_summary": PR.numeric_summary_by(datasets, dataset_col),
        "top_values": PR.categorical_top_values_by(datasets, dataset_col),
    }
    for name, df in tables.items():
        # Few files per dataset partition; adaptive execution splits a dataset with a large share.
        df.hint("rebalance", "dataset").write.mode("overwrite").partitionBy("dataset").parquet(f"{out_dir}/{name}")
    PR.missingness(datasets.drop(dataset_col)).write.mode("overwrite").parquet(f"{out_dir}/total_missingness")
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").groupBy("dataset").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("dataset").cast("string"), "rows"
        )
        for name in tables
    ]
    parts.append(
        spark.read.parquet(f"{out_dir}/total_missingness").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("total_missingness").alias("table"), F.lit(None).cast("string").alias("dataset"), "rows"
        )
    )
    index = parts[0]
    for p in parts[1:]:
        index = index.unionByName(p)
    return index
