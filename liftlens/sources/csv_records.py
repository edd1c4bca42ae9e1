"""Records of CSV files that are read in parallel, whatever line breaks their values hold.

A line break ends a record unless an odd number of quote marks stands before it. So each task counts
the marks of its own part of a file, the running sum over the parts tells which of them begin inside
a value, and only the lines of such broken records are brought together. Nothing needs a whole file.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlens.functions.files import uri_to_path
from liftlens.session import stored_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's number in its part of the file, and the quote marks up to its end."""
    part, line, quotes = None, 0, 0
    for batch in batches:
        marks = pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False).astype(np.int64)
        files = batch.column("path").dictionary_encode()
        codes, starts = files.indices.to_numpy(), batch.column("part").to_numpy()
        cuts = (np.flatnonzero((codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1])) + 1).tolist()
        numbers, totals = np.empty(len(marks), np.int64), np.empty(len(marks), np.int64)
        for begin, end in zip([0, *cuts], [*cuts, len(marks)], strict=True):
            if begin == end:
                continue
            here = files.dictionary[codes[begin]].as_py(), starts[begin]
            if here != part:
                part, line, quotes = here, 0, 0
            numbers[begin:end] = np.arange(line, line + end - begin)
            totals[begin:end] = quotes + np.cumsum(marks[begin:end])
            line, quotes = line + end - begin, int(totals[end - 1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(numbers), pa.array(marks), pa.array(totals)], [*batch.schema.names, "line", "marks", "total"]
        )


def read_csv_records(spark: SparkSession, folder: str | list[str], pattern: str = "*.csv") -> DataFrame:
    """``(path, part, line, record)`` for every record of the CSV files in a folder.

    ``part`` is the byte at which a task's part of the file begins and ``line`` the record's first line
    in it, so a header has 0 for both. Line breaks inside quoted values stay as they are. Empty lines
    are left out. A quote mark inside a value has to be doubled, as CSV writers do. If a file's marks
    don't pair up, its lines are taken as they are.
    """
    lines = (
        spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
        .select(uri_to_path(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("part"), "value")
    )
    # stored, as another scan could cut the files elsewhere
    scanned = stored_table(
        lines.mapInArrow(numbered_lines, "path string, part long, value string, line long, marks long, total long"), "csv-lines"
    )

    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = scanned.groupBy("path", "part").agg(F.max("total").alias("marks")).select(
        "path", "part",
        F.coalesce(F.sum("marks").over(earlier), F.lit(0)).alias("before"),
        (F.sum("marks").over(Window.partitionBy("path")) % 2 == 0).alias("paired"),
    )
    lines = scanned.join(parts, ["path", "part"]).select(
        "path", "part", "line", "value",
        # whether the line begins, and whether it ends, inside a value
        (F.col("paired") & ((F.col("before") + F.col("total") - F.col("marks")) % 2 == 1)).alias("inside"),
        (F.col("paired") & ((F.col("before") + F.col("total")) % 2 == 1)).alias("open"),
    )
    whole = lines.where(~F.col("inside") & ~F.col("open")).select("path", "part", "line", F.col("value").alias("record"))

    # broken records are numbered by those that began before, first per part of a file and then inside it
    broken = lines.where("inside or open").withColumn("begins", (~F.col("inside")).cast("long"))
    begun = broken.groupBy("path", "part").agg(F.sum("begins").alias("begun")).select(
        "path", "part", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("begun")
    )
    so_far = F.sum("begins").over(Window.partitionBy("path", "part").orderBy("line"))
    joined = (
        broken.withColumn("so_far", so_far)
        .join(begun, ["path", "part"])
        .groupBy("path", (F.col("begun") + F.col("so_far")).alias("number"))
        .agg(F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
        .select("path", F.col("lines")[0]["part"].alias("part"), F.col("lines")[0]["line"].alias("line"), F.array_join("lines.value", "\n").alias("record"))
    )
    return whole.unionByName(joined).withColumn("record", F.rtrim("record", F.lit("\r"))).where("record <> ''")
