"""CSV files and workbooks of differing shape as one typed table.

Neither kind can be split safely (quoted line breaks, zip archives), so one task reads each file and
hands on its rows in small batches. All typing is left to Spark: one aggregate over all files finds
the type of each column and, per file, whether its dates put the day or the month first.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.files import uri_to_path
from liftlens.functions.time import DAY_FIRST_FORMATS, MONTH_FIRST_FORMATS, parse_text_timestamp
from liftlens.operators.mail import spread_over_cores
from liftlens.operators.schema import TIMESTAMP_HINTS
from liftlens.session import reliable_checkpoint, stored_table
from liftlens.sources.csv_exports import column_names, guess_separator, is_integer, is_number, null_tokens
from liftlens.sources.workbooks import sheet_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[column_names.__module__])

BATCH_ROWS = 5_000
# Share of a column's values in a file that must read as dates.
MIN_DATES = 0.6


def stem(path: str) -> Column:
    """File name in the column ``path`` without folder and extension."""
    return F.regexp_extract(path, r"([^/]*)\.[^./]*$", 1)


def csv_rows(content: bytes) -> Iterator[list[str]]:
    """The rows of a UTF-8 CSV file, whose separator is guessed from the header line."""
    text = content.decode("utf-8-sig", errors="replace")
    csv.field_size_limit(sys.maxsize)
    separator = guess_separator(text.split("\n", 1)[0])
    return (row for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator) if row)


def file_rows(files: DataFrame) -> DataFrame:
    """``(source_file, cells)`` for each row of the files ``(path, content)``; cells map names to text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, path, content in zip(*(batch.column(c) for c in ("source_file", "path", "content")), strict=True):
                read = sheet_rows if path.as_py().lower().endswith(".xlsx") else csv_rows
                rows = iter(read(content.as_py()))
                names = column_names(next(rows, []))
                while some := list(islice(rows, BATCH_ROWS)):
                    cells = [list(zip(names, row + [None] * (len(names) - len(row)))) for row in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(some), pa.string()), pa.array(cells, pa.map_(pa.string(), pa.string()))],
                        ["source_file", "cells"],
                    )

    named = files.select(stem("path").alias("source_file"), "path", "content")
    return spread_over_cores(named).mapInArrow(run, "source_file string, cells map<string, string>")


def data_files(files: DataFrame) -> DataFrame:
    """The CSV files and workbooks that hold data; of files that differ in extension only, the greatest path.

    Lock files (``~$...``) and copies of the status mapping are no data.
    """
    name = F.lower(F.regexp_extract("path", "[^/]*$", 0))
    data = files.where(name.rlike(r"\.(csv|xlsx)$") & ~name.startswith("~$") & ~name.startswith("status_mapping"))
    chosen = data.groupBy(stem("path").alias("stem")).agg(F.max("path").alias("path")).select("path")
    # stored, so that Spark knows how small the list is and leaves the contents where they are
    chosen = stored_table(chosen, "chosen-files")
    return data.join(chosen, "path", "left_semi")


def typed_table(rows: DataFrame, hints: Sequence[str] = TIMESTAMP_HINTS) -> DataFrame:
    """One typed column per name in ``cells``, and ``source_file``; columns that a file lacks are NULL.

    A column is long or double if all its values in all files are. Otherwise, one with a date-like name
    becomes a timestamp if in each file most values read as dates; what does not is NULL. Everything
    else keeps its text.
    """
    value, hinted = null_tokens(F.col("value")), F.lower("name").rlike("|".join(hints))
    number = is_number(value)

    def dates(forms) -> Column:
        return F.count(F.when(hinted & ~number, parse_text_timestamp(value, forms)))

    stats = reliable_checkpoint(
        rows.select("source_file", F.posexplode("cells").alias("place", "name", "value"))
        .groupBy("source_file", "name")
        .agg(
            F.min("place").alias("place"), F.count(value).alias("n"), F.count_if(is_integer(value)).alias("longs"),
            F.count_if(number).alias("doubles"), dates(MONTH_FIRST_FORMATS).alias("month_first"), dates(DAY_FIRST_FORMATS).alias("day_first"),
        )
    )
    dated = F.greatest("month_first", "day_first") >= MIN_DATES * F.col("n")
    # one row per column name
    columns = stats.groupBy("name").agg(
        F.min("place").alias("place"), F.sum("n").alias("n"), F.sum("longs").alias("longs"), F.sum("doubles").alias("doubles"), F.min(dated).alias("dated")
    ).orderBy("place", "name").collect()
    day_first = stats.where("day_first > month_first").groupBy("source_file").agg(F.collect_set("name").alias("day_first"))

    def typed(column) -> Column:
        text = null_tokens(F.col("cells")[column.name])
        if column.n and column.longs == column.n:
            text = text.try_cast("long")
        elif column.n and column.doubles == column.n:
            text = text.try_cast("double")
        elif column.n and column.dated:
            by_day = F.array_contains("day_first", column.name)
            text = F.when(by_day, parse_text_timestamp(text, DAY_FIRST_FORMATS)).otherwise(parse_text_timestamp(text, MONTH_FIRST_FORMATS))
        return text.alias(column.name)

    return rows.join(day_first, "source_file", "left").select(*map(typed, columns), "source_file")


def read_files(files: DataFrame) -> DataFrame:
    """Read, type and union the files ``(path, content)``; each file is parsed once."""
    return typed_table(stored_table(file_rows(files), "file-rows"))


def read_workbooks(spark: SparkSession, folder: str | list[str], pattern: str = "*.xlsx") -> DataFrame:
    """Read, type and union the first sheet of every workbook in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return read_files(data_files(files.select(uri_to_path(F.col("path")).alias("path"), "content")))
