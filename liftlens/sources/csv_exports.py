"""Folders of CSV exports of unknown shape: separator guessing, typing, union.

Files are read in parallel, also inside one large file (see ``csv_records``).
Every file's separator is guessed from its header. All values are read as text
and unioned by column name with the file stem as ``source_file``. Column types
are then chosen from one aggregate pass over the union: long when every non-null value is an integer, double when every
value is a number, otherwise text, and text columns with a date-like name
become timestamps when most values parse.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.functions.files import file_stem
from liftlens.operators.schema import TIMESTAMP_HINTS, infer_timestamps
from liftlens.session import new_output_dir, stored_table
from liftlens.sources.csv_records import read_csv_records
from liftlens.sources.storage import join_parts

# Separators tried on a header line, most common first.
SEPARATORS = (",", ";", "\t", "|")
# Text values that mean "missing" in exports.
NULL_TOKENS = ("NA", "n/a", "None", "nan")
_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def guess_separator(header: str, candidates: Sequence[str] = SEPARATORS) -> str:
    """The candidate that occurs most often in the header line (outside quotes)."""
    unquoted = "".join(part for i, part in enumerate(header.split('"')) if i % 2 == 0)
    counts = [(unquoted.count(s), -i, s) for i, s in enumerate(candidates)]
    return max(counts)[2]


def column_names(header: Sequence[str | None]) -> list[str]:
    """Usable column names: dots become ``_``, repeated names are numbered, missing ones named by place."""
    names: list[str] = []
    used: set[str] = set()
    for place, title in enumerate(header):
        base = (title or f"column_{place}").replace(".", "_").replace("`", "_")
        name, again = base, 0
        while name.lower() in used:
            again += 1
            name = f"{base}_{again}"
        used.add(name.lower())
        names.append(name)
    return names


def is_integer(c: Column) -> Column:
    """The text is a whole number that fits a long."""
    return c.rlike(_INTEGER) & c.try_cast("long").isNotNull()


def is_number(c: Column) -> Column:
    """The text is a number; type suffixes such as in ``12d`` make it text."""
    return c.rlike(_NUMBER) & c.try_cast("double").isNotNull()


def null_tokens(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL for empty fields and missing-value tokens, else the value."""
    return F.when((c == "") | F.trim(c).isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def read_csv_folder(
    spark: SparkSession,
    folder: str | list[str],
    pattern: str = "*.csv",
    hints: Sequence[str] = TIMESTAMP_HINTS,
    source_col: str = "source_file",
) -> DataFrame:
    """Read, type and union every CSV file of a folder (see the module notes)."""
    records = read_csv_records(spark, folder, pattern)
    # a file's first record is its header
    headers = records.where("part = 0").groupBy("path").agg(F.min_by("record", "line").alias("header"), F.min("line").alias("head")).collect()
    if not headers:
        raise FileNotFoundError(f"no {pattern} files in {folder}")
    files, union = [], {}
    shapes: dict[tuple[str, str], list[str]] = {}
    for row in sorted(headers):
        header = row.header.removeprefix("\ufeff")
        separator = guess_separator(header)
        if (separator, header) not in shapes:
            names = column_names(next(csv.reader(io.StringIO(header, newline=""), delimiter=separator)))
            shapes[separator, header] = names
            union |= {name.lower(): name for name in names if name.lower() not in union}
        files.append((row.path, row["head"], separator, [name.lower() for name in shapes[separator, header]]))
    # where each column of the union stands in a file; NULL if the file lacks it
    places = [(path, head, sep, [own.index(n) if n in own else None for n in union]) for path, head, sep, own in files]
    known = spark.createDataFrame(places, "path string, head long, separator string, places array<int>")
    rows = records.join(known, "path").where("part > 0 or line > head")
    width = max(len(cols) for cols in shapes.values())
    values = F.lit(None).cast("array<string>")
    for separator in sorted({sep for sep, _ in shapes}):
        values = F.when(F.col("separator") == separator, split_record(F.col("record"), separator, width)).otherwise(values)
    table = rows.select("path", "places", values.alias("values")).select(
        *[null_tokens(F.get("values", F.col("places")[i])).alias(name) for i, name in enumerate(union.values())],
        file_stem(F.col("path")).alias(source_col),
    )
    return infer_timestamps(type_text_columns(stored_table(table, "csv-rows"), exclude=[source_col]), hints)


def split_record(record: Column, separator: str, width: int) -> Column:
    """The values of a CSV record as an array of ``width`` texts."""
    fields = [f"c{i}" for i in range(width)]
    options = {"sep": separator, "quote": '"', "escape": '"', "multiLine": "true"}
    parsed = F.from_csv(record, ", ".join(f"{field} string" for field in fields), options)
    return F.array(*[parsed[field] for field in fields])


def type_text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Cast text columns to long or double when all their non-null values allow it.

    Columns without any value stay text. One aggregate pass measures all columns.
    """
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in set(exclude)]
    if not cols:
        return df
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(is_integer(v)).alias(f"l{i}"),
            F.count_if(is_number(v)).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs).first()
    casts = {}
    for i, c in enumerate(cols):
        n = stats[f"n{i}"]
        if not n:
            continue
        if stats[f"l{i}"] == n:
            casts[c] = F.col(f"`{c}`").try_cast("long")
        elif stats[f"d{i}"] == n:
            casts[c] = F.col(f"`{c}`").try_cast("double")
    return df.withColumns(casts) if casts else df


#: Values holding the separator, quotes or line breaks are quoted, with quotes doubled; NULL is an
#: empty field; timestamps keep microseconds.
WRITTEN = {
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, out_dir: str) -> None:
    """Write ``df`` as UTF-8 CSV part files with a header (distributed)."""
    df.write.mode("overwrite").options(header=True, **WRITTEN).csv(out_dir)


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one UTF-8 CSV file with a header, on any storage that Spark can write.

    Rows are formatted and written in parallel as parts without a header, which then become one file.
    """
    parts = new_output_dir(df.sparkSession, "csv-parts")
    df.write.options(header=False, **WRITTEN).csv(parts)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    join_parts(df.sparkSession, parts, path, header.getvalue().encode())
    return path


def read_exported_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a file written by ``write_single_csv`` back with the original schema."""
    return spark.read.schema(like.schema).options(header=True, multiLine=True, **WRITTEN).csv(path)
