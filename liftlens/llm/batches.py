"""Shared helpers: reading the corpus tables and moving texts through Arrow in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from liftlens.session import new_output_dir

#: Bytes of text that a worker turns into Python objects at a time; one longer text stays whole.
BATCH_BYTES = 8 << 20


def share_library(spark: SparkSession) -> None:
    """Prepare a session for tasks in Python: workers on this machine can import the library from where
    this process did, and get texts in batches of a bounded size, as Spark's usual 64 MB take several
    times as much in each of two processes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns that an operator works on, null texts as empty ones."""
    share_library(docs.sparkSession)
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.column(column).nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(docs: DataFrame, function: Callable[[list, list[str]], dict], schema: str) -> DataFrame:
    """Apply ``function(ids, texts)``, which returns the columns of ``schema``, to every row."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            columns = function(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def byte_view(texts: pa.Array):
    """The UTF-8 bytes of an Arrow text column as one array, and where each text starts in it."""
    import numpy as np

    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared work folder and read it from there, which cuts its lineage."""
    path = new_output_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text_col: str) -> list[Column]:
    """What stands for a text while training texts are chosen: ``key``, its hash, and ``size``, its length."""
    return [F.xxhash64(F.col(text_col)).alias("key"), F.length(text_col).alias("size")]


def training_sample(labelled: DataFrame, texts: DataFrame, text_col: str, rows: int, chars: int) -> list[Row]:
    """At most ``rows`` different whole texts with their labels, of ``chars`` characters together, for a classifier.

    ``labelled`` has ``key, size, label`` of the texts to learn from, so that only the chosen texts leave
    their place in ``texts``. They are chosen by their hash, whatever way the tables are split. One that no
    longer fits is passed over; if none fits at all, the shortest is taken.
    """
    usable = stored(labelled.where("key is not null and size is not null and label is not null").select("key", "size", "label"))
    different = usable.agg(F.approx_count_distinct("key")).first()[0]
    share = min(1.0, 1.5 * rows / max(different, 1))
    sampled = usable.where(F.pmod("key", F.lit(1 << 30)) <= int(share * (1 << 30)))
    found = sampled.distinct().orderBy("key", "label").limit(rows).collect()
    picked, left = [], chars
    for row in found:
        if row.size <= left:
            picked.append(row)
            left -= row.size
    if found and not picked:
        picked = [min(found, key=lambda row: row.size)]
    key = text_key(text_col)[0]
    chosen = texts.where(key.isin([row.key for row in picked])).select(key, F.col(text_col).alias("text")).dropDuplicates(["key"])
    whole = {row.key: row.text for row in chosen.collect()}
    return [Row(text=whole[row.key], label=row.label) for row in picked]
