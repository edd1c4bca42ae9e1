"""Exact top-k inner-product search with a bit-sliced index.

Components are quantised to integers. The index keeps, for every dimension and every bit, a bitmap
over the rows of a block. A query adds the slices of all dimensions, weighted by its own components,
with bitmap full adders. The result is one bitmap per bit of the score. The best rows are picked
from the most significant of them downward; rows that still tie at the end are told apart by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlens.llm.batches import read, share_library, stored

#: Rows of a block of the index, and queries that visit a block together.
BLOCK_ROWS = 1 << 15
BLOCK_QUERIES = 256
SCALE = 256

BLOCK_SCHEMA = "block long, dims int, bits int, ids binary, lows binary, data binary"


def quantised(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``floor(256 * x)`` of every component; rows with a null or non-finite component are left out."""
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(value.isNotNull() & (F.size(value) > 0) & F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"),
    )


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of up to ``rows`` rows at a time, all of one length, smallest id first."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def joined(parts: list) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        order = np.argsort(ids, kind="stable")
        return ids[order], vectors[order]

    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            lists = part.column("vector")
            ids = part.column("vec_id").to_numpy()
            sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            ends = np.cumsum(sizes)
            for dims in np.unique(sizes):
                own = np.flatnonzero(sizes == dims)
                vectors = values[(ends[own] - dims)[:, None] + np.arange(dims)]
                parts = waiting.setdefault(int(dims), [])
                if sum(len(p[0]) for p in parts) + len(own) > rows:
                    yield joined(waiting.pop(int(dims)))
                    parts = waiting.setdefault(int(dims), [])
                parts.append((ids[own], vectors))
    for parts in waiting.values():
        yield joined(parts)


def _packed(batches: Iterator[pa.RecordBatch], rows: int, sliced: bool) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for number, (ids, vectors) in enumerate(_blocks(batches, rows)):
        lows, bits, data = vectors.min(0), 0, vectors
        if sliced:
            above = vectors - lows
            bits = max(1, int(above.max()).bit_length())
            padded = np.zeros((-(-len(ids) // 64) * 64, above.shape[1]), above.dtype)
            padded[: len(ids)] = above
            # one bitmap per dimension and bit
            data = np.stack([np.packbits((padded >> b & 1).astype(bool).T, axis=1, bitorder="little") for b in range(bits)], 1)
        row = [first + number, vectors.shape[1], bits, ids.tobytes(), lows.tobytes(), data.tobytes()]
        schema = pa.schema([("block", pa.int64()), ("dims", pa.int32()), ("bits", pa.int32())] + [(n, pa.binary()) for n in ("ids", "lows", "data")])
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)


def build_index(vectors: DataFrame) -> DataFrame:
    """Bit-sliced blocks of quantised vectors."""
    return vectors.mapInArrow(lambda batches: _packed(batches, BLOCK_ROWS, True), BLOCK_SCHEMA)


class SlicedBlock:
    def __init__(self, dims: int, bits: int, ids: bytes, lows: bytes, data: bytes):
        self.ids, self.lows = np.frombuffer(ids, np.int64), np.frombuffer(lows, np.int64)
        self.slices = np.frombuffer(data, np.uint64).reshape(dims, bits, -1)
        self.inverse = ~self.slices
        self.bits = bits
        rows = np.zeros(self.slices.shape[2] * 64, bool)
        rows[: len(self.ids)] = True
        self.rows = np.packbits(rows, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The bits of all rows' scores, least significant first, and a constant to add to them.

        A negative component multiplies the complement of the stored value, which keeps all terms
        positive: ``-q * u = q * (top - u) - q * top``.
        """
        columns: dict[int, list[np.ndarray]] = {}
        for dim, value in enumerate(query.tolist()):
            slices = (self.slices if value >= 0 else self.inverse)[dim]
            size, shift = abs(value), 0
            while size:
                if size & 1:
                    for bit in range(self.bits):
                        columns.setdefault(shift + bit, []).append(slices[bit])
                size, shift = size >> 1, shift + 1
        top = (1 << self.bits) - 1
        constant = int(query @ self.lows) + int(query[query < 0].sum()) * top
        result, place = [], 0
        while place <= max(columns, default=-1):
            column = np.array(columns.pop(place, [np.zeros_like(self.rows)]))
            carries = []
            while len(column) > 1:
                if len(column) == 2:
                    carries.append((column[0] & column[1])[None])
                    column = (column[0] ^ column[1])[None]
                    continue
                third = len(column) // 3
                a, b, c = column[:third], column[third : 2 * third], column[2 * third : 3 * third]
                either = a ^ b
                carries.append(a & b | either & c)
                column = np.concatenate([either ^ c, column[3 * third :]])
            if carries:
                columns.setdefault(place + 1, []).extend(np.concatenate(carries))
            result.append(column[0])
            place += 1
        return result, constant

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (id, score), without rows that have the query's own id."""
        bits, constant = self.scores(query)
        open_rows, sure = self.rows.copy(), np.zeros_like(self.rows)
        own = np.arange(np.searchsorted(self.ids, query_id), np.searchsorted(self.ids, query_id, "right"))
        for row in own.tolist():
            open_rows[row >> 6] &= ~np.uint64(1 << (row & 63))
        needed = k
        for bit in reversed(bits):
            high = open_rows & bit
            n = int(np.bitwise_count(high).sum())
            if n > needed:
                open_rows = high
            else:
                sure, needed, open_rows = sure | high, needed - n, open_rows & ~bit
        rows = np.concatenate([self._positions(sure), self._positions(open_rows)[:needed]])
        ones = ((np.stack(bits)[:, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64)
        totals = (constant + (ones << np.arange(len(bits))[:, None]).sum(0)).tolist()
        return list(zip(self.ids[rows].tolist(), totals, strict=True))

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each query.

    Ties go to the smaller id; a query never finds rows with its own id, nor vectors of another
    length. Null vectors and ones with a null or non-finite component take no part. Repeated rows
    are found repeatedly but asked once; other columns are ignored.
    """
    share_library(vectors.sparkSession)
    index = stored(build_index(quantised(vectors, id_col, vector_col)))
    # a repeated query is asked once; of different vectors with one id, the smallest counts
    different = quantised(queries, id_col, vector_col).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = stored(
        different.mapInArrow(
            lambda batches: _packed(batches, BLOCK_QUERIES, False), BLOCK_SCHEMA
        )
    ).select(F.col("block").alias("group"), "dims", F.col("ids").alias("query_ids"), F.col("data").alias("queries"))
    # every block of queries meets every block of rows: one small number per block lists them
    blocks, groups = ([r[0] for r in df.select(c).collect()] for df, c in ((index, "block"), (asked, "group")))
    pairs = asked.withColumn("block", F.explode(F.lit(blocks).cast("array<long>"))).join(
        index.withColumn("group", F.explode(F.lit(groups).cast("array<long>"))), ["block", "group", "dims"]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                block = SlicedBlock(row["dims"], row["bits"], row["ids"], row["lows"], row["data"])
                ids = np.frombuffer(row["query_ids"], np.int64).tolist()
                asked = np.frombuffer(row["queries"], np.int64).reshape(len(ids), -1)
                found = [(q, *hit) for q, vector in zip(ids, asked, strict=True) for hit in block.best(q, vector, k)]
                columns = zip(*found, strict=True) if found else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    hits = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
