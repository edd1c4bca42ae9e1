"""Pack tokenised documents into training sequences, related documents together.

The whole table is first put in an order of content: a document's place is given by three of its
tokens, drawn by a weighted min-hash that favours rare ones. The more two documents have in common,
the more likely they share a place, wherever they were stored. The order is then read in shards. A
BM25 inverted index over a shard's tokens, weighted by the statistics of all documents, finds for the
document that opens a sequence the most similar unused ones, which fill the rest of it. The last of
them is cut where the sequence is full, and its rest opens the next sequence. So only the last
sequence of each task can have room left.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import id_and_text, pieces, read, stored
from liftlens.llm.words import read_tokenizer, worker_encoder

SEQUENCE = 2048
END_ID = 1
#: Bytes of text encoded at a time: the tables of words and tokens take many times as much.
ENCODED_BYTES = 2 << 20
#: A shard ends at this many documents or tokens.
SHARD_DOCUMENTS = 1_024
SHARD_TOKENS = 4 << 20
#: Tokens of a range of documents that one task packs, unless that makes more tasks than Spark's setting for
#: shuffles allows, and documents looked at for each bound between two ranges.
RANGE_TOKENS, BOUND_DOCUMENTS = 4 << 20, 100
#: The usual BM25 constants: saturation of repeated terms, and weight of the document length.
K1, B = 1.2, 0.75

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class TokenWeights:
    """BM25 weights of tokens, by the statistics of a whole table.

    ``frequency`` has the number of documents with each token, ``mean`` is the mean length of all
    ``total`` documents.
    """

    def __init__(self, frequency: np.ndarray, total: int, mean: float):
        self.idf = np.log1p((total - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
        self.total, self.mean = total, mean
        # a token of one document relates it to no other
        self.draw = (frequency > 1) / -np.log(np.random.default_rng(0).uniform(1e-9, 1 - 1e-9, len(frequency)))

    def of(self, terms: np.ndarray, count: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return self.idf[terms] * count * (K1 + 1) / (count + K1 * (1 - B + B * length / self.mean))

    def place(self, ids: np.ndarray) -> int:
        """Where a document stands in the order of content."""
        terms, count = np.unique(ids, return_counts=True)
        drawn = terms[np.argsort(-self.draw[terms] * self.of(terms, count, len(ids)) ** 2, kind="stable")[:3]]
        return sum((int(term) & 0xFFFFF) << shift for term, shift in zip(drawn, (40, 20, 0), strict=False))


class ShardIndex:
    """BM25 scores between the documents of one shard.

    Tokens of many documents are multiplied out for all pairs at once, the others have postings.
    """

    def __init__(self, documents: list[np.ndarray], weights: TokenWeights):
        found = [np.unique(ids, return_counts=True) for ids in documents]
        sizes = np.array([len(terms) for terms, _ in found])
        terms = np.concatenate([terms for terms, _ in found]).astype(np.int64)
        count = np.concatenate([n for _, n in found]).astype(np.float32)
        owner = np.repeat(np.arange(len(documents)), sizes)
        length = np.array([len(ids) for ids in documents], np.float32)
        weight = weights.of(terms, count, length[owner])
        frequent = np.bincount(terms) * 8 > len(documents)
        often = frequent[terms]
        table = np.zeros((len(documents), frequent.sum()), np.float32)
        table[owner[often], np.cumsum(frequent)[terms[often]] - 1] = weight[often]
        self.common = (table > 0).astype(np.float32) @ table.T
        self.terms = [terms[~frequent[terms]] for terms, _ in found]
        terms, owner, weight = terms[~often], owner[~often], weight[~often]
        order = np.argsort(terms, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(frequent)))])
        # in the types that bincount works with
        self.owner, self.weight = owner[order].astype(np.intp), weight[order].astype(np.float64)
        self.unused = np.ones(len(documents), bool)

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents, the most similar to ``seed`` first."""
        terms = self.terms[seed]
        scores = self.common[seed].astype(np.float64)
        if len(terms):
            runs = [slice(*run) for run in zip(self.first[terms].tolist(), self.first[terms + 1].tolist(), strict=True)]
            owner = np.concatenate([self.owner[run] for run in runs])
            weight = np.concatenate([self.weight[run] for run in runs])
            scores += np.bincount(owner, weight, len(self.unused))
        scores[~self.unused] = -1
        while (best := int(scores.argmax())) >= 0 and scores[best] >= 0:
            scores[best] = -1
            yield best


class Packer:
    """Fills sequences one after another and notes the pieces."""

    def __init__(self, first_sequence: int, size: int):
        self.sequence, self.size, self.used = first_sequence, size, 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> bool:
        """Append a document, cut at the ends of sequences; tell whether a new one was begun."""
        total, start, begun = len(ids) // 4, 0, self.used == 0
        while start < total:
            if self.used == self.size:
                self.sequence, self.used, begun = self.sequence + 1, 0, True
            length = min(total - start, self.size - self.used)
            checksum = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
            self.rows.append((doc_id, start, length, checksum, total, self.sequence, self.used))
            start, self.used = start + length, self.used + length
        return begun

    def add_shard(self, doc_ids: list[int], documents: list[bytes], weights: TokenWeights) -> None:
        index = ShardIndex([np.frombuffer(ids, "<u4") for ids in documents], weights)
        following: Iterator[int] = iter(())
        for first in range(len(documents)):
            if not index.unused[first]:
                continue
            current: int | None = first
            while current is not None:
                index.unused[current] = False
                if self.add(doc_ids[current], documents[current]):
                    following = index.neighbours(current)
                current = next((i for i in following if index.unused[i]), None)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * 7
        self.rows = []
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def token_weights(counted: DataFrame) -> TokenWeights:
    """Add up the counts that the tasks took while encoding."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(0, np.int64)
        for batch in batches:
            for part in batch.column("frequency").to_pylist():
                found = np.frombuffer(part, "<i8")
                frequency = np.pad(frequency, (0, max(0, len(found) - len(frequency))))
                frequency[: len(found)] += found
        terms = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(frequency[terms])], ["term", "n"])

    total, length = counted.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    rows = counted.select("frequency").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(max((row.term for row in rows), default=0) + 1, np.int64)
    frequency[[row.term for row in rows]] = [row.n for row in rows]
    return TokenWeights(frequency, total, length / max(total, 1))


def encoded(docs: DataFrame, definition: str) -> tuple[DataFrame, DataFrame]:
    """The token ids of each document, and what each task counted: its documents, their tokens, and in how
    many of them each token occurs. ``position`` tells equal rows apart.
    """
    names = ["doc_id", "ids", "documents", "tokens", "frequency"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        documents, tokens, frequency = 0, 0, np.zeros(1 << 16, np.int64)
        for batch in pieces(batches, size=ENCODED_BYTES):
            ids = encoder.encode_texts(batch.column("text"), END_ID)
            offsets = np.frombuffer(ids.buffers()[1], np.int64) // 4
            flat = np.frombuffer(ids.buffers()[2], "<u4")
            frequency = np.pad(frequency, (0, max(0, int(flat.max()) + 1 - len(frequency))))
            for start, end in pairwise(offsets.tolist()):
                frequency[np.unique(flat[start:end])] += 1
            documents, tokens = documents + len(ids), tokens + len(flat)
            rest = [pa.nulls(len(ids), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids.cast(pa.binary()), *rest], names)
        if documents:
            counts = pa.array([frequency.astype("<i8").tobytes()], pa.binary())
            row = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([documents]), pa.array([tokens]), counts]
            yield pa.RecordBatch.from_arrays(row, names)

    tokens = docs.mapInArrow(run, "doc_id long, ids binary, documents long, tokens long, frequency binary")
    found = stored(tokens.withColumn("position", F.monotonically_increasing_id()))
    return (
        found.where("ids is not null").select("doc_id", "ids", "position"),
        found.where("frequency is not null").select("documents", "tokens", "frequency"),
    )


def in_order_of_content(tokens: DataFrame, weights: TokenWeights) -> DataFrame:
    """Related documents close together, in ranges that also divide a large group of equal ones.

    The ranges are bounded by the places of some documents, as in any range partitioning. Looking up
    those first spares the pass over all documents that Spark would make to find the bounds.
    """
    most = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(1, min(most, math.ceil(weights.mean * weights.total / RANGE_TOKENS)))
    share = min(1.0, ranges * BOUND_DOCUMENTS / max(weights.total, 1))

    def places(batch: pa.RecordBatch) -> list[int]:
        return [weights.place(np.frombuffer(ids, "<u4")) for ids in batch.column("ids").to_pylist()]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "ids"):
            yield pa.RecordBatch.from_arrays([pa.array(places(batch), pa.int64()), batch.column("position")], ["place", "position"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_encoder.cache_clear()  # all texts are encoded, and its words take as much room as the batches
        for batch in pieces(batches, "ids"):
            found = places(batch)
            ranges = [bisect_right(bounds, at) for at in zip(found, batch.column("position").to_pylist(), strict=True)]
            arrays = [*batch.columns, pa.array(found, pa.int64()), pa.array(ranges, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, "place", "range"])

    drawn = F.pmod(F.xxhash64("position"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    some = tokens.where(drawn).select("ids", "position").mapInArrow(look_up, "place long, position long")
    some = sorted(tuple(row) for row in some.collect()) if ranges > 1 else []
    bounds = [some[len(some) * i // ranges] for i in range(1, ranges)] if some else []
    placed = tokens.mapInArrow(run, "doc_id long, ids binary, position long, place long, range int")
    return placed.repartitionById(ranges, "range").sortWithinPartitions("place", "position")


def pack(
    docs: DataFrame,
    size: int = SEQUENCE,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``size`` tokens.

    Every document ends with token 1, so null and empty texts are packed as that token alone.
    Repeated rows are packed once each; other columns are ignored.
    """
    tokens, counted = encoded(id_and_text(docs, id_col, text_col), read_tokenizer(tokenizer_dir))
    weights = token_weights(counted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, size)
        doc_ids: list[int] = []
        documents: list[bytes] = []
        held = 0
        for batch in pieces(batches, "ids"):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                doc_ids.append(doc_id)
                documents.append(ids)
                held += len(ids) // 4
                if len(documents) == SHARD_DOCUMENTS or held >= SHARD_TOKENS:
                    packer.add_shard(doc_ids, documents, weights)
                    doc_ids, documents, held = [], [], 0
                    yield packer.take()
        if documents:
            packer.add_shard(doc_ids, documents, weights)
            yield packer.take()

    # written once, as the bounds of the ranges can differ between two runs of the plan
    return stored(in_order_of_content(tokens, weights).select("doc_id", "ids").mapInArrow(run, SCHEMA))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens."""
    return pack(read(spark, data_dir, "documents"))
