"""Remove passages that occur more than once anywhere in a corpus, exactly to the byte.

The method is prefix doubling, as for a suffix array: the name of a longer string is made from the
names of two shorter ones, at growing offsets, and what is unique drops out on the way to the wanted
length. Names are 64-bit hashes, so no global sort has to number them. To compare few positions, the
windows of the wanted length are taken in groups of neighbours:

1. The anchor of a window is the smallest name of a string of a quarter of its length inside it.
   Equal windows have equal anchors at the same place. Windows with the same anchor form a stretch.
2. A stretch is cut into steps of 16 windows, counted from the anchor. All windows of a step share a
   core, nearly as long as they are.
3. Last come single windows.

In each round, a group whose core (or anchor) occurs only once is unique. A group that occurs again
as a whole is repeated. Only the others, with the same core in different surroundings, go on to the
next round, and equal ones are represented once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import id_and_text, pieces, read, stored

LENGTH = 400
#: Window starts handled at a time in a long text.
SEGMENT = 1 << 19
#: Windows in a step of a stretch.
STEP = 16
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the string of ``length`` bytes at every position, by prefix doubling."""
    found, size = (data.astype(np.uint64) + np.uint64(1)) * _B, 1
    while size < length:
        step = min(size, length - size)
        found = found[:-step] * _A + found[step:]
        found ^= found >> np.uint64(29)
        found *= _B
        found ^= found >> np.uint64(32)
        size += step
    return found


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: first and last start, the anchor's place and name."""
    gram = length // 4
    own = names(data, gram)
    # positions in the low bits let the leftmost of equal names win
    keys = (own & ~np.uint64((1 << 20) - 1)) | np.arange(len(own), dtype=np.uint64)
    width = length - gram + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    grid = padded.reshape(-1, width)
    before = np.minimum.accumulate(grid, 1).reshape(-1)
    after = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].reshape(-1)
    starts = len(data) - length + 1
    lowest = np.minimum(after[:starts], before[width - 1 : width - 1 + starts])
    first = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    last = np.concatenate([first[1:] - 1, [starts - 1]])
    at = (lowest[first] & np.uint64((1 << 20) - 1)).astype(np.int64)
    return first, last, at, own[at]


def _columns(names_: list[str], parts: list[tuple]) -> pa.RecordBatch:
    arrays = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(names_)
    return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64, copy=False)) for a in arrays], names_)


def stretches(texts: DataFrame, length: int) -> DataFrame:
    """All stretches of the corpus: ``core`` names the anchor, ``whole`` all bytes of the windows."""
    from xxhash import xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            parts = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = text.encode()
                for begin in range(0, len(data) - length + 1, SEGMENT):
                    segment = data[begin : begin + SEGMENT + length - 1]
                    first, last, at, anchor = anchors(np.frombuffer(segment, np.uint8), length)
                    bounds = zip(first.tolist(), (last + length).tolist(), strict=True)
                    whole = np.array([xxh3_64_intdigest(segment[a:b]) for a, b in bounds], np.uint64)
                    places = (begin + x for x in (first, last, at))
                    parts.append((np.full(len(first), row), *places, anchor.view(np.int64), whole.view(np.int64)))
            yield _columns(["row", "first", "last", "at", "core", "whole"], parts)

    return texts.select("row", "text").mapInArrow(
        run, "row long, first long, last long, at long, core long, whole long"
    )


def surroundings(texts: DataFrame, length: int) -> DataFrame:
    """The bytes around each of the ``stretches`` listed with a text, from ``begin`` in the text.

    They hold all steps that touch the stretch, as far as the text goes. ``phase`` is where the
    first step would begin, which may lie before the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            columns = (batch.column(c).to_pylist() for c in ("row", "text", "stretches"))
            for row, text, listed in zip(*columns, strict=True):
                data = text.encode()
                for stretch in listed:
                    phase = stretch["first"] - (stretch["first"] - stretch["at"]) % STEP
                    steps = (stretch["last"] - phase) // STEP + 1
                    begin = max(phase, 0)
                    out.append((row, stretch["at"], begin, phase - begin, data[begin : phase + steps * STEP - 1 + length]))
            arrays = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "at", "begin", "phase", "data"])

    return texts.select("row", "text", "stretches").mapInArrow(
        run, "row long, at long, begin long, phase long, data binary"
    )


def steps(around: DataFrame, length: int) -> DataFrame:
    """The steps of all stretches, with the names of their core and of all bytes of their windows."""
    from xxhash import xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, at, begin, phase, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for low in range(phase, len(data) - length + 1, STEP):
                    high = low + STEP - 1
                    first, last = max(low, 0), min(high, len(data) - length)
                    core = xxh3_64_intdigest(data[high : low + length])
                    places = (begin + first, begin + last, at, begin)
                    out.append((row, *places, core, xxh3_64_intdigest(data[first : last + length])))
            table = np.array(out, dtype=object).reshape(-1, 7).T
            parts = [(*(c.astype(np.int64) for c in table[:5]), *(c.astype(np.uint64).view(np.int64) for c in table[5:]))]
            yield _columns(["row", "first", "last", "at", "begin", "core", "whole"], parts)

    found = around.select("row", "at", "begin", "phase", "data").mapInArrow(
        run, "row long, first long, last long, at long, begin long, core long, whole long"
    )
    # neighbouring stretches can hold the same step
    return found.dropDuplicates(["row", "first", "last"])


def windows(around: DataFrame, length: int) -> DataFrame:
    """The names of the single windows of the ``steps`` listed with some bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, begin, data, listed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(data, np.uint8)
                for step in listed:
                    first, last = step["first"], step["last"]
                    name = names(data[first - begin : last - begin + length], length)
                    at = np.arange(first, last + 1)
                    parts.append((name.view(np.int64), np.full(len(at), row), at, np.full(len(at), first)))
            yield _columns(["name", "row", "at", "step"], parts)

    return around.select("row", "begin", "data", "steps").mapInArrow(run, "name long, row long, at long, step long")


def sorted_out(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of windows that occur again as a whole, and one of each kind that needs a closer look."""
    members = [c for c in groups.columns if c not in ("core", "whole")]
    kinds = stored(groups.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*members)).alias("one")))
    repeated = groups.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select(*members)
    varied = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return repeated, kinds.join(varied, "core").select("one.*")


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also starts elsewhere.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and ``kept``, the remaining UTF-8
    bytes. All copies of a string go, in the same text too, and overlaps count. Null texts count as
    empty; shorter texts stay whole. A repeated row is a copy like any other; other columns are
    ignored.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("row", F.xxhash64("doc_id", "text"))
    repeated, unclear = sorted_out(stored(stretches(texts, length)))
    listed = unclear.groupBy("row").agg(F.collect_list(F.struct("first", "last", "at")).alias("stretches"))
    around = stored(surroundings(texts.join(listed, "row"), length))

    repeated_steps, unclear = sorted_out(stored(steps(around, length)))
    listed = unclear.groupBy("row", "at", "begin").agg(F.collect_set(F.struct("first", "last")).alias("steps"))
    single = stored(windows(around.join(listed, ["row", "at", "begin"]), length).dropDuplicates(["row", "at"]))
    again = single.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    found = single.join(again, "name").groupBy("row", "step").agg(F.min("at").alias("first"), F.max("at").alias("last"))

    spans = (
        repeated.select("row", "first", "last")
        .unionByName(repeated_steps.select("row", "first", "last"))
        .unionByName(found.select("row", "first", "last"))
        .groupBy("row")
        .agg(F.collect_set(F.struct("first", (F.col("last") + length).alias("end"))).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out: list[tuple] = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))
            for doc_id, text, listed in zip(*columns, strict=True):
                data, kept, done, runs, removed = text.encode(), [], 0, 0, 0
                for first, end in sorted((span["first"], span["end"]) for span in listed or ()):
                    if first > done or not runs:
                        kept.append(data[done:first])
                        runs += 1
                        done = first
                    removed += max(0, end - done)
                    done = max(done, end)
                kept.append(data[done:])
                out.append((doc_id, len(data), removed, runs, b"".join(kept)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        texts.join(spans, "row", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 400 bytes takes from each document, with a checksum of the rest."""
    cleaned = remove_repeats(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
