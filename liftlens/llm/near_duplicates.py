"""Near-duplicate documents by MinHash, with odd sketches between the bands and the exact check.

1. Documents become sets of word shingles. Equal sets are one class, stood for by its smallest id.
2. The first 160 of 640 MinHash samples make 32 bands of five. Two sets with a similarity of 0.8 share no band with a
   probability of 3 in a million.
3. All samples are folded into an odd sketch: a bitmap in which each sample flips one bit. The
   bits in which two sketches differ estimate a high similarity closely, so most chance meetings
   end here.
4. A second bitmap has one flip for each shingle of the whole set. Two sets differ in at least as
   many shingles as their bitmaps do in bits, so it refutes pairs just below the wanted similarity
   without an error.
5. What remains is confirmed on the full sets.

A bucket of a band is not expanded into all pairs. First all its sets are compared with one of
them. Sets that are linked by then need no more comparing among themselves: only pairs from
different components that share a bucket follow, and they complete the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import id_and_text, pieces, read, stored
from liftlens.llm.components import components

#: Two sets are linked when ``100 * common >= PERCENT * union``.
PERCENT = 80
BANDS, ROWS = 32, 5
SAMPLES, SKETCH_BITS = 640, 2048
#: Estimates this far below the wanted similarity still pass: four standard deviations.
MARGIN = 0.08

_FACTORS = np.random.default_rng(7).integers(1 << 62, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of each ``size`` words in a row; fewer words make one shingle."""
    from xxhash import xxh3_64_intdigest

    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + hashes[i : len(words) - size + 1 + i] + _STEP)
    return np.unique(total)


def samples(grams: np.ndarray) -> np.ndarray:
    """MinHash samples of a set."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 256):
        lowest = np.minimum(lowest, (_FACTORS[:, None] * grams[start : start + 256]).min(1))
    return lowest


def parity(values: np.ndarray) -> np.ndarray:
    """A bitmap in which each value flips one bit."""
    flips = np.bincount((values % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(bool)).view(np.int64)


def signatures(texts: DataFrame, size: int) -> DataFrame:
    """Size and fingerprint of each document's shingle set, its band keys and its two bitmaps."""
    from xxhash import xxh3_128_digest

    places = np.arange(SAMPLES, dtype=np.uint64) * _STEP

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, prints, bands, sketches, parities = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                grams = shingles(text, size)
                lowest = mixed(samples(grams) + places)
                sizes.append(len(grams))
                prints.append(xxh3_128_digest(grams.tobytes()))
                bands.append(mixed(lowest[: BANDS * ROWS].reshape(BANDS, ROWS).cumsum(1)[:, -1]).view(np.int64))
                sketches.append(parity(lowest))
                parities.append(parity(grams))
            columns = [
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                pa.array(parities, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "print", "bands", "sketch", "parity"])

    return texts.mapInArrow(
        run, "doc_id long, size long, print binary, bands array<long>, sketch array<long>, parity array<long>"
    )


def differing_bits(bitmap: str) -> Column:
    """In how many bits a bitmap of ``a`` and ``b`` differs."""
    # a sum written out over all words would make one method too long for the JVM to compile
    counts = F.zip_with(f"a.{bitmap}", f"b.{bitmap}", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(counts, F.lit(0), lambda total, count: total + count)


def alike(percent: int) -> Column:
    """Whether the sizes and bitmaps of ``a`` and ``b`` allow the wanted similarity."""
    differing = 2 * SAMPLES * (1 - percent / 100 + MARGIN)
    most = SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS))
    sizes = 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    # similar sets differ in at most this part of their shingles
    few = (100 + percent) * differing_bits("parity") <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    return sizes & few & (differing_bits("sketch") <= int(most))


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    pairs = stored(pairs)
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            grams = [shingles(text, size).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(grams, pa.binary())], ["id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("first"), batch.column("second"), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                common = len(one) + len(other) - len(np.union1d(one, other))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(sets, "id long, grams binary").dropDuplicates(["id"]))
    joined = pairs.join(full.select(F.col("id").alias("a"), F.col("grams").alias("first")), "a").join(
        full.select(F.col("id").alias("b"), F.col("grams").alias("second")), "b"
    )
    return stored(joined.select("a", "b", "first", "second").mapInArrow(compare, "a long, b long"))


def find_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id that links lead to) and ``kept``,
    true for that document alone. Case of A-Z and white space do not matter. Null texts and ones
    without words are linked with nothing. Repeated rows give repeated results; other columns are
    ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    signed = stored(signatures(texts, words))
    filled = signed.where("size > 0")
    classes = filled.groupBy("print").agg(F.min("doc_id").alias("first"))
    labelled = stored(signed.select("doc_id", "size", "print").join(classes, "print", "left"))
    sets = stored(
        filled.join(classes.select(F.col("first").alias("doc_id"), "print"), ["doc_id", "print"])
        .select(F.col("doc_id").alias("id"), "size", "bands", "sketch", "parity")
        .dropDuplicates(["id"])
    )
    buckets = sets.select("id", F.explode("bands").alias("bucket"))
    sketches = sets.select("id", "size", "sketch", "parity", "bands")

    # every set of a bucket against one of them
    hubs = buckets.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("id", "bucket").alias("order"), "id")).alias("hub"), F.count("*").alias("n")
    )
    spokes = (
        buckets.join(hubs.where("n > 1"), "bucket")
        .where(F.col("id") != F.col("hub.id"))
        .select(F.least("id", "hub.id").alias("x"), F.greatest("id", "hub.id").alias("y"))
        .distinct()
    )
    tried = stored(
        spokes.join(sketches.alias("a"), F.col("x") == F.col("a.id"))
        .join(sketches.alias("b"), F.col("y") == F.col("b.id"))
        .where(alike(percent))
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    linked = components(confirmed(tried, texts, words, percent))

    # pairs from different components that share a bucket; sets of its largest component need no
    # comparing with each other, so one side of each pair is from another component
    placed = buckets.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_buckets = (
        placed.groupBy("bucket", "component").count()
        .groupBy("bucket").agg(F.max(F.struct("count", "component")).getField("component").alias("largest"), F.count("*").alias("n"))
        .where("n > 1")
    )
    placed = stored(placed.join(open_buckets.drop("n"), "bucket").join(sketches, "id"))
    across = (
        placed.where("component <> largest").alias("a")
        .join(
            placed.alias("b"),
            (F.col("a.bucket") == F.col("b.bucket"))
            & (F.col("a.component") != F.col("b.component"))
            & ((F.col("b.component") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id")))
            & alike(percent)
            # a pair that shares several buckets is made in one of them
            & (F.col("a.bucket") == F.array_min(F.array_intersect("a.bands", "b.bands"))),
        )
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    links = confirmed(across, texts, words, percent).unionByName(linked.toDF("a", "b"))
    groups = components(links).select(F.col("id").alias("first"), "component")
    component = F.coalesce("component", "first", "doc_id")
    return labelled.join(groups, "first", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return find_near_duplicates(read(spark, data_dir, "documents"), words=2)
