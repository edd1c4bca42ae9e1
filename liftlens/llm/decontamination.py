"""Find benchmark items in documents, with DataFrame functions only.

1. Texts become shingles of five words. A shingle that a document shares with an item of ``n``
   words places a window of ``n`` words over the document, lined up with the item. A window that
   shares no shingle with an item cannot be similar to it, so these windows are all that matter.
2. Each window and each item gets a 64-bit SimHash of its shingles. The bits are cut into one block
   more than the search radius. Two fingerprints within the radius agree in a whole block, so an
   equality join on the blocks finds them all.
3. The surviving pairs are compared exactly: shingles weighted by their count, common weight over
   total weight.

At a similarity of 0.8 two fingerprints differ in 9.7 of 64 bits on average, with a standard
deviation of 2.9. The radius lies over three deviations above that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import id_and_text, read, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 19

#: A window of a text; ``version`` tells different texts with the same id apart.
WINDOW = ["doc_id", "version", "start", "words"]


def with_shingles(texts: DataFrame, sizes: Sequence[int] = (SHINGLE_WORDS,)) -> DataFrame:
    """Add ``words``, the number of words, and ``shingles``, the hashes of each five in a row.

    With more ``sizes``, ``shingles`` has an array for each of them instead.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")

    def hashes(w: Column, size: int) -> Column:
        ends = F.sequence(F.lit(size - 1), F.size(w) - 1)
        each = F.transform(ends, lambda i: F.xxhash64(*[F.get(w, i - k) for k in range(size)]))
        return F.when(F.size(w) >= size, each).otherwise(F.array().cast("array<bigint>"))

    def hashed(w: Column) -> Column:
        found = [hashes(w, size) for size in sizes]
        return F.struct(F.size(w).alias("words"), (found[0] if len(found) == 1 else F.array(*found)).alias("shingles"))

    # the words are a lambda's argument, so that no rewrite of the plan splits the text once per shingle
    found = texts.withColumn("found", F.get(F.transform(F.array(words), hashed), F.lit(0)))
    return found.select(*[c for c in texts.columns if c != "text"], "found.words", "found.shingles")


def fingerprint(keys: list[str], counted: DataFrame) -> DataFrame:
    """SimHash per key of shingles ``h`` that count ``n`` times; ``total`` is the sum of counts.

    A sum holds two counters, for bit ``k`` and bit ``k + 32`` of the hashes.
    """
    lanes = F.lit(0x0000000100000001)
    sums = [F.sum(F.col("n") * F.shiftrightunsigned("h", k).bitwiseAND(lanes)).alias(f"s{k}") for k in range(32)]
    summed = counted.groupBy(*keys).agg(F.sum("n").alias("total"), *sums)
    bits = F.lit(0).cast("long")
    for k in range(32):
        for at, ones in ((k, F.col(f"s{k}").bitwiseAND(0xFFFFFFFF)), (k + 32, F.shiftrightunsigned(f"s{k}", 32))):
            bits = bits.bitwiseOR(F.shiftleft((ones * 2 > F.col("total")).cast("long"), at))
    return summed.select(*keys, "total", bits.alias("print"))


def blocks(bits: Column, radius: int = RADIUS) -> Column:
    """The fingerprint cut into ``radius + 1`` blocks, each as (number, value)."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("block"), F.shiftrightunsigned(bits, low).bitwiseAND((1 << (high - low)) - 1).alias("value")
            )
            for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True))
        ]
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items that occur in documents with a similarity of 0.8 or more.

    One row per document and item: ``doc_id, item_id, similarity``, and the most similar window as
    ``start`` (words before it) and ``words``. Case and punctuation do not matter. An item of fewer than
    five words counts as one shingle, so all its words have to occur in a row. Texts and items that are
    null or without words match nothing. Repeated rows count once; other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    items = stored(
        benchmark.select(F.col(item_col).alias("item_id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )
    counted = with_shingles(items)
    # a shorter item is one shingle of its own size, of which there are at most four
    short = sorted(row.words for row in counted.where(F.col("words").between(1, SHINGLE_WORDS - 1)).select("words").distinct().collect())
    sizes = [SHINGLE_WORDS, *short]

    def own(shingles: str) -> Column:
        """The shingles of the size that a window of ``words`` words is made of."""
        if not short:
            return F.col(shingles)
        place = F.coalesce(F.array_position(F.lit(short), F.col("words").cast("int")), F.lit(0))
        return F.get(shingles, place.cast("int"))

    item_shingles = stored(
        with_shingles(items, sizes).select("item_id", "item", "words", F.posexplode_outer(own("shingles")).alias("at", "h"))
    )

    # windows of an item's size, wherever a document shares a shingle with it
    places = item_shingles.where("h is not null").select("h", "item", F.col("words").alias("size"), "at")
    size, start = F.col("size"), F.col("p") - F.col("at")
    shingled = with_shingles(texts, sizes)
    if short:
        shingled = shingled.withColumn("shingles", F.explode("shingles"))
    anchored = stored(
        shingled.select("doc_id", "version", "words", F.posexplode("shingles").alias("p", "h"))
        .join(places, "h")
        .select("doc_id", "version", F.greatest(F.lit(0), F.least(start, F.col("words") - size)).alias("start"), size.alias("words"), "item")
        .distinct()
    )
    windows = stored(anchored.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "words")).alias("windows")))
    last = F.least(F.lit(SHINGLE_WORDS), F.col("words")) - 1
    inside = F.slice(own("shingles"), F.col("start") + 1, F.greatest(F.col("words") - last, F.lit(1)))
    counted = stored(
        with_shingles(texts.join(windows, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]), sizes)
        .select("doc_id", "version", "shingles", F.inline("windows"))
        .select(*WINDOW, F.explode_outer(inside).alias("h"))
        .groupBy(*WINDOW, "h")
        .agg(F.count("*").alias("n"))
    )
    item_counts = item_shingles.groupBy("item_id", "item", "words", "h").agg(F.count("*").alias("n"))

    # a window is compared with the items that it was lined up with, and only if their prints share a block
    window_prints = anchored.join(fingerprint(WINDOW, counted), WINDOW)
    item_prints = fingerprint(["item_id", "item"], item_counts).withColumnsRenamed({"total": "item_total", "print": "item_print"})
    near = (
        window_prints.select("*", F.inline(blocks(F.col("print"))))
        .join(item_prints.select("*", F.inline(blocks(F.col("item_print")))), ["item", "block", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select(*WINDOW, "item_id", "item", (F.col("total") + F.col("item_total")).alias("both"))
        .distinct()
    )
    common = (
        near.join(counted, WINDOW)
        .join(item_counts.select("item", "h", F.col("n").alias("m")), ["item", "h"])
        .groupBy(*WINDOW, "item_id", "item", "both")
        .agg(F.sum(F.least("n", "m")).alias("common"))
    )
    similarity = F.col("common") / (F.col("both") - F.col("common"))
    best = F.max(F.struct("similarity", -F.col("start"), "words")).alias("best")
    return (
        common.withColumn("similarity", similarity)
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("start"), "best.words")
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
