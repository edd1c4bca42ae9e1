"""Source divergence audit: how far the word use of a corpus's sources lies apart, language by language.

Terms are runs of letters. A task counts them without making a Python object per term: the bytes of
a short term are packed into one or two 64-bit words, which are sorted digit by digit and counted in
runs. Longer terms are padded to a few fixed widths and sorted as bytes.

All arithmetic is exact, in integers. A term that occurs ``count`` times among the ``N`` terms of a
group, of which ``V`` are distinct, has the share ``1 + floor(SCALE * (count + 2) / (N + 2 * V))``.
Two shares ``p`` and ``q`` diverge by ``floor((p - q)^2 / (p + q))``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlens.llm.batches import byte_view, pieces, read, share_library, stored

SCALE = 1_000_000_000
#: Entries of a table of sources and terms that one task compares at a time.
TABLE_ENTRIES = 1 << 18

_CODES = np.arange(256)
#: Bytes of terms: A-Z, a-z and all bytes of other letters and signs outside ASCII.
LETTER = (_CODES >= 128) | (_CODES >= 65) & (_CODES <= 90) | (_CODES >= 97) & (_CODES <= 122)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: The bytes of a packed word that belong to a term with so many of them.
KEEP = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by several 64-bit keys, the least significant first."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if digit.any():  # numpy sorts 16-bit numbers by radix
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Terms by length: which they are, and sort keys that tell them apart, the least significant first.

    ``data`` goes on for 16 bytes after the last term.
    """
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    one = np.flatnonzero(sizes <= 8)
    yield one, [words[starts[one]] & KEEP[sizes[one]]]
    two = np.flatnonzero((sizes > 8) & (sizes <= 16))
    yield two, [words[starts[two]], words[starts[two] + 8] & KEEP[sizes[two] - 8]]
    width = 32
    while (long := sizes > width // 2).any():
        rows = np.flatnonzero(long & (sizes <= width))
        if len(rows):
            padded = np.zeros((len(rows), width), np.uint8)
            row, column = np.repeat(np.arange(len(rows)), sizes[rows]), inside(sizes[rows])
            padded[row, column] = data[starts[rows][row] + column]
            # no term holds a zero byte, so padding makes no two terms equal
            names = padded.view(f"S{width}")[:, 0]
            order = np.argsort(names, kind="stable")
            rank = np.zeros(len(rows), np.uint64)
            rank[order[1:]] = np.cumsum(names[order[1:]] != names[order[:-1]])
            yield rows, [rank]
        width *= 2


def inside(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of some runs of these sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def count_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Per group and term of some texts: group, term, occurrences and texts that hold it."""
    data, at = byte_view(texts)
    data = np.concatenate([LOWER[data], np.zeros(16, np.uint8)])
    letter = LETTER[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    filled = np.flatnonzero(at[1:] > at[:-1])
    first[at[filled]] = letter[at[filled]]  # terms end with their text
    last[at[filled + 1] - 1] = letter[at[filled + 1] - 1]
    starts = np.flatnonzero(first)
    sizes = np.flatnonzero(last) + 1 - starts
    owner = np.searchsorted(at, starts, "right") - 1
    group = groups[owner]
    found = []
    for rows, keys in packed(data, starts, sizes):
        if not len(rows):
            continue
        order = radix_order([group[rows].astype(np.uint64), *keys])
        rows = rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], 0) | (group[rows[1:]] != group[rows[:-1]])
        other_text = new.copy()
        other_text[1:] |= owner[rows[1:]] != owner[rows[:-1]]
        runs = np.flatnonzero(new)
        found.append((rows[runs], np.diff(runs, append=len(rows)), np.add.reduceat(other_text, runs, dtype=np.int64)))
    if not found:
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, counts, documents = (np.concatenate(column) for column in zip(*found, strict=True))
    size = sizes[rows]
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    letters = data[np.repeat(starts[rows], size) + inside(size)]
    terms = pa.Array.from_buffers(pa.string(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return group[rows], terms, counts, documents


def term_counts(texts: DataFrame) -> DataFrame:
    """``n`` occurrences of each term, and ``documents`` that hold it, per ``lang`` and ``source``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            names = [batch.column(name).dictionary_encode() for name in ("lang", "source")]
            lang, source = (column.indices.to_numpy().astype(np.int64) for column in names)
            size = len(names[1].dictionary)
            group, terms, counts, documents = count_terms(batch.column("text"), lang * size + source)
            yield pa.RecordBatch.from_arrays(
                [
                    names[0].dictionary.take(pa.array(group // size)), names[1].dictionary.take(pa.array(group % size)),
                    terms, pa.array(counts, pa.int64()), pa.array(documents, pa.int64()),
                ],
                ["lang", "source", "term", "n", "documents"],
            )

    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: Column | str, total: str, terms: str) -> Column:
    """A term's share of its group, in whole parts of ``SCALE``."""
    count = F.col(count) if isinstance(count, str) else count
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    whole = F.call_function("div", scaled, (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)"))
    return 1 + whole


def divergence(p: str, q: str) -> Column:
    difference = F.col(p) - F.col(q)
    return F.call_function("div", difference * difference, F.col(p) + F.col(q))


def compared(sources: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each two sources of one language, summed over some of its terms."""
    names = sources["source"].to_numpy()
    terms, column = np.unique(counts["term"].to_numpy(), return_inverse=True)
    table = np.repeat(sources["absent"].to_numpy(np.int64)[:, None], max(len(terms), 1), 1)[:, : len(terms)]
    table[pd.Index(names).get_indexer(counts["source"]), column] = counts["p"]
    sums = np.zeros((len(names), len(names)), np.int64)
    for i, own in enumerate(table):
        others = table[i + 1 :]
        sums[i, i + 1 :] = ((others - own) ** 2 // (others + own)).sum(1)
    sums += sums.T
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = sources["lang"].iloc[0] if len(sources) else ""
    return pd.DataFrame({"lang": lang, "source": names[one], "item": names[other], "value": sums[one, other]})


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """How the sources of each language differ in the terms they use.

    Only terms in at least ``min_documents`` documents of the language count. Returns ``lang, source,
    part, item, value, rank``. Part ``pair`` ranks all other sources of the language by their summed
    divergence from the source, which is 0 where no term is left. Part ``term`` ranks the ``top`` terms
    that the source uses more than its language does. Equal values are ranked by item.

    Null texts, languages and sources count as empty ones, and only A-Z are lower-cased. Each row
    counts as a document, also a repeated one. Other columns are ignored; an empty table gives no rows.
    """
    share_library(docs.sparkSession)
    texts = docs.select(*[
        F.coalesce(F.col(column), F.lit("")).alias(name)
        for name, column in (("lang", lang_col), ("source", source_col), ("text", text_col))
    ])
    counted = stored(term_counts(texts))
    kept = (
        counted.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
        .where(F.col("documents") >= min_documents)
        .select("lang", "term", "lang_n")
    )
    counts = stored(counted.drop("documents").join(kept, ["lang", "term"]))
    zero = F.lit(0).cast("long")
    of_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    sources = stored(
        texts.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
        .select("lang", "source", *[F.coalesce(name, zero).alias(name) for name in ("total", "lang_total", "terms")])
    )
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q")
    )

    top_terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence("p", "q").alias("value"))

    # tables of all sources by some of the terms, so that no task holds all terms of a language
    sizes = sources.groupBy("lang").agg(
        F.ceil((F.max("terms") * F.count("*") + 1) / F.lit(TABLE_ENTRIES)).alias("tables")
    )
    absent = F.when(F.col("terms") > 0, share(zero, "total", "terms")).otherwise(zero)
    left = sources.join(sizes, "lang").select(
        "lang", "source", absent.alias("absent"), F.explode(F.sequence(zero, F.col("tables") - 1)).alias("table")
    )
    right = shares.join(sizes, "lang").select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "tables").alias("table"))
    pairs = (
        left.groupBy("lang", "table").cogroup(right.groupBy("lang", "table"))
        .applyInPandas(compared, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(top_terms).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ, language by language."""
    return audit_sources(read(spark, data_dir, "documents"))
