"""Count the tokens of texts with a two-tier lookup and no shuffle of words.

Tier one is a broadcast table with the token counts of the corpus's most frequent words. Tier two
is a cache in each worker, which encodes the words that the table lacks. The table only saves time:
counts are those of the tokenizer whatever it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import id_and_text, map_texts, pieces, read
from liftlens.llm.words import WordEncoder, read_tokenizer, split_words, worker_encoder

#: Words in the broadcast table (a few MB), and the most that one task proposes for it.
TABLE_WORDS = 32_768
TASK_WORDS = 8_192
#: Words that a task counts at a time, and those it goes on with when there are more.
COUNTED_WORDS, KEPT_WORDS = 500_000, 125_000


class Lengths(dict):
    """The broadcast table, backed by the worker's encoder for the words it lacks."""

    encoder: WordEncoder

    def __missing__(self, word: str) -> int:
        return len(self.encoder[word]) // 4


def frequent_word_lengths(texts: DataFrame, definition: str, size: int = TABLE_WORDS) -> dict[str, int]:
    """Token counts of about the ``size`` most frequent words of all texts.

    Each task counts its own words in bounded memory and passes on only its most frequent ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in pieces(batches):
            for text in batch.column("text").to_pylist():
                counts.update(split_words(text))
            if len(counts) > COUNTED_WORDS:
                counts = Counter(dict(counts.most_common(KEPT_WORDS)))
        top = [(word, n) for word, n in counts.most_common(TASK_WORDS) if len(word) <= 64]
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in top], "n": [n for _, n in top]})

    summaries = texts.select("text").mapInArrow(count, "word string, n long")
    top = summaries.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    encoder = WordEncoder(definition)
    return {row.word: len(encoder[row.word]) // 4 for row in top.collect()}


def count_tokens(
    docs: DataFrame,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens exceed ``limit``.

    Null and empty texts have 0 of both. Repeated rows give repeated results; other columns are
    ignored.
    """
    texts, definition = id_and_text(docs, id_col, text_col), read_tokenizer(tokenizer_dir)
    table = docs.sparkSession.sparkContext.broadcast(frequent_word_lengths(texts, definition))

    def count(ids: list, texts: list[str]) -> dict:
        lengths = Lengths(table.value)
        lengths.encoder = worker_encoder(definition)
        tokens = [sum(map(lengths.__getitem__, split_words(text))) for text in texts]
        return {
            "doc_id": ids,
            "n_bytes": [len(text.encode()) for text in texts],
            "n_tokens": tokens,
            "over_limit": [n > limit for n in tokens],
        }

    return map_texts(texts, count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, against a context of 2048 tokens."""
    return count_tokens(read(spark, data_dir, "documents"))
