"""Language-model score of texts: words over a lattice of subword pieces.

The pieces are those of a public vocabulary. Their probabilities come from the distinct words of the
training texts, each counted once, because pieces have to explain words that are new or rare.
A word's piece likelihood is the sum over all ways to cut it into pieces, from a forward recursion
in log space. It smooths the word counts of the training texts: with ``c`` the count of a word,
``N`` all tokens, ``V`` the distinct ones and ``L`` the piece likelihood, a word has probability
``(c + V * L) / (N + V)``.

Frequent words are scored from a broadcast table of bounded size. All others meet their counts in a
join on the word.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import id_and_text, pieces, read, stored
from liftlens.llm.language import held_out

VOCABULARY = "piece_bpe_32k.model"
#: Words whose counts are broadcast.
TABLE_WORDS = 150_000
#: Different words that a task counts before it hands them on.
CACHE_WORDS = 400_000
#: Bytes of words whose pieces are looked up at a time.
LATTICE_BYTES = 64 << 10


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def take() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )
            counts.clear()
            return found

        for batch in pieces(batches):
            for text in batch.column("text").to_pylist():
                counts.update(split_words(text))
            if len(counts) > CACHE_WORDS:
                yield take()
        yield take()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pieces(words: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often the vocabulary's own segmentation uses each piece, over the distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=vocabulary)
        total = np.zeros(model.get_piece_size())
        for batch in batches:
            found = model.encode([word.decode() for word in batch.column("word").to_pylist()], num_threads=1)
            total += np.bincount(np.array([i for ids in found for i in ids], np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.float64())], ["piece", "n"])

    from sentencepiece import SentencePieceProcessor

    counts = np.zeros(SentencePieceProcessor(model_proto=vocabulary).get_piece_size())
    for row in words.select("word").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row.piece] = row.n
    return counts


class Lattice:
    """Piece likelihoods of words, summed over all ways to cut each word."""

    def __init__(self, vocabulary: bytes, counts: np.ndarray, texts: int):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=vocabulary)
        counts = counts + 1.0  # every piece keeps some probability
        counts[model.eos_id()] += texts
        logs = np.log(counts / counts.sum())
        self.end = float(logs[model.eos_id()])
        self.bytes = logs[[model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]]
        special = (model.is_control, model.is_byte, model.is_unknown)
        pieces = {model.id_to_piece(i): logs[i] for i in range(len(logs)) if not any(test(i) for test in special)}
        pieces = {piece: log for piece, log in pieces.items() if "\n" not in piece}
        self.longest = max(map(len, pieces))
        # the pieces as a tree, whose edges are sorted by the node they leave and their character
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = sorted((nodes[path[:-1]] << 21 | ord(path[-1]), node) for path, node in nodes.items() if path)
        self.edges, self.targets = np.array([*edges, (1 << 62, 0)]).T.copy()
        self.logs = np.array([pieces.get(path, -np.inf) for path in nodes])

    def likelihoods(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's likelihood; equal words are worked out once."""
        coded = pa.array(words, pa.binary()).dictionary_encode()
        different = coded.dictionary.to_pylist()
        order = sorted(range(len(different)), key=lambda i: -len(different[i]))
        found, start = np.zeros(len(different)), 0
        while start < len(order):  # words of similar length together, of a bounded size unless one is longer
            some = order[start : start + max(1, LATTICE_BYTES // (len(different[order[start]]) + 4))]
            found[some] = self._forward([different[i] for i in some])
            start += len(some)
        return found[coded.indices.to_numpy()]

    def _forward(self, words: list[bytes]) -> np.ndarray:
        mark = "▁".encode()
        text = mark + (b"\n" + mark).join(words) + b"\n"
        data = np.frombuffer(text, np.uint8)
        spelled = np.add.reduceat(self.bytes[data], np.flatnonzero(data & 0xC0 != 0x80))
        codes = np.frombuffer(text.decode().encode("utf-32-le"), "<u4").astype(np.int64)
        ends = np.flatnonzero(codes == ord("\n"))
        firsts = np.concatenate([[0], ends[:-1] + 1])
        # last[i, k]: the piece of k + 1 characters that ends before character i
        last = np.full((len(codes), self.longest), -np.inf)
        start = at = np.flatnonzero(codes != ord("\n"))
        node = np.zeros(len(start), np.int64)
        for size in range(self.longest):
            step = node << 21 | codes[at]
            edge = np.searchsorted(self.edges, step)
            hit = np.flatnonzero(self.edges[edge] == step)
            start, at, node = start[hit], at[hit] + 1, self.targets[edge[hit]]
            last[at, size] = self.logs[node]
        last[1:, 0] = np.logaddexp(last[1:, 0], spelled[:-1])  # any character can be spelled in bytes
        # forward recursion, one more character of all words at a time
        sizes = ends - firsts
        order = np.argsort(-sizes, kind="stable")
        firsts, longer = firsts[order], np.searchsorted(-sizes[order], -np.arange(sizes.max() + 1), "right")
        total = np.zeros(len(codes))
        for size in range(1, len(longer)):
            here = firsts[: longer[size]] + size
            back = min(size, self.longest)
            ways = total[here[:, None] - np.arange(1, back + 1)] + last[here, :back]
            top = ways.max(axis=1)
            total[here] = top + np.log(np.exp(ways - top[:, None]).sum(axis=1))
        return total[ends]


def frequent_words(counts: DataFrame) -> list[Row]:
    """The words of the highest counts, ``TABLE_WORDS`` at most. A histogram of counts gives the lowest one."""
    step = F.floor(F.log2("n") * 8)
    least, left = None, TABLE_WORDS
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row.step
    return [] if least is None else counts.where(step >= least).collect()


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    vocabulary_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Log10 probability of every whole text under a model of the ``training`` texts.

    Tokens are the words and one end per text. Returns ``doc_id, n_tokens, n_known`` (tokens that
    the training texts hold), ``train_tokens``, ``base_score`` (word counts plus one) and ``score``
    (the model above). Null and empty texts consist of their end. Repeated rows give repeated
    results; other columns are ignored. Training texts may be missing altogether.
    """
    with open(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    learned = id_and_text(training, id_col, text_col)
    counts = stored(count_words(learned))
    ends = learned.count()
    size = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n, distinct = size[1] + ends, size[0] + (ends > 0)
    piece_counts, ln10 = count_pieces(counts, vocabulary), math.log(10)
    lattice, smooth = Lattice(vocabulary, piece_counts, ends), max(distinct, 1)

    def logs(count: int, likelihood: float) -> tuple[float, float]:
        """Base and model log10 probability of a token."""
        if count == 0:
            model = math.log(smooth) + likelihood
        else:
            model = math.log(count + smooth * math.exp(likelihood))
        return math.log10((count + 1) / (n + distinct + 1)), (model - math.log(n + smooth)) / ln10

    frequent = frequent_words(counts)
    found = lattice.likelihoods([bytes(row.word) for row in frequent]).tolist()
    table = {bytes(row.word): logs(row.n, value) for row, value in zip(frequent, found, strict=True)}
    shared = docs.sparkSession.sparkContext.broadcast((table, lattice))
    end_logs = logs(ends, lattice.end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lattice = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in pieces(batches):
            rows: list[int] = []
            words: list[bytes] = []
            numbers: list[int] = []
            totals = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = split_words(text)
                known = [table[word] for word in found if word in table]
                rare = Counter([word for word in found if word not in table])
                rows += [row] * len(rare)
                words += rare.keys()
                numbers += rare.values()
                base, score = (sum(x) for x in zip(end_logs, *known, strict=True))
                totals.append((row, doc_id, len(found) + 1, len(known) + (ends > 0), base, score))
                row += 1
            none, empty = pa.nulls, len(rows)
            row_ids, doc_ids, tokens, known, bases, scores = zip(*totals, strict=True)
            # a text's own row has a key that no word equals, as words hold no space
            keys = words + [b" %d" % r for r in row_ids]
            arrays = [
                pa.array(rows + list(row_ids), pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(numbers + [0] * len(totals), pa.int64()),
                pa.array(np.append(lattice.likelihoods(words), np.zeros(len(totals)))),
                *(
                    pa.concat_arrays([none(empty, kind), pa.array(column, kind)])
                    for column, kind in (
                        (doc_ids, pa.int64()), (tokens, pa.int64()), (known, pa.int64()), (bases, pa.float64()), (scores, pa.float64())
                    )
                ),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "word", "m", "likelihood", "doc_id", "n_tokens", "known", "base", "model"])

    parts = id_and_text(docs, id_col, text_col).mapInArrow(
        run,
        "row long, word binary, m long, likelihood double, doc_id long, n_tokens long, known long, base double, model double",
    )
    count, likelihood = F.coalesce(F.col("n"), F.lit(0)), F.col("likelihood")
    log_base = F.log10((count + 1) / F.lit(float(n + distinct + 1)))
    log_model = F.when(count == 0, math.log(smooth) + likelihood).otherwise(F.log(count + smooth * F.exp(likelihood)))
    log_model = (log_model - math.log(n + smooth)) / ln10
    zero = F.lit(0)
    return (
        parts.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("known", zero) + F.when(count > 0, F.col("m")).otherwise(0)).alias("n_known"),
            F.sum(F.coalesce("base", zero) + F.col("m") * log_base).alias("base_score"),
            F.sum(F.coalesce("model", zero) + F.col("m") * log_model).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs, held = read(spark, data_dir, "documents"), held_out(folds=7, fold=2)
    return score_texts(docs, docs.where(~held)).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
