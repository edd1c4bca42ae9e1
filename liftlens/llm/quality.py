"""Quality classifier: a small convolutional network over the bytes of a text.

Every byte has a learned vector. Learned filters look at chunks of 16 bytes that start every 8
bytes, from the first byte to the last. The strongest response of each filter anywhere in the text,
and its mean response, feed one logistic output. The network is plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import byte_view, id_and_text, pieces, read, text_key, training_sample
from liftlens.llm.language import held_out

#: Labelled texts used for fitting, and their characters together, at most.
TRAINING_TEXTS = 4_000
TRAINING_CHARS = 80_000_000
WIDTH, STRIDE = 16, 8
VECTOR, FILTERS = 8, 24
#: Chunks multiplied at a time.
BLOCK = 1 << 15
EPOCHS = 12
THRESHOLD = 0.3


class ByteNetwork:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.p = {
            "bytes": rng.normal(0, 0.3, (257, VECTOR)),
            "filters": rng.normal(0, (WIDTH * VECTOR) ** -0.5, (WIDTH * VECTOR, FILTERS)),
            "bias": np.zeros(FILTERS),
            "out": rng.normal(0, 0.2, 2 * FILTERS),
            "shift": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    @staticmethod
    def chunks(text: np.ndarray) -> np.ndarray:
        """Overlapping chunks that cover the whole text; 256 stands for the space after its end."""
        n = max(0, -(-(len(text) - WIDTH) // STRIDE)) + 1
        padded = np.full((n - 1) * STRIDE + WIDTH, 256, np.int16)
        padded[: len(text)] = text
        return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[::STRIDE]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        x = self.p["bytes"][chunks].reshape(len(chunks), -1)
        return np.maximum(x @ self.p["filters"] + self.p["bias"], 0)

    def score(self, text: np.ndarray) -> float:
        """Probability that a text has label 1."""
        chunks, top, total = self.chunks(text), np.zeros(FILTERS, np.float32), np.zeros(FILTERS)
        for start in range(0, len(chunks), BLOCK):
            r = self.responses(chunks[start : start + BLOCK])
            top, total = np.maximum(top, r.max(0)), total + r.sum(0)
        z = np.concatenate([top, total / len(chunks)]) @ self.p["out"] + self.p["shift"][0]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray) -> ByteNetwork:
        """Adam on the class-balanced log loss, one text batch of 16 at a time."""
        rng = np.random.default_rng(1)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step, all_chunks = 0, [self.chunks(text) for text in texts]
        steps = max(EPOCHS * len(texts), 4_000) // 16
        while step < steps:
            order = rng.permutation(len(texts))
            for start in range(0, len(order), 16):
                step += 1
                rows = order[start : start + 16]
                gradient = self._gradient([all_chunks[i] for i in rows], labels[rows], weight[rows])
                rate = 0.01 * (1 - step / (steps + 300))
                for k, g in gradient.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    scale = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6
                    self.p[k] -= (max(rate, 0) * first[k] / (1 - 0.9**step) / scale).astype(np.float32)
        return self

    def _gradient(self, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> dict:
        chunks = np.concatenate(texts)
        sizes = np.array([len(x) for x in texts])
        starts = np.cumsum(sizes) - sizes
        blocks = [slice(start, start + BLOCK) for start in range(0, len(chunks), BLOCK)]
        r = np.concatenate([self.responses(chunks[block]) for block in blocks])
        top = np.maximum.reduceat(r, starts)
        pooled = np.concatenate([top, np.add.reduceat(r, starts) / sizes[:, None]], 1)
        z = np.clip(pooled @ self.p["out"] + self.p["shift"][0], -30, 30)
        dz = ((1 / (1 + np.exp(-z)) - labels) * weight / len(labels)).astype(np.float32)
        dpool = dz[:, None] * self.p["out"]
        owner = np.repeat(np.arange(len(texts)), sizes)
        dr = (dpool[:, FILTERS:] / sizes[:, None])[owner]
        for i, (start, size) in enumerate(zip(starts, sizes, strict=True)):
            dr[start + r[start : start + size].argmax(0), np.arange(FILTERS)] += dpool[i, :FILTERS]
        dr = (dr * (r > 0)).astype(np.float32)
        dbytes, dfilters = 0, 0
        for block in blocks:
            x = self.p["bytes"][chunks[block]].reshape(-1, WIDTH * VECTOR)
            dx = (dr[block] @ self.p["filters"].T).reshape(-1, VECTOR)
            flat = chunks[block].reshape(-1)
            dbytes = dbytes + np.stack([np.bincount(flat, dx[:, k], 257) for k in range(VECTOR)], 1)
            dfilters = dfilters + x.T @ dr[block]
        return {
            "bytes": dbytes, "filters": dfilters, "bias": dr.sum(0), "out": pooled.T @ dz, "shift": dz.sum(keepdims=True)
        }


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> ByteNetwork:
    """Fit on a bounded sample of the documents that have a text and, in ``labels``, a label of 0 or 1.

    Without any such document the network stays untrained.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    labelled = docs.select(id_col, *text_key(text_col)).join(known, id_col)
    rows = training_sample(labelled, docs, text_col, TRAINING_TEXTS, TRAINING_CHARS)
    network = ByteNetwork()
    if rows:
        texts = [np.frombuffer(row.text.encode(), np.uint8) for row in rows]
        network.fit(texts, np.array([row.label for row in rows], np.float32))
    return network


def score(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of good quality for every whole text; null texts count as empty ones.

    Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, at = byte_view(batch.column("text"))
            scores = [network.score(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held = held_out(folds=5, fold=0)
    return score(docs, fit(docs, labels.where(~held))).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
