"""Language identification with a string kernel.

A text is the set of its letter n-grams of one to three letters (a blended spectrum). The kernel of
two texts is the number of n-grams they share, divided by the geometric mean of their set sizes.
Some labelled texts serve as Nyström landmarks; one-versus-rest ridge regression on the kernel
values against them gives a score for each language. Scoring is two matrix products per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.batches import id_and_text, map_texts, read, text_key, training_sample

#: Labelled texts used for fitting, and their characters together, at most.
TRAINING_TEXTS = 4_000
TRAINING_CHARS = 80_000_000
LANDMARKS = 96
#: N-grams are told apart by a hash of this many values.
BUCKETS = 1 << 13
RIDGE = 1e-3
#: Texts multiplied at a time. While fitting they go in dozens, as the matrix product takes them, so that it
#: rounds as for all texts at once.
BLOCK, FITTED_BLOCK = 256, 384
UNDETERMINED = "und"


def presence(text: str) -> np.ndarray:
    """Which n-gram buckets a text fills; runs of other characters count as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (codes >= 97) & (codes <= 122) | (codes >= 0xAA) & (codes != 0xD7) & (codes != 0xF7)
    codes = np.where(letter, codes, 32)
    keep = np.ones(len(codes), bool)
    keep[1:] = letter[1:] | letter[:-1]
    codes = np.concatenate([np.array([32], np.uint32), codes[keep].astype(np.uint32), np.array([32], np.uint32)])
    found = np.zeros(BUCKETS, np.float32)
    grams = codes
    for n in (1, 2, 3):
        if n > 1:
            grams = grams[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :]
        found[(grams * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(19)] = 1
    return found


def spectra(texts: list[str]) -> np.ndarray:
    """Unit-length presence vectors, so that a product of two is their kernel value."""
    found = np.stack([presence(text) for text in texts])
    return found / np.sqrt(found.sum(1, keepdims=True))


class KernelClassifier:
    """One-versus-rest ridge regression over Nyström landmarks."""

    def __init__(self, texts: list[str], labels: list[str]):
        self.names = sorted(set(labels))
        rng = np.random.default_rng(0)
        where = [np.flatnonzero(np.array(labels) == name) for name in self.names]
        share = -(-LANDMARKS // len(self.names))
        chosen = np.concatenate([rng.permutation(rows)[:share] for rows in where])
        self.landmarks = spectra([texts[i] for i in chosen]).T.copy()
        # the spectra of all texts together would take many times the room of the texts
        kernel = np.concatenate(list(self.kernel(texts, FITTED_BLOCK))).astype(np.float64)
        targets = np.array(labels)[:, None] == np.array(self.names)
        weights = (len(labels) / (len(self.names) * targets.sum(0)))[targets.argmax(1)][:, None]
        among = (self.landmarks.T @ self.landmarks).astype(np.float64)
        left = kernel.T @ (weights * kernel) + RIDGE * len(labels) * (among + 1e-6 * np.eye(len(chosen)))
        self.weights = np.linalg.solve(left, kernel.T @ (weights * (2.0 * targets - 1))).astype(np.float32)

    def kernel(self, texts: list[str], block: int = BLOCK) -> Iterator[np.ndarray]:
        """The kernel values of the texts against all landmarks, block by block."""
        for start in range(0, len(texts), block):
            yield spectra(texts[start : start + block]) @ self.landmarks

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for kernel in self.kernel(texts):
            values = kernel @ self.weights
            best = values.argmax(1)
            odds = np.exp(4 * (values - values.max(1, keepdims=True)))
            names += [self.names[i] for i in best]
            scores += (1 / odds.sum(1)).tolist()
        return names, scores


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> KernelClassifier | None:
    """Fit on a bounded sample of the rows that have a text and a label; None if there are none."""
    lettered = labelled.where(F.col(text_col).rlike(r"\p{L}"))
    known = lettered.select(*text_key(text_col), F.col(label_col).alias("label"))
    rows = training_sample(known, lettered, text_col, TRAINING_TEXTS, TRAINING_CHARS)
    return KernelClassifier([r.text for r in rows], [r.label for r in rows]) if rows else None


def identify(
    docs: DataFrame, model: KernelClassifier | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text, with a score from 0 to 1.

    Texts that are null, empty or without a letter get ``und`` and 0, and so do all texts if there
    was nothing to learn from. Repeated rows give repeated results; other columns are ignored.
    """

    def predict(ids: list, texts: list[str]) -> dict:
        names, scores = [UNDETERMINED] * len(ids), [0.0] * len(ids)
        known = [i for i, text in enumerate(texts) if model and any(map(str.isalpha, text))]
        if known:
            for i, name, score in zip(known, *model.predict([texts[i] for i in known]), strict=True):
                names[i], scores[i] = name, score
        return {"doc_id": ids, "lang_pred": names, "score": pa.array(scores, pa.float64())}

    return map_texts(id_and_text(docs, id_col, text_col), predict, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> F.Column:
    """Whether a row is kept from training: by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    return identify(docs, fit(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
