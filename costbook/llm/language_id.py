"""Language identification with a string kernel."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.labelled import held_out, learned_from, spread_by_label, summed
from costbook.llm.staging import to_executors

SLOT_BITS = 14
SLOTS = 1 << SLOT_BITS  # n-grams share this many places by hash
ROWS = 256  # texts scored by one matrix product


class KernelClassifier:
    """One-versus-rest kernel ridge regression on the n-grams that texts have in common.

    The kernel of two texts is the number of distinct n-grams of 1 to
    ``longest`` letters that both hold, divided by the root of the product of
    their own numbers. It is approximated through landmark texts (Nystroem).
    Letters count in lower case; all between two words counts as one space.
    """

    def __init__(self, longest: int = 3, landmarks: int = 128, ridge: float = 1e-3):
        self.longest, self.landmarks, self.ridge = longest, landmarks, ridge
        self.labels: list[str] = []

    def fit(self, examples: DataFrame) -> KernelClassifier:
        """Learn from all ``examples``: ``doc_id, text, label``, where every text has letters."""
        self.letters = _letters()
        counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
        if not counts:
            return self
        labels = sorted(counts)
        chosen = spread_by_label(examples.select("doc_id", "label"), -(-self.landmarks // len(labels)))
        texts = examples.join(F.broadcast(chosen), ["doc_id", "label"]).orderBy("doc_id", "text").select("text").collect()
        grams, usable = self._grams([r["text"] for r in texts])
        grams = _scaled(grams[usable])
        self.landmark_grams = grams.T.copy()
        values, vectors = np.linalg.eigh((grams @ self.landmark_grams).astype(float))
        keep = values > 1e-6 * values[-1]
        root = vectors[:, keep] / np.sqrt(values[keep])  # kernel rows to Nystroem features
        # each language weighs the same, however many examples it has
        shared = to_executors(examples.sparkSession, (self, root, {label: (i, 1 / counts[label]) for i, label in enumerate(labels)}))
        sums = summed(examples.select("text", "label"), lambda batch: _normal_equations(batch, *pickle.loads(shared.value)))
        size = root.shape[1]
        self.weights = (root @ np.linalg.solve(sums[:, :size] + self.ridge * np.eye(size), sums[:, size:])).astype(np.float32)
        self.labels = labels
        return self

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """Label and score (0 to 1) of each text; ``und`` and 0 without letters or without a model."""
        names, scores = [], []
        for first in range(0, len(texts), ROWS):
            grams, usable = self._grams(texts[first:first + ROWS])
            if not self.labels:
                usable[:] = False
                outputs = np.zeros((len(usable), 1))
            else:
                outputs = (_scaled(grams) @ self.landmark_grams) @ self.weights
            names += np.where(usable, np.array([*self.labels, "und"], dtype=object)[outputs.argmax(axis=1)], "und").tolist()
            scores += np.where(usable, np.clip(outputs.max(axis=1), 0, 1), 0).tolist()
        return names, scores

    def _grams(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Which n-gram places each whole text fills, and whether it has letters."""
        present = np.zeros((len(texts), SLOTS), bool)
        usable = np.zeros(len(texts), bool)
        for row, text in enumerate(texts):
            code = self.letters[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
            usable[row] = code.any()
            code = np.r_[np.uint32(0), code, np.uint32(0)]
            code = code[np.r_[True, (code[1:] != 0) | (code[:-1] != 0)]]
            gram = np.zeros(len(code), np.uint32)
            for n in range(self.longest):
                gram = gram[: len(code) - n] * np.uint32(0x01000193) + code[n:] + np.uint32(1)
                present[row, (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)] = True
        return present, usable


def _normal_equations(batch: pa.RecordBatch, model: KernelClassifier, root: np.ndarray, languages: dict[str, tuple[int, float]]) -> np.ndarray:
    """Weighted sums of the products of the texts' features with each other, then with their languages."""
    texts, labels = batch["text"].to_pylist(), batch["label"].to_pylist()
    total = np.zeros((root.shape[1], root.shape[1] + len(languages)))
    for first in range(0, len(texts), ROWS):
        grams, _ = model._grams(texts[first:first + ROWS])
        features = (_scaled(grams) @ model.landmark_grams) @ root
        place, weight = map(np.array, zip(*(languages[label] for label in labels[first:first + ROWS])))
        targets = np.eye(len(languages))[place]
        total += (features.T * weight) @ np.hstack([features, targets])
    return total


def _scaled(grams: np.ndarray) -> np.ndarray:
    return grams / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _letters() -> np.ndarray:
    """Code point of each letter's small form, 0 for all other characters."""
    found = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(sys.maxunicode + 1):
        if (c := chr(i)).isalpha():
            found[i] = ord(c.lower()[0])
    return found


def identify_languages(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every whole text, and the columns in ``carry``.

    The classifier learns from the texts and ``lang`` values of all documents
    outside the held-out quarter that have both.
    Null texts and texts without letters are ``und`` with score 0, as are all
    texts if no document has a language.
    """
    spark = docs.sparkSession
    examples = docs.select("doc_id", "text", F.col("lang").alias("label")).where(learned_from() & F.col("text").rlike(r"\p{L}"))
    model = KernelClassifier().fit(examples)
    shared = to_executors(spark, model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = pickle.loads(shared.value)
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype=float)})

    return docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found"), *carry).select("doc_id", "held_out", "found.*", *carry)
