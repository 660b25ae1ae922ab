"""Text quality from pairwise preferences."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.labelled import held_out, learned_from, matrix, summed
from costbook.llm.staging import numbered, to_executors, written

MARKS = ".,;:!?|#$%&*@/\\_=<>{}[]()\"'-+~^`"
THRESHOLD = 0.7


def text_features(text: str | None) -> list[float]:
    """What a whole text looks like, as shares that don't depend on its language or length."""
    text = text or ""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    small = text.lower()
    repeats = sum(map(str.__eq__, words, words[1:]))
    marks = [min(text.count(mark) / n, 2.0) for mark in MARKS]
    return [
        *marks, *(float(share > 0.02) for share in marks),
        sum(map(str.__ne__, text, small)) / chars if len(text) == len(small) else 0.0,
        float(text.isupper()), repeats / n, len(set(words)) / n ** 0.9, 1 - len(set(lines)) / max(len(lines), 1),
        len(lines) / n, min(chars / n, 40) / 10, np.log1p(len(words)) / 5, float(len(words) < 5), float(not words),
        sum(text.count(digit) for digit in "0123456789") / chars,
    ]


class PreferenceModel:
    """Bradley-Terry scores: the chance that one text is preferred to another is the logistic of their difference."""

    def __init__(self, opponents: int = 4, ridge: float = 1e-3):
        self.opponents, self.ridge = opponents, ridge
        self.weights, self.cut, self.spread = np.zeros(len(text_features(""))), 0.0, 1.0
        self.centre, self.scale = np.zeros_like(self.weights), np.ones_like(self.weights)

    def fit(self, examples: DataFrame) -> PreferenceModel:
        """Learn from all ``examples``, a written table of ``doc_id, label, features``.

        Every text of the more frequent kind is compared with ``opponents`` of
        the other, which take turns. Without both kinds all scores stay equal.
        """
        kinds = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
        if len(kinds) < 2:
            self.cut = -1.0 if 1 in kinds else 1.0
            return self
        moments = summed(examples, _moments) / sum(kinds.values())
        self.centre = moments[0]
        covariance = moments[1:] - np.outer(self.centre, self.centre)
        self.scale = np.sqrt(np.maximum(np.diag(covariance), 0)) + 1e-6
        pairs = self._pairs(examples, kinds)
        for _ in range(30):  # Newton's method on the logistic loss
            sums = summed(pairs, _newton_terms(self.weights, self.scale))
            n, slope, curve = sums[0, 0], sums[1], sums[2:]
            step = np.linalg.solve(curve / n + self.ridge * np.eye(len(slope)), slope / n - self.ridge * self.weights)
            self.weights = self.weights + step
            if np.abs(step).max() < 1e-9:
                break
        direction = self.weights / self.scale
        self.spread = float(np.sqrt(max(direction @ covariance @ direction, 0))) or 1.0
        # as many texts pass as are good; thousandths keep the exact quantile small
        centre, spread = self.centre, self.spread

        @F.pandas_udf("double")
        def place(features: pd.Series) -> pd.Series:
            return pd.Series((np.stack(features) - centre) @ direction / spread).round(3)

        share = 1 - kinds[1] / sum(kinds.values())
        self.cut = spread * examples.select(place("features").alias("place")).agg(F.percentile("place", F.lit(share))).first()[0]
        return self

    def _pairs(self, examples: DataFrame, kinds: dict[int, int]) -> DataFrame:
        """``difference`` of the features of a good and a bad text, for every pair to learn from."""
        many, few = sorted((0, 1), key=kinds.get, reverse=True)
        placed = numbered(examples, "label", F.xxhash64("doc_id"), "doc_id").select("label", "position", "features")
        turns = F.explode(F.sequence(F.lit(0), F.lit(min(self.opponents, kinds[few]) - 1)))
        more = placed.where(F.col("label") == many).select(F.col("features").alias("a"), "position", turns.alias("turn"))
        more = more.select("a", ((F.col("position") + F.col("turn")) % kinds[few]).alias("position"))
        fewer = placed.where(F.col("label") == few).select(F.col("features").alias("b"), "position")
        better, worse = ("a", "b") if many == 1 else ("b", "a")
        return written(more.join(fewer, "position").select(F.zip_with(better, worse, lambda x, y: x - y).alias("difference")), "pairs")

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; the quantile that separates good from bad lies at the threshold."""
        raw = (((features - self.centre) / self.scale) @ self.weights - self.cut) / self.spread
        return 1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    """Sums of the features, then of their products."""
    features = matrix(batch["features"])
    return np.vstack([features.sum(axis=0), features.T @ features])


def _newton_terms(weights: np.ndarray, scale: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
    """The number of pairs, then slope and curvature of the loss summed over them."""

    def terms(batch: pa.RecordBatch) -> np.ndarray:
        difference = matrix(batch["difference"]) / scale
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        curve = (difference.T * (chance * (1 - chance))) @ difference
        return np.vstack([np.full(len(weights), len(difference)), difference.T @ (1 - chance), curve])

    return terms


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text (null counts as empty).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The model
    learns from all labelled documents outside the held-out quarter, and sees
    nothing but their texts. If only one kind is labelled, every text is
    predicted to be of that kind; without labels every text is bad.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in texts], dtype=object)

    known = labels.select("doc_id", F.col("quality").alias("label")).where("label in (0, 1)").where(learned_from())
    texts = written(docs.select("doc_id", features("text").alias("features")), "features")
    model = PreferenceModel().fit(written(texts.join(known, "doc_id").select("doc_id", "label", "features"), "examples"))
    shared = to_executors(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = pickle.loads(shared.value)
        for rows in batches:
            yield pd.Series(model.score(np.array(rows.tolist()).reshape(-1, len(model.weights))))

    scored = texts.select("doc_id", held_out().alias("held_out"), score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
