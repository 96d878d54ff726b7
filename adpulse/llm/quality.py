"""Document quality learned from pairwise preferences.

A Bradley-Terry model gives every document a worth, such that a document is
preferred to another with the probability sigmoid(worth - other worth). Worth is a
weighted sum of features of the text alone, so the weights follow from pairs of a
good and a bad document by logistic loss on the differences of their features.
The line between good and bad is a quantile of the learned documents' worth: as
many lie below it as are labelled bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
PAIRS = 100_000
GOOD = 0.7
PENALTY = 1e-3
STEPS = 30
FEATURES = ("length", "variety", "top word", "top pair", "repeats", "repeated lines", "word length", "capitals",
            "digits", "marks", "plain marks", "lone marks")
_CAPITALS, _DIGITS, _PLAIN = (np.frombuffer(x, np.uint8) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,"))
_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def features(text: str | None) -> list[float]:
    """Features of a whole text, in the order of ``FEATURES``; a null text is empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), raw.split(b"\n")
    size, n = max(len(raw), 1), len(words)
    if not n:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    pairs = Counter(zip(words, words[1:], strict=False))
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return [
        np.log1p(n) / 10, np.log1p(len(counts)) / np.log1p(n), max(counts.values()) / (n + 5),
        max(pairs.values(), default=0) / (n + 5), sum(c for (a, b), c in pairs.items() if a == b) / n,
        1 - len(set(lines)) / len(lines), min(sum(map(len, words)) / n / 10, 3.0),
        bytes_[_CAPITALS].sum() / size, bytes_[_DIGITS].sum() / size, bytes_[_MARKS].sum() / size,
        bytes_[_PLAIN].sum() / size, sum(c for w, c in counts.items() if len(w) < 3 and not w.isalnum() and w.isascii()) / n]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the scaled features, and the worth from which a document is good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    line: float = 0.0

    def worth(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -10, 10) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, rising with worth; ``GOOD`` at the line."""
        return 1 / (1 + np.exp(-np.clip(self.worth(rows) - self.line + np.log(GOOD / (1 - GOOD)), -500, 500)))


def fit_preferences(better: np.ndarray, worse: np.ndarray, penalty: float = PENALTY, steps: int = STEPS) -> np.ndarray:
    """Weights that minimise the mean logistic loss on ``better - worse``, by Newton's method."""
    gaps = better - worse
    weights = np.zeros(gaps.shape[1])
    for _ in range(steps):
        doubt = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
        slope = penalty * weights - gaps.T @ doubt / len(gaps)
        bend = (gaps * (doubt * (1 - doubt))[:, None]).T @ gaps / len(gaps) + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights - step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS, pairs: int = PAIRS) -> QualityModel:
    """Learn from the documents that ``labels`` calls 1 (good) or 0 (bad).

    About ``sample_rows`` random labels are used at most. They are drawn before
    the texts are read, so they are few enough to broadcast, and no text is
    shuffled. Only the features reach the driver. The weights follow from
    ``pairs`` random pairs of a good and a bad document. Labels of another value
    and those without a document are left out; without both kinds every document
    gets the same score.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("label"))
    rows = known.count()
    known = known.sample(min(1.0, sample_rows / rows), seed=3) if rows > sample_rows else known
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(known), "key")
    rated = texts.select("key", "label", _per_text(lambda texts: pd.Series([features(t) for t in texts]), "array<double>")(
        F.col("text")).alias("features"))
    sample = rated.dropDuplicates(["key"]).toPandas()
    values = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    good = sample["label"].to_numpy() == 1
    if not good.any() or good.all():
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(len(FEATURES)))
    model = QualityModel(values.mean(0), values.std(0) + 1e-6, np.eye(len(FEATURES)))
    scaled, draw = model.worth(values), np.random.default_rng(0)
    weights = fit_preferences(scaled[draw.choice(np.flatnonzero(good), pairs)],
                              scaled[draw.choice(np.flatnonzero(~good), pairs)])
    worth = scaled @ weights
    return QualityModel(model.centre, model.scale, weights, float(np.quantile(worth, 1 - good.mean())))


def _per_text(rate, kind: str):
    """A column function that applies ``rate`` to a batch of texts."""
    def batches(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield rate(texts)

    return F.pandas_udf(batches, kind).asNondeterministic()


def quality_of(text: Column, model: QualityModel) -> Column:
    """Score of a text column, 0 to 1; from ``GOOD`` on a document counts as good."""
    return _per_text(lambda texts: pd.Series(model.score(np.array(
        [features(t) for t in texts], float).reshape(-1, len(FEATURES)))), "double")(text)
