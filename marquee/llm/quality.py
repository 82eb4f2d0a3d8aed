"""A text quality classifier learned from good examples and unlabelled text.

Only trusted positives are labelled; the rest of the corpus mixes good and bad. With the
share of good text in the corpus (the class prior) known, the risk of calling good text
bad can be taken off the unlabelled text's risk, which leaves an unbiased estimate of the
risk on bad text. Since that estimate can't truly be negative, a step that makes it so is
taken back instead of followed (non-negative risk), which keeps the model from fitting the
unlabelled sample by heart.

The model is a logistic regression over hashed byte pairs: how often characters follow
each other tells prose from shouting, markup and noise in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS = 1024
FEATURES = PAIRS + 256 + 2
SAMPLE_ROWS = 5_000
#: Texts with at least this score count as good.
GOOD = 0.3


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((features - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, of single bytes and of repeated words.

    All zero for texts under two bytes. Repeated words are those that equal the word before
    them or the word before that.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) < 2:
        return np.zeros(FEATURES, dtype=np.float32)
    wide = data.astype(np.uint32)
    pairs = ((wide[:-1] * 257 + wide[1:]) * np.uint32(2654435761)) >> np.uint32(22)
    words = text.split()
    again = [sum(map(eq, words, words[gap:])) / max(len(words), 1) for gap in (1, 2)]
    counts = np.concatenate([np.bincount(pairs, minlength=PAIRS) / len(pairs), np.bincount(data, minlength=256) / len(data), again])
    return np.sqrt(counts).astype(np.float32)


def _sample(texts: DataFrame, ids: DataFrame, size: int) -> np.ndarray:
    """Features of the texts of up to ``size`` of the ids, chosen by a hash of the id."""
    chosen = ids.select("id").dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(size)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())], names=["x"])

    rows = texts.join(F.broadcast(chosen), "id").select(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    found = sorted(bytes(r[0]) for r in rows.mapInArrow(extract, "x binary").collect())
    return np.frombuffer(bytearray().join(found), dtype=np.float32).reshape(-1, FEATURES)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample_rows: int = SAMPLE_ROWS, steps: int = 400) -> QualityModel:
    """Fit the model on at most ``sample_rows`` trusted positives and as many unlabelled texts.

    ``labels`` has an id and a label, where 1 marks trusted good text. Its share of 1 is the
    class prior, kept between 0.05 and 0.95; rows with a null label are ignored. Without a
    positive example the model gives every text the prior.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    share = known.agg(F.avg((F.col("label") == 1).cast("int"))).first()[0]
    prior = min(0.95, max(0.05, 0.5 if share is None else share))
    good = _sample(texts, known.where("label = 1"), sample_rows)
    mixed = _sample(texts, texts, sample_rows)
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(FEATURES), float(np.log(prior / (1 - prior))), np.zeros(FEATURES), np.ones(FEATURES), prior)
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + np.float32(1e-2)
    for rows in (good, mixed):  # in place, as the driver holds both samples
        rows -= mean
        rows /= scale
    x = _minimise_risk(good, mixed, prior, steps)
    return QualityModel(x[:-1], float(x[-1]), mean, scale, prior)


def _minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int) -> np.ndarray:
    """Weights and, last, the bias with the least non-negative risk, found by Adam."""
    def probability(rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ x[:-1] + x[-1], -30, 30)))

    def gradient(rows: np.ndarray, error: np.ndarray) -> np.ndarray:
        return np.append(error @ rows, error.sum()) / len(rows)

    x = np.zeros(good.shape[1] + 1, dtype=np.float32)
    x[-1] = np.log(prior / (1 - prior))
    drift, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        p_good, p_mixed = probability(good), probability(mixed)
        bad_risk = prior * np.log1p(1e-7 - p_good).mean() - np.log1p(1e-7 - p_mixed).mean()
        down = gradient(mixed, p_mixed) - prior * gradient(good, p_good)
        down = down + prior * gradient(good, p_good - 1) if bad_risk >= 0 else -down
        down[:-1] += 1e-3 * x[:-1]
        drift, spread = 0.9 * drift + 0.1 * down, 0.999 * spread + 0.001 * down ** 2
        x -= (0.03 * (drift / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return x


def score(model: QualityModel, text: Column) -> Column:
    """The probability that each whole text is good; null counts as empty, which has a score too."""
    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([float(model.score(features(t.as_py()))) for t in texts], pa.float64())

    return predict(F.coalesce(text, F.lit("")).cast("binary"))
