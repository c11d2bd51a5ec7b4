"""Quality grades for texts, by ordinal regression on hashed text.

Ratings are ordered grades 0, 1, 2, ...  One linear score over hashed words and
byte trigrams is shared by all grades; ordered thresholds cut it, so that
``P(grade > k) = logistic(score - threshold[k])``.  That gives an expected grade
and, for selection, the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.hashing import PIECE, word_hashes
from clickpulse.llm.tables import bounded_sample

WORD_BITS, GRAM_BITS = 18, 16


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: float) -> np.ndarray:
        """P(grade > k) for every threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def features(text: str | None) -> np.ndarray:
    """Places of the text's distinct words and byte trigrams in the weights; none for null or empty texts."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = word_hashes(pa.array([text or ""]))[0] >> np.uint64(64 - WORD_BITS)
    seen = np.zeros(1 << GRAM_BITS, dtype=bool)
    for start in range(0, max(0, len(data) - 2), PIECE):
        part = data[start:start + PIECE + 2].astype(np.uint32)
        grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435769)
        seen[grams >> np.uint32(32 - GRAM_BITS)] = True
    return np.concatenate((np.unique(words), np.flatnonzero(seen) + (1 << WORD_BITS))).astype(np.int32)


def fit(examples: list[np.ndarray], grades: np.ndarray, n_grades: int, epochs: int = 6, rate: float = 0.05,
        decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood by stochastic gradient steps scaled for each weight."""
    weights = np.zeros((1 << WORD_BITS) + (1 << GRAM_BITS), np.float32)
    squares = np.full(len(weights), 0.1, np.float32)
    shares = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(0.01, 0.99)
    thresholds = np.maximum.accumulate(-np.log(shares / (1 - shares)))
    model = GradeModel(weights, thresholds)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for row in order.permutation(len(examples)):
            places, grade = examples[row], grades[row]
            above = np.concatenate(([1.0], model.tails(float(weights[places].sum())), [0.0]))
            slope = 1 - above[grade] - above[grade + 1]  # of the log-likelihood, by the score
            steps = slope - decay * weights[places]
            squares[places] += steps * steps
            weights[places] += rate * steps / np.sqrt(squares[places])
            chance = max(above[grade] - above[grade + 1], 1e-6)
            for k, sign in ((grade - 1, -1), (grade, 1)):
                if 0 <= k < len(thresholds):
                    thresholds[k] += 0.01 * np.clip(sign * above[k + 1] * (1 - above[k + 1]) / chance, -1, 1)
            np.maximum.accumulate(thresholds, out=thresholds)
    return model


def learn_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, text: str = "text", key: str = "doc_id",
                 max_rows: int = 20_000) -> GradeModel:
    """Fit on about ``max_rows`` of ``ratings`` (``key`` and ``grade``), chosen by the hash of ``key``.

    Ratings without key or grade, and texts without rating, teach nothing.
    Without any rating of a text all texts get the same score.
    """
    rated = bounded_sample(ratings.filter(F.col(key).isNotNull() & F.col("grade").isNotNull()), key, max_rows)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples, grades = [], []
        for batch in batches:
            examples += [features(words) for words in batch["text"]]
            grades += batch["grade"].tolist()
        if not examples:
            return
        model = fit(examples, np.array(grades, dtype=np.int64), n_grades)
        yield pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "thresholds": [model.thresholds.tolist()]})

    # the sample is bounded, so it may be sent to every executor, and fitted by one task
    row = (docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(rated.select(key, "grade")), key)
           .select("text", "grade").repartition(1).mapInPandas(fitted, "weights binary, thresholds array<double>").first())
    if row is None:
        return GradeModel(np.zeros((1 << WORD_BITS) + (1 << GRAM_BITS), np.float32), np.zeros(n_grades - 1))
    return GradeModel(np.frombuffer(row["weights"], "<f4"), np.array(row["thresholds"]))


def grade_text(text: Column, model: GradeModel) -> Column:
    """A struct of ``expected_grade`` and ``tails``, where ``tails[k]`` is P(grade > k)."""
    def graded(texts: pd.Series) -> pd.DataFrame:
        tails = [model.tails(float(model.weights[features(words)].sum())) for words in texts]
        return pd.DataFrame({"expected_grade": [float(row.sum()) for row in tails], "tails": [row.tolist() for row in tails]})

    return F.pandas_udf(graded, "expected_grade double, tails array<double>")(text)
