"""Quality classifier: a factorisation machine over hashed words, structure
statistics and length.

Besides a weight, each feature has a short vector; the product of two
vectors is the weight of that pair of features.  With the identity

    sum of pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2

a text is scored in time linear in its features.  The model is fitted on a
bounded sample of labelled documents and calibrated on rows that the fit did
not see.  Nulls count as empty texts, which get a score like any other; an
empty table gives an empty result.  Without labels of both kinds each score is
the share of label 1, or 0.5 if there are no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import features
from ledgerline.llm.training import calibration, labelled_features, logistic
from ledgerline.llm.words import Words, split_words

WORD_BUCKETS = 4096
FACTORS = 8
TRAINING_ROWS = 4000
LEAST_SCORE = 0.3


class FactorisationMachine(NamedTuple):
    """Bias, weights and pair vectors, and the calibration of the raw score."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    slope: float
    offset: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.vectors) ** 2).sum(axis=1) - (x * x) @ (self.vectors**2).sum(axis=1)
        return self.bias + x @ self.weights + pairs / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self.raw(x).astype(np.float64) + self.offset)


def _matrix(words: Words) -> np.ndarray:
    counts = features.structure(words)
    return np.hstack([features.structure_matrix(words, counts), features.word_frequencies(words, WORD_BUCKETS)])


def fit(
    documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", epochs: int = 12
) -> FactorisationMachine:
    """Fit on about ``rows`` labelled documents with Adam steps on small
    groups of rows."""
    matrix, good = labelled_features(documents, labels, _matrix, rows, id_col)
    if len(set(good)) < 2:
        share = float(good.mean()) if len(good) else 0.5
        width = features.Structure._fields.__len__() + 3 + WORD_BUCKETS
        share = min(max(share, 1e-6), 1 - 1e-6)
        return FactorisationMachine(
            0.0, np.zeros(width, np.float32), np.zeros((width, 1), np.float32), 1.0, float(np.log(share / (1 - share)))
        )
    chance = np.random.default_rng(5)
    last = np.arange(len(good)) % 5 == 4
    x, y = matrix[~last], good[~last]
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    width = x.shape[1]
    values = np.zeros((width, 1 + FACTORS), np.float32)
    values[:, 1:] = chance.normal(0, 0.05, (width, FACTORS))
    bias, mean, spread, step = 0.0, np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(epochs):
        order = chance.permutation(len(y))
        for at in range(0, len(order), 128):
            rows_ = order[at : at + 128]
            part, step = x[rows_], step + 1
            summed = part @ values[:, 1:]
            pairs = (summed**2).sum(axis=1) - (part**2) @ (values[:, 1:] ** 2).sum(axis=1)
            error = (logistic(bias + part @ values[:, 0] + pairs / 2) - y[rows_]) * balance[rows_] / len(rows_)
            error = error.astype(np.float32)
            slope = np.empty_like(values)
            slope[:, 0] = error @ part
            slope[:, 1:] = part.T @ (summed * error[:, None]) - values[:, 1:] * (error @ part**2)[:, None]
            slope += 1e-5 * values
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope**2
            values -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
            bias -= 0.05 * float(error.sum())
    model = FactorisationMachine(bias, values[:, 0], values[:, 1:], 1.0, 0.0)
    slope, offset = calibration(model.raw(matrix[last]).astype(np.float64), good[last])
    return model._replace(slope=slope, offset=offset)


def quality_scores(
    documents: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Probability that each document is good: (doc_id, score)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in features.feature_pieces(batch["text"]):
                found = model.score(_matrix(split_words(part)))
                yield pa.record_batch({"doc_id": batch["doc_id"][begin : begin + len(part)], "score": pa.array(found)})

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text")
    return rows.mapInArrow(score, f"doc_id {kind}, score double")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by id, is never learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").selectExpr("doc_id", "quality AS label")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality_scores(documents, fit(documents, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
