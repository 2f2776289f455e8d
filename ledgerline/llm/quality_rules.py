"""Quality rules: count-based limits and a learned verdict.

The verdict comes from a logistic regression on hashed words and hashed
character trigrams.  It is fitted on a bounded sample of labelled documents,
calibrated to probabilities on rows that the fit did not see, and compared
with a fixed threshold.  Every text is scored whole, in Arrow batches.

Nulls count as empty texts; these fail the word limit.  Rows are judged one by
one, so repeated rows get equal verdicts and an empty table gives an empty
result.  Without labels of both kinds only the count-based limits apply.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import features
from ledgerline.llm.training import calibration, labelled_features, logistic
from ledgerline.llm.words import Words, split_words

WORD_BUCKETS = 2048
TRIGRAM_BUCKETS = 4096
TRAINING_ROWS = 4000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_PROBABILITY = 0.5

SCORES = (
    "doc_id {id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, probability double"
)


class QualityModel(NamedTuple):
    """Weights of the hashed features, and the calibration of their sum."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, words: Words) -> np.ndarray:
        return logistic(self.slope * (_matrix(words) @ self.weights) + self.offset)


def _matrix(words: Words) -> np.ndarray:
    return np.hstack(
        [features.word_frequencies(words, WORD_BUCKETS), features.trigram_frequencies(words, TRIGRAM_BUCKETS)]
    )


def fit(
    documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", steps: int = 150
) -> QualityModel | None:
    """Fit on about ``rows`` labelled documents; label 1 means good."""
    matrix, good = labelled_features(documents, labels, _matrix, rows, id_col)
    if len(set(good)) < 2:
        return None
    last = np.arange(len(good)) % 5 == 4
    x, y = matrix[~last], good[~last]
    balance = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    speed, speed_bias = np.zeros_like(weights), 0.0
    for _ in range(steps):
        error = ((logistic(x @ weights + bias) - y) * balance / len(y)).astype(np.float32)
        speed = 0.9 * speed - 4.0 * (error @ x + 1e-5 * weights)
        speed_bias = 0.9 * speed_bias - float(error.sum())
        weights, bias = weights + speed, bias + speed_bias
    slope, offset = calibration((matrix[last] @ weights + bias).astype(np.float64), good[last])
    return QualityModel(weights, slope, offset + slope * bias)


def judged(texts: pa.Array, model: QualityModel | None, threshold: float = LEAST_PROBABILITY) -> Iterator[dict]:
    """Counts and verdicts of a text column, in consecutive parts."""
    for _, part in features.feature_pieces(texts):
        words = split_words(part)
        counts = features.structure(words)
        failed = (counts.n_words < LEAST_WORDS) | (
            100 * counts.n_repeat_words > MOST_REPEATED_PERCENT * counts.n_words
        )
        probability = model.probability(words) if model else np.ones(len(failed))
        yield {
            **counts._asdict(),
            "base_failed": failed,
            "kept": ~failed & (probability >= threshold),
            "probability": probability.astype(np.float64),
        }


def quality_verdicts(
    documents: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts, verdict and probability of every document."""
    names = [s.split()[0] for s in SCORES.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for part in judged(batch["text"], model):
                ids = batch["doc_id"][begin : (begin := begin + len(part["kept"]))]
                yield pa.record_batch({"doc_id": ids} | {n: pa.array(part[n]) for n in names[1:]})

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text")
    return rows.mapInArrow(score, SCORES.format(id=kind))


def good_documents(documents: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """The documents that are kept, with all their columns."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kept = np.concatenate([part["kept"] for part in judged(batch[text_col], model)])
                yield batch.filter(pa.array(kept))

    return documents.mapInArrow(choose, documents.schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents with a model learned from the quality labels."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").selectExpr("doc_id", "quality AS label")
    return quality_verdicts(documents, fit(documents, labels))
