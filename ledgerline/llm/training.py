"""Labelled samples for classifiers that are fitted on the driver.

A classifier sees at most about ``rows`` labelled documents, whatever the size
of the corpus.  They are picked by a hash of their id, so the pick is uniform
and repeatable.  Executors turn them into feature rows of fixed width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.features import feature_pieces
from ledgerline.llm.words import split_words


def sampled(frame: DataFrame, id_col: str, rows: int, seed: int = 1) -> DataFrame:
    """About ``rows`` rows of a frame, all of them if it has no more."""
    share = min(1.0, rows / max(frame.count(), 1))
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)), F.lit(1 << 30))
    return frame.filter(place < int(share * (1 << 30)) + 1)


def labelled_features(
    documents: DataFrame,
    labels: DataFrame,
    features: Callable[[object], np.ndarray],
    rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[np.ndarray, np.ndarray]:
    """Feature matrix and 0/1 labels of a bounded sample.

    ``labels`` has the id and an integer ``label``.  The picked labels are
    broadcast: there are about ``rows`` of them at most.
    """
    wanted = sampled(labels.filter(F.col("label").isNotNull()), id_col, rows)
    texts = (
        documents.select(id_col, F.col(text_col).alias("text"))
        .join(F.broadcast(wanted.select(id_col, "label")), id_col)
        .select("text", F.col("label").cast("int").alias("label"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in feature_pieces(batch["text"]):
                matrix = features(split_words(part)).astype(np.float16)
                yield pa.record_batch(
                    {"row": pa.array([r.tobytes() for r in matrix], pa.binary()), "label": batch["label"][begin : begin + len(part)]}
                )

    found = texts.mapInArrow(extract, "row binary, label int").toArrow()
    if not found.num_rows:
        return np.zeros((0, 0), np.float32), np.zeros(0)
    matrix = np.frombuffer(b"".join(found["row"].to_pylist()), np.float16).reshape(found.num_rows, -1)
    order = np.lexsort((matrix.view(np.uint16)[:, :16].sum(axis=1), found["label"].to_numpy()))
    return matrix[order].astype(np.float32), found["label"].to_numpy()[order].astype(np.float64)


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def calibration(scores: np.ndarray, labels: np.ndarray, steps: int = 300) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt
    scaling with smoothed targets).  Steps keep within the curvature bound of
    the logistic loss, so they cannot overshoot on well separated scores."""
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    middle, width = scores.mean(), max(scores.std(), 1e-9)
    columns, fit = np.stack([(scores - middle) / width, np.ones_like(scores)], axis=1), np.zeros(2)
    bound = columns.T @ columns / 4 + 1e-6 * np.eye(2)
    for _ in range(steps):
        fit -= np.linalg.solve(bound, columns.T @ (logistic(columns @ fit) - target))
    return float(fit[0] / width), float(fit[1] - fit[0] * middle / width)
