"""Text features for the quality models, computed on whole Arrow batches.

A piece of texts becomes one matrix: relative frequencies of hashed words and
of hashed byte trigrams, and a few structure statistics between 0 and 1.  The
matrix is dense, so a piece also ends after ``PIECE_ROWS`` texts; a batch of
many short texts needs no more memory than one of a few long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerline.llm.words import Words, mixed, pieces, runs_of, spans_hashed

PIECE_BYTES = 1 << 20
PIECE_ROWS = 256
SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_IS_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_IS_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_IS_MARK = np.isin(np.arange(256), [ord(c) for c in "!?.,;:"])


def feature_pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column that are small enough for a feature matrix."""
    return pieces(texts, PIECE_BYTES, PIECE_ROWS)


class Structure(NamedTuple):
    """Counts per text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of byte or word flags within each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of named things in texts: which occur twice or more in their text, and
    which repeat an earlier one."""
    _, first, inverse, counts = np.unique(
        names ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True, return_counts=True
    )
    later = np.ones(len(names), bool)
    later[first] = False
    return counts[inverse] > 1, later


def structure(words: Words) -> Structure:
    """Structure counts.  A line is what lies between newlines; a duplicate
    line has a word and equals an earlier line of its text.  Repeated words
    are those in three-word windows that occur twice or more in the text."""
    data, bounds, n_texts = words.data, words.text_starts, len(words.first) - 1
    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, words.starts, 1)
    np.add.at(in_word, words.ends, -1)
    covered = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_text = np.repeat(np.arange(n_texts), 1 + per_text(data == 10, bounds))
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), bounds[line_text + 1])
    closed = np.zeros(len(data) + 1, bool)
    closed[breaks + 1] = True
    line_ends = line_ends - (closed[line_ends] & (np.append(line_text[1:], -1) == line_text))
    with_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends, line_text = line_starts[with_word], line_ends[with_word], line_text[with_word]
    _, later = _repeated(spans_hashed(mixed(data.astype(np.uint64) + np.uint64(7)), line_starts, line_ends), line_text)
    windows, at = runs_of(words.names, words.first, 3)
    twice, _ = _repeated(windows, np.searchsorted(words.first, at, side="right") - 1)
    hit = np.zeros(len(words.starts), bool)
    for k in range(3):
        hit[at[twice] + k] = True
    return Structure(
        np.diff(words.first),
        per_text(covered & ((data & 0xC0) != 0x80), bounds),
        per_text(_IS_SYMBOL[data], bounds),
        np.bincount(line_text[later], minlength=n_texts),
        per_text(hit, words.first),
    )


def structure_matrix(words: Words, counts: Structure) -> np.ndarray:
    """Structure statistics as shares between 0 and 1."""
    size = np.maximum(np.diff(words.text_starts), 1)
    n_words = np.maximum(counts.n_words, 1)
    share = lambda table: per_text(table[words.data], words.text_starts) / size
    columns = [
        np.minimum(np.log2(1 + counts.n_words) / 20, 1),
        np.minimum(counts.word_chars / n_words / 20, 1),
        counts.n_symbols / size,
        counts.n_repeat_words / n_words,
        counts.n_dup_lines / n_words,
        share(_IS_UPPER),
        share(_IS_DIGIT),
        share(_IS_MARK),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def hashed_frequencies(names: np.ndarray, text: np.ndarray, n_texts: int, buckets: int) -> np.ndarray:
    """Share of each hash bucket among the named things of each text, scaled
    by its square root so that rare ones keep weight."""
    cells = np.bincount(text * buckets + (names % np.uint64(buckets)).astype(np.int64), minlength=n_texts * buckets)
    counts = cells.reshape(n_texts, buckets).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def word_frequencies(words: Words, buckets: int) -> np.ndarray:
    return hashed_frequencies(words.names, words.text_of_word(), len(words.first) - 1, buckets)


def trigram_frequencies(words: Words, buckets: int) -> np.ndarray:
    """Frequencies of hashed byte trigrams that lie within one text."""
    data = words.data.astype(np.uint64)
    n_texts = len(words.first) - 1
    text = np.repeat(np.arange(n_texts), np.diff(words.text_starts))
    if len(data) < 3:
        return np.zeros((n_texts, buckets), np.float32)
    whole = text[2:] == text[:-2]
    grams = (data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15)
    return hashed_frequencies((grams >> np.uint64(40))[whole], text[2:][whole], n_texts, buckets)
