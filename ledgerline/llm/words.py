"""Word positions and word fingerprints of whole Arrow text batches.

A word is a maximal run of bytes other than space and the control characters
9 to 13.  Positions and 64-bit fingerprints are computed with array operations
over the UTF-8 bytes, so no Python object is made per word.  Texts are handled
in pieces of a few megabytes to keep a task's memory small; a single longer
text forms a piece of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32

_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: word i spans ``data[starts[i]:ends[i]]``;
    text d has the words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    names: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * PIECE_BYTES:
            _powers[base] = known
    return known[:count]


def spans_hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each span ``values[start:end]`` of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts]
    return mixed(raw + (ends - starts).astype(np.uint64))


def runs_of(names: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all ``length`` consecutive words that lie in one text,
    and the index of the first word of each."""
    count = np.maximum(np.diff(first) - length + 1, 0)
    at = np.arange(count.sum()) + np.repeat(first[:-1] - (np.cumsum(count) - count), count)
    return spans_hashed(names, at, at + length), at


def pieces(
    texts: pa.Array, most: int = PIECE_BYTES, most_rows: int | None = None
) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column with about ``most`` bytes and at
    most ``most_rows`` rows each, and the row each begins at.  Nulls become
    empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
    begin, total = 0, 0
    for row, size in enumerate(sizes):
        if (total and total + size > most) or row - begin == most_rows:
            yield begin, texts[begin:row]
            begin, total = row, 0
        total += size
    if begin < len(texts):
        yield begin, texts[begin:]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a slice given by :func:`pieces`, and the bounds of its
    texts in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes within each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    return starts, np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of words with the given bounds."""
    return spans_hashed(_BYTE_VALUES[data], starts, ends)


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` as binary values.  They must be in order and not
    overlap: the gaps between them become values too, which are left out."""
    if not len(starts):
        return pa.array([], pa.large_binary())
    offsets = np.stack([starts, ends], axis=1).astype(np.int64).ravel()
    values = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return values.take(pa.array(np.arange(0, len(offsets), 2)))


def byte_values_hashed(data: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every ``length`` consecutive bytes."""
    at = np.arange(max(len(data) - length + 1, 0))
    return spans_hashed(_BYTE_VALUES[data], at, at + length)


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of a slice given by :func:`pieces`.

    With ``fold_case``, A-Z and a-z get equal fingerprints; ``data`` keeps the
    text as it is.
    """
    data, bounds = text_bytes(texts)
    starts, ends = word_bounds(data, bounds)
    values = (_BYTE_VALUES[FOLD_CASE] if fold_case else _BYTE_VALUES)[data]
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), spans_hashed(values, starts, ends))
