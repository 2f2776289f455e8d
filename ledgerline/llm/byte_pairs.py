"""Byte-level BPE encoding and decoding by a file of token ranks.

Texts are split by a pattern, and each distinct piece of a batch is encoded
once.  Pieces of similar length form the rows of a padded matrix.  In each
round every row merges its leftmost pair of lowest rank, found in a hash table
of pairs; finished rows leave the matrix.  Pieces too long for a matrix merge
in the same order with a heap.

Nulls count as empty texts, which have no tokens; an empty table gives an
empty result.  No special tokens are recognised or produced.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.words import pieces

# How texts are split before merging; it belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
WIDTHS = (4, 8, 16, 32, 64, 128)
ENCODED_BYTES = 4 << 20  # of text at a time

_NONE = np.int32((1 << 31) - 1)
_EMPTY = np.uint64((1 << 64) - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def gathered(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked lists of a flat list column, one after another, and their sizes."""
    sizes = np.diff(offsets)[picks]
    before = np.cumsum(sizes) - sizes
    return values[np.arange(sizes.sum()) + np.repeat(offsets[picks] - before, sizes)], sizes


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class Tokens:
    """Encoder and decoder for one file of base64 tokens and their ranks."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        by_id = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.byte_offsets = _offsets(np.array([len(t) for t in by_id]))
        self.of_byte = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.pattern = regex.compile(PATTERN)
        pairs = {
            (left << 32) | right: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        }
        self._fill(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _fill(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        bits = max(4, int(len(keys) * 3).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, _EMPTY), np.full(1 << bits, _NONE)
        slots = ((keys * _SPREAD) >> self.shift).astype(np.int64)
        while len(keys):  # of several keys for one free slot the last stays, the others move on
            free = self.keys[slots] == _EMPTY
            self.keys[slots[free]], self.values[slots[free]] = keys[free], ranks[free]
            left = self.keys[slots] != keys
            keys, ranks, slots = keys[left], ranks[left], (slots[left] + 1) & self.mask

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair merges into, or a value above all ranks."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        found = np.full(keys.shape, _NONE)
        rows = np.flatnonzero((left >= 0) & (right >= 0))
        keys = keys.ravel()[rows]
        slots = ((keys * _SPREAD) >> self.shift).astype(np.int64)
        while len(rows):
            there = self.keys[slots]
            hit = there == keys
            found.ravel()[rows[hit]] = self.values[slots[hit]]
            left_over = ~hit & (there != _EMPTY)
            rows, keys, slots = rows[left_over], keys[left_over], (slots[left_over] + 1) & self.mask
        return found

    def _matrix_rounds(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row of a padded matrix (-1 fills); ids and row sizes."""
        done, rows = np.full_like(ids, -1), np.arange(len(ids))
        ranks = self.merged(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best < _NONE
            if not live.all():
                done[rows[~live]] = ids[~live]
                ids, ranks, rows, at, best = ids[live], ranks[live], rows[live], at[live], best[live]
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = best
            behind = np.arange(ids.shape[1] - 1) > at[:, None]
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            ranks[every, at] = self.merged(ids[every, at], ids[every, at + 1])
            before = np.flatnonzero(at)
            ranks[before, at[before] - 1] = self.merged(ids[before, at[before] - 1], ids[before, at[before]])
        return done, (done >= 0).sum(axis=1)

    def _heap_merge(self, piece: bytes) -> list[int]:
        """Merge one long piece: lowest rank first, then leftmost."""
        ends = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        rank = lambda i: self.ranks.get(piece[i : ends[ends[i]]]) if ends[i] < len(piece) else None
        heap = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            if ends[i] < 0 or ends[i] >= len(piece) or ends[ends[i]] != end:
                continue
            gone = ends[i]
            ends[i], ends[gone] = end, -1
            if end < len(piece):
                before[end] = i
            for k in (i, before[i]):
                if k >= 0 and (r := rank(k)) is not None:
                    heapq.heappush(heap, (r, k, ends[ends[k]]))
        ids, i = [], 0
        while i < len(piece):
            ids.append(self.ranks[piece[i : ends[i]]])
            i = ends[i]
        return ids

    def encode_pieces(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each piece, as a flat list column."""
        whole = np.array([self.ranks.get(p, -1) for p in distinct], np.int64)
        lengths = np.array([len(p) for p in distinct], np.int64)
        sizes = np.where(whole >= 0, 1, 0)
        parts, low = [(np.flatnonzero(whole >= 0), whole[whole >= 0])], 1
        for width in WIDTHS:
            rows = np.flatnonzero((whole < 0) & (lengths > low) & (lengths <= width))
            low = width
            if len(rows):
                data = np.frombuffer(b"".join([distinct[r] for r in rows]), np.uint8)
                ids = np.full((len(rows), width), -1, np.int32)
                ids[np.arange(width) < lengths[rows, None]] = self.of_byte[data]
                ids, sizes[rows] = self._matrix_rounds(ids)
                parts.append((np.repeat(rows, sizes[rows]), ids[ids >= 0]))
        for r in np.flatnonzero((whole < 0) & (lengths > low)):
            ids = self._heap_merge(distinct[r])
            sizes[r] = len(ids)
            parts.append((np.full(len(ids), r), np.array(ids, np.int64)))
        owners, ids = (np.concatenate(p) for p in zip(*parts))
        return ids[np.argsort(owners, kind="stable")].astype(np.uint32), _offsets(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each text, as a flat list column."""
        found = [self.pattern.findall(text or "") for text in texts.to_pylist()]
        column = pa.array(itertools.chain.from_iterable(found), pa.large_binary()).dictionary_encode()
        ids, offsets = self.encode_pieces(column.dictionary.to_pylist())
        flat, sizes = gathered(ids, offsets, column.indices.to_numpy())
        return flat, _offsets(sizes)[_offsets(np.array([len(f) for f in found], np.int64))]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each list of token ids, as a flat list column."""
        flat, sizes = gathered(self.bytes, self.byte_offsets, ids.astype(np.int64))
        return flat, _offsets(sizes)[offsets]


@functools.lru_cache(maxsize=2)
def tokens_of(rank_file: bytes) -> Tokens:
    """Tables for a rank file, built once in each Python worker."""
    return Tokens(rank_file)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Rank file of a tokenizer folder, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(
    documents: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document: (doc_id, token_ids array<int>)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"], ENCODED_BYTES):
                ids, offsets = tokens_of(rank_file).encode(part)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.record_batch({"doc_id": batch["doc_id"][begin : begin + len(part)], "token_ids": lists})

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text")
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Texts of encoded documents: (doc_id, text)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            data, offsets = tokens_of(rank_file).decode(lists.flatten().to_numpy(), _offsets(lists.value_lengths().to_numpy()))
            texts = [data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, text string")


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and return digests of both."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_ranks(tokenizer_dir))


def token_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Token count, digest of the ids as little-endian 32-bit integers, and
    digest of the decoded bytes, for every document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda values, bounds: [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
        for batch in batches:
            for begin, part in pieces(batch["text"], ENCODED_BYTES):
                ids, offsets = tokens_of(rank_file).encode(part)
                columns = [
                    batch["doc_id"][begin : begin + len(part)],
                    pa.array(np.diff(offsets)),
                    pa.array(sha(ids.astype("<u4"), offsets)),
                    pa.array(sha(*tokens_of(rank_file).decode(ids, offsets))),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
