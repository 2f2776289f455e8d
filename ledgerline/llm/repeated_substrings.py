"""Removal of byte strings that occur more than once in a corpus.

A string counts from 400 bytes on: each byte inside a 400-byte window that also
starts anywhere else, in any text or the same one, is removed.

Repeats are found in enhanced suffix arrays.  No task could sort the suffixes of
a corpus, so windows that can be equal are brought together first:

1. Among the 100-byte strings inside a window, the one with the least hash is
   its seed.  Equal windows have equal seeds, and neighbouring windows mostly
   share one, so a text falls into stretches of windows with a common seed.
2. Equal stretches are counted.  All windows of one that occurs twice repeat.
3. Different stretches with one seed are brought into one suffix array, each
   once, and so is a lone stretch whose text repeats itself.  A stack scan over its common prefixes gives the intervals of suffixes
   that share 400 bytes or more.  An interval whose members are preceded by
   different bytes is a maximal repeat, and all its members are occurrences.
4. A seed with very many different stretches, such as that of a common licence
   line, could exceed a task.  The single windows of these stretches are
   counted instead.

Nulls count as empty texts.  Every row is treated on its own, so repeated rows
are repeats of each other and get equal results.  An empty table gives an empty
result.  Long texts are cut into overlapping parts while their windows are
listed.  Equality of stretches and windows is judged by 128-bit digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import byte_values_hashed, mixed, pieces, text_bytes
from ledgerline.operators.heavy_keys import join_spread

WINDOW = 400
SEED = 100
STEP = 1 << 19  # windows listed at a time
BLOCK = 1 << 18  # bytes per suffix array, but for larger groups
MOST_STRETCHES = 1024  # different stretches of a seed that one suffix array takes

SPANS = "array<struct<since:int,until:int>>"
_SPANS = pa.list_(pa.struct([("since", pa.int32()), ("until", pa.int32())]))


class Stretches(NamedTuple):
    """Consecutive windows with one seed: text, first window and their number."""

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    seed: np.ndarray


def _window_seeds(data: np.ndarray, seed: int, window: int) -> np.ndarray:
    """Least hash of the ``seed`` bytes long strings in each window."""
    hashes = byte_values_hashed(data, seed)
    reach = window - seed + 1
    count = len(data) - window + 1
    if reach == 1:
        return hashes
    # Minima up to and from the borders of blocks; any window spans one border at most.
    padded = np.full(-(-len(hashes) // reach) * reach, ~np.uint64(0))
    padded[: len(hashes)] = hashes
    blocks = padded.reshape(-1, reach)
    until = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:count], until[reach - 1 : reach - 1 + count])


def stretches(data: np.ndarray, bounds: np.ndarray, seed: int = SEED, window: int = WINDOW) -> Iterator[Stretches]:
    """Stretches of all windows of consecutive texts."""
    reach = window - seed + 1
    for low in range(0, len(data) - window + 1, STEP):
        part = data[low : low + STEP + window - 1]
        seeds = _window_seeds(part, seed, window)
        at = np.arange(low, low + len(seeds))
        text = np.searchsorted(bounds, at, side="right") - 1
        inside = at + window <= bounds[text + 1]
        at, text, seeds = at[inside], text[inside], seeds[inside]
        if not len(at):
            continue
        new = np.append(True, (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1]))
        heads = np.flatnonzero(new)
        if np.diff(np.append(heads, len(at))).max() > reach:  # texts that repeat themselves
            new |= (np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))) % reach == 0
            heads = np.flatnonzero(new)
        yield Stretches(text[heads], at[heads] - bounds[text[heads]], np.diff(np.append(heads, len(at))), seeds[heads])


def _stretch_rows(seed: int, window: int, keys: str):
    """Stretches of the texts in an Arrow batch, with a digest of their bytes.

    Two windows of one stretch can only be equal if the bytes that all its windows
    share occur in it once more, further left; ``periodic`` tells whether they do.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"]):
                data, bounds = text_bytes(part)
                whole = data.tobytes()
                for found in stretches(data, bounds, seed, window):
                    since = bounds[found.text] + found.first
                    spans = list(zip(since.tolist(), (since + found.count + window - 1).tolist()))
                    digests = [hashlib.blake2b(whole[a:b], digest_size=16).digest() for a, b in spans]
                    periodic = [whole.find(whole[b - window : a + window], a, a + window - 1) >= 0 for a, b in spans]
                    yield pa.record_batch(
                        [
                            batch[keys].take(pa.array(begin + found.text)),
                            pa.array(found.seed.view(np.int64)),
                            pa.array(digests, pa.binary()),
                            pa.array(found.first.astype(np.int32)),
                            pa.array(found.count.astype(np.int32)),
                            pa.array(periodic, pa.bool_()),
                        ],
                        [keys, "seed", "stretch", "first", "windows", "periodic"],
                    )

    return listed


class SuffixArray(NamedTuple):
    """Chosen suffixes in order, and the bytes that each shares with the one before."""

    at: np.ndarray
    shared: np.ndarray


def suffix_array(data: np.ndarray, chosen: np.ndarray, depth: int) -> SuffixArray:
    """Suffixes of the strings in ``data``, ordered by their first ``depth``
    symbols.  A zero ends each string."""
    width, packed = 8, np.zeros(len(data), np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for k in range(8):
        packed |= padded[k : k + len(data)] << np.uint64(56 - 8 * k)
    levels, key = [], packed
    while True:
        order = np.argsort(key)
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
        levels.append((width, rank.astype(np.int32)))
        if width >= depth:
            break
        later = np.zeros(len(data), np.int64)
        later[: max(len(data) - width, 0)] = rank[width:] + 1
        key, width = rank * (len(data) + 1) + later, 2 * width
    at = chosen[np.argsort(levels[-1][1][chosen], kind="stable")]
    one, other, shared = at[:-1].copy(), at[1:].copy(), np.zeros(len(at), np.int64)
    for width, rank in reversed(levels):
        equal = (np.maximum(one, other) < len(data)) & (rank[np.minimum(one, len(data) - 1)] == rank[np.minimum(other, len(data) - 1)])
        one, other = one + equal * width, other + equal * width
        shared[1:] += equal * width
    inside = np.maximum(one, other) < len(data)
    differ = np.where(inside, packed[np.minimum(one, len(data) - 1)] ^ packed[np.minimum(other, len(data) - 1)], 0)
    for k in range(8):
        shared[1:] += inside & (differ < (np.uint64(1) << np.uint64(56 - 8 * k)))
    ends = np.flatnonzero(data == 0)
    left = ends[np.searchsorted(ends, at)] - at
    shared[1:] = np.minimum(shared[1:], np.minimum(left[1:], left[:-1]))
    return SuffixArray(at, shared)


def maximal_repeats(suffixes: SuffixArray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Groups of suffixes that share ``least`` symbols or more and are preceded
    by different ones: (shared length, first, last) by place in the array.

    ``before`` has the symbol before each suffix of the array.  The groups are
    the nodes of the tree of common prefixes, inner ones first.
    """
    shared, count = suffixes.shared, len(suffixes.at)
    changes = np.cumsum(np.append(0, before[1:] != before[:-1])) if count else before
    heads = np.flatnonzero(np.append(shared[:count] < least, True))
    for low, high in zip(heads[:-1].tolist(), heads[1:].tolist()):
        if changes[high - 1] == changes[low]:  # so all groups in here begin one byte earlier
            continue
        open_ = [(0, low)]  # length and first member of the groups that may go on
        for place, length in enumerate([*shared[low + 1 : high].tolist(), 0], low + 1):
            first = place - 1
            while open_[-1][0] > length:
                depth, first = open_.pop()
                if changes[place - 1] != changes[first]:
                    yield depth, first, place - 1
            if length > open_[-1][0]:
                open_.append((length, first))


def _repeats_within(texts: list[bytes], windows: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """(text, since, until) of what occurs more than once among the stretches."""
    # Zero ends a text, so other bytes move up by one; UTF-8 has no byte 255.
    data = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8) + np.uint8(1)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    chosen = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    array = suffix_array(data, chosen, max(map(len, texts)))
    before = np.where(np.isin(array.at, begins), -1 - array.at, data[array.at - 1].astype(np.int64))
    longest = np.zeros(len(array.at), np.int64)
    for length, first, last in maximal_repeats(array, before, window):
        longest[first : last + 1] = np.maximum(longest[first : last + 1], length)
    hits = np.flatnonzero(longest)
    text = np.searchsorted(begins, array.at[hits], side="right") - 1
    since = array.at[hits] - begins[text]
    return zip(text.tolist(), since.tolist(), (since + longest[hits]).tolist())


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for since, until in sorted(spans):
        if merged and since <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(until, merged[-1][1]))
        else:
            merged.append((since, until))
    return merged


def _block_rows(window: int):
    """Repeated spans of stretches that come ordered by seed."""

    def scan(rows: list[tuple[int, bytes, bytes, int]]) -> pa.RecordBatch:
        spans: list[list] = [[] for _ in rows]
        for text, since, until in _repeats_within([r[2] for r in rows], np.array([r[3] for r in rows]), window):
            spans[text].append((since, until))
        found = [(r[1], [{"since": a, "until": b} for a, b in _merged(s)]) for r, s in zip(rows, spans) if s]
        return pa.record_batch([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], _SPANS)], ["stretch", "spans"])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("seed", "stretch", "bytes", "windows"))):
                if size > BLOCK and row[0] != rows[-1][0]:
                    yield scan(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield scan(rows)

    return scanned


def _stretch_bytes(window: int):
    """Bytes of the stretches listed beside each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["seed", "stretch", "bytes", "windows", "crowded"]
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.bool_()]
        for batch in batches:
            for text, places in zip(batch["text"], batch["places"]):
                text, places = text.as_py().encode(), places.as_py()
                for low in range(0, len(places), 2000):
                    rows = [
                        (p["seed"], p["stretch"], text[p["first"] : p["first"] + p["windows"] + window - 1], p["windows"], p["crowded"])
                        for p in places[low : low + 2000]
                    ]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return cut


def repeated_spans(texts: DataFrame, window: int = WINDOW, seed: int = SEED, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Byte spans of repeats by row: (row, spans).  ``texts`` has row, a key
    of its own for each row, and text without nulls."""
    listed = "seed long, stretch binary, first int, windows int, periodic boolean"
    rows = stored(texts.mapInArrow(_stretch_rows(seed, window, "row"), f"row long, {listed}"), "stretches")
    kinds = stored(
        rows.groupBy("seed", "stretch").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "first", "windows", "periodic")).alias("place")),
        "distinct-stretches",
    )
    seeds = kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds"), F.max("place.periodic").alias("periodic")).filter("kinds > 1 OR periodic")
    places = (
        kinds.join(seeds, "seed")
        .select("place.row", F.struct("seed", "stretch", "place.first", "place.windows", (F.col("kinds") > most_stretches).alias("crowded")).alias("p"))
        .groupBy("row").agg(F.collect_list("p").alias("places"))
    )
    mixed_ = stored(
        texts.join(places, "row").select("text", "places")
        .mapInArrow(_stretch_bytes(window), "seed long, stretch binary, bytes binary, windows int, crowded boolean"),
        "stretch-bytes",
    )
    within = stored(
        mixed_.filter("NOT crowded").select("seed", "stretch", "bytes", "windows").repartition("seed").sortWithinPartitions("seed")
        .mapInArrow(_block_rows(window), f"stretch binary, spans {SPANS}"),
        "repeats-within",
    )
    # With seeds as long as windows, each stretch is one window or a run of equal ones.
    single = stored(
        mixed_.filter("crowded").select(F.col("stretch").alias("outer"), F.col("bytes").cast("string").alias("text"))
        .mapInArrow(_stretch_rows(window, window, "outer"), f"outer binary, {listed}"),
        "single-windows",
    )
    again = stored(single.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("stretch"), "repeated-windows")
    crowded = join_spread(single, again, ["stretch"], ["outer", "first"]).groupBy(F.col("outer").alias("stretch")).agg(
        F.collect_list(F.struct(F.col("first").alias("since"), (F.col("first") + F.col("windows") + window - 1).alias("until"))).alias("spans")
    )
    copied = kinds.filter("copies > 1").select(
        "stretch", F.array(F.struct(F.lit(0).alias("since"), (F.col("place.windows") + window - 1).alias("until"))).alias("spans")
    )
    partly = within.unionByName(crowded).join(copied, "stretch", "left_anti")
    repeats = stored(copied.unionByName(partly), "repeats")
    found = join_spread(rows.select("row", "stretch", "first"), repeats, ["stretch"], ["row", "first"])
    shifted = F.transform("spans", lambda s: F.struct((s["since"] + F.col("first")).alias("since"), (s["until"] + F.col("first")).alias("until")))
    return found.groupBy("row").agg(F.flatten(F.collect_list(shifted)).alias("spans"))


def without_repeats(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, seed: int = SEED,
    most_stretches: int = MOST_STRETCHES,
) -> DataFrame:
    """Every document's bytes without the repeats: (doc_id, n_bytes, n_removed,
    n_spans, kept binary)."""
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    rows = stored(rows, "texts")
    spans = stored(repeated_spans(rows.select("row", "text"), window, seed, most_stretches), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"]):
                found = []
                for text, spans in zip(part, batch["spans"][begin : begin + len(part)]):
                    text, kept, at = text.as_py().encode(), [], 0
                    gone = _merged([(s["since"], s["until"]) for s in spans.as_py() or []])
                    for since, until in gone:
                        kept.append(text[at:since])
                        at = until
                    kept = b"".join([*kept, text[at:]])
                    found.append((len(text), len(text) - len(kept), len(gone), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.record_batch([batch["doc_id"][begin : begin + len(part)], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema[id_col].dataType.simpleString()
    joined = rows.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated byte strings from all documents."""
    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
