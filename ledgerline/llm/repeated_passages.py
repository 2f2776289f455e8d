"""Removal of passages that occur more than once in a corpus.

A passage counts from 35 words on: each word inside a window of 35 words whose
word sequence also starts elsewhere, in any text or the same one, is removed.

Candidates come from recompression.  In each round, runs of equal symbols and
then pairs of neighbours get one name, made from the names of their parts by
one global rule, so equal passages get equal names on every executor, except
near their ends.  How far the names around a phrase depend on its
surroundings is tracked, and each window is represented by the longest
phrase that depends on nothing outside the window.  A window can only repeat if
its phrase occurs twice in the corpus; just those windows are compared, by the
fingerprint of all their words.  Windows without such a phrase, as in long runs
of one word, are always compared.

Nulls count as texts without words.  Equal texts get equal results.  An empty
table gives an empty result.  Windows are compared by 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored, text_key
from ledgerline.llm.words import Words, mixed, pieces, runs_of, split_words

WINDOW = 35
ROUNDS = 3

_FAR = 1 << 40
_ALWAYS = 0  # stands for the phrase of windows that have none
_RUN, _PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Phrases(NamedTuple):
    """Named phrases in order: the first word of each, and the words
    ``since`` to ``until`` on which its name and ends depend."""

    names: np.ndarray
    text: np.ndarray
    first: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def joined(self, joins: np.ndarray, name: np.ndarray) -> Phrases:
        """Merge each phrase marked in ``joins`` into the one before it."""
        inner = self.text[1:] == self.text[:-1]
        since = np.append(-_FAR, np.where(inner, self.since[:-1], -_FAR))
        until = np.append(np.where(inner, self.until[1:], _FAR), _FAR)
        heads = np.flatnonzero(~joins)
        tails = np.append(heads[1:], len(joins)) - 1
        return Phrases(name, self.text[heads], self.first[heads], since[heads], until[tails])


def recompressed(words: Words, rounds: int = ROUNDS) -> Phrases:
    """Phrases after some rounds of naming runs and pairs."""
    at = np.arange(len(words.names))
    now = Phrases(words.names, words.text_of_word(), at, at, at + 1)
    for number in range(rounds if len(at) else 0):
        same_text = np.append(False, now.text[1:] == now.text[:-1])
        joins = same_text & np.append(False, now.names[1:] == now.names[:-1])
        heads = np.flatnonzero(~joins)
        length = np.diff(np.append(heads, len(joins))).astype(np.uint64)
        now = now.joined(joins, np.where(length > 1, mixed(now.names[heads] + length * _RUN), now.names[heads]))
        # A coin toss by name makes each symbol the left or the right half of a pair.
        left = (mixed(now.names + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        joins = np.append(False, left[:-1] & ~left[1:] & (now.text[1:] == now.text[:-1]))
        heads = np.flatnonzero(~joins)
        pair = np.append(joins[1:], False)[heads]
        second = now.names[np.minimum(heads + 1, len(joins) - 1)]
        now = now.joined(joins, np.where(pair, mixed(now.names[heads] * _PAIR + second), now.names[heads]))
    return now


def window_phrases(phrases: Phrases, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name and position of the phrase that represents each window: of those
    that depend on its words only, the longest, then the least by name."""
    place = np.full(len(starts), -1)
    if not len(starts):
        return place.astype(np.uint64), place
    length = np.minimum(np.diff(np.append(phrases.first, phrases.first[-1] + 1)), 63).astype(np.uint64)
    names = ((np.uint64(63) - length) << np.uint64(58)) | (phrases.names >> np.uint64(6))
    low = np.searchsorted(np.maximum.accumulate(phrases.since), starts)
    high = np.searchsorted(np.minimum.accumulate(phrases.until[::-1])[::-1], starts + WINDOW, side="right")
    # best[i] is the preferred one of ``step`` phrases from i on; two such stretches cover a range.
    less = lambda one, other: np.where(names[other] < names[one], other, one)
    best, step, span = np.arange(len(names)), 1, high - low
    while (open_ := span >= step).any():
        now = np.flatnonzero(open_ & (span < 2 * step))
        place[now] = less(best[low[now]], best[high[now] - step])
        best, step = less(best[:-step], best[step:]), 2 * step
    return np.where(place < 0, np.uint64(_ALWAYS), names[place]), place


def _windows(part: pa.Array) -> tuple[np.ndarray, ...]:
    """Both halves of the fingerprint, start in its text, phrase and the phrase's
    position of every window, and the bounds of each text's windows."""
    words = split_words(part)
    names, at = runs_of(words.names, words.first, WINDOW)
    checks, _ = runs_of(mixed(words.names ^ _RUN), words.first, WINDOW)
    bounds = np.searchsorted(at, words.first)
    return names, checks, at - np.repeat(words.first[:-1], np.diff(bounds)), *window_phrases(recompressed(words), at), bounds


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases that represent windows: once per text, with 2 if more often."""
    for batch in batches:
        for begin, part in pieces(batch["text"]):
            _, _, _, phrase, place, bounds = _windows(part)
            text = np.repeat(np.arange(len(part)), np.diff(bounds))
            # Neighbouring windows mostly share one occurrence of their phrase.
            new = np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))[: len(phrase)]
            order = np.lexsort((phrase[new], text[new]))
            text, phrase = text[new][order], phrase[new][order]
            first = np.flatnonzero(np.append(True, (phrase[1:] != phrase[:-1]) | (text[1:] != text[:-1]))[: len(phrase)])
            times = np.diff(np.append(first, len(phrase)))
            keys = batch["text_key"].take(pa.array(begin + text[first]))
            yield pa.record_batch([keys, pa.array(phrase[first].view(np.int64)), pa.array(times)], ["text_key", "phrase", "times"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, the windows whose phrase is among the repeated ones: those
    that repeat within the text, and fingerprints and starts of the others."""
    for batch in batches:
        for begin, part in pieces(batch["text"]):
            names, checks, starts, phrase, _, bounds = _windows(part)
            rows = []
            for n in range(len(part)):
                wanted = np.array(batch["phrases"][begin + n].as_py(), np.int64).view(np.uint64)
                chosen = bounds[n] + np.flatnonzero(np.isin(phrase[bounds[n] : bounds[n + 1]], wanted))
                chosen = chosen[np.lexsort((checks[chosen], names[chosen]))]
                same = (names[chosen[1:]] == names[chosen[:-1]]) & (checks[chosen[1:]] == checks[chosen[:-1]])
                heads = np.flatnonzero(np.append(True, ~same)[: len(chosen)])
                times, first = np.diff(np.append(heads, len(chosen))), chosen[heads]
                own = starts[chosen][np.repeat(times, times) > 1]
                rows.append((own, names[first].view(np.int64), checks[first].view(np.int64), starts[first], times > 1))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (_INTS, _LONGS, _LONGS, _INTS, pa.list_(pa.bool_())))]
            yield pa.record_batch(
                [batch["text_key"][begin : begin + len(part)], *columns], ["text_key", "own", "windows", "checks", "starts", "twice"]
            )


_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())


def repeated_windows(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Starts of all repeated windows by text: (text_key, starts array<int>)."""
    texts = documents.select(text_key(F.col(text_col)).alias("text_key"), F.coalesce(text_col, F.lit("")).alias("text"))
    phrases = stored(texts.mapInArrow(_phrase_rows, "text_key binary, phrase long, times long"), "phrases")
    repeated = stored(
        phrases.groupBy("phrase").agg(F.sum("times").alias("times")).filter((F.col("times") > 1) | (F.col("phrase") == _ALWAYS)).select("phrase"),
        "repeated-phrases",
    )
    suspects = stored(
        phrases.select("text_key", "phrase").join(repeated, "phrase").groupBy("text_key").agg(F.collect_set("phrase").alias("phrases")),
        "suspect-texts",
    )
    windows = stored(
        texts.join(suspects, "text_key").select("text_key", "text", "phrases")
        .mapInArrow(_window_rows, "text_key binary, own array<int>, windows array<long>, checks array<long>, starts array<int>, twice array<boolean>")
        .withColumn("row", F.monotonically_increasing_id()),
        "suspect-windows",
    )
    each = windows.select("row", F.explode(F.arrays_zip("windows", "checks", "starts", "twice")).alias("w")).select(
        "row", F.col("w.windows").alias("name"), F.col("w.checks").alias("check"), F.col("w.starts").alias("start"), F.when(F.col("w.twice"), 2).otherwise(1).alias("times")
    )
    known = stored(each.groupBy("name", "check").agg(F.sum("times").alias("times")).filter("times > 1").select("name", "check"), "repeated-windows")
    hits = stored(each.filter("times = 1").join(known, ["name", "check"]).groupBy("row").agg(F.collect_list("start").alias("hits")), "window-hits")
    # Equal texts have equal windows, so any one row speaks for all of them.
    return (
        windows.select("row", "text_key", "own").join(hits, "row", "left")
        .select("text_key", F.concat("own", F.coalesce("hits", F.array().cast("array<int>"))).alias("starts"))
        .filter(F.size("starts") > 0).dropDuplicates(["text_key"])
    )


def removed_words(n_words: int, starts: np.ndarray) -> np.ndarray:
    """Which words of a text lie in a window that begins at one of the starts."""
    steps = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + WINDOW, minlength=n_words + 1)
    return np.cumsum(steps[:n_words]) > 0


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's words without the repeated passages, joined by single
    spaces: (doc_id, n_words, n_removed, kept_text)."""
    repeats = stored(repeated_windows(documents, text_col), "repeats")
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), text_key(F.col(text_col)).alias("text_key"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"]):
                words, texts, removed = split_words(part), [], []
                for n in range(len(part)):
                    first, last = words.first[n : n + 2]
                    starts = batch["starts"][begin + n].as_py()
                    gone = removed_words(last - first, np.array(starts)) if starts else np.zeros(last - first, bool)
                    spans = zip(words.starts[first:last][~gone].tolist(), words.ends[first:last][~gone].tolist())
                    low = words.text_starts[n]
                    data = words.data[low : words.text_starts[n + 1]].tobytes()
                    texts.append(b" ".join([data[a - low : b - low] for a, b in spans]).decode())
                    removed.append(int(gone.sum()))
                columns = [batch["doc_id"][begin : begin + len(part)], pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
                yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    kind = documents.schema[id_col].dataType.simpleString()
    joined = rows.join(repeats, "text_key", "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents."""
    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
