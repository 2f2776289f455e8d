"""Collocations: phrases of two to four words that belong together.

Texts are parsed into chunks that begin and end where three words in a row have
a certain hash, and that overlap by these three words.  Equal passages
therefore give equal chunks, wherever they lie, and each chunk needs to be
looked into only once: its phrases count as often as the chunk occurs.  A phrase
belongs to the chunk in which it begins before the overlap, so it counts once.

A phrase can only be frequent if its parts are.  So fingerprints are counted
first, one length after the other.  A bitmap of fixed size marks the frequent
ones, and longer phrases are counted only where both of their parts are marked.
The phrases themselves are counted at last, where all is marked.  Phrases that
are marked by chance are counted too, so fingerprints never change a result.

A phrase's score is that of its weakest cut: how often the phrase occurs,
against how often the two parts do.  A phrase that mostly occurs inside a longer
one is dropped in favour of that.

Nulls count as empty texts and a null language as ``und``.  Repeated rows count
each time.  Equal scores are ordered by frequency, then by phrase.  Very long
texts are parsed whole.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import FOLD_CASE, cut_out, pieces, runs_of, spans_hashed, text_bytes, word_bounds, word_names

LONGEST = 4
LEAST_COUNT = 30
WITHIN_PERCENT = 80
BEST = 2000
OVERLAP = LONGEST - 1
CHUNK_WORDS = 64  # average distance of chunk borders
FILTER_BITS = 1 << 26
BLOCK_BYTES = 1 << 20  # texts or chunks that a task looks into at a time

_BITMAP_BITS = 32768  # bits of one value of bitmap_construct_agg
_SPACE, _BREAK = 32, 10
_IS_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_IS_WORD = ~_IS_BREAK & ~np.isin(np.arange(256), [32, 9])


def _normalised(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one byte after each, a space or a line break
    where a piece ends; also the words' starts and ends, and each text's first."""
    data, bounds = text_bytes(part)
    starts, ends = word_bounds(data, bounds, _IS_WORD)
    first = np.searchsorted(starts, bounds)
    breaks = np.append(0, np.cumsum(_IS_BREAK[data]))
    following = np.append(starts[1:], len(data))[: len(starts)]
    broken = breaks[following] > breaks[ends]
    lengths = ends - starts
    new_starts = np.cumsum(lengths + 1) - lengths - 1
    source = np.arange((lengths + 1).sum()) - np.repeat(new_starts - starts, lengths + 1)
    text = FOLD_CASE[data[np.minimum(source, max(len(data) - 1, 0))]] if len(starts) else np.zeros(0, np.uint8)
    text[new_starts + lengths] = np.where(broken, _BREAK, _SPACE)
    return text, new_starts, new_starts + lengths, first


def chunks(part: pa.Array, distance: int = CHUNK_WORDS) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Chunks of texts, the text of each, and how many of its words come before
    the overlap with the next one."""
    data, starts, ends, first = _normalised(part)
    text = np.repeat(np.arange(len(part)), np.diff(first))
    windows, at = runs_of(word_names(data, starts, ends), first, OVERLAP)
    border = np.zeros(len(starts) + 1, bool)
    border[at[windows % np.uint64(distance) == 0]] = True
    border[first[:-1]] = True
    heads = np.flatnonzero(border[:-1])
    owned = np.diff(np.append(heads, len(starts)))
    # The last chunk of a text has no overlap; others end with the next one's first words.
    last = np.minimum(heads + owned + OVERLAP, first[text[heads] + 1]) - 1
    last = np.where(np.append(text[heads][1:] == text[heads][:-1], False), last, heads + owned - 1)
    # Chunks next to each other overlap, every fourth ones never do if chunks have a word or more.
    order = np.argsort(np.arange(len(heads)) % (OVERLAP + 1), kind="stable")
    parts = [cut_out(data, starts[heads[k :: OVERLAP + 1]], ends[last[k :: OVERLAP + 1]]) for k in range(OVERLAP + 1)]
    return pa.concat_arrays(parts).take(pa.array(np.argsort(order))), text[heads], owned


def _chunk_rows(distance: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"], BLOCK_BYTES):
                found, text, owned = chunks(part, distance)
                yield pa.record_batch(
                    [batch["lang"].take(pa.array(begin + text)), found.cast(pa.binary()), pa.array(owned.astype(np.int32))], ["lang", "chunk", "owned"]
                )

    return parse


def marked(names: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which fingerprints are marked in a bitmap of a power of two bits."""
    bits = names & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


class Words(NamedTuple):
    """Words of chunks: their bounds, fingerprints and chunks, which of them a
    phrase may begin with, and how many line breaks come before each byte."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray
    chunk: np.ndarray
    last: np.ndarray
    owned: np.ndarray

    def phrases(self, length: int, marks: list[np.ndarray]) -> np.ndarray:
        """First words of the phrases of so many words.  ``marks`` has a bitmap
        for each length; a phrase is left out where one of its parts or the
        phrase itself is not marked."""
        at = self.owned[self.owned + length <= self.last[self.owned]]
        for part, bitmap in enumerate(marks[:length], 1):
            if part >= length - 1:
                for skip in range(length - part + 1):
                    at = at[marked(spans_hashed(self.names, at + skip, at + skip + part), bitmap)]
        return at


def chunk_words(data: np.ndarray, bounds: np.ndarray, owned: np.ndarray) -> Words:
    starts, ends = word_bounds(data, bounds, _IS_WORD)
    first = np.searchsorted(starts, bounds)
    chunk = np.repeat(np.arange(len(owned)), np.diff(first))
    place = np.arange(len(starts))
    # A piece ends where a line break follows, or with its chunk.
    closed = np.flatnonzero(np.append(data, np.uint8(_BREAK))[ends] == _BREAK) + 1
    stops = np.union1d(closed, first)
    last = stops[np.searchsorted(stops, place, side="right")] if len(place) else place
    return Words(data, starts, ends, word_names(data, starts, ends), chunk, last, np.flatnonzero(place - first[chunk] < owned[chunk]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Words]]:
    """Batches of chunks joined to blocks of ``BLOCK_BYTES``, with their words."""
    rows, size = [], 0

    def block() -> tuple[pa.Table, Words]:
        table = pa.Table.from_batches(rows).combine_chunks()
        data, bounds = text_bytes(table["chunk"].chunk(0).cast(pa.large_binary()))
        return table, chunk_words(data, bounds, table["owned"].to_numpy())

    for batch in batches:
        if batch.num_rows:
            rows.append(batch)
            size += batch["chunk"].nbytes
        if size > BLOCK_BYTES:
            yield block()
            rows, size = [], 0
    if rows:
        yield block()


def _name_counts(length: int, marks: list[np.ndarray]):
    """How often the fingerprint of each phrase occurs in a block."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, words in _blocks(batches):
            at = words.phrases(length, marks)
            names = spans_hashed(words.names, at, at + length)
            order = np.argsort(names)
            names, copies = names[order], table["copies"].to_numpy()[words.chunk[at]][order]
            heads = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
            counts = np.add.reduceat(copies, heads) if len(heads) else copies
            yield pa.record_batch([pa.array(names[heads].view(np.int64)), pa.array(counts)], ["name", "n"])

    return counted


def _phrase_counts(marks: list[np.ndarray]):
    """How often each marked phrase occurs in a block."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, words in _blocks(batches):
            langs, copies = table["lang"].combine_chunks().dictionary_encode(), table["copies"].combine_chunks()
            for length in range(1, LONGEST + 1):
                at = words.phrases(length, marks)
                # Phrases that begin ``length`` words apart don't overlap.
                groups = [at[at % length == k] for k in range(length)]
                values = pa.concat_arrays([cut_out(words.data, words.starts[g], words.ends[g + length - 1]) for g in groups])
                chunk = pa.array(words.chunk[np.concatenate(groups)])
                found = pa.table({"lang": langs.take(chunk), "phrase": values, "n": copies.take(chunk)})
                total = found.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
                columns = [total["lang"].cast(pa.string()), total["phrase"].cast(pa.binary()), total["n_sum"]]
                table_ = pa.table([*columns, pa.array(np.full(total.num_rows, length, np.int32))], ["lang", "phrase", "n", "words"])
                yield from table_.combine_chunks().to_batches()

    return counted


def _bitmap(frequent: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the fingerprints of phrases, built in parts of 4 KB."""
    place = F.col("name").bitwiseAND(F.lit(bits - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    marks = np.zeros(max(bits, _BITMAP_BITS) // 8, np.uint8)
    for part, found in parts.toLocalIterator():
        marks[(part - 1) * _BITMAP_BITS // 8 : part * _BITMAP_BITS // 8] = np.frombuffer(found, np.uint8)
    return marks


def phrase_counts(
    documents: DataFrame, least: int = LEAST_COUNT, distance: int = CHUNK_WORDS, filter_bits: int = FILTER_BITS,
    lang_col: str = "lang", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of one to four words (lang, words, phrase, a), and the
    number of all words (lang, n)."""
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    parsed = texts.mapInArrow(_chunk_rows(distance), "lang string, chunk binary, owned int")
    dictionary = stored(parsed.groupBy("lang", "chunk", "owned").agg(F.count(F.lit(1)).alias("copies")), "chunks")
    marks: list[np.ndarray] = []
    for length in range(1, LONGEST + 1):
        names = dictionary.select("chunk", "owned", "copies").mapInArrow(_name_counts(length, marks), "name long, n long")
        marks.append(_bitmap(names.groupBy("name").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), filter_bits))
    counted = dictionary.mapInArrow(_phrase_counts(marks), "lang string, phrase binary, n long, words int")
    frequent = counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("owned") * F.col("copies")).alias("n"))
    return stored(frequent.withColumn("phrase", F.col("phrase").cast("string")), "frequent-phrases"), totals


def _cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase with each place where it can be cut, and the two parts."""
    words = F.split("phrase", " ", -1)
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    return cut.select(
        "*", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("words")), " ").alias("right"),
    )


def collocations(documents: DataFrame, best: int = BEST, within_percent: int = WITHIN_PERCENT, **options: object) -> DataFrame:
    """The ``best`` phrases of each language: (lang, rank, phrase, a, l, r, n, score)."""
    counts, totals = phrase_counts(documents, **options)
    phrases = counts.filter("words > 1")
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("part_a"))
    side = lambda name, count: parts.select("lang", F.col("part").alias(name), F.col("part_a").alias(count))
    scored = (
        _cuts(phrases).join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("(CAST(a AS DECIMAL(20,0)) * 2000000) DIV (CAST(l AS DECIMAL(20,0)) + r)"))
        .groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    # All shorter phrases inside each phrase, by first word and number of words.
    inner = F.expr(
        "filter(flatten(transform(sequence(1, words), i -> transform(sequence(2, greatest(words - 1, 2)), k -> "
        "if(i + k <= words + 1 AND k < words, array_join(slice(split(phrase, ' ', -1), i, k), ' '), NULL)))), x -> x IS NOT NULL)"
    )
    longer = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR CAST(longer AS DECIMAL(20,0)) * 100 < CAST(a AS DECIMAL(20,0)) * {within_percent}"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
