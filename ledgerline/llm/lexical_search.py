"""Ranked lexical search: the best documents for every item of a query set.

The score is an integer BM25: each term of an item adds its weight times its
saturated frequency in the document.

Documents are indexed in blocks.  A block's lists hold, for each term, the
documents by falling impact.  All lists of an item are read on together, without
random access.  What was read of a document is a lower bound of its score, and
what its other lists can still hold gives an upper one.  Documents whose upper
bound cannot reach the best ones are passed over.  Reading goes on until the
best documents, their ties and their final scores are settled.  The best of all
blocks are then ranked together.

Items are held in memory by each task, in groups of up to ``GROUP_BYTES`` of
text; a larger query set takes several passes.  Each row of it is an item of its
own.  Nulls and texts without terms match nothing.  Equal scores are ordered by
id, so repeated documents all appear, in place of worse ones.  Empty tables give
an empty result.  Texts are read whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import FOLD_CASE, cut_out, pieces, text_bytes, word_bounds

BEST = 10
FIRST_READ = 256  # entries of each list that are read at first
GROUP_BYTES = 4 << 20
BLOCK_DOCUMENTS = 1 << 16
BLOCK_POSTINGS = 4 << 20

_BYTES = np.arange(256)
_IS_TERM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

SCORED = "item long, doc_id {id}, score long"


class Terms(NamedTuple):
    """Terms of consecutive texts; text d has ``first[d]`` to ``first[d + 1]``."""

    values: pa.Array
    first: np.ndarray


def split_terms(part: pa.Array) -> Terms:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    data, bounds = text_bytes(part)
    starts, ends = word_bounds(data, bounds, _IS_TERM)
    return Terms(cut_out(FOLD_CASE[data], starts, ends), np.searchsorted(starts, bounds))


class Queries(NamedTuple):
    """Items as (term, repeats) arrays over a common vocabulary."""

    vocabulary: pa.Array
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def read_queries(texts: Sequence[str | None]) -> Queries:
    found = split_terms(next(pieces(pa.array(texts, pa.string()), 1 << 62))[1])
    vocabulary = found.values.unique()
    places = pc.index_in(found.values, vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    each = [np.unique(places[a:b], return_counts=True) for a, b in zip(found.first[:-1], found.first[1:])]
    return Queries(vocabulary, [e[0] for e in each], [e[1] for e in each])


def _postings(vocabulary: pa.Array):
    """Per document its number of terms, and which query terms it has how often."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"]):
                found = split_terms(part)
                places = pc.fill_null(pc.index_in(found.values, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                text = np.repeat(np.arange(len(part)), np.diff(found.first))
                hits = places >= 0
                keys, times = np.unique(text[hits] * len(vocabulary) + places[hits], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(len(part) + 1) * max(len(vocabulary), 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (keys % max(len(vocabulary), 1), times)]
                yield pa.record_batch(
                    [batch["doc_id"][begin : begin + len(part)], pa.array(np.diff(found.first)), *lists], ["doc_id", "n", "terms", "times"]
                )

    return index


def weights(documents: int, holders: np.ndarray) -> np.ndarray:
    """Weight of terms that so many of all documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(h) + 1))) for h in holders], np.int64)


class ImpactLists(NamedTuple):
    """Documents and impacts by term, the highest impact first."""

    documents: np.ndarray
    impacts: np.ndarray
    first: np.ndarray
    size: int

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[term], self.first[term + 1])
        return self.documents[part], self.impacts[part]


def impact_lists(documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_documents: int, n_terms: int) -> ImpactLists:
    order = np.lexsort((documents, -impacts, terms))
    return ImpactLists(documents[order], impacts[order], np.searchsorted(terms[order], np.arange(n_terms + 1)), n_documents)


def best_documents(lists: ImpactLists, terms: np.ndarray, repeats: np.ndarray, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents with a score above 0, and their scores.  Equal
    scores go to the smaller document."""
    unread = [(d, i * r) for (d, i), r in zip(map(lists.of, terms.tolist()), repeats.tolist()) if len(d)]
    known = np.zeros(lists.size, np.int64)
    met: list[list[np.ndarray]] = [[] for _ in unread]
    step = FIRST_READ
    while True:
        highest = np.zeros(len(unread), np.int64)
        for k, (documents, impacts) in enumerate(unread):
            known[documents[:step]] += impacts[:step]
            met[k].append(documents[:step])
            unread[k] = documents[step:], impacts[step:]
            highest[k] = impacts[step] if len(impacts) > step else 0
        top = np.argpartition(-known, min(best, len(known)) - 1)[:best]
        limit = known[top].min() if len(known) >= best else 0
        if not highest.any():
            break
        upper = known + highest.sum()
        for high, parts in zip(highest.tolist(), met):
            for documents in parts if high else ():
                upper[documents] -= high
        possible = upper >= max(limit, 1)
        if possible.sum() <= best and (upper == known)[possible].all():
            break
        if possible.mean() < 0.5:  # the others need not be followed any longer
            for k, (documents, impacts) in enumerate(unread):
                open_ = possible[documents]
                unread[k] = documents[open_], impacts[open_]
        step *= 4
    found = np.flatnonzero(known >= max(limit, 1))
    found = found[np.lexsort((found, -known[found]))][:best]
    return found, known[found]


def _searched(queries: Queries, items: Sequence[int], weight: np.ndarray, documents: int, length: int, best: int):
    """The best documents of each block of postings for every item."""

    def scan(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(block).combine_chunks()
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending")]))
        n = table["n"].to_numpy()
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        owner = np.repeat(np.arange(len(n)), sizes)
        terms, times = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
        norm = 25 + (75 * n * documents) // max(length, 1)
        impacts = weight[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[owner]))
        lists = impact_lists(owner, terms, impacts, len(n), len(weight))
        found = [best_documents(lists, t, r, best) for t, r in zip(queries.terms, queries.repeats)]
        item = np.repeat(np.array(items, np.int64), [len(f[0]) for f in found])
        ids = table["doc_id"].combine_chunks().take(pa.array(np.concatenate([f[0] for f in found])))
        return pa.record_batch([pa.array(item), ids, pa.array(np.concatenate([f[1] for f in found]))], ["item", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, postings = [], 0, 0
        for batch in batches:
            block.append(batch)
            rows += len(batch)
            postings += len(batch["terms"].flatten())
            if rows >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                yield scan(block)
                block, rows, postings = [], 0, 0
        if rows:
            yield scan(block)

    return search


def _groups(items: DataFrame, item_col: str, text_col: str, most: int) -> Iterator[list[tuple[object, str | None]]]:
    """The items in groups of up to ``most`` characters of text."""
    group, size = [], 0
    for item, text in items.select(item_col, text_col).toLocalIterator():
        if group and size + len(text or "") > most:
            yield group
            group, size = [], 0
        group.append((item, text))
        size += len(text or "")
    if group:
        yield group


def search(
    documents: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", item_col: str = "item_id",
    text_col: str = "text", group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """The ``best`` documents of every item: (item_id, rank, doc_id, score)."""
    spark, kind = documents.sparkSession, documents.schema[id_col].dataType.simpleString()
    item_kind = items.schema[item_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    results, begin = [], 0
    for group in _groups(items, item_col, text_col, group_bytes):
        queries = read_queries([text for _, text in group])
        postings = stored(
            rows.mapInArrow(_postings(queries.vocabulary), f"doc_id {kind}, n long, terms array<int>, times array<int>"), "query-postings"
        )
        total = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holders = np.zeros(len(queries.vocabulary), np.int64)
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[term] = count
        scan = _searched(queries, range(begin, begin + len(group)), weights(total[0] or 0, holders), total[0] or 0, total[1] or 0, best)
        names = spark.createDataFrame([(begin + k, item) for k, (item, _) in enumerate(group)], f"item long, item_id {item_kind}")
        results.append(stored(postings.mapInArrow(scan, SCORED.format(id=kind)), "best-of-blocks").join(F.broadcast(names), "item"))
        begin += len(group)
    if not results:
        return spark.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {kind}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
