"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's set holds the fingerprints of its five-word shingles; its sketch
holds the 64 smallest.  Sets are similar from a given Jaccard similarity on;
they then share so many of these that missing the required overlap is a chance
of less than one in five million.  The steps:

1. Equal sets are joined to one representative.
2. Inverted lists of the retained values are counted.  A document enters only
   the lists of its rarest values, just enough of them that two similar
   documents meet in one.  Values of common lines and passages rarely count
   among these, which keeps such lists short.
3. Documents that meet any other are listed again by their full sets, where
   fewer values are needed.  The place of a value in both sets bounds what they
   can share, so hopeless pairs of a list are never made.
4. In each list every document is compared with the most typical one.  Only
   documents that this leaves in different groups are compared with each
   other, and only those whose sizes and places allow it: the join key holds
   the set size, so texts that merely share boilerplate never meet.
5. The sketch of a pair's union estimates its similarity.  Pairs that pass are
   confirmed on their full sets.
6. Linked documents form components, named by their smallest id.

A document with fewer than five words has one shingle, all its words.  One
without words, or null, has an empty set and is linked with nothing.  A row
with a null id is linked with nothing, has no component and is kept.  Rows with
equal ids count as one document.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import shared_folder, stored
from ledgerline.llm.words import pieces, runs_of, spans_hashed, split_words
from ledgerline.operators.components import connected_components

SHINGLE = 5
SKETCH = 64
LEAST_PERCENT = 85
SIZE_STEPS = 16  # size classes for each growth by a factor of e
MISSED = 2e-7  # highest chance that the sketches of similar sets share too little


def shingle_sets(part: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text."""
    words = split_words(part, fold_case=True)
    names, at = runs_of(words.names, words.first, SHINGLE)
    bounds = np.searchsorted(at, words.first)
    sizes = np.diff(words.first)
    for n in range(len(part)):
        if 0 < sizes[n] < SHINGLE:
            yield spans_hashed(words.names, words.first[n : n + 1], words.first[n + 1 : n + 2]).view(np.int64)
        else:
            yield np.unique(names[bounds[n] : bounds[n + 1]].view(np.int64))


def _sketched(documents: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"]):
                sets = list(shingle_sets(part))
                columns = [
                    batch["doc_id"][begin : begin + len(part)],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_key binary, sketch array<long>")


def sketch_overlap(least_percent: int) -> int:
    """Values that two full sketches of similar sets share but for a chance of
    ``MISSED``: each of the smallest values of both sets together is common
    with at least the chance of their similarity."""
    least, chance = least_percent / 100, 0.0
    for shared in range(SKETCH + 1):
        chance += comb(SKETCH, shared) * least**shared * (1 - least) ** (SKETCH - shared)
        if chance > MISSED:
            return shared
    return SKETCH


def required_overlap(n_shingles: Column, least_percent: int) -> Column:
    """Values that a sketch shares with that of any similar set.  It is exact
    while both sets fit into their sketches."""
    exact = F.ceil(n_shingles * least_percent / 100)
    return F.when(n_shingles * 100 <= SKETCH * least_percent, exact).otherwise(
        F.floor(F.least(n_shingles, F.lit(SKETCH)) * sketch_overlap(least_percent) / SKETCH)
    ).cast("int")


def _inverted_lists(sets: DataFrame, size: Column, overlap: Column, name: str) -> DataFrame:
    """Entries (value, doc, n, common, at) in the lists of each set's rarest
    values.  ``sets`` has doc, n and ``size`` distinct values, of which similar
    sets share at least ``overlap``; ``at`` is the value's place among them,
    the rarest first, and ``common`` tells how typical the set is."""
    values = sets.select("doc", "n", size.cast("int").alias("size"), overlap.alias("overlap"), F.explode("values").alias("value"))
    shared = stored(values.groupBy("value").count().filter("count > 1"), f"{name}-shared-values")
    # Values of no other set are the rarest; they take up places without a list.
    alone = (F.col("size") - F.count("*")).cast("int").alias("alone")
    places = F.col("size") - F.col("overlap") + 1 - F.col("alone")
    # What depends on all values of a set is aggregated with them: computed
    # beside the explode, it would be computed again for every entry.
    return (
        values.join(shared, "value").groupBy("doc", "n", "size", "overlap")
        .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"), F.sum(F.log2("count")).alias("common"), alone)
        .filter(places > 0)
        .select("doc", "n", "common", "alone", F.posexplode(F.slice("shared", F.lit(1), places)).alias("i", "entry"))
        .select(F.col("entry.value").alias("value"), "doc", "n", "common", (F.col("alone") + F.col("i") + 1).alias("at"))
    )


def _may_be_similar(a: str, b: str, least_percent: int) -> Column:
    """Whether two sets can be similar if the value of this list is the rarest
    one they share: no more than the values behind it can be common."""
    most = F.least(F.col(f"n_{a}") - F.col(f"at_{a}"), F.col(f"n_{b}") - F.col(f"at_{b}")) + 1
    return most * (100 + least_percent) >= (F.col(f"n_{a}") + F.col(f"n_{b}")) * least_percent


def _size_places(size: str, at: str, smaller_is: int, least_percent: int) -> Column:
    """Join keys of a set in the list of one value: as the larger one of a pair
    it has one for its own size, as the smaller one those of all sizes that
    its partner can have.  ``smaller_is`` tells the two sides of a join apart: a key
    is odd where the side with 1 has the smaller set."""
    size, at = F.col(size), F.col(at)
    place = lambda n: 2 * F.floor(F.log(n) * SIZE_STEPS)
    largest = F.floor((size - at + 1) * (100 + least_percent) / least_percent) - size
    partners = F.when(
        largest >= size, F.sequence(place(size) + smaller_is, place(F.greatest(largest, size)) + smaller_is, F.lit(2).cast("long"))
    ).otherwise(F.array().cast("array<long>"))
    return F.concat(partners, F.array(place(size) + 1 - smaller_is))


def _sketches_agree(a: str, b: str, least_percent: int) -> Column:
    """Whether two sets can be similar by the sketch of their union, which holds
    the smallest values of both sketches: the share of these that both sets
    have estimates the similarity.  It is exact while the union fits into it."""
    common = F.array_intersect(a, b)
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    size = F.size(a) + F.size(b) - F.size(common)
    required = F.when(size <= SKETCH, F.ceil(size * least_percent / 100)).otherwise(sketch_overlap(least_percent))
    return (F.size(common) >= required) & (F.size(F.array_intersect(common, union)) >= required)


def _full_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, n, values) of the wanted documents, with all shingles as values."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"]):
                sets = pa.array(list(shingle_sets(part)), pa.list_(pa.int64()))
                yield pa.record_batch({"doc": batch["doc_id"][begin : begin + len(part)], "values": sets})

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.join(wanted, documents["doc_id"] == wanted["doc"], "left_semi")
    sets = texts.mapInArrow(collect, f"doc {kind}, values array<long>")
    return sets.select("doc", F.size("values").cast("long").alias("n"), "values").dropDuplicates(["doc"])


def _confirmed(pairs: DataFrame, leaders: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) that are similar on their full sets."""
    side = lambda frame, column, name: frame.select(F.col("doc").alias(name), F.col(column).alias(f"{column}_{name}"))
    likely = (
        pairs.join(side(leaders, "values", "a"), "a").join(side(leaders, "values", "b"), "b")
        .filter(_sketches_agree("values_a", "values_b", least_percent))
        .select("a", "b")
    )
    both = likely.join(side(sets, "values", "a"), "a").join(side(sets, "values", "b"), "b")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch["values_a"], batch["values_b"]):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * shared >= least_percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "values_a", "values_b").mapInArrow(confirm, f"a {kind}, b {kind}")


def _ordered(first: str, second: str) -> list[Column]:
    """The two documents of a pair and their set sizes, smaller id first."""
    swap = F.col(first) > F.col(second)
    pick = lambda x, y: F.when(swap, F.col(y)).otherwise(F.col(x))
    sizes = (f"n_{first}", f"n_{second}")
    return [pick(first, second).alias("a"), pick(second, first).alias("b"), pick(*sizes).alias("n_a"), pick(*reversed(sizes)).alias("n_b")]


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """Set size, component and verdict of every document: (doc_id, n_shingles,
    component_id, kept).  Documents with a similarity of ``least_percent`` or
    more are linked; one document of each component is kept."""
    shared_folder(documents.sparkSession)
    documents = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(_sketched(documents), "sketches")
    filled = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("doc")), "distinct-sets")
    leaders = stored(
        filled.join(first.withColumnRenamed("set_key", "key"), (F.col("doc_id") == F.col("doc")) & (F.col("set_key") == F.col("key")))
        .select("doc", F.col("n_shingles").alias("n"), F.col("sketch").alias("values")).dropDuplicates(["doc"]),
        "set-leaders",
    )
    retained = _inverted_lists(leaders, F.least("n", F.lit(SKETCH)), required_overlap(F.col("n"), least_percent), "sketch")
    met = retained.select("value", "doc").join(retained.groupBy("value").count().filter("count > 1"), "value")
    sets = stored(_full_sets(documents, stored(met.select("doc").distinct(), "met-documents")), "shingle-sets")

    least = F.ceil(F.col("n") * least_percent / 100).cast("int")
    entries = stored(_inverted_lists(sets, F.col("n"), least, "full"), "inverted-lists")
    typical = entries.groupBy("value").agg(F.max(F.struct("common", "doc", "n", "at")).alias("top"), F.count("*").alias("size"))
    tops = stored(
        typical.filter("size > 1").select("value", F.col("top.doc").alias("top"), F.col("top.n").alias("n_top"), F.col("top.at").alias("at_top"), "size"),
        "list-tops",
    )
    listed = entries.select("value", "doc", F.col("n").alias("n_doc"), F.col("at").alias("at_doc")).join(tops, "value")
    pairs = listed.filter((F.col("doc") != F.col("top")) & _may_be_similar("doc", "top", least_percent)).select(*_ordered("doc", "top")).distinct()
    links = stored(_confirmed(pairs, leaders, sets, least_percent), "links-with-typical")

    grouped = connected_components(links)
    named = lambda frame, column: frame.join(
        grouped.select(F.col("node").alias(column), F.col("component").alias(f"group_{column}")), column, "left"
    ).withColumn(f"group_{column}", F.coalesce(f"group_{column}", column))
    members = stored(
        named(named(listed.filter("size > 2").select("value", "doc", "n_doc", "at_doc", "top"), "doc"), "top"), "list-members"
    )
    outside = members.filter("group_doc != group_top").select(
        "value", F.col("doc").alias("other"), F.col("n_doc").alias("n_other"), F.col("at_doc").alias("at_other"),
        F.col("group_doc").alias("group_other"), F.explode(_size_places("n_doc", "at_doc", 0, least_percent)).alias("place"),
    )
    rest = (
        members.filter("doc != top").withColumn("place", F.explode(_size_places("n_doc", "at_doc", 1, least_percent)))
        .join(outside, ["value", "place"])
        .filter((F.col("group_doc") != F.col("group_other")) & _may_be_similar("doc", "other", least_percent))
        .select(*_ordered("doc", "other")).distinct()
    )
    links = links.unionByName(stored(_confirmed(rest, leaders, sets, least_percent), "links-between-groups"))
    components = connected_components(links).select(F.col("node").alias("doc"), "component")
    found = first.join(components, "doc", "left").select("set_key", F.coalesce("component", "doc").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return rows.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, text_col: str = "text", least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row of each component, the first one, with all its columns.

    Rows are told apart by their place, not by id: repeated rows are copies of
    each other, and a text stays if only another row with its id has a copy.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "documents")
    texts = rows.select("row", F.col("document")[text_col].alias("text"))
    dropped = near_duplicate_groups(texts, "row", "text", least_percent).filter("NOT kept").select(F.col("doc_id").alias("row"))
    return rows.join(dropped, "row", "left_anti").select("document.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), least_percent=LEAST_PERCENT)
