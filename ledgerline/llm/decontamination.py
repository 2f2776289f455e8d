"""Benchmark decontamination: find and remove passages of test items.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  A test item's windows are its 13 consecutive words; a shorter item is
one window.  Any such window covers an aligned block of about half its length,
so of each document only every seventh block is looked up in the hash set of
blocks from the test items.  The few hits carry their surroundings along, and
these are compared word by word with the items' windows.  One pass over the
documents serves windows of all lengths.

What is looked up is broadcast while it takes at most ``MOST_BROADCAST`` bytes
and joined by shuffling beyond that.  Documents are judged by text, so equal
texts share one result, whatever their ids.  Nulls have no words.  Without test
items no document is hit, and an empty documents table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored, text_key

WINDOW = 13
_STEP = (WINDOW + 1) // 2
MOST_BROADCAST = 128 << 20
ROW_BYTES = 64  # what a broadcast row takes besides its values
CONTAMINATED_SHARE = 20  # at least one word in twenty is hit

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """Words of a text for comparison; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_WORD), 0)


def word_count(text: Column) -> Column:
    """Number of :func:`normal_words`, without changing the text's case first."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD_IN_ANY_CASE)).cast("long")


def _block(length: Column) -> Column:
    """Words in a block, so that each window of this length covers an aligned one."""
    return ((length + 1) / 2).cast("int")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: (length, window, item_ids)."""
    worded = items.select(F.col(id_col).cast("string").alias("item_id"), normal_words(F.col(text_col)).alias("words"))
    sized = worded.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    at = sized.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    windows = at.select("item_id", "length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("window"))
    return windows.groupBy("length", "window").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _beside(small: DataFrame) -> DataFrame:
    """A frame to look rows up in, broadcast if it is small enough."""
    taken = small.select(F.sum(F.octet_length(F.to_json(F.struct("*"))) + ROW_BYTES)).first()[0] or 0
    return F.broadcast(small) if taken <= MOST_BROADCAST else small


def _aligned_blocks(words: Column, steps: list[int]) -> Column:
    """(step, at) of every block of ``step`` words that begins at a multiple of it."""
    def of(step: int) -> Column:
        starts = F.when(F.size(words) >= step, F.sequence(F.lit(1), F.size(words) - step + 1, F.lit(step)))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.struct(F.lit(step).alias("step"), at.alias("at"))
        )

    return F.concat(*map(of, steps))


def benchmark_hits(
    documents: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Texts that hold a window of a test item: (text_key, n_hit, item_ids).

    ``text_key`` is the key of the document's text, ``n_hit`` the
    number of its words that lie in such windows."""
    windows = stored(item_windows(items, item_id_col, item_text_col), "item-windows")
    blocks = stored(
        windows.select("length", _block(F.col("length")).alias("step"), F.split("window", " ").alias("words"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("step") + 1)))
        .select("length", "step", F.xxhash64(F.slice("words", F.col("at"), F.col("step"))).alias("name"))
        .distinct(),
        "item-blocks",
    )
    steps = sorted(r[0] for r in blocks.select("step").distinct().collect())  # 7 values at most
    words = documents.select(text_key(F.col(text_col)).alias("text_key"), normal_words(F.col(text_col)).alias("words"))
    looked_up = (
        words.withColumn("block", F.explode(_aligned_blocks(F.col("words"), steps or [_STEP])))
        .select("text_key", "words", "block.*")
        .withColumn("name", F.xxhash64(F.slice("words", F.col("at"), F.col("step"))))
        .withColumn("first", F.greatest(F.col("at") - F.col("step"), F.lit(1)))
        .withColumn("near", F.slice("words", F.col("first"), F.col("at") - F.col("first") + 2 * F.col("step")))
        .drop("words", "at")
        .join(_beside(blocks), ["step", "name"])
    )
    candidates = (
        looked_up.filter(F.size("near") >= F.col("length"))
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.size("near") - F.col("length"))))
        .select(
            "text_key", "length", (F.col("first") + F.col("k")).alias("start"),
            F.array_join(F.slice("near", F.col("k") + 1, F.col("length")), " ").alias("window"),
        )
    )
    exact = candidates.join(_beside(windows), ["length", "window"])
    places = exact.groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
    )
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, p: F.struct(
            (s["n"] + F.greatest(p["start"] + p["length"] - F.greatest(s["end"], p["start"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], p["start"] + p["length"]).alias("end"),
        ),
        lambda s: s["n"],
    )
    return places.select("text_key", covered.cast("long").alias("n_hit"), "item_ids")


def _with_hits(documents: DataFrame, items: DataFrame, text_col: str) -> DataFrame:
    """Every document as a struct with its ``n_words``, ``n_hit`` and ``item_ids``."""
    hits = _beside(stored(benchmark_hits(documents, items, text_col), "benchmark-hits"))
    text = F.col(text_col)
    marked = documents.select(F.struct("*").alias("document"), text_key(text).alias("text_key"), word_count(text).alias("n_words"))
    return marked.join(hits, "text_key", "left").select(
        "document", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def _is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def contamination(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, the words hit, the items they come from, and
    whether the hit share makes it contaminated."""
    return _with_hits(documents, items, text_col).select(
        F.col("document")[id_col].alias("doc_id"), "n_words", "n_hit", "item_ids", _is_contaminated().alias("contaminated")
    )


def clean_of_benchmarks(documents: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return _with_hits(documents, items, text_col).filter(~_is_contaminated()).select("document.*")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of all documents by all benchmark items."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return contamination(read("documents"), read("benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
