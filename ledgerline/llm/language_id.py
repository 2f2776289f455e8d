"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of character n-grams within
words, a word being read with the space before and after it.  The n-grams of
all languages share sorted arrays of fingerprints, one per order, with one
column of log probabilities per language.  A text gets the language with the
lowest cross-entropy per character.

The models are fitted on all labelled documents.  A sample calibrates the
largest cross-entropy that is usual for a language, by models that lack the
sample; texts beyond it are marked as rejected.  A language with too few
documents for that has no limit.  Nulls and texts without a letter are ``und``
with score 0, and so are all texts if no document has a language; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import mixed, pieces, split_words

ORDER = 5
CHECKED_ROWS = 2000
LEAST_CHECKED = 100  # fewer texts don't show what is usual
UNKNOWN = "und"
USUAL_SHARE = 0.999  # of a language's own texts, which are not rejected
DISCOUNT = 0.75
SCORED_BYTES = 1 << 20

_ORDER_SEEDS = np.random.default_rng(9).integers(1, 1 << 63, ORDER + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Grams(NamedTuple):
    """Characters of words, each with its spaces, and the n-grams ending there.

    ``names[o][i]`` names the n-gram of order o + 1 that ends at character i;
    it lies within the word if ``place[i] >= o``."""

    place: np.ndarray
    word: np.ndarray
    names: list[np.ndarray]
    letters: np.ndarray


def character_grams(words: list[str]) -> Grams:
    """N-grams of lower-cased words."""
    text = (" " + "  ".join(words) + " ").lower() if words else ""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    spaces = np.flatnonzero(codes == 32)
    starts = spaces[::2]
    word = np.repeat(np.arange(len(starts)), spaces[1::2] - starts + 1)
    names = [mixed(codes * _ORDER_SEEDS[0])]
    for order in range(1, ORDER):
        earlier = np.concatenate([np.zeros(min(order, len(codes)), np.uint64), codes[:-order]])[: len(codes)]
        names.append(mixed(names[-1] + (earlier + np.uint64(1)) * _ORDER_SEEDS[order]))
    letters = np.zeros(len(starts), bool)
    is_letter = np.zeros(1 + max(map(ord, set(text)), default=0), bool)
    is_letter[[ord(c) for c in set(text) if c.isalpha()]] = True
    letters[word[is_letter[codes]]] = True
    return Grams(np.arange(len(codes)) - starts[word], word, names, letters)


class Table(NamedTuple):
    """Values by fingerprint, one column per language."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key, and whether it is there."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


class LanguageModels(NamedTuple):
    """Log probabilities of n-grams and back-off weights of contexts by order,
    and the usual limit of cross-entropy for each language."""

    languages: list[str]
    grams: list[Table]
    backoff: list[Table]
    unseen: float
    limits: np.ndarray

    def word_scores(self, grams: Grams) -> np.ndarray:
        """Log probability of each word in every language."""
        targets = np.flatnonzero(grams.place > 0)
        scores = np.zeros((len(targets), len(self.languages)), np.float32)
        open_ = np.arange(len(targets))
        for order in range(ORDER - 1, -1, -1):
            now = open_[grams.place[targets[open_]] >= order]
            at, there = self.grams[order].find(grams.names[order][targets[now]])
            scores[now[there]] += self.grams[order].values[at[there]]
            missed = now[~there]
            if order:
                at, known = self.backoff[order].find(grams.names[order - 1][targets[missed] - 1])
                scores[missed[known]] += self.backoff[order].values[at[known]]
            else:
                scores[missed] += self.unseen
            left = np.ones(len(targets), bool)
            left[now[there]] = False
            open_ = open_[left[open_]]
        first = np.flatnonzero(grams.place[targets] == 1)
        return np.add.reduceat(scores, first, axis=0) if len(first) else scores[:0]


def _languages_known(labelled: DataFrame, lang_col: str) -> dict[str, int]:
    rows = labelled.filter(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect()
    return {r[0]: r[1] for r in sorted(rows)}


def _distinct_words(part: pa.Array) -> tuple[object, list[str], np.ndarray]:
    words = split_words(part)
    _, first, inverse = np.unique(words.names, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    return words, [data[a:b].decode() for a, b in zip(words.starts[first], words.ends[first])], inverse


def _words_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language with their count in all texts, and in those that
    aren't set aside."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        for lang in np.unique(codes):
            rows = batch.filter(pa.array(codes == lang))
            learned = ~rows["aside"].to_numpy(zero_copy_only=False)
            for begin, part in pieces(rows["text"]):
                words, distinct, inverse = _distinct_words(part)
                counts = [np.bincount(inverse, w, len(distinct)).astype(np.int64) for w in (None, learned[begin + words.text_of_word()])]
                yield pa.record_batch([np.full(len(distinct), lang), pa.array(distinct, pa.string()), *counts], ["code", "word", "n", "n_learned"])


def _grams_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of distinct words with their context and their shorter n-gram.
    Below the highest order only those that begin a word are counted, as the
    others count by the distinct characters before them."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        for lang in np.unique(codes):
            rows = batch.filter(pa.array(codes == lang))
            grams = character_grams(rows["word"].to_pylist())
            for order in range(ORDER):
                ends = np.flatnonzero((grams.place > 0) & (grams.place >= order))
                keys, first, inverse = np.unique(grams.names[order][ends], return_index=True, return_inverse=True)
                total = lambda weight: np.bincount(inverse, weight, len(keys)).astype(np.int64)
                counts = (grams.place[ends] == order) | (order == ORDER - 1)
                n, learned = (rows[c].to_numpy()[grams.word[ends]] for c in ("n", "n_learned"))
                before, shorter = (grams.names[order - 1][ends[first] - k] if order else np.zeros(len(keys), np.uint64) for k in (1, 0))
                columns = {
                    "code": np.full(len(keys), lang), "length": np.full(len(keys), order, np.int32),
                    "gram": keys.view(np.int64), "before": before.view(np.int64), "shorter": shorter.view(np.int64),
                    "n": total(n * counts), "n_learned": total(learned * counts), "learned": total(learned) > 0,
                }
                yield pa.record_batch({k: pa.array(v) for k, v in columns.items()})


def _build(counted: pa.Table, weight: str, languages: list[str]) -> LanguageModels:
    """Models from the n-grams of all languages, counted by ``weight``."""
    length, code, counts = (counted[c].to_numpy() for c in ("length", "code", weight))
    gram, before, shorter = (counted[c].to_numpy().view(np.uint64) for c in ("gram", "before", "shorter"))
    n = len(languages)
    tables, backoff = [], [Table(np.zeros(0, np.uint64), np.zeros((0, n), np.float32))]
    alphabet = len(np.unique(gram[length == 0])) + 1
    lower = None
    for order in range(ORDER):
        now, longer = np.flatnonzero(length == order), np.flatnonzero(length == order + 1)
        keys, first, inverse = np.unique(gram[now], return_index=True, return_inverse=True)
        seen = np.bincount(inverse * n + code[now], counts[now], len(keys) * n)
        seen += np.bincount(np.searchsorted(keys, shorter[longer]) * n + code[longer], minlength=len(keys) * n)
        seen = seen.reshape(-1, n)
        contexts, of = np.unique(before[now[first]], return_inverse=True)
        sums, kinds = (np.stack([np.bincount(of, v[:, k], len(contexts)) for k in range(n)], axis=1) for v in (seen, seen > 0))
        rest = np.where(sums > 0, DISCOUNT * kinds / np.maximum(sums, 1e-9), 1.0)
        below = 1 / alphabet if order == 0 else lower.values[lower.find(shorter[now[first]])[0]]
        chance = np.maximum(seen - DISCOUNT, 0) / np.maximum(sums, 1e-9)[of] + rest[of] * below
        lower = Table(keys, chance)
        tables.append(Table(keys, np.log(chance).astype(np.float32)))
        if order:
            backoff.append(Table(contexts, np.log(rest).astype(np.float32)))
    return LanguageModels(languages, tables, backoff, float(np.log(DISCOUNT / alphabet)), np.full(n, np.inf))


def fit(
    labelled: DataFrame, rows: int = CHECKED_ROWS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModels:
    """Fit on all documents that have a language.  The limits are calibrated
    on about ``rows`` documents of each language, at most half of them."""
    known = _languages_known(labelled, lang_col)
    languages = list(known)
    if not known:
        return LanguageModels([], [], [], 0.0, np.zeros(0))
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for k, v in known.items() for x in (k, min(0.5, rows / v))])[F.col(lang_col)]
    code = F.array_position(F.array(*map(F.lit, languages)), F.col(lang_col)).cast("int") - 1
    chosen = labelled.filter(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), code.alias("code"), (place < share).alias("aside")
    )
    words = chosen.mapInArrow(_words_counted, "code int, word string, n long, n_learned long")
    words = words.groupBy("code", "word").agg(F.sum("n").alias("n"), F.sum("n_learned").alias("n_learned"))
    grams = words.mapInArrow(
        _grams_counted, "code int, length int, gram long, before long, shorter long, n long, n_learned long, learned boolean"
    )
    counted = grams.groupBy("code", "length", "gram").agg(
        *[f(c).alias(c) for f, c in ((F.min, "before"), (F.min, "shorter"), (F.sum, "n"), (F.sum, "n_learned"), (F.max, "learned"))]
    ).toArrow()
    if not len(counted):
        return LanguageModels([], [], [], 0.0, np.zeros(0))
    models, without = _build(counted, "n", languages), counted.filter(counted["learned"])
    if not len(without):
        return models
    usual = (
        score_languages(chosen.filter("aside").withColumn("id", F.col("code")), _build(without, "n_learned", languages), "id", "text")
        .filter(F.col("lang_pred") == F.array(*map(F.lit, languages))[F.col("doc_id")])
        .groupBy("lang_pred").agg(F.percentile_approx("entropy", USUAL_SHARE), F.count("*").alias("checked"))
        .filter(F.col("checked") >= LEAST_CHECKED).drop("checked").collect()
    )
    return models._replace(limits=np.array([dict(map(tuple, usual)).get(k, np.inf) for k in languages]))


def score_languages(
    documents: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every document: (doc_id, lang_pred, score, entropy,
    rejected).  The score is the chance of the language against the others."""
    names = np.array([*models.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch["text"], SCORED_BYTES):
                words, distinct, inverse = _distinct_words(part)
                grams = character_grams(distinct)
                scores, chars = models.word_scores(grams), np.bincount(grams.word, minlength=len(distinct)) - 1
                text, n = words.text_of_word(), len(part)
                total = np.stack([np.bincount(text, scores[inverse, k], n) for k in range(len(models.languages))], axis=1)
                length = np.maximum(np.bincount(text, chars[inverse], n), 1)
                lettered = np.bincount(text, grams.letters[inverse], n) > 0
                best = total.argmax(axis=1)
                chance = 1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -50)).sum(axis=1)
                entropy = -total.max(axis=1) / length
                columns = [
                    batch["doc_id"][begin : begin + n],
                    pa.array(names[np.where(lettered, best, len(models.languages))], pa.string()),
                    pa.array(np.where(lettered, chance, 0.0)),
                    pa.array(entropy),
                    pa.array(~lettered | (entropy > models.limits[best])),
                ]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "entropy", "rejected"])

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text")
    if not models.languages:
        return rows.selectExpr("doc_id", f"'{UNKNOWN}' AS lang_pred", "0D AS score", "0D AS entropy", "true AS rejected")
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, entropy double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents; a third of them, chosen by id, is never
    learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = score_languages(documents, fit(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "rejected")
