"""Collocations against plain counting on made-up texts."""

from __future__ import annotations

import collections
import random
import re

import pytest

from ledgerline.llm import phrases as ph


def pieces_of(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]


def plain_collocations(rows, least, best):
    count, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in pieces_of(text):
            total["und" if lang is None else lang] += len(piece)
            for size in range(1, 5):
                for i in range(len(piece) - size + 1):
                    count["und" if lang is None else lang, tuple(piece[i : i + size])] += 1
    frequent = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    found = collections.defaultdict(list)
    for (lang, words), a in frequent.items():
        inside = lambda other: any(other[i : i + len(words)] == words for i in range(len(other) - len(words) + 1))
        if any(g == lang and len(o) > len(words) and 100 * b >= 80 * a and inside(o) for (g, o), b in frequent.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = count[lang, words[:k]], count[lang, words[k:]]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), a, left, right, score))
    for lang, rows_ in found.items():
        for rank, (_, _, phrase, a, left, right, score) in enumerate(sorted(rows_)[:best], 1):
            yield lang, rank, phrase.decode(), a, left, right, total[lang], score


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    gap = lambda: chance.choice([" "] * 8 + ["  ", "\t", ", ", ".\n", " ; ", "\r\n"])
    names = ["Ä", "New", "york", "city", "hall", "a", "b", " x", "-", "don't"]
    texts = []
    for k in range(250):
        words = []
        while len(words) < chance.randint(0, 90):
            words += ["new", "York", "City", "hall"][: chance.choice([2, 4, 4])] if chance.random() < 0.2 else [chance.choice(names)]
        texts.append("".join(w + gap() for w in words))
    texts += texts[:40] + [None, "", ".,;", "lone", "a " * 2000, "\0 b \0 b"]
    return [(t, [None, "en", "und", ""][i % 4]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("options", [{"distance": 1, "filter_bits": 1 << 15}, {"distance": 7}])
def test_collocations_match_plain_counts(spark, rows, options):
    frame = spark.createDataFrame([(t, g, 1, "n") for t, g in rows], "text string, lang string, score int, phrase string").repartition(3)
    found = ph.collocations(frame, best=40, least=12, **options)
    expected = sorted(plain_collocations(rows, 12, 40))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 60


def test_registered_columns_and_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([(i, "red wine. " * 3, "en") for i in range(10)], "doc_id long, text string, lang string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    result = ph.document_phrases(spark, str(tmp_path))
    assert dict(result.dtypes) == {"lang": "string", "phrase": "string"} | dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint")
    assert [tuple(r) for r in result.collect()] == [("en", 1, "red wine", 30, 30, 30, 60, 1_000_000)]
    assert ph.collocations(frame.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    big = 3 * 10**18
    counts = [("en", 1, "x", big), ("en", 1, "y", big + 1), ("en", 2, "x y", big - 7)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    monkeypatch.setattr(ph, "phrase_counts", lambda _: (frame(counts, "lang string, words int, phrase string, a long"), frame([("en", big)], "lang string, n long")))
    assert ph.collocations(None).first().score == 2_000_000 * (big - 7) // (2 * big + 1)
