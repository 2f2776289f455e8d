"""Removal of repeated byte strings against brute force on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from ledgerline.llm import repeated_substrings as rs
from tests.llm.conftest import made_up_words


def removed_by_brute_force(texts, window):
    """Per text: bytes, removed bytes, removed runs and what is left."""
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), kept


def compare(frame, texts, window, **limits):
    found = {r.doc_id: r for r in rs.without_repeats(frame, window=window, **limits).collect()}
    for i, expected in enumerate(removed_by_brute_force(texts, window)):
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == expected, i
    assert len(found) == len(texts)


@pytest.mark.parametrize("most_stretches", [4096, 2])
def test_repeats_match_brute_force(spark, documents, texts, most_stretches):
    compare(documents, texts, 60, seed=20, most_stretches=most_stretches)


def test_texts_that_repeat_themselves_and_nearly_equal_ones(spark):
    chance = random.Random(3)
    base = made_up_words(120, 4)
    edited = []
    for _ in range(30):
        text = list(base)
        for _ in range(3):
            text[chance.randrange(len(text))] = chance.choice("xyé")
        edited.append("".join(text))
    texts = ["ab" * 300, "abb" * 200, "a" * 41, "a" * 40, "a" * 39, "\0" * 90, "é" * 50, *edited]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compare(frame, texts, 40, seed=12)
    compare(frame, texts, 40, seed=12, most_stretches=3)


def test_windows_that_repeat_only_within_one_stretch(spark):
    # Made-up texts: each has a short run with a period of its own, and no other text shares it.
    runs = ["-" * 41, "ab" * 22, made_up_words(3, 5)[:13] * 5, "xyz" * 13 + "x", "0123456789" * 4]
    texts = [f"{made_up_words(9, i)}{run}{made_up_words(7, 50 + i)}" for i, run in enumerate(runs)]
    expected = [removed for _, removed, _, _ in removed_by_brute_force(texts, 40)]
    assert min(expected[:3]) > 40
    compare(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts, 40, seed=12)


def test_windows_are_listed_alike_in_parts(monkeypatch):
    data = np.random.default_rng(1).integers(97, 100, 5000).astype(np.uint8)
    bounds = np.array([0, 1000, 1000, 1030, 5000])
    windows = lambda: {(t, f + k, s) for p in rs.stretches(data, bounds, 10, 50) for t, f, c, s in zip(*p) for k in range(c)}
    whole = windows()
    monkeypatch.setattr(rs, "STEP", 333)
    assert windows() == whole and len(whole) == (1000 - 49) + (3970 - 49)


def test_maximal_repeats_have_all_occurrences():
    text = b"xabcdy_zabcdw_xabcdw_abc"
    data = np.frombuffer(text + b"\xff", np.uint8) + np.uint8(1)
    array = rs.suffix_array(data, np.arange(len(text)), 32)
    assert [text[i:] for i in array.at] == sorted(text[i:] for i in range(len(text)))
    before = np.where(array.at == 0, -1, data[array.at - 1].astype(int))
    found = {text[array.at[a] :][:n]: sorted(array.at[a : b + 1].tolist()) for n, a, b in rs.maximal_repeats(array, before, 3)}
    places = lambda part: [i for i in range(len(text)) if text.startswith(part, i)]
    assert found == {p: places(p) for p in (b"abc", b"abcd", b"xabcd", b"abcdw_")}


def test_documents_without_repeats_returns_digests(spark, tmp_path):
    passage = made_up_words(150, 8)
    texts = [None, "", f"one {passage} two", f"three {passage}", "only once"]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    result = rs.documents_without_repeats(spark, str(tmp_path))
    assert dict(result.dtypes) == {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"}
    found = {r.doc_id: tuple(r)[1:] for r in result.collect()}
    for i, (size, removed, spans, kept) in enumerate(removed_by_brute_force(texts, 400)):
        assert found[i] == (size, removed, spans, hashlib.sha256(kept).hexdigest())
    assert found[2][1] > 400
    frame.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert rs.documents_without_repeats(spark, f"{tmp_path}/empty").count() == 0
