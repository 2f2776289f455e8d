"""Ranked search against scores computed one by one."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from ledgerline.llm import lexical_search as ls
from tests.llm.conftest import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def ranked(texts, query, best):
    """(doc, score) of the best documents by the plain formula."""
    held = [collections.Counter(terms(t)) for t in texts]
    count, length = sum(1 for h in held if h), sum(sum(h.values()) for h in held)
    scores = []
    for doc, h in enumerate(held):
        score = 0
        for term in terms(query):
            if h[term]:
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in x for x in held) + 1)))
                norm = 100 - 75 + (75 * sum(h.values()) * count) // length
                score += weight * ((1_000_000_000 * h[term]) // (1000 * h[term] + 8 * norm))
        scores.append((-score, doc))
    return [(doc, -score) for score, doc in sorted(scores) if score < 0][:best]


@pytest.fixture(scope="module")
def corpus():
    chance = random.Random(11)
    common = [f"w{int(chance.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(chance.choices(common, k=chance.randint(1, 60))) for _ in range(300)]
    return [*ODD_TEXTS, *texts, *texts[:15], "É É e", "x-Y z_9"]


QUERIES = ["w1 w2 w3 w1", "W7 W9 w12 nothing", None, "", "?!", "é É x y 9", "w1", "w5 w6 w5 w40 w41 w2 w3"]


@pytest.mark.parametrize("group_bytes", [1 << 20, 25])
def test_best_documents_match_plain_scores(spark, corpus, group_bytes, monkeypatch):
    monkeypatch.setattr(ls, "FIRST_READ", 3)
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(corpus)], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(k % 7, q, "clash") for k, q in enumerate(QUERIES)], "item_id int, text string, doc_id string")
    found = collections.defaultdict(list)
    for row in ls.search(documents, items, best=7, group_bytes=group_bytes).orderBy("rank").collect():
        found[row.item_id].append((row.rank, row.doc_id, row.score))
    for item in range(1, 7):
        expected = [(k + 1, *r) for k, r in enumerate(ranked(corpus, QUERIES[item], 7))]
        assert found[item] == expected, item
    # Two rows share the first id; each is an item of its own.
    assert sorted(found[0]) == sorted((k + 1, *r) for q in (QUERIES[0], QUERIES[7]) for k, r in enumerate(ranked(corpus, q, 7)))


def test_lists_are_read_until_scores_are_settled():
    chance = np.random.default_rng(2)
    for size in (1, 5, 400):
        held = [(d, t) for d in range(size) for t in range(6) if chance.random() < 0.6]
        documents, terms_ = np.array(held or [(0, 0)]).T
        impacts = chance.integers(1, 9, len(documents)) * 10  # many ties
        lists = ls.impact_lists(documents, terms_, impacts, size, 6)
        for repeats in ([1, 1, 1], [3, 1, 2]):
            scores = np.zeros(size, int)
            for term, times in zip((0, 2, 5), repeats):
                np.add.at(scores, documents[terms_ == term], impacts[terms_ == term] * times)
            order = [d for d in np.lexsort((np.arange(size), -scores)) if scores[d] > 0][:10]
            found, known = ls.best_documents(lists, np.array([0, 2, 5]), np.array(repeats), 10)
            assert found.tolist() == order and known.tolist() == scores[order].tolist()


def test_registered_columns_and_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([(1, "alpha beta"), (2, "beta")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Beta")], "item_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    result = ls.benchmark_documents(spark, str(tmp_path))
    assert dict(result.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert [(r.rank, r.doc_id) for r in result.orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert ls.search(documents, items.limit(0)).count() == ls.search(documents.limit(0), items).count() == 0
