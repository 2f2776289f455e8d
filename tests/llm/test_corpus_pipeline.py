"""The corpus pipeline, stage by stage, on the small tables."""

from __future__ import annotations

import corpus_pipeline
from ledgerline.llm import near_duplicates
from tests.llm.conftest import made_up_words


def test_stages_keep_columns_and_only_drop_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(300).cache()
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf0001).cache()
        assert 0 < after.count() <= docs.count(), name
        if name != "tokens":
            assert after.columns == docs.columns
            assert after.join(docs, "doc_id", "left_anti").count() == 0
            docs = after
    assert after.columns == ["doc_id", "token_ids"]


def test_near_duplicates_are_dropped_from_four_fifths_on(spark, empty):
    # Replacing the first k of 104 words changes k of 100 shingles.
    words = [made_up_words(104, seed).split() for seed in (1, 2)]
    edit = lambda w, k: " ".join([f"new{i}" for i in range(k)] + w[k:])
    texts = [edit(words[0], 0), edit(words[0], 11), edit(words[1], 0), edit(words[1], 12)]  # 89 of 111, 88 of 112
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], empty.schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert near_duplicates.without_near_duplicates(docs).count() == 4


def test_sketches_of_similar_sets_share_enough():
    assert [near_duplicates.sketch_overlap(p) for p in (80, 85, 100)] == [33, 38, 64]
