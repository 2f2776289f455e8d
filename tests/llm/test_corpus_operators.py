"""Corpus operators against brute force on small made-up tables."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_pairs,
    decontamination,
    features,
    hilbert_shards,
    language_id,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    web_archives,
)
from tests.llm.conftest import ODD_TEXTS, made_up_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def words(text):
    return WORD.findall(text or "")


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_archives_give_back_all_payloads(spark):
    payloads = [None, "", "page", "page", "ü" * 70_000, "page", "\r\n\r\nWARC/1.1"]
    pages = spark.createDataFrame([(i, f"http://a/{i}", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    found = {r.page_id: r for r in web_archives.read_archives(web_archives.write_archives(pages.repartition(2))).collect()}
    assert len(found) == len(payloads)
    for i, payload in enumerate(p or "" for p in payloads):
        last = max(k for k, p in enumerate(payloads) if (p or "") == payload)
        digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert (found[i].payload_digest, found[i].payload_bytes) == (digest, len(payload.encode()))
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == last else ("revisit", last))
        assert found[i].payload == (payload.encode() if i == last else None)
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0))).count() == 0


def test_base_spans_match_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {
            "email": True,
            "ip": all(int(p) < 256 for p in text.split(".")) if kind == "ip" else None,
            "card": 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    chance = random.Random(3)
    parts = ["1", "2", ".", ".", "@", "a", "-", " ", "+", "b.c", "255", "4111111111111111", "_", "(", ")", "\n", "é"]
    for _ in range(5000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 25)))
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if passes(k, m[0])]
        assert [s[:3] for s in personal_data.base_spans(text)] == expected


def test_checksums_and_context_decide_on_further_kinds():
    # Made-up values: a published sample account number, and a token of random digits.
    kinds = lambda text: [s[0] for s in personal_data.personal_spans(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32") == ["iban"]
    assert kinds("IBAN GB83 WEST 1234 5698 7654 32") == []
    assert kinds("my SSN is 123-45-6789") == ["national_id"] and kinds("part 123-45-6789") == []
    assert personal_data.masked('token = "0123456789abcdef01" to a@b.co') == 'token = "<CREDENTIAL>" to <EMAIL>'


def test_account_numbers_end_before_the_next_word():
    # Published sample account numbers in made-up sentences.
    spanish, swedish = "ES91 2100 0418 4502 0005 1332", "SE45 5000 0000 0583 9825 7466"
    for text in ("IBAN {} EUR 50", "IBAN {} 2024 PAID", "to {}.", "REF AB12 CODE 1234 {} OK"):
        for number in (spanish, swedish, spanish.replace(" ", "")):
            assert personal_data.masked(text.format(number)) == text.format("<IBAN>")
    assert personal_data.masked(f"{spanish} {swedish} EUR") == "<IBAN> <IBAN> EUR"


def test_overlapping_spans_are_left_out():
    # Made-up numbers; later kinds give way to earlier ones wherever they touch.
    chance = random.Random(5)
    parts = ["token: ", "+49 30 1234567 ", "phone 555-123-4567 ", "ssn 123-45-6789", "GB82 WEST 1234 5698 7654 32", "k3k3k3k3k3k3k3k3", " ", "-", "a@b.co"]
    for _ in range(2000):
        spans = personal_data.personal_spans("".join(chance.choices(parts, k=chance.randint(1, 12))))
        further = [s for s in spans if s[0] not in personal_data.BASE_KINDS]
        assert not any(a is not b and a[1] < b[2] and b[1] < a[2] for a in further for b in spans)


def test_credentials_have_no_greatest_length():
    # Made-up keys of repeated characters.
    for length in (16, 256, 257, 5000):
        assert personal_data.masked(f"secret: {'k3' * length}"[: 8 + length] + " end") == "secret: <CREDENTIAL> end"


def test_masking_keeps_columns_and_nulls(documents, empty):
    masked = personal_data.mask_personal_data(documents)
    assert masked.columns == documents.columns and masked.filter("text IS NULL").count() == 1
    assert personal_data.find_personal_data(empty).count() == 0


def test_tokens_equal_the_public_encoder_and_decode_back(documents, empty, texts):
    ranks = byte_pairs.read_ranks()
    encoder = tiktoken.Encoding(
        "own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.tokens_of(ranks).ranks, special_tokens={}
    )
    encoded = byte_pairs.encode_documents(documents, ranks)
    found, decoded = by_id(encoded), by_id(byte_pairs.decode_documents(encoded, ranks))
    for i, text in enumerate(texts):
        assert found[i].token_ids == encoder.encode_ordinary(text or "")
        assert decoded[i].text == (text or "")
    ids, bounds = byte_pairs.tokens_of(ranks).encode(pa.array(["ab" * 700, "<|endoftext|>" * 3]))
    assert ids[: bounds[1]].tolist() == encoder.encode_ordinary("ab" * 700)
    assert byte_pairs.encode_documents(empty, ranks).count() == 0


def test_languages_of_held_out_texts(spark, empty):
    make = lambda i: made_up_words(40, i, "abcdefg" if i % 2 else "defghijk")
    rows = [(i, make(i), "odd" if i % 2 else "even", "") for i in range(300)]
    models = language_id.fit(spark.createDataFrame(rows[:200], empty.schema))
    found = by_id(language_id.score_languages(spark.createDataFrame(rows[200:], empty.schema), models))
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in rows[200:]) >= 98
    odd = spark.createDataFrame([(1, None, None, ""), (2, "123 !", None, ""), (3, "a", None, "")], empty.schema)
    assert [by_id(language_id.score_languages(odd, models))[i].lang_pred == "und" for i in (1, 2, 3)] == [True, True, False]
    assert {r.lang_pred for r in language_id.score_languages(odd, language_id.fit(empty)).collect()} == {"und"}


def test_languages_are_learned_from_every_labelled_document(spark, empty):
    alphabets = [chr(0x3B1 + 2 * k) + chr(0x430 + 3 * k) + "aeiou"[k % 5] + "st" for k in range(10)]
    rows = [(k, made_up_words(60, k, a), f"rare{k}", "") for k, a in enumerate(alphabets)]
    rows += [(i, made_up_words(30, i), "common", "") for i in range(100, 400)]
    models = language_id.fit(spark.createDataFrame(rows, empty.schema))
    longest = language_id.ORDER - 1
    for _, text, _, _ in rows:
        grams = language_id.character_grams(text.split())
        assert models.grams[longest].find(grams.names[longest][grams.place >= longest])[1].all()
    fresh = spark.createDataFrame([(k, made_up_words(60, 50 + k, a), None, "") for k, a in enumerate(alphabets)], empty.schema)
    found = by_id(language_id.score_languages(fresh, models))
    assert [(found[k].lang_pred, found[k].rejected) for k in range(10)] == [(f"rare{k}", False) for k in range(10)]


def test_shards_are_even_and_follow_the_curve(spark, documents, empty):
    cells = F.array(*[F.shiftright("id", 3 * i).bitwiseAND(F.lit(7)).cast("int") for i in range(3)])
    curve = spark.range(512).select(cells.alias("c"), hilbert_shards.curve_index(cells, 3, 3).alias("k")).orderBy("k").collect()
    assert [r.k for r in curve] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x.c, y.c)) == 1 for x, y in zip(curve, curve[1:]))
    dimensions = [F.col("lang_place"), hilbert_shards.size_dimension(F.length("text"))]
    placed = lambda frame: hilbert_shards.with_places(frame, ["lang"])
    found = hilbert_shards.sharded(placed(documents.withColumn("slot", F.lit("own"))), dimensions, [F.col("doc_id")], 7).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in documents.collect())
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert_shards.sharded(placed(empty), dimensions, [F.col("doc_id")]).count() == 0


def test_shards_can_be_skipped_by_each_column(spark):
    # Made-up sources that begin alike; one holds a third of all rows.
    source = F.when(F.col("id") % 3 == 0, "https://example/hot").otherwise(F.concat(F.lit("https://example/"), F.col("id") % 11))
    rows = spark.range(6000).select("id", source.alias("source"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("size"))
    places = {r.value: r.place for r in hilbert_shards.value_places(rows, "source").collect()}
    counts = collections.Counter(r.source for r in rows.collect())
    assert places == {s: sum(n for t, n in counts.items() if t < s) + counts[s] / 2 for s in counts}
    dimensions = [F.col("source_place"), F.col("size").cast("double")]
    shards = hilbert_shards.sharded(hilbert_shards.with_places(rows, ["source"]), dimensions, [F.col("id")])
    ends = shards.groupBy("shard").agg(*[f(c).alias(f"{n}_{c}") for c in ("source", "size") for n, f in (("least", F.min), ("most", F.max))]).collect()
    read = lambda column, value: sum(r[f"least_{column}"] <= value <= r[f"most_{column}"] for r in ends)
    assert len(ends) == 24 and sum(read("source", s) for s in counts) <= 8 * len(counts)
    assert sum(read("size", s) for s in range(0, 1000, 50)) <= 10 * 20


def test_repeated_passages_match_brute_force(documents, empty, texts):
    windows = collections.Counter(tuple(w[i : i + 35]) for w in map(words, texts) for i in range(len(w) - 34))
    found = by_id(repeated_passages.without_repeats(documents))
    for n, w in enumerate(map(words, texts)):
        gone = {i + k for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[n].n_words, found[n].n_removed, found[n].kept_text) == (len(w), len(gone), kept)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_windows_are_told_apart_by_both_halves_of_their_fingerprint(monkeypatch):
    windows = repeated_passages._windows
    monkeypatch.setattr(repeated_passages, "_windows", lambda part: (np.zeros_like(windows(part)[0]), *windows(part)[1:]))
    text = made_up_words(50, 1)
    phrases = repeated_passages._windows(pa.array([text], pa.large_string()))[3].view(np.int64).tolist()
    batch = pa.record_batch({"text_key": [b"1"], "text": [text], "phrases": [phrases]})
    (found,) = repeated_passages._window_rows(iter([batch]))
    assert found["own"].to_pylist() == [[]] and sorted(found["starts"][0].as_py()) == list(range(16))


def test_contamination_matches_brute_force(spark, documents, empty, texts, monkeypatch):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [texts[-1], texts[20], "one two", "X", None, "", texts[-1]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = collections.defaultdict(set)
    for i, w in enumerate(word.findall(lowered(t)) for t in items):
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows[tuple(w[k : k + 13])].add(str(i))
    found = by_id(decontamination.contamination(documents, table))
    for n, w in enumerate(word.findall(lowered(t)) for t in texts):
        places = [(i, k) for k in {len(x) for x in windows} for i in range(len(w) - k + 1) if tuple(w[i : i + k]) in windows]
        hit = {i + j for i, k in places for j in range(k)}
        items_hit = sorted({item for i, k in places for item in windows[tuple(w[i : i + k])]})
        assert (found[n].n_words, found[n].n_hit, found[n].item_ids) == (len(w), len(hit), items_hit)
        assert found[n].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    clean = decontamination.clean_of_benchmarks(documents, table)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.contaminated}
    assert decontamination.contamination(documents, table.limit(0)).filter("contaminated").count() == 0
    assert decontamination.contamination(empty, table).count() == 0
    monkeypatch.setattr(decontamination, "MOST_BROADCAST", -1)
    assert by_id(decontamination.contamination(documents, table)) == found


def test_near_duplicates_match_brute_force(spark, documents, empty, texts):
    sets = []
    for w in (words(lowered(t)) for t in texts):
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicates.near_duplicate_groups(documents))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    without_id = spark.createDataFrame([(None, "a b c d e f", None, None)] * 2, documents.schema)
    assert near_duplicates.without_near_duplicates(documents.unionByName(without_id)).count() == len(set(group)) + 1
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_among_texts_of_many_sizes_with_one_core(spark, empty):
    # Two texts with i and j words of their own share 96 of 96 + i + j shingles.
    core, own = made_up_words(100, 7), [k % 31 for k in range(150)]
    texts = [f"{core} {made_up_words(k, 1000 + n)}" for n, k in enumerate(own)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(n, t, None, None) for n, t in enumerate(texts)], empty.schema)
    found = by_id(near_duplicates.near_duplicate_groups(rows, least_percent=90))
    assert [found[n].component_id for n in range(len(texts))] == group and 50 < len(set(group)) < 120


@pytest.fixture(scope="module")
def judged(spark, empty):
    """Made-up good texts, and bad ones full of marks."""
    make = lambda i: made_up_words(80, i) if i % 4 else " ".join(w + "###" for w in made_up_words(80, i).split())
    rows = [(i, make(i), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, label int")
    return spark.createDataFrame(rows, empty.schema), labels


def test_quality_rules_count_and_judge(documents, empty, judged, texts):
    rows, labels = judged
    model = quality_rules.fit(rows, labels)
    found = by_id(quality_rules.quality_verdicts(rows, model))
    assert [found[i].kept for i in range(300, 400)] == [i % 4 > 0 for i in range(300, 400)]
    assert quality_rules.good_documents(rows, model).columns == rows.columns
    found = by_id(quality_rules.quality_verdicts(documents, None))
    for n, text in enumerate(texts):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        places = collections.defaultdict(list)
        for i in range(len(w) - 2):
            places[tuple(w[i : i + 3])].append(i)
        repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
        counts = (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        r = found[n]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and r.kept != r.base_failed
    assert quality_rules.quality_verdicts(empty, quality_rules.fit(empty, labels)).count() == 0


def test_quality_classifier_on_held_out_texts(documents, empty, judged):
    rows, labels = judged
    model = quality_classifier.fit(rows, labels)
    found = by_id(quality_classifier.quality_scores(rows, model))
    assert [found[i].score >= 0.3 for i in range(300, 400)] == [i % 4 > 0 for i in range(300, 400)]
    odd = by_id(quality_classifier.quality_scores(documents, model))
    assert all(0 <= odd[i].score <= 1 for i in range(len(ODD_TEXTS)))
    untrained = quality_classifier.fit(empty, labels)
    assert {r.score for r in quality_classifier.quality_scores(documents, untrained).collect()} == {0.5}


def test_feature_matrices_stay_small_for_many_short_texts():
    texts = pa.array([f"made-up text {i}" for i in range(1000)])
    begins, parts = zip(*features.feature_pieces(texts))
    assert max(map(len, parts)) <= features.PIECE_ROWS and pa.concat_arrays(parts).to_pylist() == texts.to_pylist()
    assert list(begins) == [sum(map(len, parts[:k])) for k in range(len(parts))]


def test_near_duplicates_are_dropped_by_row(spark):
    one, other = made_up_words(40, 1), made_up_words(40, 2)
    rows = [(1, one, "a"), (2, one, "b"), (2, other, "c"), (1, one, "a"), (None, other + " end", "d"), (None, None, "e"), (3, "", "f")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(1)
    kept = near_duplicates.without_near_duplicates(frame, least_percent=80)
    assert kept.columns == frame.columns and sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == [rows[0], rows[2], rows[5], rows[6]]
