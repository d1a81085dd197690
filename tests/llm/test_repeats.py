"""Tests for suffix-array deduplication, using brute-force substring counting as the reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeflow.llm import queries
from spokeflow.llm.anchors import AnchorParams
from spokeflow.llm.batches import unpack_bytes
from spokeflow.llm.prefix_doubling import run_doubling_round, rank_ties
from spokeflow.llm.repeats import annotate_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    deterministic_settings,
    read_sample_texts,
    scattered,
    with_conflicting_columns,
)


def brute_force_repeats(texts, length):
    """Return each text's repeated spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    hashes_per_doc = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_per_doc for window_hash in hashes)
    results = []
    for data, hashes in zip(encoded, hashes_per_doc):
        repeat_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + length] = True
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask.tobytes())]
        results.append((spans, np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()))
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    rows = sorted(
        annotate_repeats(documents(spark, texts), length, **options).collect()
    )
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows
    ] == brute_force_repeats(texts, length)


def test_detects_repeats_near_length_threshold_and_in_skewed_groups(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 400,
        "b" * 401,
        "cd" * 700,
        generate_text(1, 30_000),
        generate_text(2, 90) + " | " + generate_text(2, 90),
    ]
    for size in (398, 399, 400, 401, 402, 533, 799, 800):
        shared = generate_text(size, 200)[:size]
        texts += [
            f"{generate_text(size + 1000, 40)}<{shared}>{generate_text(size + 2000, 40)}",
            f"[{shared}]",
        ]
    frequent_passage = generate_text(3, 100)
    split_passage = generate_text(4, 100)[:400]
    texts += [
        f"{generate_text(seed, seed % 30)} {frequent_passage[seed % 50 :]} {generate_text(-seed - 900, 25)}"
        for seed in range(100, 180)
    ]
    texts += [
        split_passage[:200],
        split_passage[200:],
        split_passage,
        *[generate_text(5, 150)] * 20,
    ]
    with scattered(spark):
        assert_matches_brute_force(spark, texts, 400, anchors_per_part=4)


@pytest.mark.parametrize("length", [1, 17])
def test_matches_brute_force_on_random_binary_alphabet_texts(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(120)] + [
        "z"
    ]
    with scattered(spark):
        assert_matches_brute_force(spark, texts, length, anchors_per_part=2)


def test_handles_duplicate_and_null_ids_partial_utf8_and_conflicting_columns(spark):
    shared = "abcdefghijklmnopqrstuvwxyz"
    texts = [
        f"1é{shared}é2",
        f"3ũ{shared}è4",
        generate_text(1, 20),
        generate_text(1, 20),
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 7, 7, 7, 8]),
        "doc",
        "bytes",
        "spans",
        "kept_text",
    )
    rows = annotate_repeats(docs, 26).collect()
    assert Counter(row.kept_text for row in rows) == Counter(["12", "34", "", "", None])
    assert {row.kept_bytes for row in rows} == {b"1\xc3\xa92", b"3\xc5\xa84", b""}
    assert {(row.doc, row.bytes, row.spans, row["dotted.name"]) for row in rows} == {
        ("mine",) * 4
    }


def test_empty_table(spark):
    assert annotate_repeats(documents(spark, [])).collect() == []


def test_prefix_doubling_ranks_match_lexicographic_order(spark):
    text = "".join(random.Random(0).choices("aab", k=300))
    suffixes = spark.createDataFrame(
        [(0, pos, 1, 1, ord(letter)) for pos, letter in enumerate(text)]
    )
    with scattered(spark):
        ties = rank_ties(
            suffixes.toDF("doc", "pos", "jump", "length", "letter"), ["letter"]
        )
        ranks = {
            row.pos: row.rank
            for row in run_doubling_round(run_doubling_round(ties, 4), 4).collect()
        }
    prefixes = [text[pos : pos + 4] for pos in range(len(text) - 3)]
    assert set(ranks) == {
        pos for pos, prefix in enumerate(prefixes) if prefixes.count(prefix) > 1
    }
    assert all(
        (ranks[a] < ranks[b]) == (prefixes[a] < prefixes[b])
        for a in ranks
        for b in ranks
    )


@deterministic_settings
@given(
    st.lists(st.text("ab\x00", max_size=120), min_size=1, max_size=4),
    st.integers(1, 60),
)
def test_each_window_has_exactly_one_content_defined_anchor(texts, length):
    params = AnchorParams(length)
    doc_indices, anchors = params.anchors(*unpack_bytes(pa.array(texts)))
    starts, anchor_by_window = [], {}
    for doc_index, pos, min_distance, max_distance, seed in zip(
        doc_indices, *(anchors[name] for name in ("pos", "near", "far", "seed"))
    ):
        for distance in range(min_distance, max_distance + 1):
            starts.append((doc_index, pos - distance))
            assert anchor_by_window.setdefault(
                texts[doc_index][pos - distance :][:length], (distance, seed)
            ) == (distance, seed)
            assert distance + params.seed <= length
    assert sorted(starts) == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]


def test_removal_threshold_uses_byte_length_not_word_count(spark, tmp_path):
    # Both synthetic passages have 51 words; one is above the byte threshold and the other is below it.
    long, short = (
        " ".join(f"{stem}{i:02}" for i in range(51)) for stem in ("passage", "p")
    )
    texts = [
        f"<{long}>",
        f"[{long}]",
        f"<{short}>",
        f"[{short}]",
        generate_text(1, 300),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_bytes for row in rows] == [len(text.encode()) for text in texts]
    assert [row.n_removed for row in rows] == [509, 509, 0, 0, 0]
    assert [row.kept_text for row in rows] == ["<>", "[]", *texts[2:]]


def test_query_matches_reference_on_sample_corpus(spark, sample_tables):
    texts = read_sample_texts(sample_tables)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_repeats(texts.values(), 400)
        )
    ]
    rows = queries.repeated_passages(spark, sample_tables).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    for row in rows:
        offsets, data = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            None,
        ], texts[row.doc_id].encode()
        assert row.kept_text == "".join(
            data[start:end].decode(errors="ignore")
            for start, end in zip(offsets[::2], offsets[1::2])
        )
