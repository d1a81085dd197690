"""Tests for length bucketing, using an exhaustive search over bucket boundaries as the reference."""

import itertools
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeflow.llm import queries
from spokeflow.llm.length_buckets import (
    collate_batches,
    find_optimal_buckets,
    pack_tokens,
    plan_batches,
)
from spokeflow.llm.tokenizing import vocabulary_path, with_token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    deterministic_settings,
    read_sample_texts,
    scattered,
    with_conflicting_columns,
)


def padded_size(histogram, boundaries):
    return sum(
        count * min(end for end in boundaries if end >= length)
        for length, count in histogram.items()
    )


def assert_full_batches(plan, token_budget):
    batches = [
        list(rows)
        for _, rows in itertools.groupby(
            sorted(plan, key=lambda r: r[-2:]), lambda r: r.batch_id
        )
    ]
    assert [rows[0].batch_id for rows in batches] == list(range(len(batches)))
    for rows, next_rows in zip(batches, [*batches[1:], None]):
        (length,) = {row.padded_length for row in rows}
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert (
            max(row.n_tokens for row in rows) <= length
            and len(rows) * length <= token_budget
        )
        if next_rows and next_rows[0].bucket == rows[0].bucket:
            assert len(rows) == token_budget // max(length, 1)


@deterministic_settings
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, max_buckets):
    buckets = find_optimal_buckets(histogram, max_buckets)
    max_length = max(histogram)
    candidates = itertools.combinations_with_replacement(histogram, max_buckets - 1)
    min_size = min(
        padded_size(histogram, [*boundaries, max_length]) for boundaries in candidates
    )
    assert padded_size(histogram, [bucket.length for bucket in buckets]) == min_size
    assert (
        sum(length * count for length, count in buckets) == min_size
        and len(buckets) <= max_buckets
    )


def test_plan_batches_handles_edge_cases_and_skewed_lengths(spark):
    rows = [
        (None, 5),
        (1, None),
        (2, -3),
        (3, 0),
        (4, 64),
        (5, 65),
        (6, 200),
        (7, 9),
        (7, 9),
    ]
    rows += [(doc_id, 20 if doc_id % 2 else doc_id % 61) for doc_id in range(10, 400)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, n_tokens int"),
        "bucket",
        "total",
        "number",
    )
    settings = {"buckets": 4, "max_length": 64, "token_budget": 150}
    with scattered(spark):
        plan = plan_batches(docs, **settings).collect()
    assert_full_batches(plan, 150)
    assert Counter(row[:3] for row in plan) == Counter(
        (doc_id, start, min(max(n_tokens or 0, 0) - start, 64))
        for doc_id, n_tokens in rows
        for start in range(0, max(n_tokens or 0, 1), 64)
    )
    assert Counter(plan_batches(docs.repartition(3), **settings).collect()) == Counter(
        plan
    )
    assert plan_batches(docs.limit(0)).collect() == []


def test_collated_batches_contain_each_token_exactly_once(spark):
    texts = documents(
        spark,
        [*EDGE_CASE_TEXTS, *(generate_text(size, size) for size in range(0, 90, 7))],
        [None, 1, 2] * 7,
    )
    docs = with_token_ids(texts, vocabulary_path(queries.WORD_VOCABULARY), end_id=1)
    plan = plan_batches(
        docs.selectExpr("doc_id", "size(token_ids) AS n_tokens"),
        3,
        max_length=50,
        token_budget=120,
    )
    packed = pack_tokens(
        with_conflicting_columns(docs, "ids", "sequence"),
        3,
        max_length=50,
        token_budget=120,
    )
    actual = []
    assert Counter(packed.drop("token_ids").collect()) == Counter(plan.collect())
    for batch in collate_batches(packed, pad_id=-1).collect():
        assert (
            len(set(map(len, batch.input_ids))) == 1
            and sum(map(len, batch.input_ids)) <= 120
        )
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, batch.input_ids):
            assert set(ids[length:]) <= {-1}
            actual.append((doc_id, ids[:length]))
    expected = [
        (r.doc_id, r.token_ids[start : start + 50])
        for r in docs.collect()
        for start in range(0, len(r.token_ids), 50)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(documents(spark, []), max_length=100, token_budget=99)


def test_query_matches_reference_on_sample_corpus(spark, sample_tables):
    plan = queries.length_bucket_batches(spark, sample_tables).collect()
    assert_full_batches(plan, 65536)
    encode = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY)).encode
    token_counts = {
        doc_id: len(encode(text, add_special_tokens=False)) + 1
        for doc_id, text in read_sample_texts(sample_tables).items()
    }
    chunks = [
        (doc_id, start, min(count - start, 8192))
        for doc_id, count in token_counts.items()
        for start in range(0, count, 8192)
    ]
    assert sorted(row[:3] for row in plan) == sorted(chunks)

    lengths = sorted(length for _, _, length in chunks)
    ends = list({length: end for end, length in enumerate(lengths, 1)}.values())
    min_cost = {0: 0}
    for _ in range(16):
        min_cost |= {
            end: min(
                min_cost[start] + (end - start) * lengths[end - 1]
                for start in min_cost
                if start < end
            )
            for end in ends
        }
    assert sum(row.padded_length for row in plan) == min_cost[len(lengths)]
    assert sum(row.n_tokens for row in plan) > 0.85 * sum(
        row.padded_length for row in plan
    )
