"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from spokeflow.llm import byte_bpe, queries
from spokeflow.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairEncoder,
    RankQueue,
    parse_ranks,
)
from spokeflow.llm.tokenizing import vocabulary_path
from tests.llm.corpora import (
    ANY_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    deterministic_settings,
    read_sample_texts,
    with_conflicting_columns,
)

VOCABULARY = vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def ranks():
    with open(VOCABULARY) as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return BytePairEncoder(ranks)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 5))))
def test_rank_queue_pops_by_rank_then_position(entries):
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(iter(queue.pop, None)) == sorted(entries)


@deterministic_settings
@given(
    st.lists(ANY_TEXT | st.text("as' \n\t.!1é  \u0085\x1c　"), min_size=1, max_size=4)
)
def test_token_ids_match_tiktoken(encoder, library, texts):
    assert encode_to_lists(encoder, texts) == list(map(library.encode_ordinary, texts))


def test_very_long_pre_tokens(encoder, library):
    texts = [
        "a" * 20_001,
        " " * 5000 + "x",
        "".join(random.Random(0).choices("etaoin", k=30_000)),
        "=-" * 4000,
    ]
    assert encode_to_lists(encoder, texts) == list(map(library.encode_ordinary, texts))


def test_custom_split_pattern(ranks):
    pattern = r"\S+ ?|\s"
    texts = [generate_text(0, 200), "", "a  b.\nc"]
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    assert encode_to_lists(BytePairEncoder(ranks, pattern), texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_round_trips_edge_case_and_duplicate_rows(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens", "decoded"
    )
    result = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, VOCABULARY), VOCABULARY)
    rows = result.withColumn("ids", byte_bpe.unpack_token_ids("packed_ids")).collect()
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert all(
        row.ids == library.encode_ordinary(row.text or "")
        and row.n_tokens == len(row.ids)
        for row in rows
    )
    assert byte_bpe.encode_texts(docs.limit(0), VOCABULARY).collect() == []


def test_unknown_and_truncated_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([64, 65],), ([64, 50_256],), ([-1],), (None,)], "ids array<int>"
    )
    packed_df = spark.createDataFrame([(b"\x01\x00",)], "packed_ids binary").union(
        ids_df.select(byte_bpe.packed("ids"))
    )
    decoded = byte_bpe.decode_ids(packed_df.coalesce(1), VOCABULARY).collect()
    assert [row.decoded for row in decoded] == [None, b"ab", None, None, b""]


def test_query_matches_tiktoken_on_sample_corpus(spark, sample_tables, library):
    def build_expected_row(text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = {
        row[0]: row[1:]
        for row in queries.byte_bpe_roundtrip(spark, sample_tables).collect()
    }
    assert actual == {
        doc_id: build_expected_row(text)
        for doc_id, text in read_sample_texts(sample_tables).items()
    }
