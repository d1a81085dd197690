"""Tests for wavelet matrix token shards, using token IDs from the ``tokenizers`` library as the reference."""

import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from spokeflow.llm import queries
from spokeflow.llm.token_shards import TokenShards, write_token_shards
from spokeflow.llm.tokenizing import TextEncoder, vocabulary_path
from spokeflow.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    ANY_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    deterministic_settings,
    read_sample_texts,
    scattered,
    with_conflicting_columns,
)

VOCABULARY = vocabulary_path(queries.WORD_VOCABULARY)


def reference_token_ids(texts):
    encodings = Tokenizer.from_file(VOCABULARY).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "with a leading space"],
)
def library_and_encoder(request):
    by_piece = request.param.endswith(".json")
    tokenizer = Tokenizer.from_file(
        vocabulary_path(request.param if by_piece else "byte_bpe_50k.json")
    )
    if not by_piece:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer.to_str(), None)
    assert encoder.by_piece == by_piece
    return tokenizer, encoder


@deterministic_settings
@given(ANY_TEXT | st.text("aS' \n.!1é́  \x1cΣ") | st.sampled_from(EDGE_CASE_TEXTS[1:]))
def test_cached_word_encoding_matches_full_text_tokenization(library_and_encoder, text):
    tokenizer, encoder = library_and_encoder
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    encoder = TextEncoder(Tokenizer.from_file(VOCABULARY).to_str(), 1)
    text = " ".join(f"w{n}" for n in range(1_000))
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert [encoder.encode(pa.array([text]))[0].tolist()] == reference_token_ids([text])
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 50
    )


def test_encodes_text_containing_word_separator(library_and_encoder):
    tokenizer, encoder = library_and_encoder
    # Synthetic input with complete and partial separators, including one next to a special token.
    text = "\0a.\0 one\0a.\0two \0a .\0 \0 <|endoftext|>\0a.\0"
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(0, 1), (1, 1), (512, 2), (513, 7), (5000, 300), (2000, 200_000)],
)
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    values = np.random.default_rng(size).integers(alphabet, size=size)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in [*values[:20].tolist(), -1, alphabet, 1 << 30]:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert (
            matrix.count(value, size // 3, size // 2)
            == (values[size // 3 : size // 2] == value).sum()
        )


def test_lookups_on_written_shards_match_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 40) for seed in range(60)),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 500, 500, None]
    docs = with_conflicting_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "start", "n_tokens", "planes"
    )
    with scattered(spark):
        write_token_shards(
            docs, str(tmp_path / "shards"), VOCABULARY, end_id=1, shard_tokens=700
        )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 6

    shards = TokenShards(spark, str(tmp_path / "shards"))
    tokens_per_doc = reference_token_ids(texts)
    stored_rows = shards.documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.packed_ids, "<u4").tolist())
        for row in stored_rows
    ] == list(zip(doc_ids, tokens_per_doc))

    flat_tokens = [
        (token, doc_id, offset)
        for doc_id, tokens in zip(doc_ids, tokens_per_doc)
        for offset, token in enumerate(tokens)
    ]
    occurrences = [
        (token, position, doc_id, offset)
        for position, (token, doc_id, offset) in enumerate(flat_tokens)
    ]
    query_tokens = [1, tokens_per_doc[20][0], 49_000]
    assert sorted(shards.occurrences(query_tokens).collect()) == sorted(
        row for row in occurrences if row[0] in query_tokens
    )
    counts = {
        token: sum(row[0] == token for row in occurrences[100:-100])
        for token in query_tokens
    }
    assert (
        dict(shards.counts(query_tokens, 100, len(occurrences) - 100).collect())
        == counts
    )
    positions = spark.range(-7, len(occurrences) + 50, 7).toDF("position")
    assert sorted(shards.tokens_at(positions).collect()) == sorted(occurrences[::7])


def test_empty_table(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), str(tmp_path / "shards"), VOCABULARY, end_id=1
    )
    assert (
        shards.n_tokens,
        shards.documents().collect(),
        shards.counts([1]).collect(),
    ) == (0, [], [(1, 0)])


def test_query_matches_reference_on_sample_corpus(spark, sample_tables):
    texts = dict(sorted(read_sample_texts(sample_tables).items()))
    expected = []
    start = 0
    for doc_id, token_ids in zip(texts, reference_token_ids(texts.values())):
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert (
        sorted(queries.token_shard_roundtrip(spark, sample_tables).collect())
        == expected
    )
