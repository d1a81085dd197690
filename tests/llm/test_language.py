"""Tests for language identification: trigram profiles and accuracy on held-out documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import queries
from spokeflow.llm.language import LanguageIdentifier, TextProfiler
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    read_sample_column,
    read_sample_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def training(spark):
    langs = [*SYLLABLES] * 5
    texts = [generate_text(seed, 200, lang) for seed, lang in enumerate(langs)]
    return documents(
        spark, [*texts, "no language", None, "123"], lang=[*langs, None, "aa", "digits"]
    )


def test_profile_is_sum_of_trigram_vectors():
    profiler = TextProfiler(dimensions=256)
    padded_text = " añ b aña "
    letter_vectors = profiler.letter_vectors(
        np.array(list(map(ord, padded_text)))
    ).astype(int)
    expected = sum(
        np.roll(a, 2) * np.roll(b, 1) * c
        for a, b, c in zip(letter_vectors, letter_vectors[1:], letter_vectors[2:])
    )
    profiles = profiler.bundle(
        pa.array(["before", "AÑ, b\n12 aña", "?"]), np.arange(3), 3
    )
    assert profiles[1].tolist() == expected.tolist() and not profiles[2].any()


def test_long_text_is_not_truncated():
    single_profile, long_profile = TextProfiler().bundle(
        pa.array(["ab cd", "ab cd " * 100_000]), np.arange(2), 2
    )
    double_profile = TextProfiler().bundle(pa.array(["ab cd " * 2]), np.arange(1), 1)[0]
    assert (
        long_profile.tolist()
        == (single_profile + 99_999 * (double_profile - single_profile)).tolist()
    )


def test_edge_case_rows_and_conflicting_columns(spark, training):
    model = LanguageIdentifier.fit(training)
    assert model.languages == ("aa", "bb", "cc")
    assert (
        model.prototypes.tolist()
        == LanguageIdentifier.fit(training.repartition(7)).prototypes.tolist()
    )
    mixed_language_text = (
        generate_text(50, 2000, "aa") + " " + generate_text(51, 60_000, "bb")
    )
    texts = [
        None,
        "",
        "12 ½ !",
        "́",
        generate_text(52, 9, "cc").upper(),
        generate_text(53, 9),
        generate_text(53, 9),
        mixed_language_text,
    ]
    rows = model.predict(
        with_conflicting_columns(documents(spark, texts, [None] * 8), "score", "lang")
    ).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["cc", "aa", "aa", "bb"]
    assert [row.score for row in rows[:4]] == [0] * 4 and all(
        0.3 < row.score <= 1 for row in rows[4:]
    )
    assert model.predict(training.limit(0)).collect() == []


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, ["same words"] * 2, lang=["zz", "yy"])
    assert [
        row.lang_pred for row in LanguageIdentifier.fit(docs).predict(docs).collect()
    ] == ["yy", "yy"]


def test_empty_training_set_predicts_undetermined(training):
    rows = LanguageIdentifier.fit(training.limit(0)).predict(training).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0)}


def test_query_matches_reference_and_is_accurate_on_held_out_documents(
    spark, sample_tables
):
    labels = read_sample_column(sample_tables, "documents", "lang")
    rows = queries.identify_languages(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )

    trigram_counts = {}
    for doc_id, text in read_sample_texts(sample_tables).items():
        padded_text = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        trigram_counts[doc_id] = Counter(
            zip(padded_text, padded_text[1:], padded_text[2:])
        )
    trigrams = list(set().union(*trigram_counts.values()))
    a, b, c = (
        TextProfiler().letter_vectors(
            np.array([ord(trigram[pos]) for trigram in trigrams])
        )
        for pos in range(3)
    )
    trigram_vectors = np.roll(a, 2, axis=1) * np.roll(b, 1, axis=1) * c
    profiles = (
        np.array(
            [
                [trigram_counts[row.doc_id].get(trigram, 0) for trigram in trigrams]
                for row in rows
            ],
            float,
        )
        @ trigram_vectors
    )
    languages = sorted(set(labels.values()))
    train_labels = np.array(
        [
            labels[row.doc_id] if zlib.crc32(str(row.doc_id).encode()) % 5 else ""
            for row in rows
        ]
    )
    prototypes = np.array(
        [profiles[train_labels == lang].sum(axis=0) for lang in languages]
    )
    similarities = (
        profiles
        @ prototypes.T
        / np.outer(
            *(np.linalg.norm(matrix, axis=1) for matrix in (profiles, prototypes))
        )
    )
    assert [row.lang_pred for row in rows] == [
        languages[index] for index in similarities.argmax(axis=1)
    ]
    assert [row.score for row in rows] == pytest.approx(
        similarities.max(axis=1).clip(0)
    )
