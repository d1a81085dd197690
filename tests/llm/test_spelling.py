"""Tests for spelling variant grouping and the underlying FM-index. All words and typos are synthetic."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokeflow.llm import spelling
from spokeflow.llm.fm_index import COUNT, LEFT, RIGHT, WordIndex, build_suffix_array
from spokeflow.llm.spelling import (
    group_spellings,
    extract_words,
    find_one_edit_pairs,
    search,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    deterministic_settings,
    scattered,
    with_conflicting_columns,
)

WORD_LISTS = st.lists(
    st.text("abé🚲", min_size=1, max_size=6), min_size=1, max_size=30, unique=True
)


def one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def reference_groups(occurrences, min_length=6, min_count=5):
    """Compute the expected ``group_spellings`` rows using single-character wildcard and deletion lookups."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = defaultdict(set)
    wildcard_index = defaultdict(list)
    for word in counts:
        for pos in range(len(word)):
            prefix, suffix = word[:pos], word[pos + 1 :]
            for other in wildcard_index[prefix, suffix] + [prefix + suffix] * (
                prefix + suffix in counts
            ):
                neighbors[word].add(other)
                neighbors[other].add(word)
            wildcard_index[prefix, suffix].append(word)
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbor.items()
        if counts[candidate] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def make_word_occurrences_df(spark, counts):
    return documents(spark, Counter(counts).elements()).withColumnRenamed(
        "text", "word"
    )


@deterministic_settings
@given(WORD_LISTS)
def test_suffix_array_sorts_cyclic_rotations(words):
    cyclic_text = WordIndex(words).text[:-1].tolist()
    expected = sorted(
        range(len(cyclic_text)),
        key=lambda start: cyclic_text[start:] + cyclic_text[:start],
    )
    assert build_suffix_array(np.array(cyclic_text)).tolist() == expected


@deterministic_settings
@given(
    WORD_LISTS,
    st.lists(st.sampled_from([LEFT, RIGHT]), max_size=5),
    st.integers(0, 999),
)
def test_bidirectional_extension_maintains_both_intervals(words, directions, seed):
    index = WordIndex(words)
    cyclic_text = index.text[:-1].tolist()
    patterns, start, end = index.empty_patterns(1), seed, seed
    for direction in directions:
        start, end = start - (direction == LEFT), end + (direction == RIGHT)
        symbols = [cyclic_text[pos % len(cyclic_text)] for pos in range(start, end)]
        patterns = index.extend(
            patterns, direction, np.array([symbols[0 if direction == LEFT else -1]])
        )
        for row, text, pattern in (
            (LEFT, cyclic_text, symbols),
            (RIGHT, cyclic_text[::-1], symbols[::-1]),
        ):
            prefixes = [
                (text * 6)[pos : pos + len(pattern)] for pos in range(len(text))
            ]
            assert patterns[row, 0] == sum(prefix < pattern for prefix in prefixes)
            assert patterns[COUNT, 0] == prefixes.count(pattern)


@deterministic_settings
@given(WORD_LISTS)
def test_search_schemes_find_each_one_edit_pair_exactly_once(words):
    index = WordIndex(words)
    word_ids = np.arange(len(words))
    halves = {
        LEFT: (0 * index.lengths, index.lengths // 2),
        RIGHT: (index.lengths // 2, index.lengths),
    }
    actual = np.hstack(
        [search(index, word_ids, np.stack(half), side) for side, half in halves.items()]
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(word_ids, 2)
        if one_edit_apart(words[a], words[b])
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual.T) == expected


def test_dense_vocabulary_matches_reference_regardless_of_partitioning(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("abÿ", k=rng.randint(5, 8))) for _ in range(700)]
    counts = {word: rng.choice([4, 5, 5, 6, 25, 30, 125]) for word in words}
    expected = reference_groups(Counter(counts).elements())
    assert any(
        root not in (word, correction) for word, correction, root, *_ in expected
    )
    assert_rows(group_spellings(make_word_occurrences_df(spark, counts)), expected)
    with scattered(spark):
        assert_rows(
            group_spellings(make_word_occurrences_df(spark, counts), group_words=2),
            expected,
        )


def test_splits_skewed_prefix_group_without_losing_pairs(spark):
    words = [
        "common" + "".join(suffix) for suffix in itertools.product("abcd", repeat=5)
    ]
    vocabulary = documents(spark, words).selectExpr("text AS word", "doc_id AS n")
    assert (
        spelling._assign_search_groups(vocabulary, 70)
        .groupBy("group")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 70
    )
    pairs = collect_rows(find_one_edit_pairs(vocabulary, 70), "word", "other")
    assert len(pairs) == len(set(map(frozenset, pairs))) == len(words) * 5 * 3 // 2
    assert all(itertools.starmap(one_edit_apart, pairs))


def test_correction_requires_5x_frequency_and_breaks_ties_lexicographically(spark):
    counts = {
        "statoon": 5,
        "station": 25,
        "statuon": 25,
        "stations": 125,
        "saddle": 24,
        "saddly": 5,
        "sadle": 99,
    }
    assert_rows(
        group_spellings(make_word_occurrences_df(spark, counts | {"saddla": 4})),
        [
            ("statoon", "station", "stations", 5, 2, 25),
            ("station", "stations", "stations", 25, 3, 125),
            ("statuon", None, "statuon", 25, 2, None),
            ("stations", None, "stations", 125, 1, None),
            ("saddle", None, "saddle", 24, 1, None),
            ("saddly", None, "saddly", 5, 1, None),
        ],
    )


def test_extract_words_lowercases_only_ascii_and_preserves_other_columns(spark):
    words_df = extract_words(
        with_conflicting_columns(
            documents(spark, [None, "", "ÉCOLE, Straße×2 naïve_KELVİN"]), "word"
        )
    )
    assert words_df.columns == ["doc_id", "word", "dotted.name"]
    assert [row.word for row in words_df.collect()] == [
        "École",
        "straße×",
        "naïve",
        "kelv",
        "n",
    ]


def test_handles_edge_case_texts_long_words_and_conflicting_columns(spark):
    long_word = "ab" * 1500
    typo = long_word[:2000] + long_word[2001:]
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *[f"{long_word} " * 5] * 5, f"{typo}." * 5]
    )
    words_df = extract_words(
        with_conflicting_columns(docs, "n", "form", "root", "length", "group")
    )
    occurrences_df = words_df.unionByName(
        documents(spark, [None] * 5).toDF("doc_id", "word"), allowMissingColumns=True
    )
    expected = [
        (long_word, None, long_word, 25, 1, None),
        (typo, long_word, long_word, 5, 1, 25),
    ]
    assert_rows(group_spellings(occurrences_df), expected)


def test_handles_empty_table_and_rejects_min_ratio_that_allows_cycles(spark):
    empty_df = extract_words(documents(spark, []))
    assert group_spellings(empty_df).collect() == []
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(empty_df, min_ratio=1)
