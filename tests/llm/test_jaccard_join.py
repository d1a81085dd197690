"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm import jaccard_join, queries
from spokeflow.llm.jaccard_join import (
    SimilaritySettings,
    near_duplicate_groups,
    similar_pairs,
)
from spokeflow.llm.shingle_order import choose_required_matches
from spokeflow.operators.components import connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    scattered,
    with_conflicting_columns,
)
from tests.measuring import measured


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size, 0) + 1) if words else []
    return frozenset(hash(tuple(words[start : start + size])) for start in starts)


def links(shingle_sets, percent=80):
    return [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingle_sets.items(), 2)
        if x and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y))
        if (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    ]


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def expected_groups(texts, size=5, percent=80):
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        shingle_sets, links(shingle_sets, percent)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def collect_groups(groups):
    return sorted(
        map(tuple, groups.select("doc_id", "n_shingles", "component_id").collect())
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Generate exact duplicates, borderline near-duplicates, a transitive chain, and pairs at and just below the threshold."""
    rng = random.Random(0)
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO ",
        "É",
        "é",
        generate_text(1, 30_000),
        generate_text(1, 29_000),
    ]
    texts += [
        apply_random_edits(generate_text(2, 120), rng.randrange(1, 6), rng)
        for _ in range(150)
    ] + [generate_text(3, 60)] * 30
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    texts += [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    texts += [
        f"{generate_text(6, 70)} {generate_text(seed, seed % 20)}"
        for seed in range(100, 160)
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark, families):
    with scattered(spark):
        actual = collect_groups(near_duplicate_groups(documents(spark, families)))
    assert actual == expected_groups(dict(enumerate(families)))


def test_finds_all_similar_pairs_and_exact_duplicates(spark, families):
    shingle_sets = dict(enumerate(map(shingles, families)))
    canonical_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }
    actual = similar_pairs(documents(spark, families))
    expected_pairs = links(
        {
            doc_id: shingle_set
            for doc_id, shingle_set in shingle_sets.items()
            if canonical_ids[shingle_set] == doc_id
        }
    )
    assert sorted(row[:3] for row in actual.links.collect()) == [
        (a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in expected_pairs
    ]
    expected_duplicates = {
        doc_id: canonical_ids[shingle_set]
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set and canonical_ids[shingle_set] != doc_id
    }
    assert dict(actual.copies.collect()) == expected_duplicates


def test_custom_settings_with_many_hub_iterations(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_POSTING", 0)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_PART", 3)
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(14)))
        for _ in range(150)
    ]
    actual = collect_groups(
        near_duplicate_groups(
            documents(spark, texts), SimilaritySettings(threshold=0.55, words=1)
        )
    )
    assert actual == expected_groups(dict(enumerate(texts)), size=1, percent=55)


def test_finds_all_pairs_in_templated_documents_without_quadratic_shuffle(spark):
    rng, num_docs = random.Random(0), 2000
    texts = [
        " ".join(f"w{pos}" + rng.choice("abc") * (pos % 15 == 7) for pos in range(300))
        for _ in range(num_docs)
    ]
    shingle_sets = list(map(shingles, texts))
    all_shingles = list(frozenset.union(*shingle_sets))
    incidence = np.array(
        [
            [shingle in shingle_set for shingle in all_shingles]
            for shingle_set in shingle_sets
        ],
        np.float32,
    )
    expected = np.argwhere(np.triu(9 * (incidence @ incidence.T) >= 4 * 2 * 296, 1))
    with measured(spark) as row_counts:
        actual = similar_pairs(documents(spark, texts)).links.collect()
    assert (
        actual
        and sorted([row.doc_id, row.other_id] for row in actual) == expected.tolist()
    )
    assert row_counts["shuffled"] < num_docs**2 // 8


def test_duplicate_and_null_ids_and_conflicting_columns(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(2, 50),
        generate_text(2, 51),
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [9, 9, None, 9, 4, None]),
        "doc",
        "root",
        "size",
        "component_id",
    )
    rows = near_duplicate_groups(docs).collect()
    assert Counter(
        (row.doc_id, row.component_id, row.is_representative) for row in rows
    ) == Counter(
        [
            (9, 9, True),
            (9, 9, False),
            (None, 9, False),
            (9, 4, False),
            (4, 4, True),
            (None, None, True),
        ]
    )
    assert {(row.doc, row.root, row.size) for row in rows} == {("mine",) * 3}


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_prefix_is_extended_only_while_cheaper_than_verification():
    def get_required_matches(num_rare, size=450):
        return choose_required_matches(
            np.where(np.arange(size) < num_rare, 3.0, 10_000.0),
            size,
            SimilaritySettings().ratio,
            6,
        )

    # A matching document of the same size shares at least 400 of 450 tokens, so the minimum prefix length is 51.
    assert [
        get_required_matches(450),
        get_required_matches(53),
        get_required_matches(51),
        get_required_matches(1, size=1),
    ] == [6, 3, 1, 1]


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    with scattered(spark):
        actual = connected_components(spark.createDataFrame(edges)).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in [*range(501, 700), 999]
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, sample_tables):
    assert collect_groups(
        queries.near_duplicates(spark, sample_tables)
    ) == expected_groups(read_sample_texts(sample_tables))
