"""Tests for mixing sources to target weights. Synthetic words encode their document ID and position."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sequence

from spokeflow.llm import queries
from spokeflow.llm.mixing import (
    MixSettings,
    sample_shard_counts,
    mix_sources,
    permute,
    assign_cyclic_weights,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    deterministic_settings,
    read_sample_column,
    read_sample_texts,
    scattered,
    with_conflicting_columns,
)

SMALL = MixSettings(block_tokens=8, shard_blocks=4)
RESULT = ("doc_id", "size", "source_size", "target", "taken")


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    """Compute targets for cyclic weights 5, 2, 1, capping one source at a time and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while True:
        per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * per_weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del weights[over_cap[0]]


def assert_follows_targets(result, rows):
    """Assert that ``result`` meets the reference targets for the input ``rows`` of (doc_id, text, source)."""
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = reference_targets(sizes)
    expected = [
        (doc_id, count_words(text), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_rows(result.select(*RESULT[:4]), expected)
    for source, size, n_sampled in collect_rows(result, "source", "size", "taken"):
        full_epochs = round(targets[source]) // max(sizes[source], 1)
        assert full_epochs * size <= n_sampled <= min(full_epochs + 1, 3) * size
        sampled_counts[source] += n_sampled
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def corpus(spark, rows):
    ids, texts, sources = zip(*rows) if rows else ([], [], [])
    return documents(spark, texts, ids, source=pa.array(sources, pa.string()))


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(0)
    sources = rng.choices(["a", "b", "c", "d", "É", None], [1, 20, 60, 8, 5, 6], k=200)
    return [
        (
            doc_id,
            " ".join(f"{doc_id}/{pos}" for pos in range(rng.randint(0, 40))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@deterministic_settings
@given(st.integers(0, 3000), st.integers(0, 2**64 - 1))
def test_permute_is_bijective_for_any_size_and_key(size, key):
    permuted = permute(
        np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size + 1)) and permuted[size] == size


def test_permuted_index_is_uniform_across_keys():
    positions = permute(
        np.zeros(37_000, np.int64),
        np.full(37_000, 37),
        np.arange(37_000, dtype=np.uint64),
    )
    assert np.abs(np.bincount(positions) - 1000).max() < 130


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([500_000, 300_000, 199_999, 1, 0])
    counts = np.array(list(sample_shard_counts(quotas, 1000, np.random.default_rng(0))))
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 1000).all()
    assert counts.var(axis=0)[:3] == pytest.approx([250, 210, 160], rel=0.15)


def test_blocks_match_sampled_token_counts_per_document(spark, skewed):
    docs = corpus(spark, skewed)
    with scattered(spark):
        mixture = mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1]), SMALL)
        result = mixture.documents()
        blocks = mixture.blocks().collect()
        assert_follows_targets(result, skewed)
        sampled_counts = dict(
            collect_rows(result.filter("taken > 0"), "doc_id", "taken")
        )
    assert (
        Counter(
            int(token.partition("/")[0]) for block in blocks for token in block.tokens
        )
        == sampled_counts
    )

    blocks_by_source_epoch = defaultdict(list)
    slots_by_shard = defaultdict(list)
    for block in blocks:
        blocks_by_source_epoch[block.source, block.epoch].append(block.tokens)
        slots_by_shard[block.shard].append(block.slot)
        for previous, current in itertools.pairwise(
            tuple(map(int, token.split("/"))) for token in block.tokens
        ):
            assert current == (previous[0], previous[1] + 1) or current[1] == 0
            assert skewed[current[0]][2] == block.source
    for epoch_blocks in blocks_by_source_epoch.values():
        tokens = list(itertools.chain(*epoch_blocks))
        assert (
            len(tokens) == len(set(tokens))
            and sum(len(block) != 8 for block in epoch_blocks) <= 1
        )
    assert {epoch for _, epoch in blocks_by_source_epoch} == {0, 1, 2}
    assert (
        sorted(slots_by_shard) == list(range(len(slots_by_shard)))
        and len(slots_by_shard) > 64
    )
    assert all(
        sorted(slots) in ([0, 1, 2], [0, 1, 2, 3]) for slots in slots_by_shard.values()
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, skewed):
    def get_sampled_counts(docs, seed):
        settings = MixSettings(block_tokens=8, seed=seed)
        return collect_rows(
            mix_sources(
                docs, assign_cyclic_weights(docs, [5, 2, 1]), settings
            ).documents(),
            "doc_id",
            "taken",
        )

    docs = corpus(spark, skewed)
    assert (
        get_sampled_counts(corpus(spark, skewed[::-1]).repartition(7), 0)
        == get_sampled_counts(docs, 0)
        != get_sampled_counts(docs, 1)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "twice the same", None)] * 2 + [
        (None, "no id", ""),
        (51, None, "void"),
        (52, "w " * 90_000, "long"),
    ]
    docs = with_conflicting_columns(
        corpus(spark, rows),
        "size",
        "taken",
        "order",
        "origin",
        "doc",
        "weight",
        "tokens",
    )
    result = mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1])).documents()
    assert_follows_targets(result, rows)
    assert collect_rows(result.select("order", "doc", "`dotted.name`").distinct()) == [
        ("mine",) * 3
    ]


def test_mixes_custom_token_arrays_and_skips_sources_without_valid_weights(spark):
    docs = corpus(
        spark, [(doc_id, None, source) for doc_id, source in enumerate("abcde")]
    )
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 1.0),
        ("c", float("nan")),
        ("d", -1.0),
        ("z", 9.0),
    ]
    weights = spark.createDataFrame(weights, "source string, weight double")
    for budget_ratio, expected in ((0.4, [15, 5, 0, 0, 0]), (9.0, [30, 30, 0, 0, 0])):
        mixture = mix_sources(
            docs,
            weights,
            MixSettings(budget_ratio, block_tokens=4),
            sequence(lit(1), lit(10)),
        )
        assert [
            n_sampled
            for _, n_sampled in collect_rows(mixture.documents(), "doc_id", "taken")
        ] == expected


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = corpus(spark, rows)
    mixture = mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1]))
    assert collect_rows(mixture.documents(), *RESULT) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id, _, _ in rows
    ]
    assert mixture.blocks().collect() == []


def test_query_meets_targets_on_sample_corpus(spark, sample_tables):
    sources = read_sample_column(sample_tables, "documents", "source")
    rows = [
        (doc_id, text, sources[doc_id])
        for doc_id, text in read_sample_texts(sample_tables).items()
    ]
    assert_follows_targets(queries.source_mix(spark, sample_tables), rows)
