"""Tests for exact top-k search, using brute-force pairwise scoring as the reference."""

import math

import numpy as np
import pytest

from spokeflow.llm import queries, queries_sql
from spokeflow.llm.top_k import (
    EUCLIDEAN,
    INNER_PRODUCT,
    SegmentPyramid,
    exact_top_k,
    search_block,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import scattered, with_conflicting_columns

FIELDS = "vec_id bigint, embedding array<double>"


def test_lower_bounds_tighten_per_level_and_never_exceed_exact_distance():
    pyramid = SegmentPyramid(np.random.default_rng(0).integers(-500, 500, (200, 270)))
    distances = [
        ((level - level[0]) ** 2).sum(axis=1)
        for level in [*pyramid.levels, pyramid.vectors]
    ]
    assert len(distances) == 6 and (np.diff(distances, axis=0) > -1e-6).all()


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_bounds_prune_most_smooth_vectors(metric):
    pyramid = SegmentPyramid(
        np.random.default_rng(0).integers(-9, 10, (2000, 128)).cumsum(axis=1)
    )
    assert (
        search_block(
            pyramid, np.arange(1), pyramid, np.arange(2000)[None] > 0, 5, metric
        )[1]
        < 40
    )


@pytest.mark.parametrize(
    "metric, width", [(INNER_PRODUCT, 21), (EUCLIDEAN, 21), (INNER_PRODUCT, 300)]
)
def test_tiled_search_matches_brute_force(spark, metric, width):
    vectors = np.random.default_rng(1).normal(size=(300, width))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), FIELDS)
    quantized = np.floor(1024 * vectors).astype(int)
    expected = []
    for query_id in range(0, 300, 5):
        costs = (
            -quantized @ quantized[query_id]
            if metric == INNER_PRODUCT
            else ((quantized - quantized[query_id]) ** 2).sum(axis=1)
        )
        neighbors = sorted(
            (cost, vec_id)
            for vec_id, cost in enumerate(costs.tolist())
            if vec_id != query_id
        )[:4]
        sign = -1 if metric == INNER_PRODUCT else 1
        expected += [
            (query_id, rank, vec_id, sign * cost)
            for rank, (cost, vec_id) in enumerate(neighbors, 1)
        ]
    with scattered(spark):
        actual = exact_top_k(
            df.filter("vec_id % 5 = 0"), df, 4, metric, block_values=48 * width
        ).collect()
    assert sorted(actual) == expected


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-0.0001]),
        (2, []),
        (3, [1.0, 0.0, 5.0]),
        (3, [1.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, FIELDS),
        "vector",
        "score",
        "row",
        "block",
    )
    query_df = df.filter("vec_id = 0")
    expected = [(0, 1, 3, 1024**2), (0, 2, 3, 1024**2), (0, 3, 2, 0), (0, 4, 1, -1024)]
    assert (
        sorted(exact_top_k(query_df.union(df.filter("vec_id > 3")), df).collect())
        == expected
    )
    assert (
        exact_top_k(query_df, df.limit(0)).collect()
        == exact_top_k(df.limit(0), df).collect()
        == []
    )


def test_ranks_large_values_exactly_and_raises_only_if_returned_score_overflows(spark):
    vectors = [
        [1.0, 1.0],
        [2e6, 0.0],
        [1e30, -1e30],
        [2.0**42, 2.0**-10],
        [2.0**42, 0.0],
        [-1.0, 0.0],
        [-1e200, 0.0],
    ]
    df = spark.createDataFrame(list(enumerate(vectors)), FIELDS)
    actual = [
        row[2:] for row in sorted(exact_top_k(df.filter("vec_id = 0"), df, 5).collect())
    ]
    assert actual == [
        (3, 2**62 + 1024),
        (4, 2**62),
        (1, 2_097_152_000_000),
        (2, 0),
        (5, -(1024**2)),
    ]
    with pytest.raises(Exception, match="score of 0 and 6 does not fit"):
        exact_top_k(df.filter("vec_id = 0"), df, 6).collect()


def test_query_matches_reference_sql(spark, sample_tables):
    actual = queries.nearest_embeddings(spark, sample_tables)
    assert assert_matches_sql(actual, sample_tables, queries_sql.NEAREST_EMBEDDINGS) > 0
