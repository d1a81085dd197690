"""An isolation forest over snapshot features (Liu, Ting and Zhou, ICDM 2008), which Spark ML lacks.

Outliers take fewer random splits to isolate than other rows. By design, each tree uses only a small random
sample. Spark draws the samples and fits one tree per group; all rows are then scored in Arrow batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pandas_udf, sequence, struct

from spokeflow.functions import rules
from spokeflow.functions.vectors import deterministic_uniform
from spokeflow.models.arrays import as_matrix
from spokeflow.operators.snapshot_features import INPUTS
from spokeflow.schemas import ANOMALY_MODEL
from spokeflow.storage.files import Location

OUTLIER_THRESHOLD = 0.5

# Trees are complete binary trees stored in level order: the children of node i are 2i + 1 and 2i + 2.
# A node that does not split has an infinite threshold, which routes all its rows to the left child.
TREE_SCHEMA = "tree int, features array<bigint>, thresholds array<double>, path_lengths array<double>"


@dataclass(frozen=True)
class IsolationSettings:
    """Isolation forest hyperparameters."""

    trees: int = 200
    rows_per_tree: int = 256
    seed: int = 0


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest: one row per tree, plus the sample size used for each tree."""

    NAME: ClassVar[str] = ANOMALY_MODEL

    trees: pa.Table
    rows_per_tree: int

    @classmethod
    def fit(
        cls, features_df: DataFrame, settings: IsolationSettings = IsolationSettings()
    ) -> IsolationForest:
        """Fit on rows with no missing features. A model fitted on fewer than two rows never flags an outlier."""
        row_count = max(features_df.count(), 1)
        sample_size = min(settings.rows_per_tree, row_count)

        def fit_tree(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
            tree_id = int(candidates_pdf["tree"].iloc[0])
            sample = candidates_pdf.nsmallest(sample_size, "draw")[
                list(INPUTS)
            ].to_numpy(np.float64)
            return pd.DataFrame(
                [
                    {
                        "tree": tree_id,
                        **_build_tree(
                            sample,
                            sample_size,
                            np.random.default_rng([settings.seed, tree_id]),
                        ),
                    }
                ]
            )

        num_partitions = min(
            settings.trees, features_df.sparkSession.sparkContext.defaultParallelism
        )
        by_tree = (
            _sample_candidates(features_df, row_count, settings)
            .repartition(num_partitions, "tree")
            .groupBy("tree")
        )
        return cls(
            by_tree.applyInPandas(fit_tree, TREE_SCHEMA).toArrow().sort_by("tree"),
            sample_size,
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, between 0 and 1. Scores above ``OUTLIER_THRESHOLD`` mark outliers."""
        expected_length = expected_path_length(self.rows_per_tree)
        if not expected_length:
            return features_df.withColumn("anomaly_score", lit(OUTLIER_THRESHOLD))
        tree_arrays = [
            as_matrix(self.trees[name])
            for name in ("features", "thresholds", "path_lengths")
        ]

        @pandas_udf("double")
        def anomaly_score(features_pdf: pd.DataFrame) -> pd.Series:
            mean_lengths = _mean_path_lengths(
                features_pdf.to_numpy(np.float64), *tree_arrays
            )
            # Round so that floating-point summation error cannot push an inlier over the threshold.
            return pd.Series(np.exp2(-mean_lengths / expected_length).round(12))

        return features_df.withColumn("anomaly_score", anomaly_score(struct(*INPUTS)))

    def save(self, folder: Location) -> dict[str, Any]:
        """Write the trees as Parquet."""
        folder.write_parquet(folder.spark.createDataFrame(self.trees))
        return {"rows_per_tree": self.rows_per_tree}

    @classmethod
    def load(cls, folder: Location, parameters: dict[str, Any]) -> IsolationForest:
        """Load the trees from Parquet."""
        trees = folder.spark.read.schema(TREE_SCHEMA).parquet(folder.path).toArrow()
        return cls(trees.sort_by("tree"), parameters["rows_per_tree"])


def with_severity(scored_df: DataFrame) -> DataFrame:
    """Add ``is_outlier`` and ``severity_score`` (the score rescaled over all rows). Scans ``scored_df`` twice."""
    score = col("anomaly_score")
    score_range = scored_df.agg(
        struct(F.min(score).alias("lowest"), F.max(score).alias("highest"))
    ).scalar()
    severity = rules.severity(score, score_range["lowest"], score_range["highest"])
    return scored_df.withColumns(
        {"is_outlier": score > OUTLIER_THRESHOLD, "severity_score": severity}
    )


def expected_path_length(row_count: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``row_count`` rows."""
    if row_count <= 2:
        return float(row_count == 2)
    return (
        2 * (math.log(row_count - 1) + np.euler_gamma) - 2 * (row_count - 1) / row_count
    )


def _sample_candidates(
    features_df: DataFrame, row_count: int, settings: IsolationSettings
) -> DataFrame:
    """Sample candidate rows for each tree, oversampling to leave a safe margin above the required sample size.

    A prefilter keeps about as many rows as all trees need in total, so only those are exploded across the trees.
    """
    candidates_per_tree = 2 * settings.rows_per_tree + 64
    pool_size = min(
        row_count, max(settings.trees * settings.rows_per_tree, candidates_per_tree)
    )
    pool_df = features_df.select(
        *INPUTS,
        deterministic_uniform(settings.seed, "station_id", "ts").alias("ticket"),
    )
    return (
        pool_df.where(col("ticket") < pool_size / row_count)
        .withColumn("tree", explode(sequence(lit(0), lit(settings.trees - 1))))
        .withColumn("draw", deterministic_uniform(settings.seed, "ticket", "tree"))
        .where(col("draw") < candidates_per_tree / pool_size)
    )


def _build_tree(
    sample: np.ndarray, sample_size: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Split on random non-constant features at random thresholds until rows are isolated, identical or at max depth."""
    max_depth = math.ceil(math.log2(max(sample_size, 2)))
    num_internal_nodes = 2**max_depth - 1
    features = np.zeros(num_internal_nodes, np.int64)
    thresholds = np.full(num_internal_nodes, np.inf)
    path_lengths = np.zeros(num_internal_nodes + 1)
    stack = [(0, 0, sample)]
    while stack:
        node, level, points = stack.pop()
        candidate_features = (
            np.flatnonzero(np.ptp(points, axis=0))
            if level < max_depth and len(points) > 1
            else ()
        )
        if len(candidate_features) == 0:
            leftmost_leaf = (node + 1) * 2 ** (max_depth - level) - 1
            path_lengths[leftmost_leaf - num_internal_nodes] = (
                level + expected_path_length(len(points))
            )
            continue
        features[node] = candidate_features[rng.integers(len(candidate_features))]
        values = points[:, features[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        right_mask = values > thresholds[node]
        stack += [
            (2 * node + 1, level + 1, points[~right_mask]),
            (2 * node + 2, level + 1, points[right_mask]),
        ]
    return {
        "features": features,
        "thresholds": thresholds,
        "path_lengths": path_lengths,
    }


def _mean_path_lengths(
    points: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    """Return each point's mean path length across the trees, using a vectorized level-by-level traversal."""
    num_internal_nodes = features.shape[1]
    by_feature = np.ascontiguousarray(points.T)
    row_indices = np.arange(len(points))
    total = np.zeros(len(points))
    for feature, threshold, path_length in zip(features, thresholds, path_lengths):
        feature_offsets = feature * len(points)
        # Node indices are relative to the start of their level.
        node = (by_feature[feature[0]] > threshold[0]).astype(np.intp)
        for level in range(1, num_internal_nodes.bit_length()):
            level_start = 2**level - 1
            value_indices = feature_offsets[level_start:].take(node, mode="wrap")
            value_indices += row_indices
            right_mask = by_feature.take(value_indices, mode="wrap") > threshold[
                level_start:
            ].take(node, mode="wrap")
            node += node
            node += right_mask
        total += path_length.take(node, mode="wrap")
    return total / len(features)
