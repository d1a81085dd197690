"""Quality filtering with an isolation forest (Liu, Ting and Zhou, 2008) on rule statistics.

Random splits isolate an anomalous document sooner than a normal one, so a short mean path length
across many trees indicates an outlier, whichever combination of statistics is unusual. The forest is
unsupervised. Labels are only used to tune the anomaly score threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, floor, greatest, lit, xxhash64

from spokeflow.llm.batches import unpack_lists
from spokeflow.llm.frames import column, with_label
from spokeflow.llm.quality_rules import STATISTICS

# Each feature is a ratio of two counts, so that document length alone is never anomalous.
RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_marks", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
)
SCORE_STEPS = 1000


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored in arrays, one per row. The root is node 1, and node n has children 2n and 2n + 1.

    A point goes right if its ``feature`` is at least the node's ``split``. Below a leaf all points go
    left, so the leaf's ``path_length`` is stored at its leftmost descendant on the bottom level.
    """

    feature: np.ndarray
    split: np.ndarray
    path_length: np.ndarray
    points_per_tree: int

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent subsample of the points.

        Splits are sampled uniformly over the sum of all feature ranges (Guha et al., 2016). The features
        are ratios on a similar scale, so a near-constant feature cannot isolate a document.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        height = max(sample_size - 1, 1).bit_length()
        shape = (n_trees, 2 << height)
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )
        for tree in range(n_trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, node_points = stack.pop()
                cum_ranges = (
                    np.ptp(node_points, axis=0).cumsum()
                    if len(node_points) and depth < height
                    else [0]
                )
                if not cum_ranges[-1]:
                    forest.path_length[tree, node << (height - depth)] = (
                        depth + expected_path_length(len(node_points))
                    )
                    continue
                cut = rng.uniform(0, cum_ranges[-1])
                feature = forest.feature[tree, node] = np.searchsorted(
                    cum_ranges, cut, "right"
                )
                forest.split[tree, node] = (
                    node_points[:, feature].min() + cum_ranges[feature] - cut
                )
                right = node_points[:, feature] >= forest.split[tree, node]
                stack += [
                    (2 * node, depth + 1, node_points[~right]),
                    (2 * node + 1, depth + 1, node_points[right]),
                ]
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less is normal, and near 1 is a clear outlier."""
        total = np.zeros(len(points))
        flat = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        for feature, split, path_length in zip(
            self.feature, self.split, self.path_length
        ):
            node = np.ones(len(points), np.int64)
            for _ in range(len(split).bit_length() - 2):
                node = 2 * node + (flat[row_offsets + feature[node]] >= split[node])
            total += path_length[node]
        return np.exp2(
            -total
            / len(self.split)
            / max(expected_path_length(self.points_per_tree), 1)
        )


@dataclass(frozen=True)
class QualityFilter:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float = math.inf

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        n_trees: int = 400,
        points_per_tree: int = 16,
        seed: int = 0,
        id_col: str = "doc_id",
        label_col: str = "quality",
    ) -> QualityFilter:
        """Fit on the rows of :func:`with_rule_statistics` that pass the base rules. Materialize the input first.

        The trees subsample a pool of ``n_trees * points_per_tree`` rows selected by hash from the whole table.
        Subsamples are small because low-quality documents cluster and mask each other in large samples.
        The threshold minimizes misclassifications over all labelled rows (1 is good), with ties resolved
        to the middle candidate. Null labels are ignored, and an id with several labels uses the highest.
        If no document is labelled bad, none is rejected.
        """
        passing = statistics.filter(~col("base_failed"))
        sample_key = xxhash64(lit(seed), column(id_col), *STATISTICS)
        pool = passing.select(
            sample_key.alias("draw"), _ratio_features().alias("shares")
        ).orderBy("draw")
        points = unpack_lists(
            pool.limit(n_trees * points_per_tree)
            .repartition(1)
            .toArrow()
            .sort_by("draw")["shares"]
        )[0]
        forest = IsolationForest.grow(
            points.reshape(-1, len(RATIO_FEATURES)), n_trees, points_per_tree, seed
        )

        labelled = with_label(
            passing.select(column(id_col), *STATISTICS),
            labels,
            id_col,
            label_col,
            "good",
        )
        score_bin = floor(_anomaly_score(forest) * SCORE_STEPS).alias("step")
        gain = np.zeros(SCORE_STEPS + 2, np.int64)
        for score_bin, is_good, n_docs in (
            labelled.select(score_bin, "good").groupBy("step", "good").count().collect()
        ):
            gain[: score_bin + 1] += -n_docs if is_good else n_docs
        best_bins = np.flatnonzero(gain == gain.max())
        return (
            cls(forest, best_bins[len(best_bins) // 2] / SCORE_STEPS)
            if gain.max()
            else cls(forest)
        )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept``, which is true if the base rules pass and the score is below the threshold.

        Null or empty texts are never kept, nor are those exactly at the threshold. Duplicate rows get the
        same result, empty input gives empty output, and added columns overwrite existing columns of the same name.
        """
        scored = statistics.withColumn("anomaly_score", _anomaly_score(self.forest))
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("anomaly_score") < float(self.threshold))
        )


def expected_path_length(n_points: int) -> float:
    """Return the mean depth at which random splits isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


def _ratio_features() -> Column:
    return array(
        *[col(numer) / greatest(col(denom), lit(1)) for numer, denom in RATIO_FEATURES]
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(unpack_lists(features)[0].reshape(-1, len(RATIO_FEATURES)))
        )

    return arrow_udf(score, "double").asNondeterministic()(_ratio_features())
