"""K-means with multiple simultaneous runs or explicit initial centres; Spark ML's KMeans offers neither.

Points are rows with a ``station_id`` and a ``vector``. Each iteration scans the points once for all runs
that have not converged: each task computes partial sums per centre, and these small results are merged.
Initialization shares its passes across runs in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from spokeflow.errors import SpokeflowError
from spokeflow.functions.constants import nested_literal
from spokeflow.functions.vectors import squared_distance
from spokeflow.models.arrays import as_matrix, sample_exponential, squared_distances

MAX_ITERATIONS = 300

# Every task receives all centres, so their number is capped.
MAX_CLUSTERS = 10_000

# A run has converged once the sum of its squared centre shifts is within the tolerance.
# The strict tolerance only allows for rounding error, so it means that no point changed cluster.
CONVERGENCE_TOLERANCE = 1e-6
STRICT_TOLERANCE = 1e-24


@dataclass(frozen=True)
class Centres:
    """Cluster centres, in ascending order of their ids."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_clusters(cls, members_df: DataFrame, dimensions: int) -> Centres | None:
        """Return the mean ``vector`` of each ``cluster_id``, or None if there are no members."""
        mean_vector = array(*[avg(col("vector")[axis]) for axis in range(dimensions)])
        means = (
            members_df.groupBy("cluster_id")
            .agg(mean_vector)
            .orderBy("cluster_id")
            .take(MAX_CLUSTERS + 1)
        )
        if len(means) > MAX_CLUSTERS:
            raise SpokeflowError(f"a grouping may have at most {MAX_CLUSTERS} clusters")
        return cls(*map(np.array, zip(*means))) if means else None

    def nearest(self, vector: Column) -> Column:
        """Return the id of the nearest centre, breaking ties by the smallest id."""
        return array_min(self._seen_from(vector))["id"]

    def distance(self, vector: Column, cluster_id: Column) -> Column:
        """Return the Euclidean distance to the centre with the given id."""
        return sqrt(
            F.filter(
                self._seen_from(vector), lambda centre: centre["id"] == cluster_id
            )[0]["squared"]
        )

    def _seen_from(self, vector: Column) -> Column:
        """Return each centre's squared distance and id. Centres form one literal to keep the plan size constant."""
        records = [
            {"id": cluster_id, "at": coords}
            for cluster_id, coords in zip(self.ids.tolist(), self.vectors.tolist())
        ]
        return transform(
            nested_literal(records, "array<struct<id bigint, at array<double>>>"),
            lambda centre: struct(
                squared_distance(vector, centre["at"]).alias("squared"),
                centre["id"].alias("id"),
            ),
        )


@dataclass(frozen=True)
class KMeansFit:
    """The ``centres`` that points were last assigned to, and the ``means`` and ``inertia`` of that assignment."""

    centres: Centres
    means: Centres
    inertia: float

    @property
    def movement(self) -> float:
        """The sum of squared centre shifts that the next iteration would apply."""
        return float(np.square(self.means.vectors - self.centres.vectors).sum())

    def renumbered(self) -> KMeansFit:
        """Relabel the clusters from 0 in order of their means, so that ids do not depend on the initialization."""
        order = np.lexsort(self.means.vectors.T[::-1])
        ids = np.arange(len(order))
        return KMeansFit(
            Centres(ids, self.centres.vectors[order]),
            Centres(ids, self.means.vectors[order]),
            self.inertia,
        )


def fit_kmeans(
    points_df: DataFrame, initial_centres: Sequence[Centres], tolerance: float
) -> list[KMeansFit]:
    """Run Lloyd's algorithm from each set of initial centres. Empty clusters are dropped permanently."""
    vectors_df = points_df.select("vector")
    fits: dict[int, KMeansFit] = {}
    active_runs = dict(enumerate(initial_centres))
    for _ in range(MAX_ITERATIONS):
        fits |= _run_iteration(vectors_df, active_runs)
        active_runs = {
            run: fits[run].means
            for run in active_runs
            if fits[run].movement > tolerance
        }
        if not active_runs:
            break
    return [fits[run] for run in range(len(initial_centres))]


def init_centres(
    points_df: DataFrame, dimensions: int, k_values: Sequence[int], seed: int
) -> list[Centres]:
    """Choose initial centres for each of ``k_values`` by k-means++ over all points (Arthur and Vassilvitskii, 2007).

    Each pass adds one centre to every run. Each point gets an exponential random value divided by its
    squared distance to the nearest existing centre. Taking the minimum samples a point with probability
    proportional to that squared distance. The random values depend on the station, never on partitioning.
    """
    keyed_df = points_df.select(
        "vector", xxhash64(lit(seed), "station_id").alias("key")
    )
    centres = np.zeros((len(k_values), 0, dimensions))
    for _ in range(max(k_values)):
        candidates = _collect_partition_summaries(
            keyed_df, partial(_sample_next_centres, centres)
        ).reshape(-1, len(k_values), dimensions + 1)
        next_centres = candidates[
            candidates[:, :, 0].argmin(axis=0), np.arange(len(k_values)), 1:
        ]
        centres = np.concatenate([centres, next_centres[:, None]], axis=1)
    return [
        Centres(np.arange(k), run_centres[:k])
        for k, run_centres in zip(k_values, centres)
    ]


def _sample_next_centres(
    centres: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Return this partition's candidate centre for each run: the lowest weighted draw and that point's coordinates."""
    num_runs, step, dimensions = centres.shape
    candidates = np.full((num_runs, dimensions + 1), np.inf)
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        keys = batch["key"].to_numpy()
        for run in range(num_runs):
            weights = (
                squared_distances(centres[run], vectors).min(axis=0) if step else 1
            )
            draws = sample_exponential(keys, step * num_runs + run) / (
                weights + STRICT_TOLERANCE
            )
            if draws.min() < candidates[run, 0]:
                candidates[run] = draws.min(), *vectors[draws.argmin()]
    return candidates


def _run_iteration(
    vectors_df: DataFrame, centres_by_run: Mapping[int, Centres]
) -> dict[int, KMeansFit]:
    """Perform one Lloyd iteration for all given runs in a single pass over the points."""
    centre_vectors = [centres.vectors for centres in centres_by_run.values()]
    end_offsets = np.cumsum([len(centres) for centres in centre_vectors])

    def compute_partial_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((end_offsets[-1], centre_vectors[0].shape[1] + 2))
        for batch in batches:
            block = as_matrix(batch["vector"])
            total += np.vstack(
                [_compute_cluster_sums(block, centres) for centres in centre_vectors]
            )
        return total

    totals = (
        _collect_partition_summaries(vectors_df, compute_partial_sums)
        .sum(axis=0)
        .reshape(end_offsets[-1], -1)
    )
    return {
        run: _build_fit(centres, run_sums)
        for (run, centres), run_sums in zip(
            centres_by_run.items(), np.split(totals, end_offsets[:-1])
        )
    }


def _collect_partition_summaries(
    df: DataFrame, summarize: Callable[[Iterable[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Collect a matrix with one summary row per partition, after coalescing to at most one partition per core."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"summary": [summarize(filter(len, batches)).tobytes()]})

    summaries_df = df.coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(summarize_partition, "summary binary")
    return np.stack([np.frombuffer(row.summary) for row in summaries_df.collect()])


def _compute_cluster_sums(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the count, squared distance sum and coordinate sums of the points nearest to each centre."""
    distances = squared_distances(centres, vectors)
    nearest = distances.argmin(axis=0)
    terms = [None, distances.min(axis=0), *vectors.T]
    return np.column_stack([np.bincount(nearest, term, len(centres)) for term in terms])


def _build_fit(centres: Centres, sums: np.ndarray) -> KMeansFit:
    """Build an iteration's result from the output of :func:`_compute_cluster_sums`."""
    is_nonempty = sums[:, 0] > 0
    ids = centres.ids[is_nonempty]
    previous_centres = centres.vectors[is_nonempty]
    sums = sums[is_nonempty]
    means = sums[:, 2:] / sums[:, :1]
    inertia = (
        sums[:, 1].sum() - (sums[:, :1] * np.square(means - previous_centres)).sum()
    )
    return KMeansFit(
        Centres(ids, previous_centres), Centres(ids, means), max(float(inertia), 0.0)
    )
