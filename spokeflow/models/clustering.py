"""K-means clustering of stations into usage archetypes."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from spokeflow.errors import InsufficientDataError
from spokeflow.models import kmeans
from spokeflow.models.kmeans import Centres, KMeansFit
from spokeflow.models.silhouette import approx_silhouettes, silhouettes
from spokeflow.operators.usage import MEASURES, compute_cluster_centres
from spokeflow.schemas import CLUSTERING_MODEL
from spokeflow.storage.files import Location
from spokeflow.storage.scratch import stage

# A standard deviation this small relative to the mean is rounding noise, so the feature is treated as constant.
CONSTANT_FEATURE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class ClusterSettings:
    """Candidate values of k and the number of initializations for each.

    Disable ``exact_silhouette`` above a few million stations, where its quadratic cost dominates.
    """

    candidates: tuple[int, ...] = (2, 3, 4, 5, 6, 7)
    starts: int = 10
    seed: int = 0
    exact_silhouette: bool = True

    @property
    def min_stations(self) -> int:
        """The minimum station count; silhouette scores require more stations than clusters."""
        return max(self.candidates) + 1


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each usage feature."""

    means: list[float]
    deviations: list[float]

    def scores(self) -> list[Column]:
        """Return a z-score column for each feature. Constant features score 0."""
        return [
            (
                (col(name) - mean) / stddev
                if stddev > CONSTANT_FEATURE_TOLERANCE * abs(mean)
                else lit(0.0)
            )
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]


@dataclass(frozen=True)
class UsageFeatureSpace:
    """Materialized rows for the stations that have all five usage features, and the scaler fitted to them."""

    usage: DataFrame
    stations: int
    scaler: Scaler

    @classmethod
    def of(cls, usage_features: DataFrame) -> UsageFeatureSpace:
        """Drop stations with missing features and fit the scaler on the rest."""
        usage = stage(usage_features.dropna(subset=list(MEASURES)))
        agg_exprs = [
            array(*[zeroifnull(agg_fn(name)) for name in MEASURES])
            for agg_fn in (avg, stddev_pop)
        ]
        n_stations, means, stddevs = usage.agg(count("*"), *agg_exprs).first()
        return cls(usage, n_stations, Scaler(means, stddevs))

    def standardized(self) -> DataFrame:
        """Return each station's z-scores as one ``z_`` column per feature."""
        z_scores = [
            score.alias(f"z_{name}")
            for name, score in zip(MEASURES, self.scaler.scores())
        ]
        return self.usage.select("station_id", *z_scores)

    def points(self) -> DataFrame:
        """Return each station's z-scores as a single ``vector`` column."""
        return self.usage.select(
            "station_id", array(*self.scaler.scores()).alias("vector")
        )


@dataclass(frozen=True)
class KSweepResult:
    """The best fit and its mean silhouette score for each candidate number of clusters ``k``."""

    fits: dict[int, KMeansFit]
    silhouettes: dict[int, float]

    @classmethod
    def run(
        cls, space: UsageFeatureSpace, settings: ClusterSettings = ClusterSettings()
    ) -> KSweepResult:
        """Fit all candidates and initializations together, keeping the fit with the lowest inertia for each k."""
        if space.stations < settings.min_stations:
            raise InsufficientDataError(
                f"only {space.stations} stations have complete usage features; {settings.min_stations} are needed"
            )
        points = space.points()
        k_values = [k for k in settings.candidates for _ in range(settings.starts)]
        initial_centres = kmeans.init_centres(
            points, len(MEASURES), k_values, settings.seed
        )
        results = list(
            zip(
                k_values,
                kmeans.fit_kmeans(
                    points, initial_centres, kmeans.CONVERGENCE_TOLERANCE
                ),
            )
        )
        fits = {
            k: min(
                (fit for fit_k, fit in results if fit_k == k),
                key=lambda fit: fit.inertia,
            ).renumbered()
            for k in sorted(settings.candidates)
        }
        assignments = _assign_clusters(points, fits)
        if settings.exact_silhouette:
            scores = silhouettes(points, assignments)
        else:
            scores = approx_silhouettes(points, assignments, len(MEASURES))
        mean_scores = dict(scores.groupBy("grouping").avg("silhouette").collect())
        return cls(fits, {k: mean_scores.get(k, 0.0) for k in fits})

    @property
    def chosen_k(self) -> int:
        """The k with the highest silhouette score; ties go to the smaller k."""
        return max(self.fits, key=lambda k: (self.silhouettes[k], -k))

    def report(self, space: UsageFeatureSpace) -> DataFrame:
        """Return each station's cluster for every candidate k, with that candidate's metrics."""
        k = col("grouping")

        def lookup_metric(metric_by_k: dict[int, float]) -> Column:
            return coalesce(
                *[
                    when(k == candidate, value)
                    for candidate, value in metric_by_k.items()
                ]
            )

        return _assign_clusters(space.points(), self.fits).select(
            k.alias("k"),
            "station_id",
            "cluster_id",
            lookup_metric(
                {candidate: fit.inertia for candidate, fit in self.fits.items()}
            ).alias("inertia"),
            lookup_metric(self.silhouettes).alias("silhouette"),
            (k == self.chosen_k).alias("chosen"),
        )


@dataclass(frozen=True)
class StationClusterer:
    """A fitted station clustering model: the scaler, the cluster centres and their archetype labels."""

    NAME: ClassVar[str] = CLUSTERING_MODEL

    scaler: Scaler
    centres: list[list[float]]
    labels: list[str]
    chosen_k: int
    silhouette: float

    @classmethod
    def fit(
        cls, space: UsageFeatureSpace, settings: ClusterSettings = ClusterSettings()
    ) -> StationClusterer:
        """Select k by silhouette score and label each cluster from its unscaled feature means."""
        sweep = KSweepResult.run(space, settings)
        centres = sweep.fits[sweep.chosen_k].centres
        clustered = space.usage.withColumn(
            "cluster_id", centres.nearest(array(*space.scaler.scores()))
        )
        label_rows = sorted(
            compute_cluster_centres(clustered, "cluster_id")
            .select("cluster_id", "cluster_label")
            .collect()
        )
        labels = [label for _, label in label_rows]
        return cls(
            space.scaler,
            centres.vectors.tolist(),
            labels,
            sweep.chosen_k,
            sweep.silhouettes[sweep.chosen_k],
        )

    def assign(self, usage: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``cluster_label``. The usage features must have no missing values."""
        centres = Centres(np.arange(len(self.centres)), np.array(self.centres))
        clustered = usage.withColumn(
            "cluster_id", centres.nearest(array(*self.scaler.scores()))
        )
        return clustered.withColumn(
            "cluster_label", get(lit(self.labels), col("cluster_id").cast("int"))
        )

    def save(self, model_dir: Location) -> dict[str, Any]:
        """Return the model parameters. No files are written, as the model is only a few dozen numbers."""
        return asdict(self)

    @classmethod
    def load(cls, model_dir: Location, parameters: dict[str, Any]) -> StationClusterer:
        """Rebuild the model from its parameters."""
        return cls(**{**parameters, "scaler": Scaler(**parameters["scaler"])})


def refine_clusters(space: UsageFeatureSpace, assignments: DataFrame) -> DataFrame:
    """Warm-start k-means from existing assignments to keep cluster ids stable.

    Unassigned stations are assigned in the first iteration. The result is empty if no station has an assignment.
    """
    initial_centres = Centres.of_clusters(
        space.points().join(assignments, "station_id"), len(MEASURES)
    )
    initial_assignments = assignments.select(
        "station_id", col("cluster_id").alias("start_cluster_id")
    )
    points = space.points().join(initial_assignments, "station_id", "left")
    vector = col("vector")
    if initial_centres is not None:
        (fit,) = kmeans.fit_kmeans(
            space.points(), [initial_centres], kmeans.STRICT_TOLERANCE
        )
        clustered = points.withColumn("cluster_id", fit.centres.nearest(vector))
        clustered = clustered.withColumn(
            "distance", fit.means.distance(vector, col("cluster_id"))
        )
    else:
        clustered = points.limit(0).withColumns(
            {"cluster_id": col("start_cluster_id"), "distance": lit(0.0)}
        )
    return clustered.select("station_id", "start_cluster_id", "cluster_id", "distance")


def _assign_clusters(points: DataFrame, fits: dict[int, KMeansFit]) -> DataFrame:
    assignments = [
        struct(
            lit(k).alias("grouping"),
            fit.centres.nearest(col("vector")).alias("cluster_id"),
        )
        for k, fit in fits.items()
    ]
    return points.select("station_id", inline(array(*assignments)))
