"""Discretization of numeric features into a small number of ordered bins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, asinh, col, posexplode, rint

# Resolution of the initial asinh-scale histogram: buckets per unit near 0, and per factor of e far from 0.
# The full double range spans fewer than 400,000 buckets, which bounds the rows collected per feature.
GRID_STEPS = 256


@dataclass(frozen=True)
class Bins:
    """The interior bin ``edges`` of each feature. Bin indices run consecutively across features."""

    edges: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str], max_bins: int) -> Bins:
        """Compute bin edges from a histogram of all rows, so that they do not depend on partitioning.

        With at most ``max_bins`` non-empty buckets, each gets its own bin. Otherwise, buckets are weighted by the
        square root of their count: plain quantiles would put the rare busy hours, whose errors are largest, in one bin.
        """
        values = df.select(
            posexplode(_feature_array(feature_cols)).alias("input", "value")
        ).dropna()
        buckets = values.groupBy("input", rint(asinh("value") * GRID_STEPS))
        stats = buckets.agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("rows"),
        )
        bucket_table = stats.toArrow().sort_by("low")
        histograms = (
            bucket_table.filter(bucket_table["input"].to_numpy() == i)
            for i in range(len(feature_cols))
        )
        return cls(
            {
                name: _compute_bin_edges(histogram, max_bins)
                for name, histogram in zip(feature_cols, histograms)
            }
        )

    @property
    def offsets(self) -> np.ndarray:
        """The first bin index of each feature, followed by the total number of bins."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.edges.values())])

    @property
    def count(self) -> int:
        """The total number of bins."""
        return int(self.offsets[-1])

    def of(self, values: np.ndarray) -> pa.Array:
        """Map each row of feature values to a list of bin indices. Raise ``ValueError`` on NaN."""
        if np.isnan(values).any():
            raise ValueError(f"a row lacks one of the inputs {', '.join(self.edges)}")
        local_bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges.values(), values.T)
        ]
        bins = (np.column_stack(local_bins) + self.offsets[:-1]).astype(np.int16)
        return pa.ListArray.from_arrays(
            np.arange(0, bins.size + 1, len(self.edges), np.int32), bins.ravel()
        )

    def column(self) -> Column:
        """Return an array column with one bin index per feature. Evaluation fails on null or NaN features."""

        def assign_bins(features: pa.Array) -> pa.Array:
            return self.of(
                features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(self.edges))
            )

        return arrow_udf(assign_bins, "array<smallint>")(
            _feature_array(list(self.edges))
        )


def _feature_array(feature_cols: Sequence[str]) -> Column:
    return array(*[col(name).cast("double") for name in feature_cols])


def _compute_bin_edges(histogram: pa.Table, max_bins: int) -> list[float]:
    low, high, counts = (histogram[name].to_numpy() for name in ("low", "high", "rows"))
    midpoints = high[:-1] / 2 + low[1:] / 2
    if len(histogram) <= max_bins:
        return midpoints.tolist()
    cum_weights = np.sqrt(counts).cumsum()
    edge_indices = np.searchsorted(
        cum_weights, cum_weights[-1] * np.arange(1, max_bins) / max_bins
    )
    return midpoints[np.unique(np.minimum(edge_indices, len(midpoints) - 1))].tolist()
