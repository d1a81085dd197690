"""A random forest that predicts a station's net flow for the next hour."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.errors import ModelNotFoundError
from spokeflow.models.arrays import as_matrix
from spokeflow.models.binning import Bins
from spokeflow.models.forest import (
    TREE_SCHEMA,
    ForestSettings,
    train_forest,
    predict_forest,
)
from spokeflow.operators.demand_features import FEATURE_COLUMNS, TARGET
from spokeflow.schemas import FORECAST_MODEL
from spokeflow.storage.files import Location

ROW_KEY = ("station_id", "ts")


@dataclass(frozen=True)
class Forecaster:
    """A fitted forecaster: the feature ``bins``, the ``forest`` (one tree per row) and the maximum tree ``depth``."""

    NAME: ClassVar[str] = FORECAST_MODEL

    bins: Bins
    forest: pa.Table
    depth: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> Forecaster:
        """Train all trees together from one binned copy of the data in shared storage. No feature may be missing."""
        bins = Bins.fit(train_df, FEATURE_COLUMNS, settings.max_bins)
        return cls(
            bins,
            train_forest(train_df, bins, TARGET, ROW_KEY, settings),
            settings.max_depth,
        )

    @property
    def trees(self) -> int:
        """The number of trees."""
        return len(self.forest)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_value``, the mean prediction over all trees."""
        forest, depth = self.forest, self.depth

        def predict_batch(bins: pa.Array) -> pa.Array:
            return pa.array(predict_forest(forest, as_matrix(bins), depth))

        return features.withColumn(
            "predicted_value", arrow_udf(predict_batch, "double")(self.bins.column())
        )

    def save(self, model_dir: Location) -> dict[str, Any]:
        """Write the trees as Parquet and return the remaining model parameters."""
        model_dir.write_parquet(model_dir.spark.createDataFrame(self.forest))
        return {"edges": self.bins.edges, "depth": self.depth}

    @classmethod
    def load(cls, model_dir: Location, parameters: dict[str, Any]) -> Forecaster:
        """Load the model from its saved trees and parameters."""
        if "edges" not in parameters:
            raise ModelNotFoundError(
                f"the forecaster in {model_dir.path} has an earlier format; train the models again"
            )
        forest = (
            model_dir.spark.read.schema(from_arrow_schema(TREE_SCHEMA))
            .parquet(model_dir.path)
            .toArrow()
        )
        return cls(
            Bins(parameters["edges"]), forest.sort_by("tree"), parameters["depth"]
        )
