"""Streaming jobs for live feed polls. Polls must arrive in ``poll_id`` order; duplicates may arrive at any time."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from spokeflow.functions import clock
from spokeflow.models.forecaster import Forecaster
from spokeflow.operators import keyed
from spokeflow.operators.live_features import get_lag_periods, build_poll_features
from spokeflow.plans import ingest, seasons
from spokeflow.plans.scoring import get_served_forecast_version
from spokeflow.schemas import PREDICTIONS, SNAPSHOTS, STATIONS
from spokeflow.sources import feeds
from spokeflow.storage.scratch import scratch_scope, stage
from spokeflow.storage.table import FileLimits
from spokeflow.storage.warehouse import Warehouse
from spokeflow.streaming.batches import StreamSettings


def ingest_status(
    warehouse: Warehouse,
    polls: DataFrame,
    run: StreamSettings,
    limits: FileLimits = FileLimits(),
) -> StreamingQuery:
    """Validate polls, upsert stations, store deduplicated reports, and compact small files according to ``limits``."""
    return run.start(
        polls, lambda batch_df, _: ingest.ingest_polls(warehouse, batch_df, limits)
    )


def upsert_stations(
    warehouse: Warehouse, polls: DataFrame, run: StreamSettings
) -> StreamingQuery:
    """Start a stream that only upserts into the stations table."""
    return run.start(
        polls, lambda batch_df, _: ingest.refresh_stations(warehouse, batch_df)
    )


class LiveForecast:
    """Inference-only streaming job that ingests polls and rescores the next hour for the reported stations.

    If ``version`` is omitted, the currently served model is used, so new training runs are picked up.
    Stations and capacities are snapshotted alongside the checkpoint on first start, which keeps scores
    independent of micro-batch boundaries. Use a new checkpoint to include stations opened since then.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        version: str | None = None,
        limits: FileLimits = FileLimits(),
    ):
        self.warehouse = warehouse
        self.version = version
        self.limits = limits
        self._model = lru_cache(maxsize=1)(partial(warehouse.models.load, Forecaster))

    def start(self, polls: DataFrame, run: StreamSettings) -> StreamingQuery:
        """Start the stream, or resume it from the checkpoint configured in ``run``."""
        initial_stations = Warehouse(
            self.warehouse.spark, f"{run.checkpoint}/start"
        ).table(STATIONS)
        with initial_stations.writing():
            if not initial_stations.exists():
                initial_stations.overwrite(self.warehouse.read(STATIONS))
        return run.start(
            polls, lambda batch_df, _: self._handle(batch_df, initial_stations.read())
        )

    def _handle(self, polls: DataFrame, stations: DataFrame) -> None:
        with scratch_scope():
            parsed_polls = stage(feeds.parse_polls(feeds.deduplicate_polls(polls)))
            accepted_polls = ingest.ingest_parsed(
                self.warehouse, parsed_polls, self.limits
            )
            self._score(
                stage(_build_scoring_requests(accepted_polls, stations)), stations
            )

    def _score(self, requests: DataFrame, stations: DataFrame) -> None:
        min_ts, max_ts = requests.agg(
            F.min(unix_seconds("as_of")), F.max(unix_seconds("as_of"))
        ).first()
        if min_ts is None:
            return
        period = datetime.fromtimestamp(min_ts, timezone.utc), datetime.fromtimestamp(
            max_ts, timezone.utc
        )
        snapshots = self.warehouse.table(SNAPSHOTS).read(
            provenance=True, during=get_lag_periods(*period)
        )
        version = (
            get_served_forecast_version(self.warehouse)
            if self.version is None
            else self.version
        )
        seasonal_means = seasons.load_seasonal_means(self.warehouse, *period, stations)
        scores = self._model(version).predict(
            build_poll_features(requests, snapshots, seasonal_means, period)
        )
        scores = scores.withColumns(
            {"model_version": lit(version), "generated_at": col("as_of")}
        )
        self.warehouse.table(PREDICTIONS).merge(stage(scores), _merge_latest_forecasts)


def _build_scoring_requests(
    accepted_polls: DataFrame, stations: DataFrame
) -> DataFrame:
    """Select the latest poll per station and target hour for scoring, as it would overwrite earlier ones anyway."""
    reports = accepted_polls.select(
        "poll_id",
        col("polled_at").alias("as_of"),
        clock.next_full_hour("polled_at").alias("target_ts"),
        explode("status.station_id").alias("station_id"),
    )
    latest_reports = keyed.last_per_key(
        reports, ["station_id", "target_ts"], ["poll_id"]
    )
    return latest_reports.join(
        stations.select("station_id", "capacity").dropna(), "station_id"
    )


def _merge_latest_forecasts(stored: DataFrame, scores: DataFrame) -> DataFrame:
    """Keep the forecast with the highest ``poll_id`` per key. Nulls sort first, so any poll overwrites them."""
    key = PREDICTIONS.key
    order = [isnotnull("poll_id"), "poll_id"]
    return keyed.merge_by_key(
        stored, scores, key, lambda df: keyed.last_per_key(df, key, order)
    )
