"""Streaming jobs for stored station snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from spokeflow.operators.snapshot_features import (
    advanced_history,
    build_snapshot_features,
    summarize_stock_history,
)
from spokeflow.schemas import (
    SNAPSHOT_FEATURES,
    SNAPSHOTS,
    STATIONS,
    STATUS_BOARD,
    STOCK_HISTORY,
)
from spokeflow.storage.scratch import staged
from spokeflow.storage.warehouse import Warehouse
from spokeflow.streaming.batches import MicroBatchId, StreamSettings


def maintain_status_board(
    warehouse: Warehouse, snapshots: DataFrame, run: StreamSettings
) -> StreamingQuery:
    """Upsert each station's latest state and report count. Snapshots may arrive out of order.

    Spark's state store holds one row per station and emits only the updated rows.
    """
    latest_values = [
        max_by(name, "ts").alias(name)
        for name in SNAPSHOTS.columns
        if name != "station_id"
    ]
    status_board = snapshots.groupBy("station_id").agg(
        *latest_values, count("*").alias("reports")
    )
    return run.start(
        status_board,
        lambda updates_df, _: warehouse.table(STATUS_BOARD).upsert(updates_df),
        "update",
    )


def describe_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, run: StreamSettings
) -> StreamingQuery:
    """Append anomaly features for each snapshot, computed against all previously received snapshots.

    The output matches the batch job when snapshots arrive in time order. The running history table has
    at most 168 rows per station and is updated once per micro-batch, after its features are persisted.
    """
    history = warehouse.table(STOCK_HISTORY)

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatchId) -> None:
        with history.writing(), staged(
            build_snapshot_features(batch_df, warehouse.read(STATIONS), history.read())
        ) as features:
            warehouse.table(SNAPSHOT_FEATURES).insert_absent(features)
            summary = summarize_stock_history(batch_df).withColumn(
                "batch", lit(f"{micro_batch.stream_id}/{micro_batch.batch_id}")
            )
            history.merge(summary, advanced_history)

    return run.start(snapshots, process_batch)
