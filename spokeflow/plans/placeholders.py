"""Replace placeholder stations with the live stations that claim their short codes.

While a placeholder holds a code, every poll that assigns that code to a real station is rejected.
The merge transfers the placeholder's identity and history to that station, so its polls pass validation again.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from spokeflow.operators import keyed, stations
from spokeflow.schemas import (
    ANOMALY_FLAGS,
    CODE_OWNERS,
    HOURLY_DEMAND,
    LOST_CLAIMS,
    PREDICTIONS,
    SNAPSHOTS,
    STATION_CLUSTERS,
    STATION_MERGES,
    STATIONS,
)
from spokeflow.session import run_concurrently
from spokeflow.sources import feeds
from spokeflow.storage.scratch import scratch_scope, stage
from spokeflow.storage.table import Table
from spokeflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# History tables whose rows are remapped to the new station, and the name of each one's row count column.
HISTORY_COUNT_COLUMNS = {
    HOURLY_DEMAND: "hourly_rows",
    SNAPSHOTS: "snapshot_rows",
    PREDICTIONS: "prediction_rows",
    ANOMALY_FLAGS: "flag_rows",
    STATION_CLUSTERS: "cluster_rows",
}


def merge_placeholders(warehouse: Warehouse, polls: DataFrame) -> None:
    """Merge each placeholder into the first station that claims its code in the polls, including rejected polls.

    Accepted claims are logged before any rows are remapped, and the stations table is updated last, so
    the next run completes an interrupted merge regardless of its input. Rejected claims are recorded.
    """
    with warehouse.table(STATIONS).writing(), scratch_scope():
        _apply_pending_merges(warehouse)
        station_info = feeds.extract_station_information(feeds.parse_polls(polls))
        claims = stage(
            stations.resolve_placeholder_claims(station_info, warehouse.read(STATIONS))
        )
        rejected_claims = claims.filter(isnotnull("reason"))
        if count := rejected_claims.count():
            warehouse.table(LOST_CLAIMS).insert_absent(rejected_claims)
            log.warning(
                "%d claims to a placeholder lost to an earlier one; see %s",
                count,
                LOST_CLAIMS.name,
            )
        warehouse.table(STATION_MERGES).upsert(claims.filter(isnull("reason")))
        _apply_pending_merges(warehouse)


def count_station_history(warehouse: Warehouse) -> DataFrame:
    """Return each station with its ``replaced_id``, if any, and its row count in each history table."""
    replaced_ids = warehouse.read(STATION_MERGES).select("station_id", "replaced_id")
    summary = warehouse.read(STATIONS).join(replaced_ids, "station_id", "left")
    for spec, count_col in HISTORY_COUNT_COLUMNS.items():
        summary = summary.join(
            warehouse.read(spec)
            .groupBy("station_id")
            .agg(F.count("*").alias(count_col)),
            "station_id",
            "left",
        )
    return summary.fillna(0, list(HISTORY_COUNT_COLUMNS.values()))


def _apply_pending_merges(warehouse: Warehouse) -> None:
    """Apply the logged merges whose target station is not yet in the stations table."""
    table = warehouse.table(STATIONS)
    merge_log = warehouse.table(STATION_MERGES)
    with merge_log.writing():
        pending = stage(merge_log.read().join(table.read(), "station_id", "left_anti"))
    if pending.isEmpty():
        return
    renames = pending.select(
        col("replaced_id").alias("station_id"), col("station_id").alias("new_id")
    )
    remap_tasks = [
        partial(_remap_station_ids, warehouse.table(spec), renames)
        for spec in HISTORY_COUNT_COLUMNS
    ]
    run_concurrently(
        warehouse.spark,
        [*remap_tasks, partial(warehouse.table(CODE_OWNERS).upsert, pending)],
    )
    table.merge(
        pending,
        lambda existing, incoming: existing.join(
            renames, "station_id", "left_anti"
        ).unionByName(incoming),
    )


def _remap_station_ids(table: Table, renames: DataFrame) -> None:
    """Remap station IDs, rewriting only partitions with a replaced ID. On a key conflict, keep the existing row."""

    def merge_rows(existing: DataFrame, remapped: DataFrame) -> DataFrame:
        target_rows = existing.join(
            renames.select(col("new_id").alias("station_id")), "station_id", "left_semi"
        )
        unchanged = existing.join(renames, "station_id", "left_anti")
        return unchanged.unionByName(
            keyed.find_new_rows(remapped, target_rows, table.spec.key)
        )

    with table.writing():
        if table.exists():
            remapped = (
                table.read(provenance=True)
                .join(renames, "station_id")
                .withColumn("station_id", col("new_id"))
            )
            table.merge(remapped, merge_rows)
