"""Streaming jobs for ride archives and ride records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spokeflow.operators import deliveries
from spokeflow.periods import Clock, MonthRange
from spokeflow.plans import backfill
from spokeflow.plans.hourly import ensure_hourly, rebuild_days
from spokeflow.schemas import INGESTED_TRIP_MONTHS
from spokeflow.sources import archives as zips
from spokeflow.storage.scratch import scratch_scope
from spokeflow.storage.warehouse import Warehouse
from spokeflow.streaming.batches import MicroBatchId, StreamSettings


def load_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    run: StreamSettings,
    now: Clock,
    lookback_months: int = deliveries.LOOKBACK_MONTHS,
    guarded: bool = False,
) -> StreamingQuery:
    """Ingest new rides from valid archives for recent months that are not yet in the ingestion ledger.

    Invalid archives are quarantined without blocking the others. Only the backfill updates the ledger,
    because a stream cannot know when a month is complete. If ``guarded`` is set, a ride is rejected when
    it has a station code not found in the stations table, its own archive or an earlier archive.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        as_of = now()
        recent_months = set(MonthRange.before(as_of, lookback_months).labels)
        ingested_months = (
            warehouse.read(INGESTED_TRIP_MONTHS)
            .filter(col("yyyymm").isin(recent_months))
            .select("yyyymm")
            .collect()
        )
        pending_archives = zips.of_months(
            batch_df, recent_months - {row.yyyymm for row in ingested_months}
        )
        with scratch_scope():
            unpacked = zips.unpack(pending_archives)
            backfill.quarantine_archives(warehouse, unpacked.verdicts)
            backfill.store_archives(
                warehouse, backfill.STREAM, unpacked, as_of, guarded
            )

    return run.start(archives, process_batch)


def maintain_hourly_demand(
    warehouse: Warehouse, records: DataFrame, run: StreamSettings
) -> StreamingQuery:
    """Deduplicate and store new rides, however late they arrive, and update hourly demand.

    Days affected by a batch are recomputed from the stored rides, so replays are idempotent.
    """
    ensure_hourly(warehouse)

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        backfill.add_rides(warehouse, batch_df, deliveries.FILE_ORDER)
        rebuild_days(warehouse, deliveries.filter_complete_records(batch_df))

    return run.start(records, process_batch)
