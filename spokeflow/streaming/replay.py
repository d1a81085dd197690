"""Replay a stored table as a stream, to backfill history or test a deployment."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, rand, struct
from pyspark.sql.streaming import StreamingQuery

from spokeflow.schemas import TableSpec
from spokeflow.storage.scratch import create_scratch_folder
from spokeflow.streaming.batches import StreamSettings, read_landing_stream

NUM_BATCHES = 3

# Keys sampled per batch to choose range boundaries. This affects batch sizes, never the result.
BOUNDARY_SAMPLE_SIZE = 20


def replay(
    rows: DataFrame,
    spec: TableSpec,
    order: Sequence[Column | str],
    start: Callable[[DataFrame, StreamSettings], StreamingQuery],
    deliveries: int = NUM_BATCHES,
) -> None:
    """Range-partition ``rows`` by ``order`` into ``deliveries`` batches and run the stream as each one lands.

    The stream stops after each batch and resumes from its checkpoint for the next. Batches are never
    empty, so fewer are produced only when there are fewer than ``deliveries`` distinct keys.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    try:
        (scratch_dir / "pending").write_parquet(
            rows.withColumn("delivery", _assign_batch_index(rows, order, deliveries)),
            "delivery",
        )
        run = StreamSettings((scratch_dir / "checkpoint").path)
        for batch_index in sorted(
            int(name.partition("=")[2]) for name in (scratch_dir / "pending").names()
        ):
            scratch_dir.move(
                f"pending/delivery={batch_index}", f"landing/{batch_index}"
            )
            start(
                read_landing_stream(spark, (scratch_dir / "landing").path, spec), run
            ).awaitTermination()
    finally:
        scratch_dir.remove()


def _assign_batch_index(
    rows: DataFrame, order: Sequence[Column | str], deliveries: int
) -> Column:
    """Return each row's batch index: the number of boundaries at or below its key. Equal keys share a batch."""
    keys = rows.select(*order)
    for candidates in (keys, keys.distinct()):
        sample = sorted(
            set(
                candidates.orderBy(rand(0))
                .limit(BOUNDARY_SAMPLE_SIZE * deliveries)
                .collect()
            )
        )
        if len(sample) >= deliveries:
            break
    boundaries = [
        sample[len(sample) * i // deliveries] for i in range(1, deliveries) if sample
    ]
    key = struct(*order).cast(keys.schema)
    return sum(
        (
            (key >= struct(*map(lit, bound)).cast(keys.schema)).cast("int")
            for bound in boundaries
        ),
        lit(0),
    )
