"""Read a landing folder as a stream and process its micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeflow.schemas import TableSpec, to_ddl


class MicroBatchId(NamedTuple):
    """A micro-batch identifier that stays the same when the batch is replayed after a restart."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class StreamSettings:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` (such as ``"12 minutes"``), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, MicroBatchId], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its ID, which is stable across restarts."""
        context = stream.sparkSession.sparkContext

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(
                batch,
                MicroBatchId(
                    context.getLocalProperty("sql.streaming.queryId"), batch_id
                ),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, oldest first."""
    reader = spark.readStream.schema(to_ddl(spec.columns)).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
