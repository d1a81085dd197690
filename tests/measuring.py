"""Test helpers for measuring the data that Spark jobs read and shuffle."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from spokeflow.storage.table import Table


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read`` and ``shuffled`` by this thread's jobs in the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setJobGroup(job_group, "measured for a test")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Long-running sessions evict skipped stages first. They read and shuffle nothing, so can be ignored.
        if tracker.getStageInfo(stage):
            metrics = jvm_sc.statusStore().lastStageAttempt(stage)
            totals.update(
                read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
            )


def corrupt_other_partitions(
    table: Table, should_keep: Callable[[str], bool], footers_too: bool = True
) -> int:
    """Corrupt the files in partitions not matching ``should_keep`` so reads fail, and return the file count."""
    files = [
        file
        for file in Path(table.folder.path).rglob("*.parquet")
        if not should_keep(str(file.parent))
    ]
    for file in files:
        content = file.read_bytes()
        footer_size = 0 if footers_too else int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            b"\xff" * (len(content) - footer_size)
            + content[len(content) - footer_size :]
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    return len(files)
