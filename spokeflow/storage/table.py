"""Idempotent keyed writes to plain partitioned Parquet tables.

Fact rows are anti-joined against the existing keys and appended. All other writes overwrite the
affected partitions. An interrupted partition overwrite could lose rows, so the new data is staged
first and the next writer replays any unfinished overwrite.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit

from spokeflow.operators import bloom, keyed
from spokeflow.partitioning import DayFilter, Period
from spokeflow.schemas import TableSpec, to_ddl
from spokeflow.session import overriding
from spokeflow.storage.files import Location
from spokeflow.storage.scratch import scratch_scope
from spokeflow.storage.turns import turn

log = logging.getLogger(__name__)

MERGED_FILE_BYTES = 128 * 2**20
# Opening a file costs more than writing a few rows to it, so even small writes benefit from multiple tasks.
MIN_PARTITION_SIZE_SETTING = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "32k",
)
FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
COMPLETE, APPLIED = "_COMPLETE", "_APPLIED"

# Takes the existing and incoming rows and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class FileLimits:
    """Compaction thresholds: a partition may have at most ``max_small_files`` files smaller than ``small_bytes``."""

    small_bytes: int = 16 * 2**20
    max_small_files: int = 4

    def __post_init__(self) -> None:
        if self.max_small_files < 1:
            raise ValueError("a partition with few rows needs one small file")


class Table:
    """A warehouse table. Input rows must be unique by key.

    Reads return the seed rows from ``origin`` until the first write, which copies them into the table.
    A DataFrame read from the table remains valid until its underlying partitions are overwritten.
    """

    def __init__(
        self,
        root: Location,
        spec: TableSpec,
        origin: Callable[[], DataFrame] | None = None,
    ):
        self.spark = root.spark
        self.spec = spec
        self.folder = root / spec.name
        self._origin = origin
        self._claims = root / f"_work/{spec.name}/claims"
        self._pending = root / f"_work/{spec.name}/pending"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.folder.exists()

    def read(
        self,
        provenance: bool = False,
        during: Sequence[Period] = (),
        on_days: DayFilter | None = None,
    ) -> DataFrame:
        """Read the table, pruning partitions by ``during`` and ``on_days`` if given."""
        rows = self._scan()
        if during:
            rows = rows.filter(reduce(or_, map(self.spec.partitions.overlaps, during)))
        if on_days:
            rows = rows.filter(self.spec.partitions.on_days(on_days))
        return rows.select(
            *(self.spec.stored_columns if provenance else self.spec.columns)
        )

    def files(self) -> DataFrame:
        """List the ``name``, ``bytes`` and partition columns of each data file without opening it."""
        columns = self.spec.partitions.columns
        if not self.folder.names():
            return (
                self.spark.read.schema(
                    to_ddl({"name": "string", "bytes": "bigint"} | columns)
                )
                .parquet()
                .limit(0)
            )
        reader = self.spark.read.format("binaryFile").schema(
            to_ddl(FILE_COLUMNS | columns)
        )
        return reader.load(self.folder.path).selectExpr(
            "_metadata.file_name AS name", "length AS bytes", *columns
        )

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows, with provenance columns, from the partitions that ``rows`` map to."""
        return self._read_partitions(self._partitions_of(rows))

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Acquire the write lock and recover any interrupted writes. All write methods do this automatically."""
        with turn(self._claims):
            for name in self._pending.names():
                staging_folder = self._pending / name
                if (staging_folder / COMPLETE).exists() and not (
                    staging_folder / APPLIED
                ).exists():
                    log.warning(
                        "finishing an interrupted write to %s; %s is then spare",
                        self.spec.name,
                        staging_folder.path,
                    )
                    self._apply(staging_folder)
            if self._origin and not self.exists():
                self._write(self._origin(), "append")
            yield

    def copy_from(self, source: Table) -> None:
        """Initialize this table from another warehouse. The source is already partitioned, so no shuffle is needed."""
        columns = list(self.spec.partitions.columns)
        with source.writing(), turn(self._claims):
            self.folder.write_parquet(
                source._scan().sortWithinPartitions(*self.spec.write_order), *columns
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for duplicates. The caller must ensure their keys are new."""
        with self.writing():
            self._write(rows, "append")

    def insert_absent(self, rows: DataFrame) -> None:
        """Insert rows whose keys are not in the table, leaving existing rows unchanged."""
        with self.writing(), scratch_scope():
            self._write(
                self._absent(self._typed(rows)) if self.exists() else rows, "append"
            )

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        self.merge(
            rows,
            lambda existing, incoming: keyed.upsert_rows(
                existing, incoming, self.spec.key
            ),
        )

    def merge(self, rows: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing, rows)``, which must be idempotent."""
        with self.writing():
            if not self.folder.names():
                self._write(rows, "append")
            elif affected_partitions := self._partitions_of(rows):
                self.overwrite(
                    merge_fn(
                        self._read_partitions(affected_partitions), self._typed(rows)
                    )
                )

    def overwrite(self, rows: DataFrame, files: int | None = None) -> None:
        """Overwrite the affected partitions with ``rows``, writing at most ``files`` files per partition.

        ``rows`` may be derived from the table itself.
        """
        with self.writing():
            staging_folder = self._pending.new_entry("rows")
            try:
                with turn(self._claims):
                    staging_folder.write_parquet(self._typed(rows))
            except Exception:
                staging_folder.remove()
                raise
            (staging_folder / COMPLETE).write_text()
            self._apply(staging_folder, files)
            staging_folder.remove()

    def compact(self, limits: FileLimits = FileLimits(max_small_files=1)) -> None:
        """Compact only the partitions that exceed the small-file limit.

        Better compression can make the compacted files small again, so this may take several passes.
        """
        target_bytes = max(MERGED_FILE_BYTES, 4 * limits.small_bytes)
        small_file_count = count_if(col("bytes") < limits.small_bytes).alias(
            "small_files"
        )
        with self.writing():
            while self.exists():
                stats = (
                    self.files()
                    .groupBy(self._partition())
                    .agg(F.sum("bytes"), F.count("*"), small_file_count)
                )
                to_compact = stats.filter(
                    col("small_files") > limits.max_small_files
                ).collect()
                target_counts = {
                    partition: min(size // target_bytes, count - 1)
                    for partition, size, count, _ in to_compact
                }
                if single_file_partitions := [
                    partition
                    for partition, count in target_counts.items()
                    if count <= 1
                ]:
                    self.overwrite(
                        self._read_partitions(single_file_partitions), files=1
                    )
                if len(single_file_partitions) == len(target_counts):
                    return
                for partition in target_counts.keys() - single_file_partitions:
                    self.overwrite(
                        self._read_partitions([partition]), target_counts[partition]
                    )

    def _absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table.

        Time-partitioned tables keep growing, so they are prefiltered by the batch's keys to minimize the shuffle.
        """
        key = list(self.spec.key)
        if not self.spec.partitions.times:
            return keyed.find_new_rows(rows, self.read(), key)
        if self.spec.key_decides_partition:
            partition_counts = self._partitions_of(rows)
            existing = self._read_partitions(partition_counts)
            count = sum(partition_counts.values())
        else:
            existing, count = self.read(), rows.count()
        return (
            rows.join(
                bloom.bloom_filter_keys(existing, rows, key, count), key, "left_anti"
            )
            if count
            else rows.limit(0)
        )

    def _apply(self, staging_folder: Location, files: int | None = None) -> None:
        self._write(
            self.spark.read.schema(to_ddl(self.spec.stored_columns)).parquet(
                staging_folder.path
            ),
            "overwrite",
            files,
        )
        (staging_folder / APPLIED).write_text()

    def _write(self, rows: DataFrame, mode: str, files: int | None = None) -> None:
        """Write a small number of files per partition. Files sorted by key allow data skipping on lookups."""
        columns = list(self.spec.partitions.columns)
        rows = self._typed(rows).withColumns(self.spec.partitions.derived())
        if files is None:
            rows = rows.hint("rebalance", *columns)
        else:
            rows = (
                rows.repartition(*columns)
                if files == 1
                else rows.repartitionByRange(files, *self.spec.key)
            )
        with turn(self._claims), overriding(
            rows.sparkSession, *MIN_PARTITION_SIZE_SETTING
        ):
            self.folder.write_parquet(
                rows.sortWithinPartitions(*self.spec.write_order), *columns, mode=mode
            )

    def _typed(self, rows: DataFrame) -> DataFrame:
        missing = self.spec.provenance.keys() - set(rows.columns)
        columns = self.spec.stored_columns.items()
        return rows.selectExpr(
            *[
                f"CAST({'NULL' if name in missing else name} AS {dtype}) {name}"
                for name, dtype in columns
            ]
        )

    def _scan(self) -> DataFrame:
        """Read all rows, including partition columns."""
        table_exists = self.exists()
        if self._origin and not table_exists:
            return self._typed(self._origin()).withColumns(
                self.spec.partitions.derived()
            )
        reader = self.spark.read.schema(
            to_ddl(self.spec.stored_columns | self.spec.partitions.columns)
        )
        rows = (
            reader.parquet(self.folder.path)
            if table_exists
            else reader.parquet().limit(0)
        )
        if "model_version" in self.spec.partitions.own:
            # Spark reads an empty-string partition value back as null.
            rows = rows.withColumn("model_version", coalesce("model_version", lit("")))
        return rows

    def _partition(self) -> Column:
        return concat_ws(
            "/", *[col(name).cast("string") for name in self.spec.partitions.columns]
        )

    def _partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count the input rows per target partition."""
        return dict(
            rows.withColumns(self.spec.partitions.derived())
            .groupBy(self._partition())
            .count()
            .collect()
        )

    def _read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        return (
            self._scan()
            .filter(self._partition().isin(list(partitions)))
            .select(*self.spec.stored_columns)
        )
