"""Access to the warehouse folder that stores a network's tables and models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokeflow.partitioning import DayFilter, Period
from spokeflow.schemas import STORED_TABLES, TableSpec, to_ddl
from spokeflow.session import run_concurrently
from spokeflow.storage.files import Location
from spokeflow.storage.registry import ModelRegistry
from spokeflow.storage.scratch import create_scratch_folder
from spokeflow.storage.table import Table

log = logging.getLogger(__name__)

SeedSources = Mapping[TableSpec, Callable[[], DataFrame]]


class Warehouse:
    """Tables and saved models under one root. ``origins`` supplies seed rows for tables until their first write."""

    def __init__(
        self, spark: SparkSession, root: str, origins: SeedSources | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.models = ModelRegistry(self.root / "models")
        self._origins = origins or {}

    @classmethod
    def working_copy(
        cls, spark: SparkSession, folder: str, *specs: TableSpec
    ) -> Warehouse:
        """Create a temporary warehouse in shared scratch space, seeded with the given tables from ``folder``.

        Tables are copy-on-write. The temporary warehouse is deleted on application exit.
        """
        root = create_scratch_folder(spark, "warehouse")
        root.remove_at_exit()
        log.info("working on a copy of %s in %s", folder, root.path)
        return cls(
            spark,
            root.path,
            {spec: partial(read_table, spark, folder, spec) for spec in specs},
        )

    def start_from(self, folder: str, specs: Collection[TableSpec]) -> None:
        """Seed the given tables from ``folder``, leaving the source and any existing rows unchanged."""
        copy_steps = [
            partial(
                self.table(spec).insert_absent, read_table(self.spark, folder, spec)
            )
            for spec in specs
        ]
        run_concurrently(self.spark, copy_steps)

    def exists(self) -> bool:
        """Return whether any table has been written to this warehouse."""
        return not STORED_TABLES.keys().isdisjoint(self.root.names())

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``."""
        return Table(self.root, spec, self._origins.get(spec))

    def read(self, spec: TableSpec, during: Sequence[Period] = ()) -> DataFrame:
        """Read a table, optionally pruning to the partitions that overlap the given periods."""
        return self.table(spec).read(during=during)


def read_table(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    during: Sequence[Period] = (),
    on_days: DayFilter | None = None,
) -> DataFrame:
    """Read a table from a folder with one ``<name>.parquet`` per table, or from a warehouse.

    ``during`` and ``on_days`` only prune warehouse partitions; callers must still filter the rows.
    An unwritten warehouse table reads as empty. Outside a warehouse, a missing table raises an error.
    """
    if table := find_warehouse_table(spark, folder, spec):
        return table.read(during=during, on_days=on_days)
    return read_parquet(
        spark, (Location(spark, folder) / f"{spec.name}.parquet").path, spec
    )


def find_warehouse_table(
    spark: SparkSession, folder: str, spec: TableSpec
) -> Table | None:
    """Return the warehouse table in ``folder``, or None if it is standalone Parquet or not part of a warehouse."""
    parquet_path = Location(spark, folder) / f"{spec.name}.parquet"
    warehouse = Warehouse(spark, folder)
    return (
        warehouse.table(spec)
        if spec.name in STORED_TABLES
        and not parquet_path.exists()
        and warehouse.exists()
        else None
    )


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or folder using the table's declared schema."""
    return spark.read.schema(to_ddl(spec.columns)).parquet(path)
