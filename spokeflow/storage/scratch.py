"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spokeflow.errors import SpokeflowError
from spokeflow.session import overriding
from spokeflow.storage.files import Location, OwnedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[OwnedPath] | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedPath:
    """A fresh folder below ``spark.checkpoint.dir``. Only a session on one machine may leave that unset."""
    context = spark.sparkContext
    if (
        root := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return Location(spark, root).new_entry(prefix)
    if context.master.partition("[")[0] != "local":
        raise SpokeflowError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Location(spark, Path(tempfile.gettempdir()).as_uri()).new_entry(
        f"spokeflow-{prefix}"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store them until the enclosing :func:`scratch_scope` (or the application) exits.

    Reading the result back from Parquet truncates its lineage, allows column pruning, and gives the
    planner accurate size statistics for choosing a join strategy.
    """
    folder = create_scratch_folder(rows.sparkSession, "stage")
    scope = _scope.get()
    try:
        return _write_and_read_back(rows, folder)
    finally:
        if scope is None:
            folder.remove_at_exit()
        else:
            scope.append(folder)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage and delete the upstream shuffle files, which are no longer needed."""
    with overriding(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return stage(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data this thread materialized in the context, so long-running jobs do not leak files."""
    folders: list[OwnedPath] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _write_and_read_back(rows: DataFrame, folder: Location) -> DataFrame:
    folder.write_parquet(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
