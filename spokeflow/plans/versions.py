"""Resolve the served model version of a result table without scanning its rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from spokeflow.operators import current
from spokeflow.schemas import TableSpec
from spokeflow.session import create_single_row_df
from spokeflow.storage.footers import read_partition_stats
from spokeflow.storage.table import Table
from spokeflow.storage.warehouse import read_table, find_warehouse_table


class ServedVersion(NamedTuple):
    """A model version with its latest timestamp (epoch microseconds) and row count."""

    model_version: str
    newest: int
    rows: int


def get_served_version(table: Table) -> ServedVersion | None:
    """Return the served version, or None if the table is empty. Written tables use file footer statistics."""
    if table.exists():
        summaries = read_partition_stats(
            table.folder, table.spec, current.RECENCY_COLUMNS[table.spec]
        )
        # Spark reads an empty-string partition value as null.
        summaries = summaries.fillna({"model_version": ""})
    else:
        summaries = current.to_version_summaries(table.read(), table.spec)
    version = ServedVersion(*current.get_latest_version(summaries).first())
    return version if version.rows else None


def read_served_rows(table: Table) -> DataFrame:
    """Read the served version's rows without scanning other versions."""
    version = get_served_version(table)
    return (
        table.read().filter(col("model_version") == version.model_version)
        if version
        else table.read().limit(0)
    )


def read_served(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the served version from a warehouse or plain files. Plain files mix versions, so they require a scan."""
    table = find_warehouse_table(spark, folder, spec)
    return (
        read_served_rows(table)
        if table
        else current.filter_served_version(read_table(spark, folder, spec), spec)
    )


def summarize_served_version(
    spark: SparkSession, folder: str, spec: TableSpec
) -> DataFrame:
    """Return one row with the served version, its latest timestamp and its row count, even for an empty table."""
    if table := find_warehouse_table(spark, folder, spec):
        version_df = (
            create_single_row_df(spark)
            .select(*map(lit, get_served_version(table) or (None, None, 0)))
            .toDF(*ServedVersion._fields)
        )
    else:
        version_df = current.get_latest_version(
            current.to_version_summaries(read_table(spark, folder, spec), spec)
        )
    return version_df.select(
        lit(spec.name).alias("table_name"),
        col("model_version").cast("string"),
        timestamp_micros(col("newest").cast("bigint")).alias("latest_ts"),
        col("rows").cast("bigint").alias("version_rows"),
    )
