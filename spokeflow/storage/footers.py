"""Metadata-only queries on Parquet footers, using Spark's aggregate pushdown."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spokeflow.schemas import TableSpec, to_ddl
from spokeflow.storage.files import Location

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_partition_stats(
    folder: Location, spec: TableSpec, ts_column: str
) -> DataFrame:
    """Return each partition's row count (``rows``) and maximum timestamp in epoch microseconds (``newest``).

    ``ts_column`` must be stored as microseconds, as it is in all warehouse tables. It is read as a bigint
    because Spark does not push down timestamp aggregates. The result belongs to a separate session.
    """
    # Spark looks up column statistics by position, so the schema must include every column.
    schema = to_ddl(
        spec.stored_columns | spec.partitions.columns | {ts_column: "bigint"}
    )
    rows = _create_footer_session(folder.spark).read.schema(schema).parquet(folder.path)
    return rows.groupBy(*spec.partitions.columns).agg(
        F.max(ts_column).alias("newest"), count("*").alias("rows")
    )


@lru_cache(maxsize=8)
def _create_footer_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled.

    Enabling the V2 reader on the caller's session would make file metadata unavailable to its queries.
    """
    session = spark.newSession()
    for setting, value in (
        spark.conf.getAll | AGGREGATE_PUSHDOWN_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(setting, value)
    return session
