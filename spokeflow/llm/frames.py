"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from spokeflow.llm import batches
from spokeflow.storage.scratch import stage

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_utf8_text(name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with an empty string."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def as_binary(name: str) -> Column:
    """Cast a string or binary column to binary, replacing nulls with empty bytes."""
    return coalesce(column(name).cast("binary"), lit(b""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured. Spark's default is tuned for small rows."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a bounded size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with a capped batch size, releasing worker memory before and after each task."""
    limit_arrow_batch_size(df.sparkSession)

    @wraps(func)
    def wrapper(input_batches: Batches) -> Batches:
        batches.release_memory()
        yield from func(input_batches)
        batches.release_memory()

    return df.mapInArrow(wrapper, schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    max_bytes: int = batches.SLICE_BYTES,
    max_rows: int = 1 << 14,
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``compute`` maps a slice of ``source`` to one array per column.

    Only ``source``, a string or binary column, is serialized to the Python workers.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def compute_batches(input_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in input_arrays:
            for chunk in batches.iter_text_slices(values, max_bytes, max_rows):
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(compute(chunk), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            batches.release_memory()

    # The UDF is deterministic, but marking it nondeterministic stops a downstream filter from re-evaluating it.
    result_col = temp_column_name()
    computed_df = df.withColumn(
        result_col, arrow_udf(compute_batches, schema).asNondeterministic()(source)
    )
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def with_label(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, output_col: str
) -> DataFrame:
    """Inner-join documents to their non-null labels, adding the max label per id as boolean ``output_col``."""
    join_key = temp_column_name()
    labels_by_id = labels.where(column(label_col).isNotNull()).groupBy(
        column(id_col).alias(join_key)
    )
    labels_by_id = labels_by_id.agg(
        (F.max(column(label_col).cast("int")) > 0).alias(output_col)
    )
    return (
        docs.drop(output_col)
        .join(labels_by_id, column(id_col) == col(join_key))
        .drop(join_key)
    )


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame with a unique bigint surrogate ``key`` column that preserves id order, nulls last."""

    rows: DataFrame
    key: str
    key_is_id: bool

    @classmethod
    def of(cls, df: DataFrame, id_col: str) -> KeyedRows:
        """Use the ids as keys if they are unique, non-null integers. Otherwise sort, assign keys and materialize."""
        key = temp_column_name()
        ids = df.select(column(id_col).alias("id"))
        if isinstance(ids.schema["id"].dataType, IntegralType):
            if ids.groupBy("id").count().where("id IS NULL OR count > 1").count() == 0:
                return cls(df.withColumn(key, column(id_col).cast("bigint")), key, True)
        sorted_df = df.orderBy(
            column(id_col).asc_nulls_last(), monotonically_increasing_id()
        )
        return cls(
            stage(sorted_df.withColumn(key, monotonically_increasing_id())), key, False
        )

    def joined(self, results: DataFrame) -> tuple[DataFrame, Column]:
        """Left-join ``results`` on its ``doc`` key. Return the DataFrame and the result struct (null if unmatched)."""
        result_col = f"{self.key}_result"
        results = results.select(
            col("doc").alias(self.key),
            struct(*results.drop("doc").columns).alias(result_col),
        )
        return self.rows.join(results, self.key, "left"), col(result_col)

    def released(self, df: DataFrame) -> DataFrame:
        """Drop the temporary key and result columns."""
        return df.drop(self.key, f"{self.key}_result")
