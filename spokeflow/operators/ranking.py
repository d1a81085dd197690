"""Distributed row numbering that avoids moving a whole table or hot key into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from spokeflow.functions import clock
from spokeflow.functions.constants import nested_literal
from spokeflow.storage.scratch import stage


def add_row_number_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``, whose first column must be a timestamp.

    Rows are numbered within each day and then offset by the key's row count on earlier days.
    """
    with_day = df.withColumn("day", clock.utc_date(order_by[0]))
    day_key = [*key, "day"]
    cumulative_window = Window.partitionBy(*key).orderBy("day")
    offsets = with_day.groupBy(day_key).count()
    offsets = offsets.select(
        *day_key,
        (F.sum("count").over(cumulative_window) - col("count")).alias("offset"),
    )
    daily_row_number = row_number().over(Window.partitionBy(day_key).orderBy(*order_by))
    return with_day.join(offsets, day_key).select(
        *df.columns, (col("offset") + daily_row_number).alias(output_col)
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order_by``.

    Rows are numbered within each range partition of a distributed sort, then offset using the partition
    sizes (one count each). The sorted rows are materialized so that both steps see the same partitions.
    """
    id_cols = {
        "range_no": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_df = stage(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = (
        sorted_df.groupBy("range_no").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (max((row.range_no for row in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_serial
        next_row_number += row_count
    offset = get(nested_literal(offsets, "array<bigint>"), "range_no")
    return sorted_df.select((col("serial") + offset).alias(output_col), *df.columns)
