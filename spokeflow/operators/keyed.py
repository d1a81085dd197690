"""Key-based deduplication, upsert and merge operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

ColumnNames = Sequence[str]
SortOrder = Sequence[Column | str]


def first_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: SortOrder,
    columns: ColumnNames | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``, selecting ``columns`` (default: all)."""
    return _deduplicate_by_key(df, key, order_by, columns or df.columns, min_by)


def last_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: SortOrder,
    columns: ColumnNames | None = None,
) -> DataFrame:
    """Return the last row per key by ``order_by``, selecting ``columns`` (default: all)."""
    return _deduplicate_by_key(df, key, order_by, columns or df.columns, max_by)


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, key: ColumnNames
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``.

    A plain anti-join would shuffle every stored key. Semi-joining to the incoming keys first lets
    Spark scan a large table without a shuffle whenever the batch is small enough to broadcast.
    """
    existing_keys = stored.select(*key).join(incoming, list(key), "left_semi")
    return incoming.join(existing_keys, list(key), "left_anti")


def upsert_rows(stored: DataFrame, incoming: DataFrame, key: ColumnNames) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing rows with a matching key."""
    return stored.join(incoming, list(key), "left_anti").unionByName(incoming)


def merge_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    key: ColumnNames,
    resolve_conflicts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge two tables, using ``resolve_conflicts`` to reduce each incoming key to one row.

    Stored rows with other keys skip conflict resolution, so a small batch never causes them to be shuffled.
    """
    candidates = stored.join(incoming, list(key), "left_semi").unionByName(incoming)
    return stored.join(incoming, list(key), "left_anti").unionByName(
        resolve_conflicts(candidates)
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by key so that the result can be joined back to skewed data.

    Spark splits a skewed join only if both sides are shuffled for it. Returning the key as an
    aggregate hides this side's existing partitioning from the planner, which forces that shuffle.
    """
    group_col = f"{key}_group"
    return (
        df.groupBy(col(key).alias(group_col))
        .agg(F.min(key).alias(key), *aggregates)
        .drop(group_col)
    )


def _deduplicate_by_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: SortOrder,
    columns: ColumnNames,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so each task shuffles one row per key despite skew.

    A single sort column needs no struct, which lets Spark use hash aggregation for numeric columns.
    """
    value_cols = [name for name in columns if name not in key]
    if len(order_by) == 1:
        deduped = df.groupBy(*key).agg(
            *[agg_func(name, order_by[0]).alias(name) for name in value_cols]
        )
    else:
        deduped = (
            df.groupBy(*key)
            .agg(agg_func(struct(*value_cols), struct(*order_by)).alias("row"))
            .select(*key, "row.*")
        )
    return deduped.select(*columns)
