"""Rank suffixes by distributed prefix doubling (Manber and Myers, 1993).

A suffix is a row identified by ``doc`` and ``pos``. Its ``rank`` represents its first ``length`` bytes,
and ``jump`` is the offset to its successor, the suffix that continues them. Each round sorts the
(rank, successor rank) pairs and ranks the distinct pairs, which roughly doubles length and jump. A
suffix is dropped as soon as its rank is unique, or once its length has reached the threshold.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from spokeflow.functions.runs import find_run_starts
from spokeflow.storage.scratch import settle


def rank_ties(suffixes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the suffixes with duplicate keys, replacing ``key_cols`` with an order-preserving ``rank``.

    The position is part of the sort order, so a skewed key is spread over many range partitions. Only
    the first and last row of each partition are collected, to merge runs that cross a partition boundary.
    """
    ordered = suffixes.orderBy(*key_cols, "doc", "pos").withColumns(
        {
            "rank": monotonically_increasing_id(),
            "tied": lit(False),
            "at_border": lit(False),
        }
    )
    ranked = settle(
        ordered.mapInArrow(
            lambda batches: _rank_partition(batches, key_cols), ordered.schema
        )
    )

    boundary_runs = sorted(
        set(ranked.filter("at_border").select(*key_cols, "rank").collect())
    )
    runs_by_key = (
        [row.rank for row in rows]
        for _, rows in itertools.groupby(boundary_runs, lambda row: row[:-1])
    )
    rank_mapping = [
        {"rank": rank, "united": ranks[0]}
        for ranks in runs_by_key
        if len(ranks) > 1
        for rank in ranks
    ]
    if rank_mapping:
        mapping_df = broadcast(
            ranked.sparkSession.createDataFrame(pa.Table.from_pylist(rank_mapping))
        )
        updates = {
            "tied": expr("tied OR united IS NOT NULL"),
            "rank": coalesce("united", "rank"),
        }
        ranked = ranked.join(mapping_df, "rank", "left").withColumns(updates)
    return ranked.filter("tied").drop(*key_cols, "tied", "at_border", "united")


def run_doubling_round(ties: DataFrame, threshold: int) -> DataFrame:
    """Extend each suffix whose ``length`` is below the threshold by its successor, and return those still tied."""
    active = ties.filter(col("length") < threshold).withColumn(
        "target", col("pos") + col("jump")
    )
    successors = ties.selectExpr(
        "doc",
        "pos AS target",
        "rank AS second",
        "jump AS next_jump",
        "length AS next_length",
    )
    pairs = active.join(successors, ["doc", "target"]).selectExpr(
        "rank AS first",
        "second",
        "doc",
        "pos",
        "jump + next_length AS length",
        "jump + next_jump AS jump",
    )
    return rank_ties(pairs, ["first", "second"])


def _rank_partition(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rank each run of equal keys by the id of its first row. Each batch's last row carries over to the next."""
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        columns = {
            name: np.array(values)
            for name, values in zip(batch.schema.names, batch.columns)
        }
        run_starts = find_run_starts(*[columns[name] for name in key_cols])
        run_lengths = np.diff(run_starts, append=len(batch))
        columns["rank"] = columns["rank"][run_starts].repeat(run_lengths)
        columns["tied"] |= (run_lengths > 1).repeat(run_lengths)
        columns["at_border"][0] |= carryover is None
        batch = pa.record_batch(columns, schema=batch.schema)
        yield batch[:-1].filter((columns["tied"] | columns["at_border"])[:-1])
        carryover = batch[-1:]
    if carryover is not None:
        yield pa.RecordBatch.from_pylist(
            [{**carryover.to_pylist()[0], "at_border": True}], carryover.schema
        )
