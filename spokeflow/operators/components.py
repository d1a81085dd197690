"""Distributed connected components. The graph does not need to fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from spokeflow.functions.runs import rebatch_by_key
from spokeflow.operators.keyed import aggregate_for_skew_join
from spokeflow.storage.scratch import settle

EDGES_PER_BATCH = 1 << 20
_POINTER_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column bigint edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. In each iteration, tasks contract their local edges into stars,
    followed by one step of pointer jumping. Rows are partitioned by node rather than by root, so even
    a component that contains most of the graph stays distributed across the cluster.
    """
    # Sort so that a retried task contracts the same batches.
    pointers = (
        edges.toDF("node", "root")
        .sortWithinPartitions("node", "root")
        .mapInArrow(_contract_batches, _POINTER_SCHEMA)
    )
    while True:
        pointers = settle(
            pointers.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract, _POINTER_SCHEMA)
        )
        if _is_star_forest(pointers):
            return pointers
        grandparents = aggregate_for_skew_join(pointers, "node", F.min("root")).toDF(
            "root", "above"
        )
        pointers = pointers.join(grandparents, "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has a parent."""
    roles = pointers.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = roles.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("uses")
    )
    return degrees.filter("points = 1 AND uses > 1").count() == 0


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _contract_batches(rebatch_by_key(batches, "node", EDGES_PER_BATCH))


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            np.stack([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
        has_parent = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "root": nodes[root[has_parent]]}
        )
