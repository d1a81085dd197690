"""Silhouette scores using Euclidean distance (Rousseeuw, 1987).

Spark's ``ClusteringEvaluator`` squares the distances, which ranks groupings differently. Here
``points`` have a ``station_id`` and a ``vector``, and ``assignments`` map each station to a ``cluster_id``
per candidate ``grouping``. All groupings are scored in one pass.

Station pairs are never materialized as rows. Points and weighted reference points (sites) are partitioned
into blocks of bounded size, and each task reduces one tile of the distance matrix to a sum per point and cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from spokeflow.functions.vectors import squared_norm
from spokeflow.models.arrays import distance_sums
from spokeflow.storage.scratch import stage

CLUSTER_KEY = ["grouping", "cluster_id"]
TILE_KEY = ["row_block", "column_block"]

MIN_BLOCK_ROWS = 2_048
MAX_BLOCK_ROWS = 32_768

# Repartition before replicating rows to more tiles than this, so that no single task creates all the copies.
MAX_COPIES_IN_PLACE = 16

# Cell resolution for the approximation: the radius ratio between consecutive shells around a
# cluster's mean, and the number of quantization steps per unit for directions.
SHELL_GROWTH = 1.35
DIRECTION_STEPS = 2.0
INNERMOST_RADIUS = 1e-9


def silhouettes(
    points: DataFrame, assignments: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Compute each member's exact silhouette score, in time quadratic in the number of stations."""
    sites = assignments.join(points, "station_id").select(
        *CLUSTER_KEY,
        col("station_id").alias("site"),
        "vector",
        lit(1).alias("weight"),
        lit(0.0).alias("blur"),
    )
    station_count = points.count()
    return _compute_scores(
        _sum_cluster_distances(
            points, station_count, sites, station_count, max_block_rows
        ),
        assignments,
    )


def approx_silhouettes(
    points: DataFrame, assignments: DataFrame, dimensions: int
) -> DataFrame:
    """Approximate each member's silhouette score, in time linear in the number of stations.

    Nothing is sampled. Each cluster is summarized by cells whose size is proportional to their distance
    from its mean, so the cell count stays bounded and mean distances are typically accurate to within 1%.
    Groupings share no cells, so each is tiled separately and tile size is independent of the number of groupings.
    """
    members = assignments.join(points, "station_id")
    cells = stage(_summarize_cells(members, dimensions))
    rows, columns = (
        df.groupBy("grouping").count().agg(F.max("count")).first()[0] or 0
        for df in (members, cells)
    )
    totals = _sum_cluster_distances(
        members.drop("cluster_id"),
        rows,
        cells,
        columns,
        MAX_BLOCK_ROWS,
        apart=["grouping"],
    )
    return _compute_scores(totals, assignments)


def _summarize_cells(members: DataFrame, dimensions: int) -> DataFrame:
    """Compute each cell's mean, member count and ``blur`` (variance perpendicular to the direction of measurement)."""
    coords = [col("vector")[axis] for axis in range(dimensions)]
    mean_vector = array(*map(avg, coords))
    offsets = [value - col("centre")[axis] for axis, value in enumerate(coords)]
    radius = greatest(sqrt(squared_norm(offsets)), lit(INNERMOST_RADIUS))
    shell = floor(log(SHELL_GROWTH, "radius"))
    direction = [
        floor(offset / col("radius") * DIRECTION_STEPS + 0.5) for offset in offsets
    ]
    variance = sum(map(var_pop, coords))
    # One cluster may contain most stations, so salt the join key with one bucket per core to avoid skew.
    num_salts = members.sparkSession.sparkContext.defaultParallelism
    centres = members.groupBy(CLUSTER_KEY).agg(mean_vector.alias("centre"))
    centres = centres.withColumn("copy", explode(sequence(lit(0), lit(num_salts - 1))))
    return (
        members.withColumn("copy", pmod(F.hash("station_id"), lit(num_salts)))
        .join(centres, [*CLUSTER_KEY, "copy"])
        .withColumn("radius", radius)
        .groupBy(
            *CLUSTER_KEY, concat_ws(" ", shell, *direction, "cluster_id").alias("site")
        )
        .agg(
            mean_vector.alias("vector"),
            count("*").alias("weight"),
            (variance * (1 - 1 / dimensions)).alias("blur"),
        )
    )


def _sum_cluster_distances(
    points: DataFrame,
    rows: int,
    sites: DataFrame,
    columns: int,
    max_block_rows: int,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return the cluster size (``members``) and summed distance to its members (``total``) per point and cluster.

    Points are compared only with sites that have the same values in the ``apart`` columns.
    """
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    column_blocks = max(math.ceil(columns / max_block_rows), 1)
    row_blocks = max(
        math.ceil(rows / max_block_rows),
        min(math.ceil(rows / MIN_BLOCK_ROWS), 2 * parallelism),
        1,
    )
    num_partitions = min(
        row_blocks * column_blocks * (parallelism if apart else 1), 16 * parallelism
    )

    def group_by_tile(
        df: DataFrame,
        key_col: str,
        hash_axis: tuple[str, int],
        replica_axis: tuple[str, int],
    ) -> GroupedData:
        """Hash rows into blocks along ``hash_axis``, replicate them along ``replica_axis``, and group by tile."""
        (block_col, num_blocks), (replica_col, num_replicas) = hash_axis, replica_axis
        if num_replicas > MAX_COPIES_IN_PLACE:
            df = df.repartition(num_partitions, key_col)
        block_id = pmod(xxhash64(key_col), lit(num_blocks)).cast("int").alias(block_col)
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col)
        return (
            df.select("*", block_id, replica_id)
            .repartition(num_partitions, *apart, *TILE_KEY)
            .groupBy(*apart, *TILE_KEY)
        )

    row_axis, column_axis = zip(TILE_KEY, (row_blocks, column_blocks))
    point_tiles = group_by_tile(points, "station_id", row_axis, column_axis)
    site_tiles = group_by_tile(
        sites.withColumnRenamed("vector", "position"), "site", column_axis, row_axis
    )
    grouping_type = sites.schema["grouping"].dataType.simpleString()
    schema = f"station_id string, grouping {grouping_type}, other_id bigint, members bigint, total double"
    return (
        point_tiles.cogroup(site_tiles)
        .applyInPandas(_tile_sums, schema)
        .groupBy("station_id", "grouping", "other_id")
        .agg(F.sum("members").alias("members"), F.sum("total").alias("total"))
    )


def _tile_sums(points: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
    """Sum one tile's distances per point and cluster, deduplicating sites that several groupings share."""
    if points.empty or sites.empty:
        return pd.DataFrame()
    weights = sites.pivot(index="site", columns=CLUSTER_KEY, values="weight").fillna(0)
    unique_sites = sites.drop_duplicates("site").set_index("site").loc[weights.index]
    membership = weights.to_numpy(np.float64)
    vectors = np.stack(points["vector"].to_numpy())
    positions = np.stack(unique_sites["position"].to_numpy())
    totals = distance_sums(
        vectors, positions, unique_sites["blur"].to_numpy(), membership
    )
    return pd.DataFrame(
        {
            "station_id": np.repeat(points["station_id"].to_numpy(), weights.shape[1]),
            "grouping": np.tile(
                weights.columns.get_level_values("grouping"), len(points)
            ),
            "other_id": np.tile(
                weights.columns.get_level_values("cluster_id"), len(points)
            ),
            "members": np.tile(membership.sum(axis=0).astype(np.int64), len(points)),
            "total": totals.ravel(),
        }
    )


def _compute_scores(sums: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute silhouette scores from the distance sums.

    Singleton clusters and points whose distances are all zero score 0. Single-cluster groupings produce no scores.
    """
    is_own_cluster = col("other_id") == col("cluster_id")
    mean_distances = (
        sums.join(assignments, ["station_id", "grouping"])
        .groupBy("station_id", *CLUSTER_KEY)
        .agg(
            F.min(when(is_own_cluster, try_divide("total", col("members") - 1))).alias(
                "within"
            ),
            F.min(when(~is_own_cluster, col("total") / col("members"))).alias(
                "between"
            ),
        )
    )
    score = try_divide(col("between") - col("within"), greatest("between", "within"))
    scorable_points = mean_distances.where(col("between").isNotNull())
    return scorable_points.select(
        "station_id", *CLUSTER_KEY, coalesce(score, lit(0.0)).alias("silhouette")
    )
