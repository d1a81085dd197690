"""First-come, first-served conflict resolution for requests that claim several resources atomically and permanently.

A rejected request acquires nothing, so one outcome can depend on a long chain of others. Most conflicts
have no such dependencies and are resolved in one parallel step. The remaining requests form groups that
share no resources, and each group is resolved in a single pass, regardless of chain length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    first,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from spokeflow.operators.components import connected_components
from spokeflow.storage.scratch import stage


def outrun(claims: DataFrame) -> DataFrame:
    """Return each ``request`` rejected because a resource (``thing``) was already granted to a different ``holder``.

    ``claims`` must have these three columns, without nulls. Requests are processed in ascending order,
    and a request must not claim the same resource for two holders.
    """
    conflicts = _find_conflicting_claims(claims)
    if conflicts is None:
        return claims.select("request").limit(0)
    # A request that precedes all conflicting requests is granted regardless of their outcomes.
    pending = conflicts.filter("request >= rival").select("request")
    granted = (
        conflicts.join(pending, "request", "left_anti")
        .selectExpr("thing", "holder AS owner")
        .distinct()
    )
    rejected = stage(
        conflicts.join(granted, "thing")
        .filter("holder != owner")
        .select("request")
        .distinct()
    )
    unresolved = _find_conflicting_claims(
        conflicts.drop("rival").join(rejected, "request", "left_anti")
    )
    return (
        rejected if unresolved is None else rejected.union(_outrun_by_group(unresolved))
    )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame | None:
    """Return claims on resources with multiple holders, or None. ``rival`` is the first conflicting request."""
    first_requests = claims.groupBy("thing", "holder").agg(
        F.min("request").alias("rival")
    )
    holder_rank = row_number().over(Window.partitionBy("thing").orderBy("rival"))
    first_conflicts = (
        first_requests.withColumn("place", holder_rank)
        .filter("place = 2")
        .select("thing", "rival")
    )
    return (
        None
        if first_conflicts.isEmpty()
        else stage(claims.join(first_conflicts, "thing"))
    )


def _outrun_by_group(claims: DataFrame) -> DataFrame:
    """Find rejected requests per connected component. Identical claim sets share an outcome, so only the first is evaluated."""
    claim_sets = claims.groupBy("request").agg(
        sort_array(collect_set(struct("thing", "holder"))).alias("wish")
    )
    claim_sets = claim_sets.withColumn("kind", sha2(to_json("wish"), 256))
    distinct_sets = claim_sets.groupBy("kind").agg(
        F.min("request").alias("request"), first("wish").alias("wish")
    )
    # Resource hashes serve as node ids. A hash collision would only merge two groups.
    distinct_sets = stage(
        distinct_sets.withColumn("node", xxhash64(col("wish")[0]["thing"]))
    )
    edges = distinct_sets.select("node", explode("wish.thing").alias("thing")).select(
        "node", xxhash64("thing")
    )
    grouped = distinct_sets.join(
        connected_components(edges), "node", "left"
    ).withColumn("group", coalesce("root", "node"))
    sorted_sets = (
        grouped.repartition("group")
        .sortWithinPartitions("group", "request")
        .select("group", "kind", "wish")
    )
    return claim_sets.join(
        stage(sorted_sets.mapInArrow(_find_rejected_kinds, "kind string")), "kind"
    ).select("request")


def _find_rejected_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the hash (``kind``) of each rejected claim set, keeping only the current group's resource owners in memory."""
    current_group, owners = None, {}
    for batch in batches:
        rejected_mask = []
        for group, claim_set in zip(
            batch["group"].to_pylist(), batch["wish"].to_pylist()
        ):
            if group != current_group:
                current_group, owners = group, {}
            requested = {claim["thing"]: claim["holder"] for claim in claim_set}
            rejected_mask.append(
                any(
                    owners.get(resource, holder) != holder
                    for resource, holder in requested.items()
                )
            )
            if not rejected_mask[-1]:
                owners |= requested
        yield batch.select(["kind"]).filter(pa.array(rejected_mask, pa.bool_()))
