"""Exact top-k search that prunes with segment means and deviations, from coarse to fine.

Cut two vectors into the same segments. Their squared distance is at least the sum, over the
segments, of length * ((mean - mean') ** 2 + (deviation - deviation') ** 2). Since the squared distance is
both squared norms less twice the inner product, the same statistics bound the inner product from
above. Finer segments give tighter bounds, and only the candidates that survive them all are scored.

Queries and candidates are cut into blocks, and each pair of blocks is one task's tile, so neither
side is ever broadcast or held whole. Within a tile, bounds are matrix products over many queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from spokeflow.llm.batches import offsets_to_parent_indices, unpack_lists
from spokeflow.llm.frames import column
from spokeflow.storage.scratch import stage

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

SEGMENT_LENGTHS = (256, 64, 16, 4, 2)

# Below this squared norm, every inner product and squared distance fits a signed 64-bit integer.
_SAFE_SQUARED_NORM = 2.0**60
_MAX_SCORE = 2**63 - 1
_ROUNDING_MARGIN = 1e-9
_PAIR_BATCH_SIZE = 1 << 16
_TILE_FIELDS = "query_row bigint, query_id bigint, vec_id bigint, score bigint"


class SegmentPyramid:
    """A matrix of whole-numbered vectors with their segment statistics at several resolutions, coarsest first."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(float)
        self.squared_norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        lengths = [
            length for length in SEGMENT_LENGTHS if length < vectors.shape[1]
        ] or [vectors.shape[1]]
        self.levels = [self._statistics(length) for length in lengths]

    def _statistics(self, length: int) -> np.ndarray:
        """Means and deviations, scaled so that the squared distance of two rows is the lower bound."""
        padded = np.pad(self.vectors, ((0, 0), (0, -self.vectors.shape[1] % length)))
        segments = padded.reshape(len(padded), -1, length)
        return np.hstack((segments.mean(axis=2), segments.std(axis=2))) * np.sqrt(
            length
        )


def search_block(
    queries: SegmentPyramid,
    asking: np.ndarray,
    candidates: SegmentPyramid,
    alive: np.ndarray,
    k: int,
    metric: str,
) -> tuple[np.ndarray, int]:
    """The best ``k`` of each ``asking`` query among the candidates that its row of ``alive`` allows.

    Returns rows of queries, candidates and scores, and how many pairs survived all bounds. Scores are
    the higher the better, and ties go to the earlier candidate.
    """
    columns, to_beat = np.arange(alive.shape[1]), np.full((len(asking), 1), -np.inf)

    def ranges(
        products: np.ndarray, chosen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that rounded products allow. One that overflowed allows any."""
        norms = queries.squared_norms[asking, None] + candidates.squared_norms[chosen]
        scores = products if metric == INNER_PRODUCT else 2 * products - norms
        margin = _ROUNDING_MARGIN * norms
        return np.fmax(scores - margin, -np.inf), np.fmin(scores + margin, np.inf)

    def kth_best(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        return (
            np.partition(np.where(allowed, scores, -np.inf), -k)[:, [-k]]
            if scores.shape[1] >= k
            else to_beat
        )

    for of_queries, of_candidates in zip(queries.levels, candidates.levels):
        _, bounds = ranges(of_queries[asking] @ of_candidates[columns].T, columns)
        # The most promising candidates are scored at once: the kth best of them is the score to beat.
        if count := min(8 * k, len(columns)):
            tried = np.argpartition(bounds, -count)[:, -count:]
            products = np.einsum(
                "qcd,qd->qc",
                candidates.vectors[columns[tried]],
                queries.vectors[asking],
            )
            sure, _ = ranges(products, columns[tried])
            to_beat = np.maximum(
                to_beat, kth_best(sure, np.take_along_axis(alive, tried, axis=1))
            )
        alive = alive & (bounds >= to_beat)
        columns = columns[alive.any(axis=0)]
        alive = alive[:, alive.any(axis=0)]

    sure, possible = ranges(
        queries.vectors[asking] @ candidates.vectors[columns].T, columns
    )
    query, candidate = np.nonzero(alive & (possible >= kth_best(sure, alive)))
    query = asking[query]
    candidate = columns[candidate]
    scores = _exact_scores(queries, query, candidates, candidate, metric)
    order = np.lexsort((candidate, -scores, query))
    best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return np.stack((query[best], candidate[best], scores[best])), int(alive.sum())


def _exact_scores(
    queries: SegmentPyramid,
    query: np.ndarray,
    candidates: SegmentPyramid,
    candidate: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Scores in whole numbers, unbounded ones for large vectors. A score beyond 64 bits is held at the limit."""
    safe = (
        np.maximum(queries.squared_norms[query], candidates.squared_norms[candidate])
        < _SAFE_SQUARED_NORM
    )
    scores = np.zeros(len(query), np.int64)
    for pairs, whole in ((safe, np.int64), (~safe, np.frompyfunc(int, 1, 1))):
        x = whole(queries.vectors[query[pairs]])
        y = whole(candidates.vectors[candidate[pairs]])
        exact = (x * y if metric == INNER_PRODUCT else -(x - y) * (x - y)).sum(axis=1)
        scores[pairs] = exact.clip(-_MAX_SCORE, _MAX_SCORE)
    return scores


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: str = INNER_PRODUCT,
    scale: float = 1024,
    exclude_own_id: bool = True,
    block_values: int = 1 << 18,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` best candidates, or all if fewer: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Components become floor(scale * x), so scores are exact integers: the inner product, highest
    first, or the squared Euclidean distance, lowest first. Ties go to the smaller ``vec_id``. A block
    holds about ``block_values`` components.

    A row takes no part if its id or vector is null, or if a component is null or not finite. Vectors
    of any size do, and the query fails only if a score that it would return does not fit 64 bits.
    Shorter vectors, empty ones too, are padded with zeros. Repeated rows each take part. An empty
    side gives no rows; other columns are ignored.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"k must be positive, and metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )

    def search_tile(asking: pa.Table, offered: pa.Table) -> pa.Table:
        offered = offered.sort_by("vec_id")
        found = [np.zeros((3, 0), np.int64)]
        query_ids = asking["vec_id"].to_numpy()
        ids = offered["vec_id"].to_numpy()
        if len(asking) and len(offered):
            with np.errstate(over="ignore", invalid="ignore"):
                of_queries, of_candidates = _build_pyramids(scale, asking, offered)
                for some in np.array_split(
                    np.arange(len(asking)),
                    len(asking) * len(ids) // _PAIR_BATCH_SIZE + 1,
                ):
                    alive = (query_ids[some, None] != ids) | (not exclude_own_id)
                    found.append(
                        search_block(of_queries, some, of_candidates, alive, k, metric)[
                            0
                        ]
                    )
        query, candidate, scores = np.hstack(found)
        columns = [
            asking["row"].to_numpy()[query],
            query_ids[query],
            ids[candidate],
            scores,
        ]
        return pa.table(columns, names=["query_row", "query_id", "vec_id", "score"])

    asking, query_blocks = _assign_blocks(
        _filter_valid_vectors(queries, id_col, vector_col), block_values, "query_block"
    )
    offered, blocks = _assign_blocks(
        _filter_valid_vectors(candidates, id_col, vector_col), block_values, "block"
    )
    asking = asking.withColumn("block", explode(sequence(lit(0), lit(blocks - 1))))
    offered = offered.withColumn(
        "query_block", explode(sequence(lit(0), lit(query_blocks - 1)))
    )
    tile = ["query_block", "block"]
    per_tile = (
        asking.groupBy(*tile)
        .cogroup(offered.groupBy(*tile))
        .applyInArrow(search_tile, _TILE_FIELDS)
    )

    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    score = col("score") if metric == INNER_PRODUCT else -col("score")
    overflow = raise_error(
        format_string(
            "the score of %s and %s does not fit 64 bits", "query_id", "vec_id"
        )
    )
    score = when(F.abs(score) < _MAX_SCORE, score).otherwise(overflow)
    best = per_tile.withColumn("rank", rank).filter(col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", score.alias("score"))


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        column(id_col).cast("bigint").alias("vec_id"),
        column(vector_col).alias("vector"),
    )
    # NaN compares above every number, and a null component makes the test null.
    return vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _assign_blocks(
    vectors: DataFrame, block_values: int, name: str
) -> tuple[DataFrame, int]:
    """Deal the rows to blocks by a row number, so that equal ids or vectors cannot crowd one."""
    numbered = stage(vectors.withColumn("row", monotonically_increasing_id()))
    rows, width = numbered.agg(F.count("*"), F.max(size("vector"))).first()
    blocks = rows * max(width or 0, 1) // block_values + 1
    return (
        numbered.withColumn(name, pmod(xxhash64("row"), lit(blocks)).cast("int")),
        blocks,
    )


def _build_pyramids(scale: float, *tables: pa.Table) -> list[SegmentPyramid]:
    unpacked = [unpack_lists(table["vector"]) for table in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in unpacked)
    pyramids = []
    for values, offsets in unpacked:
        matrix = np.zeros((len(offsets) - 1, width))
        owners = offsets_to_parent_indices(offsets)
        matrix[owners, np.arange(len(values)) - offsets[owners]] = values
        pyramids.append(SegmentPyramid(np.floor(scale * matrix)))
    return pyramids
