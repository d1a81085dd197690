"""Suffix-array deduplication: remove every long byte substring that occurs more than once.

1. Anchors are content-defined, so all occurrences of a repeated substring have tied anchors.
2. Prefix doubling ranks the anchors. A rank that is still tied at the threshold is a repeat.
3. A repeat can start and end between anchors. To find the exact boundaries, tied anchors whose context
   was not covered by step 2 are compared byte by byte with the other anchors of the same rank.

There are no false negatives. Initial ranks come from 64-bit fingerprints, so a false positive requires
a hash collision between two different seeds within otherwise identical text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from spokeflow.functions.runs import rebatch_by_key
from spokeflow.llm.anchors import AnchorParams
from spokeflow.llm.batches import (
    sliding_uint64_words,
    hash_windows,
    iter_text_slices,
    unpack_bytes,
)
from spokeflow.llm.frames import KeyedRows, as_binary, column, map_batches
from spokeflow.llm.prefix_doubling import run_doubling_round, rank_ties
from spokeflow.operators.keyed import aggregate_for_skew_join
from spokeflow.storage.scratch import settle, staged

MIN_LENGTH = 400
ANCHORS_PER_PARTITION = 1024
_ANCHOR_BATCH_SIZE = 4096
# Contexts are extracted in text chunks of this size, which bounds the row size even if every byte is an anchor.
_CHUNK_BYTES = 1 << 15


def annotate_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    anchors_per_part: int = ANCHORS_PER_PARTITION,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    Adds ``removed_spans`` (the maximal runs of such bytes, as ``start`` and exclusive ``end``),
    ``kept_bytes`` (all other bytes) and ``kept_text`` (the kept bytes without partial characters at span
    boundaries). All occurrences are removed, including the first. They may overlap or share a document,
    but never cross documents. A null text has no bytes and a null ``kept_text``. Each row is a separate
    document, even if its id is null or duplicated, so a long duplicate row loses all its text. Texts are
    never truncated, empty input gives empty output, and added columns overwrite existing columns of the same name.

    A rank with more than ``anchors_per_part`` anchors is salted across partitions; the result is the same.
    """
    keyed = KeyedRows.of(docs, id_col)
    joined, spans = _with_spans(keyed, text_col, min_length, anchors_per_part)
    new_columns = {
        "removed_spans": spans,
        "kept_bytes": _remove_byte_spans(as_binary(text_col), spans).cast("binary"),
        "kept_text": _remove_text_spans(text_col, spans),
    }
    return keyed.released(joined.withColumns(new_columns))


def strip_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the text with the ``kept_text`` of :func:`annotate_repeats`, preserving all rows and other columns."""
    keyed = KeyedRows.of(docs, id_col)
    joined, spans = _with_spans(keyed, text_col, min_length, ANCHORS_PER_PARTITION)
    return keyed.released(
        joined.withColumn(text_col, _remove_text_spans(text_col, spans))
    )


def find_repeated_spans(
    texts: DataFrame, min_length: int, anchors_per_part: int = ANCHORS_PER_PARTITION
) -> DataFrame:
    """Return maximal repeated spans (``doc``, ``start``, ``end``) for rows with a unique ``doc`` and its ``bytes``."""
    if min_length < 1 or anchors_per_part < 1:
        raise ValueError("min_length and anchors_per_part must be positive")
    params = AnchorParams(min_length)
    texts = texts.filter(octet_length("bytes") >= min_length)

    with staged(_select_anchors(texts, params)) as anchors:
        rounds = [rank_ties(anchors, ["seed"]).withColumn("length", lit(params.seed))]
    for _ in range(params.doublings):
        rounds.append(run_doubling_round(rounds[-1], min_length))
    matches = (
        ties.filter(col("length") >= min_length).select("doc", "pos", "length")
        for ties in rounds
    )
    known_spans = reduce(DataFrame.union, matches).selectExpr(
        "doc", "pos AS start", "pos + length AS end"
    )
    known_spans = settle(_merge_spans(known_spans))

    unresolved = _partition_unresolved_anchors(
        rounds[0], known_spans, min_length, anchors_per_part
    )
    compared = settle(_compare_anchors(unresolved, texts, params))
    candidates = compared.filter("string IS NOT NULL")
    shared_hashes = aggregate_for_skew_join(
        candidates, "string", count("*").alias("parts")
    ).filter("parts > 1")
    new_spans = compared.filter("string IS NULL").unionByName(
        candidates.join(shared_hashes, "string", "left_semi")
    )
    return _merge_spans(known_spans.unionByName(new_spans.drop("string")))


def _select_anchors(texts: DataFrame, params: AnchorParams) -> DataFrame:
    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc"].to_numpy()
            for text_slice in iter_text_slices(batch["bytes"]):
                text_indices, columns = params.anchors(*unpack_bytes(text_slice))
                yield pa.record_batch({"doc": doc_ids[text_indices], **columns})
                doc_ids = doc_ids[len(text_slice) :]

    return map_batches(
        texts,
        extract_anchors,
        "doc bigint, pos int, jump int, far int, near int, seed bigint",
    )


def _partition_unresolved_anchors(
    ties: DataFrame, known_spans: DataFrame, min_length: int, anchors_per_part: int
) -> DataFrame:
    """Return all anchors of unresolved ranks, with a salted partition key ``part``.

    A rank is unresolved if the substrings of any of its anchors extend beyond the known spans.
    """
    anchors = ties.filter("near <= far").select("rank", "doc", "pos", "near", "far")
    extents = anchors.selectExpr(
        "doc", "pos - far AS start", f"pos - near + {min_length} AS needed", "rank"
    )
    window = (
        Window.partitionBy("doc")
        .orderBy("start", desc("end"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    coverage = extents.unionByName(known_spans, allowMissingColumns=True).withColumn(
        "reach", F.max("end").over(window)
    )
    rank_stats = aggregate_for_skew_join(
        coverage.filter("rank IS NOT NULL"),
        "rank",
        expr("bool_or(needed > coalesce(reach, 0)) AS doubtful"),
        ceil(count("*") / anchors_per_part).alias("parts"),
    )
    salted_key = "xxhash64(rank, pmod(xxhash64(doc, pos), parts)) AS part"
    unresolved = anchors.join(rank_stats.filter("doubtful"), "rank")
    return unresolved.selectExpr(
        "doc", "pos", "near", "far", salted_key, "parts > 1 AS divided"
    )


def _compare_anchors(
    anchors: DataFrame, texts: DataFrame, params: AnchorParams
) -> DataFrame:
    """Compare anchor contexts within each ``part`` and return confirmed and candidate spans.

    Spans that repeat within a partition have a null ``string``. If a rank is split across partitions, each
    one also emits its distinct substrings, hashed into ``string``, for cross-partition matching.
    """
    length = params.length
    lookback = params.window - 1

    def make_span_batch(
        doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc": doc_ids, "start": starts, "end": ends, "string": hashes}
        )

    def compare_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "part", _ANCHOR_BATCH_SIZE):
            doc_ids, pos, near, far, is_split = (
                np.array(batch[name])
                for name in ("doc", "pos", "near", "far", "divided")
            )
            data, offsets = unpack_bytes(batch["context"])
            nearest, farthest, candidates = (
                np.full_like(near, lookback),
                np.full_like(far, -1),
                [],
            )
            for distance, repeated, distinct in params.compare(
                data.reshape(len(batch), -1), near, far
            ):
                nearest[repeated] = np.minimum(nearest[repeated], distance)
                farthest[repeated] = distance
                candidates.append(distinct[is_split[distinct]])
            # An anchor's substrings all overlap, so the outermost repeated ones cover the rest.
            matched = farthest >= 0
            starts = pos - farthest
            ends = pos - nearest + length
            yield make_span_batch(
                doc_ids[matched],
                starts[matched],
                ends[matched],
                pa.nulls(matched.sum(), pa.int64()),
            )

            rows = np.concatenate(candidates)
            distances = np.arange(len(candidates), dtype=np.int32).repeat(
                [len(indices) for indices in candidates]
            )
            hashes = hash_windows(
                sliding_uint64_words(data), offsets[rows] + lookback - distances, length
            )
            yield make_span_batch(
                doc_ids[rows],
                pos[rows] - distances,
                pos[rows] - distances + length,
                pa.array(hashes),
            )

    anchor_list = collect_list(struct(*anchors.drop("doc").columns)).alias("anchors")
    chunks = (
        anchors.repartition("doc")
        .groupBy("doc", expr(f"pos DIV {_CHUNK_BYTES}"))
        .agg(anchor_list)
    )
    slice_expr = f"transform(anchors, a -> struct(a, substring(bytes, a.pos - a.far + 1, a.far - a.near + {length}) AS cut))"
    contexts = (
        texts.join(chunks, "doc")
        .selectExpr("doc", f"inline({slice_expr})")
        .select("doc", "a.*", "cut")
    )
    pad_expr = f"rpad(lpad(cut, {lookback + length} - near, X'00'), {lookback + length}, X'00')"
    partitioned = contexts.repartition("part").sortWithinPartitions("part")
    partitioned = partitioned.withColumn("context", expr(pad_expr)).drop("cut")
    return map_batches(
        partitioned, compare_contexts, "doc bigint, start int, end int, string bigint"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn(
        "opens", when(prev_max_end >= col("start"), None).otherwise(col("start"))
    )
    merged_start = F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        marked.withColumn("start", merged_start)
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
    )


def _with_spans(
    keyed: KeyedRows, text_col: str, min_length: int, anchors_per_part: int
) -> tuple[DataFrame, Column]:
    texts = keyed.rows.select(
        col(keyed.key).alias("doc"), as_binary(text_col).alias("bytes")
    )
    spans = find_repeated_spans(texts, min_length, anchors_per_part)
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    joined, result = keyed.joined(spans_by_doc)
    return joined, coalesce(result["spans"], array())


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans, as a string that may not be valid UTF-8."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(data)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _remove_text_spans(text_col: str, spans: Column) -> Column:
    """Return the text outside the spans, after expanding each span to UTF-8 character boundaries."""
    data = as_binary(text_col)

    def find_char_boundary(offset: Column, step: int) -> Column:
        positions = [offset + step * i for i in range(3)]
        is_continuation = [
            data.substr(pos + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))
            for pos in positions
        ]
        return coalesce(
            *[when(~flag, pos) for flag, pos in zip(is_continuation, positions)],
            offset + 3 * step,
        )

    def expand_span(span: Column) -> Column:
        start = find_char_boundary(span["start"], -1)
        end = find_char_boundary(span["end"], 1)
        return struct(start.alias("start"), end.alias("end"))

    return when(
        column(text_col).isNotNull(),
        _remove_byte_spans(data, transform(spans, expand_span)),
    )
