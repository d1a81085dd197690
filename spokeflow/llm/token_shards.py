"""Store a tokenized corpus as shard files, each holding one wavelet matrix.

A shard is a zstd-compressed Parquet file with a single row: the bit-planes of its token ids, and
the id and length of each of its documents. It supports access (token at a position), rank (token
count) and select (token positions) queries without a separate index. Spark writes the files, so
any file system is supported and task retries produce no duplicates.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    get,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.functions.constants import nested_literal
from spokeflow.llm.batches import sizes_to_offsets, pack_bytes, iter_text_slices
from spokeflow.llm.frames import column, limit_arrow_batch_size, as_utf8_text
from spokeflow.llm.tokenizing import SLICE_BYTES, make_encoder_factory
from spokeflow.llm.wavelet import WaveletMatrix

# ``range_start`` is the number of tokens in earlier shards written by the same task.
SHARD_FIELDS = "range_start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
SHARD_TOKENS = 1 << 20
LOOKUP_BLOCK = 1 << 20


class Shard(NamedTuple):
    """A loaded shard. ``start`` is its first position in the corpus; ``offsets`` are its document boundaries."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def located(self, positions: np.ndarray) -> list:
        """Map shard-local positions to corpus positions, document ids and offsets within the document."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return [
            self.start + positions,
            self.doc_ids.take(doc_indices),
            positions - self.offsets[doc_indices],
        ]


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    vocab_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenShards:
    """Tokenize all texts, append ``end_id`` to each, and write them to a new directory in ascending id order.

    A null or empty text encodes to just ``end_id``. Null ids sort last, and rows with duplicate ids are all
    written. A shard is flushed after the document that brings it to ``shard_tokens``, so documents are never split.
    Empty input produces a directory with no shards. Columns other than the id and the text are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_encoder = make_encoder_factory(spark, vocab_path, end_id)
    schema = _ddl_to_arrow_schema(SHARD_FIELDS)

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            encoded_slices = map(
                get_encoder().encode, iter_text_slices(batch["text"], SLICE_BYTES)
            )
            doc_tokens = itertools.chain.from_iterable(
                np.split(ids, offsets[1:-1]) for ids, offsets in encoded_slices
            )
            yield from zip(batch["doc_id"].to_pylist(), doc_tokens)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for doc_ids, doc_tokens in _chunk_documents(
            encode_documents(batches), shard_tokens
        ):
            matrix = WaveletMatrix.of(np.concatenate(doc_tokens))
            row = [
                tokens_written,
                matrix.size,
                doc_ids,
                list(map(len, doc_tokens)),
                [plane.packed for plane in matrix.planes],
            ]
            yield pa.record_batch([[value] for value in row], schema=schema)
            tokens_written += matrix.size

    texts = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        as_utf8_text(text_col).alias("text"),
    )
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    shards = sorted_texts.mapInArrow(build_shards, SHARD_FIELDS).withColumn(
        "range_no", spark_partition_id()
    )
    options = {"maxRecordsPerFile": 1, "parquet.enable.dictionary": False}
    shards.write.options(**options).parquet(output_dir, compression="zstd")
    return TokenShards(spark, output_dir)


class TokenShards:
    """Read and query a directory of shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        limit_arrow_batch_size(spark)
        shards = spark.read.schema(f"{SHARD_FIELDS}, range_no int").parquet(path)
        tokens_per_range = dict(shards.groupBy("range_no").sum("n_tokens").collect())
        starts = sizes_to_offsets(
            [
                tokens_per_range.get(range_no, 0)
                for range_no in range(max(tokens_per_range, default=0) + 1)
            ]
        )
        self.n_tokens = int(starts[-1])
        range_start = get(nested_literal(starts.tolist(), "array<bigint>"), "range_no")
        self._shards = shards.withColumn("start", range_start + col("range_start"))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids`` (little-endian uint32)."""

        def unpack_documents(shard: Shard) -> Iterator[list]:
            packed = pack_bytes(shard.matrix.values().astype("<u4"), shard.offsets)
            yield [
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                np.diff(shard.offsets),
                packed,
            ]

        return _map_shards(
            self._shards,
            "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary",
            unpack_documents,
        )

    def counts(
        self, token_ids: Sequence[int], start: int = 0, end: int | None = None
    ) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` in positions [``start``, ``end``) using rank queries."""
        unique_ids, end = sorted(set(token_ids)), self.n_tokens if end is None else end

        def count_tokens(shard: Shard) -> Iterator[list]:
            yield [
                unique_ids,
                [
                    shard.matrix.count(token, start - shard.start, end - shard.start)
                    for token in unique_ids
                ],
            ]

        schema_ddl = "token_id int, occurrences bigint"
        overlapping_shards = self._shards.where(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        zero_counts = self._shards.sparkSession.createDataFrame(
            [(token, 0) for token in unique_ids], schema_ddl
        )
        partial_counts = _map_shards(
            overlapping_shards, schema_ddl, count_tokens
        ).union(zero_counts)
        return partial_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Find every ``position`` of each ``token_id``, with its ``doc_id`` and ``doc_offset``, using select queries."""
        unique_ids = sorted(set(token_ids))

        def find_occurrences(shard: Shard) -> Iterator[list]:
            for token in unique_ids:
                positions = shard.matrix.occurrences(token)
                yield [np.full(len(positions), token), *shard.located(positions)]

        return _map_shards(self._shards, _LOCATED_FIELDS, find_occurrences)

    def tokens_at(
        self, positions: DataFrame, position_col: str = "position"
    ) -> DataFrame:
        """Look up the token at each distinct position, skipping any out of range. Same schema as :meth:`occurrences`."""
        schema = _ddl_to_arrow_schema(_LOCATED_FIELDS)

        def look_up_tokens(lookups: pa.Table, shards: pa.Table) -> pa.Table:
            batches = []
            for shard in _open_shards(shards.to_batches()):
                local_positions = lookups["position"].to_numpy() - shard.start
                local_positions = local_positions[
                    (local_positions >= 0) & (local_positions < shard.matrix.size)
                ]
                batches.append(
                    _to_record_batch(
                        [
                            shard.matrix.access(local_positions),
                            *shard.located(local_positions),
                        ],
                        schema,
                    )
                )
            return pa.Table.from_batches(batches, schema)

        lookups = (
            positions.select(column(position_col).cast("bigint").alias("position"))
            .dropna()
            .distinct()
        )
        lookups = lookups.withColumn("block", expr(f"position DIV {LOOKUP_BLOCK}"))
        blocks = expr(
            f"sequence(start DIV {LOOKUP_BLOCK}, (start + n_tokens - 1) DIV {LOOKUP_BLOCK})"
        )
        matching_shards = self._shards.withColumn("block", explode(blocks)).join(
            lookups.select("block").distinct(), "block"
        )
        return (
            lookups.groupBy("block")
            .cogroup(matching_shards.groupBy("block"))
            .applyInArrow(look_up_tokens, _LOCATED_FIELDS)
        )


_LOCATED_FIELDS = "token_id int, position bigint, doc_id bigint, doc_offset bigint"


def _chunk_documents(
    documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[tuple[list, list]]:
    doc_ids, doc_tokens, n_tokens = [], [], 0
    for doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        doc_tokens.append(token_ids)
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield doc_ids, doc_tokens
            doc_ids, doc_tokens, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, doc_tokens


def _open_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for start, doc_ids, lengths, planes in zip(
            *batch.select(["start", "doc_ids", "lengths", "planes"]).columns
        ):
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            yield Shard(
                start.as_py(),
                doc_ids.values,
                offsets,
                WaveletMatrix(planes.as_py(), int(offsets[-1])),
            )


def _map_shards(
    shards: DataFrame, schema_ddl: str, shard_fn: Callable[[Shard], Iterable[list]]
) -> DataFrame:
    schema = _ddl_to_arrow_schema(schema_ddl)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, schema)
            for shard in _open_shards(batches)
            for columns in shard_fn(shard)
        )

    return shards.mapInArrow(map_partition, schema_ddl)


def _to_record_batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def _ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))
