"""Read extracted ride exports: CSV files in monthly folders named ``YYYYMM`` or ``yyyymm=YYYYMM``."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from spokeflow.sources.ride_records import (
    HEADER,
    OPEN_QUOTE,
    typed_fields,
    with_field_texts,
)
from spokeflow.storage.scratch import stage

CSV_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}
MONTH_FOLDER_PATTERN = r"/(?:yyyymm=)?([0-9]{6})/[^/]+\z"
FILE_PATH_COLUMN = "_metadata.file_path"
RECORDS_PER_BATCH = 10_000


def inspect_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each file with an invalid header or multiline records.

    ``refused`` is true for files that lack the exact header. Spark's header check is case-insensitive
    and fails the whole job, so each file's first line is validated here instead. Spark also strips
    byte order marks (BOMs), so they are detected by comparing total line bytes with the file size.
    """
    lines = _read_lines(spark, folder)
    line_order = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    has_no_bom = F.sum(octet_length("value") + 1) >= F.max("_metadata.file_size")
    checks = (
        lines.withColumn("place", line_order)
        .groupBy(col(FILE_PATH_COLUMN).alias("path"))
        .agg(
            (min_by("is_header", "place") & has_no_bom).alias("has_header"),
            bool_or(col("value").rlike(OPEN_QUOTE)).alias("multi_line"),
        )
    )
    # Empty files produce no rows, so they only appear in the scan's input file listing.
    paths = spark.createDataFrame(
        pa.table({"path": pa.array(lines.inputFiles(), pa.string())})
    )
    files = paths.select(
        regexp_replace("path", r"\A(\w+):///", "$1:/").alias("path")
    ).join(checks, "path", "left")
    checked_files = files.withColumn("refused", ~col("has_header").eqNullSafe(True))
    return stage(
        checked_files.filter("refused OR multi_line").select("path", "refused")
    )


def read_records(
    spark: SparkSession, folder: str, flagged_files: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Read typed records with their folder's month, skipping files rejected by :func:`inspect_files`.

    A large file is split across tasks unless it contains multiline records.
    """
    lines = _read_lines(spark, folder).withColumns(
        {"path": col(FILE_PATH_COLUMN), "split": col("_metadata.file_block_start")}
    )
    records = (
        lines.filter(~col("is_header"))
        .join(flagged_files, "path", "left_anti")
        .select("path", "value")
    )
    multiline_files = flagged_files.filter(~col("refused"))
    if not multiline_files.isEmpty():
        unmerged_lines = lines.withColumn("place", monotonically_increasing_id()).join(
            multiline_files, "path", "left_semi"
        )
        sorted_lines = (
            unmerged_lines.repartition("path")
            .sortWithinPartitions("path", "split", "place")
            .select("path", "value")
        )
        records = records.union(
            sorted_lines.mapInArrow(
                _merge_multiline_records, "path string, value string"
            )
        )
    records = records.select(
        "path", regexp_replace("value", r"\r\z", "").alias("record")
    )
    month = nullif(regexp_extract("path", MONTH_FOLDER_PATTERN, 1), lit(""))
    raw_fields = with_field_texts(records.filter(col("record") != ""))
    return raw_fields.select(*typed_fields(time_zone), month.alias("yyyymm"))


def _merge_multiline_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Skip each file's header and reassemble records whose quoted fields span multiple lines."""
    has_unclosed_quote = re.compile(OPEN_QUOTE.removesuffix(r"\z")).fullmatch

    def iter_records() -> Iterator[dict]:
        lines = (row for batch in batches for row in batch.to_pylist())
        for path, file_lines in itertools.groupby(lines, lambda row: row["path"]):
            buffer = []
            for row in itertools.islice(file_lines, 1, None):
                buffer.append(row["value"])
                if not has_unclosed_quote(
                    buffer[0] if len(buffer) == 1 else f'"{buffer[-1]}'
                ):
                    yield {"path": path, "value": "\n".join(buffer)}
                    buffer = []
            if buffer:
                yield {"path": path, "value": "\n".join(buffer)}

    records = iter_records()
    while chunk := list(itertools.islice(records, RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.options(**CSV_FILE_OPTIONS).text(folder, lineSep="\n")
    return lines.withColumn("is_header", trim("value", lit(" \t\r")) == HEADER)
