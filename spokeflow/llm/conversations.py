"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark sorts the rows, detects faults and applies the edits. Python receives a one-character code per
row and returns an edit script computed by :mod:`spokeflow.llm.edit_scripts`.

A conversation that is too large for one task is split into parts, each summarized by at most sixteen
state transitions. Running the same search over these summaries determines the state at every part
boundary. The parts are then edited independently, with the same result as editing the whole conversation.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_add,
    try_subtract,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spokeflow.llm.edit_scripts import (
    START,
    UNUSABLE,
    PartTransition,
    EditCosts,
    ConversationEditor,
)
from spokeflow.llm.frames import column, limit_arrow_batch_size, map_batches
from spokeflow.storage.scratch import settle, stage

PART_BYTES = 4 << 20
# Estimated row size excluding text. This also bounds the number of rows per part.
ROW_OVERHEAD_BYTES = 64

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_STEP_TYPE = pa.struct({"edit": pa.string(), "row": pa.int32(), "role": pa.string()})
_SCRIPT_TYPE = pa.struct(
    {"audit": pa.string(), "cost": pa.int64(), "steps": pa.list_(_STEP_TYPE)}
)
_SCRIPT_FIELDS = (
    "audit string, cost bigint, steps array<struct<edit string, row int, role string>>"
)
_BOUNDARY_FIELDS = "part bigint, entry bigint, exit bigint, first_turn bigint, previous struct<turn bigint, role string>"


@dataclass(frozen=True)
class RepairResult:
    """Conversations with their edit scripts: one row per conversation in ``whole``, one per part in ``split``."""

    whole: DataFrame
    split: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows: ``conv_id``, ``turn`` (0-based), ``role``, ``text``, ``edit`` and ``original_turn``."""
        parts = self.whole.unionByName(self.split)
        rows = parts.select(
            "conv_id",
            "first_turn",
            posexplode(_apply_edit_script()).alias("place", "row"),
        )
        return rows.select(
            "conv_id", (col("first_turn") + col("place")).alias("turn"), "row.*"
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation summarizing its faults and the edits applied.

        ``gaps`` counts missing turn numbers between the first and last turn. ``blank``, ``duplicate`` and
        ``truncated`` count rows by their first fault. ``illegal`` counts adjacent pairs whose role initials
        are not su, ua or au. ``audit`` holds the edit codes, ``cost`` their total cost, and
        ``repaired_sha256`` the hash of the repaired ``role:text`` lines. IDs in the single column of
        ``expected`` that have no rows are reported as empty conversations with zero counts.

        The hash must be computed sequentially, so a split conversation is streamed through one task,
        one part at a time. Only its audit string is held in memory in full.
        """
        split = (
            _summarize_parts(self.split)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
        )
        metrics_ddl = ", ".join(
            [
                *(f"{name} bigint" for name in COUNT_COLUMNS),
                "audit string",
                "repaired_sha256 string",
            ]
        )
        schema = StructType(
            [split.schema["conv_id"], *StructType.fromDDL(metrics_ddl)]
        ).toNullable()
        report = map_batches(
            _summarize_parts(self.whole).union(split), _merge_part_summaries, schema
        )
        if expected is None:
            return report
        expected_ids = expected.toDF("expected_id").distinct()
        joined = report.join(
            expected_ids, col("conv_id").eqNullSafe(col("expected_id")), "full"
        )
        defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        filled_cols = [
            when(isnull("audit"), value).otherwise(col(name)).alias(name)
            for name, value in defaults.items()
        ]
        return joined.select(
            coalesce("conv_id", "expected_id").alias("conv_id"), *filled_cols
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_bytes: int = PART_BYTES,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> RepairResult:
    """Keep, rerole, delete and insert turns at minimum cost, breaking ties between scripts alphabetically.

    A row is blank if its text is null or whitespace, otherwise a duplicate if an earlier row has the same
    role and text, otherwise truncated if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows
    are always deleted. Inserted turns have empty text. Roles are matched by first letter, and a null,
    empty or unknown role cannot be kept.

    Rows are sorted by turn (nulls first), then by role and text, so a duplicate follows its original.
    Rows with null IDs form one conversation. Texts and conversations are processed in full regardless
    of length, and ``part_bytes`` does not affect the result. Empty input produces no rows. Other
    columns are neither read nor retained.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    limit_arrow_batch_size(turns.sparkSession)
    rows = turns.select(
        column(id_col).alias("conv_id"),
        column(turn_col).cast("bigint").alias("turn"),
        column(role_col).cast("string").alias("role"),
        column(text_col).cast("string").alias("text"),
    )
    sizes = rows.groupBy(col("conv_id").alias("large_id")).agg(
        F.sum(_estimate_row_bytes()).alias("weight")
    )
    large_ids = stage(sizes.filter(col("weight") > part_bytes).select("large_id"))
    if large_ids.isEmpty():
        whole = _with_edit_scripts(_group_conversations(rows), costs)
        return RepairResult(whole, whole.limit(0))
    is_large = col("conv_id").eqNullSafe(col("large_id"))
    parts = _split_conversations(
        rows.join(large_ids, is_large, "left_semi"), part_bytes
    )
    return RepairResult(
        _with_edit_scripts(
            _group_conversations(rows.join(large_ids, is_large, "left_anti")), costs
        ),
        _with_edit_scripts(
            parts.join(stage(_compute_part_boundaries(parts, costs)), "part"), costs
        ),
    )


def _estimate_row_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("bigint") + ROW_OVERHEAD_BYTES


def _collect_sorted_rows() -> Column:
    """Return an aggregate expression that collects rows in sorted order, each tagged with its first ``fault``."""
    text = coalesce("text", lit(""))
    fault = when(~text.rlike(r"\S"), BLANK).when(col("repeated"), DUPLICATE)
    fault = fault.when(~text.rlike(r"[.!?]\s*+\z"), TRUNCATED)
    return sort_array(
        collect_list(struct(*_SORT_COLUMNS, "repeated", fault.alias("fault")))
    ).alias("rows")


def _group_conversations(rows: DataFrame) -> DataFrame:
    """Group each conversation into a single part using one shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    parts = (
        rows.repartition("conv_id")
        .withColumn("repeated", row_number > 1)
        .groupBy("conv_id")
        .agg(_collect_sorted_rows())
    )
    defaults = {"part": 0, "entry": START, "first_turn": 0}
    fields = StructType.fromDDL(_BOUNDARY_FIELDS)
    return parts.withColumns(
        {
            field.name: lit(defaults.get(field.name)).cast(field.dataType)
            for field in fields
        }
    )


def _split_conversations(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into contiguous parts of about ``part_bytes``, with unique, increasing ``part`` IDs.

    Rows get a unique ID before sorting, so that many identical rows still spread across range partitions.
    """
    sorted_rows = stage(
        rows.withColumn("serial", monotonically_increasing_id())
    ).orderBy("conv_id", *_SORT_COLUMNS, "serial")
    sorted_rows = settle(
        sorted_rows.withColumns(
            {"serial": monotonically_increasing_id(), "range": spark_partition_id()}
        )
    )
    first_occurrences = (
        sorted_rows.groupBy("conv_id", "role", "text")
        .agg(F.min("serial").alias("first"))
        .select("first")
    )
    flagged_rows = sorted_rows.join(
        first_occurrences, col("serial") == col("first"), "left"
    ).withColumn("repeated", isnull("first"))
    cumulative_bytes = F.sum(_estimate_row_bytes()).over(
        Window.partitionBy("conv_id", "range").orderBy("serial")
    )
    grouped = flagged_rows.withColumn(
        "run", floor(cumulative_bytes / part_bytes)
    ).groupBy("conv_id", "range", "run")
    return settle(
        grouped.agg(F.min("serial").alias("part"), _collect_sorted_rows()).drop(
            "range", "run"
        )
    )


def _compute_part_boundaries(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` states, its ``first_turn`` after repair, and the ``previous`` row."""

    def compute_transitions(kinds: pa.Array) -> pa.Array:
        editor = ConversationEditor(costs)
        return pa.array(
            [editor.crossings(part) for part in kinds.to_pylist()],
            pa.list_(pa.list_(pa.int64())),
        )

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        best_path = ConversationEditor(costs).chain(
            [
                [PartTransition(*transition) for transition in transitions]
                for transitions in summaries["ways"].to_pylist()
            ]
        )
        entries, exits, _, turn_counts = zip(*best_path)
        boundaries = {
            "entry": entries,
            "exit": [*exits[:-1], None],
            "first_turn": [0, *itertools.accumulate(turn_counts[:-1])],
        }
        previous_rows = summaries["last"].take(
            pa.array([None, *range(len(best_path) - 1)], pa.int64())
        )
        boundary_arrays = {
            name: pa.array(values, pa.int64()) for name, values in boundaries.items()
        }
        return pa.table(
            {"part": summaries["part"], **boundary_arrays, "previous": previous_rows}
        )

    last_row = element_at("rows", -1)
    summaries = parts.select(
        "conv_id",
        "part",
        arrow_udf(compute_transitions, "array<array<bigint>>")(
            _encode_row_kinds()
        ).alias("ways"),
        struct(
            last_row["turn"].alias("turn"), _role_code(last_row["role"]).alias("role")
        ).alias("last"),
    )
    # Reading the staged rows back also makes every field nullable, matching the output schema.
    return (
        stage(summaries)
        .groupBy("conv_id")
        .applyInArrow(resolve_boundaries, _BOUNDARY_FIELDS)
    )


def _with_edit_scripts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def compute_scripts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        editor = ConversationEditor(costs)
        for columns in batches:
            # Most conversations share a few (kinds, entry, exit) patterns, so solve each once per batch.
            pattern_to_index: dict[tuple, int] = {}
            indices = [
                pattern_to_index.setdefault(pattern, len(pattern_to_index))
                for pattern in zip(*map(pa.Array.to_pylist, columns))
            ]
            yield pa.array(
                [editor.script(*pattern) for pattern in pattern_to_index], _SCRIPT_TYPE
            ).take(pa.array(indices, pa.int64()))

    return parts.withColumn(
        "script",
        arrow_udf(compute_scripts, _SCRIPT_FIELDS)(
            _encode_row_kinds(), "entry", "exit"
        ),
    )


def _role_code(role: Column) -> Column:
    initial = left(role, lit(1))
    return when(initial.isin("s", "u", "a"), initial).otherwise("o")


def _encode_row_kinds() -> Column:
    def encode_row(row: Column) -> Column:
        initial = _role_code(row["role"])
        fault = row["fault"]
        return (
            when(fault.isNull(), initial)
            .when(fault == TRUNCATED, upper(initial))
            .otherwise(UNUSABLE)
        )

    return array_join(transform("rows", encode_row), "")


def _apply_edit_script() -> Column:
    def build_turn(step: Column) -> Column:
        row = get("rows", step["row"])
        role = coalesce(step["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        edit = step["edit"].alias("edit")
        return struct(
            role.alias("role"),
            text.alias("text"),
            edit,
            row["turn"].alias("original_turn"),
        )

    return transform("script.steps", build_turn)


def _summarize_parts(parts: DataFrame) -> DataFrame:
    """Compute the partial counts, audit string and repaired lines for each part."""
    previous = col("previous")
    faults = col("rows.fault")
    turn_numbers = array_distinct(
        array_compact(array_prepend("rows.turn", previous["turn"]))
    )
    gap_count = try_add(
        try_subtract(array_max(turn_numbers), array_min(turn_numbers)),
        1 - size(turn_numbers),
    )
    initials = concat_ws("", previous["role"], transform("rows.role", _role_code))
    lines = transform(
        _apply_edit_script(),
        lambda row: concat(lit("\n"), row["role"], lit(":"), row["text"]),
    )
    return parts.select(
        "conv_id",
        "part",
        isnull("exit").alias("is_last"),
        when(size(turn_numbers) == 0, 0).otherwise(gap_count).alias("gaps"),
        *[
            (size(faults) - size(array_remove(faults, fault))).alias(fault)
            for fault in FAULTS
        ],
        regexp_count(initials, lit("(?!su|ua|au).(?=.)")).alias("illegal"),
        "script.cost",
        "script.audit",
        array_join(lines, "").cast("binary").alias("lines"),
    )


def _merge_part_summaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate consecutive parts into one row per conversation. Counts that overflow int64 become null."""
    totals, audits, digest, has_lines = Counter(), [], hashlib.sha256(), False
    field_types = dict.fromkeys(COUNT_COLUMNS, pa.int64()) | {
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }
    for batch in batches:
        report_rows = []
        for part in batch.drop_columns("conv_id").to_pylist():
            totals.update(
                {
                    name: 2**63 if part[name] is None else part[name]
                    for name in COUNT_COLUMNS
                }
            )
            audits.append(part["audit"])
            digest.update(part["lines"] if has_lines else part["lines"][1:])
            has_lines = has_lines or bool(part["lines"])
            if part["is_last"]:
                counts = {
                    name: total for name, total in totals.items() if total < 2**63
                }
                report_rows.append(
                    {
                        **counts,
                        "audit": "".join(audits),
                        "repaired_sha256": digest.hexdigest(),
                    }
                )
                totals, audits, digest, has_lines = (
                    Counter(),
                    [],
                    hashlib.sha256(),
                    False,
                )
        report_batch = pa.RecordBatch.from_pylist(report_rows, pa.schema(field_types))
        yield report_batch.add_column(
            0, "conv_id", batch["conv_id"].filter(batch["is_last"])
        )
