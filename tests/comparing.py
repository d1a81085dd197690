"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, within floating-point tolerance."""
    actual_rows = collect_rows(df)
    expected_rows = _sort_rows(map(tuple, expected))
    mismatch = next(
        (pair for pair in zip(actual_rows, expected_rows) if not _rows_equal(*pair)),
        None,
    )
    assert mismatch is None, f"found {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a folder of Parquet tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that ``df`` matches the schema and rows of the SQL result, and return the row count."""
    expected = run_sql(folder, sql)
    assert df.dtypes == [
        (field.name, _to_spark_type(field.type)) for field in expected.schema
    ]
    assert_rows(df, _to_tuples(expected))
    return expected.num_rows


def _to_spark_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"array<{_to_spark_type(arrow_type.value_type)}>"
    arrow_to_spark = {
        "int32": "int",
        "int64": "bigint",
        "bool": "boolean",
        "date32": "date",
    }
    type_name = str(arrow_type).partition("[")[0]
    return arrow_to_spark.get(type_name, type_name)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _rows_equal(found: tuple, wanted: tuple) -> bool:
    return len(found) == len(wanted) and all(map(_values_equal, found, wanted))


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
