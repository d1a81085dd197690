"""Predefined queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

The input folder is never modified. Queries that write use a working copy under the shared scratch folder.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""

from datetime import datetime, timezone

# Default as-of timestamp for time-dependent queries.
DEFAULT_AS_OF = datetime(2025, 6, 4, 14, 30, tzinfo=timezone.utc)

# Default station ID for per-station queries.
DEFAULT_STATION = "7c1e5b90-42ad-4f63-0b17-e3a9d6c2f581"
