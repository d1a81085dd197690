"""Literal columns built from small Python values."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested column from one JSON literal. ``lit`` creates an expression per element and rejects dicts."""
    return from_json(lit(json.dumps(value)), schema)
