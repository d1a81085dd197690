"""Column expressions for short numeric vectors and deterministic random sampling."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, shiftrightunsigned, xxhash64, zip_with

RANDOM_BITS = 53


def squared_norm(coordinates: Iterable[Column]) -> Column:
    """Return the sum of squares, unrolled so it stays within whole-stage codegen."""
    return reduce(add, [value * value for value in coordinates])


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a - b),
        lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key to a uniform value in [0, 1) that is stable across partitioning and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - RANDOM_BITS) / float(
        2**RANDOM_BITS
    )
