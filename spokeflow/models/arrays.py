"""NumPy helpers for code that runs inside tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

# A step's distances and its sites' weights together stay in the processor's cache.
POINTS_PER_STEP, SITES_PER_STEP = 128, 512

# Below this share of a point's squared length, a squared distance found by cancellation has lost too many digits.
CANCELLATION_LIMIT = 1e-6

# The chances that a Poisson count of mean 1 is at most 0, 1, 2 and so on, as shares of 2**32.
POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(count) for count in range(11)]
).astype(np.uint32)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long vectors, one per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def downcast_to_int(numbers: np.ndarray) -> np.ndarray:
    """The numbers in the smallest integer type that holds them all exactly, or unchanged if 32 bits do not."""
    largest = np.abs(numbers).max(initial=0)
    for kind in (np.int8, np.int16, np.int32):
        if largest <= np.iinfo(kind).max:
            narrow = numbers.astype(kind)
            return narrow if (narrow == numbers).all() else numbers
    return numbers


def random_bits(keys: np.ndarray, stream: int) -> np.ndarray:
    """For each 64-bit key, the given output of a SplitMix64 generator seeded with it."""
    state = keys.view(np.uint64) + np.uint64((stream + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> shift
        state *= np.uint64(factor)
    state ^= state >> 31
    return state


def sample_exponential(keys: np.ndarray, stream: int) -> np.ndarray:
    """One standard exponential number per key and stream."""
    return -np.log(((random_bits(keys, stream) >> 12) + 0.5) / 2**52)


def sample_poisson(keys: np.ndarray, stream: int) -> np.ndarray:
    """One Poisson count of mean 1 per key and stream: how often a bootstrap of many rows holds that one."""
    bits = (random_bits(keys, stream) >> 32).astype(np.uint32)
    counts = np.zeros(len(keys), np.uint8)
    for limit in POISSON_CDF_THRESHOLDS[POISSON_CDF_THRESHOLDS < bits.max(initial=0)]:
        counts += (bits > limit).view(np.uint8)
    return counts


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices. Equal points are exactly 0 apart."""
    total = np.zeros((len(left), len(right)))
    step = np.empty_like(total)
    for left_axis, right_axis in zip(left.T, np.ascontiguousarray(right.T)):
        np.subtract.outer(left_axis, right_axis, out=step)
        total += np.square(step, out=step)
    return total


def distance_sums(
    points: np.ndarray, sites: np.ndarray, blur: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each point and column of ``weights``: the weighted sum over sites of ``sqrt(squared distance + blur)``.

    Squared distances come from one matrix product, a small patch at a time; close pairs are then redone directly.
    """
    lengths = np.square(points).sum(axis=1, keepdims=True)
    left = np.hstack([points, lengths, np.ones_like(lengths)])
    right = np.vstack(
        [-2 * sites.T, np.ones(len(sites)), np.square(sites).sum(axis=1) + blur]
    )
    sums = np.zeros((len(points), weights.shape[1]))
    limits = CANCELLATION_LIMIT * lengths
    for start in range(0, len(sites), SITES_PER_STEP):
        columns = slice(start, start + SITES_PER_STEP)
        own_right = right[:, columns].copy()
        own_weights = weights[columns].copy()
        for first in range(0, len(points), POINTS_PER_STEP):
            rows = slice(first, first + POINTS_PER_STEP)
            squared = left[rows] @ own_right
            if len(close := np.flatnonzero(squared <= limits[rows].max())):
                row, site = np.divmod(close, squared.shape[1])
                gaps = points[first + row] - sites[start + site]
                squared[row, site] = np.square(gaps).sum(axis=1) + blur[start + site]
            sums[rows] += np.sqrt(squared, out=squared) @ own_weights
    return sums
