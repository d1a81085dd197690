"""The network's business rules: risk types, usage archetypes and map colors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    lit,
    when,
)

STOCKOUT = "stockout"
OVERFLOW = "overflow"
RISK_TYPES = (STOCKOUT, OVERFLOW)

# Usage archetypes and their weekday-to-weekend ratio thresholds.
COMMUTER = "commuter hub"
LEISURE = "leisure / weekend"
BALANCED = "balanced / mixed"
ARCHETYPES = (COMMUTER, LEISURE, BALANCED)
COMMUTER_RATIO_THRESHOLD = 1.3
LEISURE_RATIO_THRESHOLD = 0.8

# RGBA map colors. For stockouts, the red channel increases with severity.
UNFLAGGED_COLOR = (100, 149, 237, 160)
OVERFLOW_COLOR = (230, 140, 20, 200)
MILDEST_STOCKOUT_COLOR = (80, 30, 30, 200)

# Added to denominators to avoid division by zero.
WEEKEND_SMOOTHING = 1e-3
SEVERITY_SMOOTHING = 1e-9

PLACEHOLDER_PREFIX = "legacy:"


def placeholder_id(code: Column | str) -> Column:
    """Build a placeholder station id for a short code that appears only in ride records."""
    return concat(lit(PLACEHOLDER_PREFIX), code)


def weekday_weekend_ratio(weekday_mean: Column, weekend_mean: Column) -> Column:
    """Return the weekday-to-weekend departure ratio: large with no weekend usage, null with no weekday usage."""
    return weekday_mean / (coalesce(weekend_mean, lit(0.0)) + WEEKEND_SMOOTHING)


def archetype(ratio: Column, trips_per_day: Column) -> Column:
    """Label a usage cluster from its mean weekday-to-weekend ratio and daily trips."""
    return (
        when((ratio > COMMUTER_RATIO_THRESHOLD) & (trips_per_day > 0), COMMUTER)
        .when(ratio < LEISURE_RATIO_THRESHOLD, LEISURE)
        .otherwise(BALANCED)
    )


def risk_type(deviation: Column) -> Column:
    """Classify the risk as stockout if there are fewer bicycles than usual, otherwise as overflow."""
    return when(deviation < 0, STOCKOUT).otherwise(OVERFLOW)


def severity(
    score: Column, min_score: Column | float, max_score: Column | float
) -> Column:
    """Min-max normalize a score to [0, 1) using the run's score range."""
    return (score - min_score) / (max_score - min_score + SEVERITY_SMOOTHING)


def marker_color(risk: Column, severity_score: Column) -> Column:
    """Return the RGBA color of a station on the network map."""
    min_red, *other_channels = MILDEST_STOCKOUT_COLOR
    clamped = least(greatest(severity_score, lit(0.0)), lit(1.0))
    red = floor(min_red + (255 - min_red) * clamped).cast("int")
    return (
        when(risk.isNull(), lit(list(UNFLAGGED_COLOR)))
        .when(risk == STOCKOUT, array(red, *map(lit, other_channels)))
        .otherwise(lit(list(OVERFLOW_COLOR)))
    )
