"""Table partitioning schemes and partition pruning predicates."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc

from spokeflow.functions import clock

# Half-open interval [start, end). None leaves that side unbounded.
Period = tuple[datetime | None, datetime | None]

# Predicate on a UTC date. It may use a subquery, in which case partitions are pruned at runtime.
DayFilter = Callable[[Column], Column]


@dataclass(frozen=True)
class TimePartitionColumn:
    """A partition column that holds the UTC day or week of a row's timestamp (``instant``)."""

    name: str
    kind: str
    label: Callable[[Column], Column]
    instant: Callable[[], Column]

    def overlaps(self, start: datetime | None, end: datetime | None) -> Column:
        """Return a predicate matching the partitions that overlap ``[start, end)``."""
        condition = lit(True)
        if start is not None:
            condition &= col(self.name) >= self.label(lit(start))
        if end is not None:
            condition &= col(self.name) <= self.label(
                lit(end - timedelta(microseconds=1))
            )
        return condition


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A table's partition spec: existing columns (``own``), derived time columns (``times``), or both.

    A table with neither gets a single constant partition, so that every table is overwritten in the same way.
    """

    times: tuple[TimePartitionColumn, ...] = ()
    own: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """The partition columns and their types."""
        return dict(self.own) | {
            time_col.name: time_col.kind for time_col in self.times
        } or {"part": "string"}

    def derived(self) -> dict[str, Column]:
        """Return expressions for the partition columns that are not already in the data."""
        if "part" in self.columns:
            return {"part": lit("all")}
        return {
            time_col.name: time_col.label(time_col.instant()) for time_col in self.times
        }

    def overlaps(self, period: Period) -> Column:
        """Return a predicate matching the partitions that may contain a timestamp in ``period``."""
        return reduce(
            or_, [time_col.overlaps(*period) for time_col in self.times] or [lit(True)]
        )

    def on_days(self, day_filter: DayFilter) -> Column:
        """Return a predicate matching the partitions that may contain a date accepted by ``day_filter``."""
        conditions = [
            (
                day_filter(col(time_col.name))
                if time_col.label is clock.utc_date
                else lit(True)
            )
            for time_col in self.times
        ]
        return reduce(or_, conditions or [lit(True)])


def day_of(ts_col: str, name: str) -> TimePartitionColumn:
    """Define a daily partition column that holds the UTC date of ``ts_col``."""
    return TimePartitionColumn(name, "date", clock.utc_date, lambda: col(ts_col))


def week_of(ts_col: str, name: str) -> TimePartitionColumn:
    """Define a weekly partition column that holds the Monday of the UTC week of ``ts_col``."""
    return TimePartitionColumn(
        name, "date", lambda ts: trunc(clock.utc_date(ts), "week"), lambda: col(ts_col)
    )
