"""Date and time helpers for job arguments. Nothing here reads the system clock."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, datetime, timedelta, timezone

# Provides the current time to long-running jobs.
Clock = Callable[[], datetime]


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def format_version(as_of: datetime) -> str:
    """The model version of a run, such as ``20250604T143000Z``. Stamps sort by time."""
    return as_utc(as_of).strftime("%Y%m%dT%H%M%SZ")


def midnight_before(as_of: datetime, days: int) -> datetime:
    """Return the start of the UTC day ``days`` days before ``as_of``."""
    return as_utc(as_of).replace(hour=0, minute=0, second=0, microsecond=0) - timedelta(
        days=days
    )


def next_full_hour(as_of: datetime) -> datetime:
    """Return the first full hour strictly after ``as_of``."""
    return as_utc(as_of).replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)


@dataclass(frozen=True)
class MonthRange:
    """A range of consecutive UTC months, each indexed as ``12 * year + month - 1``."""

    numbers: range

    @classmethod
    def before(cls, as_of: datetime, months: int) -> MonthRange:
        """Return the range of ``months`` full months before the month of ``as_of``."""
        as_of = as_utc(as_of)
        current_index = 12 * as_of.year + as_of.month - 1
        return cls(range(current_index - months, current_index))

    @classmethod
    def spanning(cls, labels: Iterable[str]) -> MonthRange:
        """Return the range from the earliest to the latest YYYYMM label, including any gaps."""
        month_indices = [12 * int(label[:4]) + int(label[4:]) - 1 for label in labels]
        return cls(range(min(month_indices), max(month_indices) + 1))

    @property
    def labels(self) -> list[str]:
        """The months as YYYYMM strings, in ascending order."""
        return [f"{index // 12:04d}{index % 12 + 1:02d}" for index in self.numbers]

    @property
    def start(self) -> datetime:
        """The inclusive start of the range."""
        return _month_start(self.numbers.start)

    @property
    def end(self) -> datetime:
        """The exclusive end of the range."""
        return _month_start(self.numbers.stop)

    @property
    def period(self) -> tuple[datetime | None, datetime | None]:
        """The start and end, with None for a bound outside the supported ``datetime`` range."""
        bounds = self.numbers.start, self.numbers.stop
        return tuple(
            _month_start(index) if MINYEAR < index // 12 <= MAXYEAR else None
            for index in bounds
        )


def _month_start(month_index: int) -> datetime:
    return datetime(month_index // 12, month_index % 12 + 1, 1, tzinfo=timezone.utc)
