"""Lease-based locking that serializes writes to a table.

A writer creates a lock file and then lists the folder. If two writers race, at least one sees the other,
backs off and retries. This requires no atomic rename, so it also works on object stores.
"""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from py4j.protocol import Py4JError

from spokeflow.errors import WriteConflictError
from spokeflow.storage.files import Location, OwnedPath

log = logging.getLogger(__name__)

# Active writers renew their leases periodically. A crashed writer's lease is ignored once it expires.
RENEWAL_SECONDS, EXPIRY_SECONDS = 15, 120
PATIENCE_SECONDS = 3_600


class Lease:
    """A write lease on a table. The holder treats it as expired two renewal intervals before other writers do."""

    def __init__(self, entry: OwnedPath, written_at: float):
        self.entry = entry
        self._written_at = written_at

    @property
    def lapsed(self) -> bool:
        """Whether the lease has expired. Expiry is permanent, since another writer may have acquired the lock."""
        return (
            time.monotonic() - self._written_at > EXPIRY_SECONDS - 2 * RENEWAL_SECONDS
        )

    def confirm(self) -> None:
        """Raise ``WriteConflictError`` if the lease has expired."""
        if self.lapsed:
            raise WriteConflictError(
                f"the claim {self.entry.path} could not be renewed in time; run the job again"
            )

    def renew_until(self, stop_event: threading.Event) -> None:
        """Renew the lease until stopped, retrying transient failures. Cancel the writer's Spark jobs if it expires."""
        while not stop_event.wait(RENEWAL_SECONDS):
            if self.lapsed:
                self.entry.spark.sparkContext.cancelJobsWithTag(self.entry.name)
                continue
            started_at = time.monotonic()
            try:
                self.entry.write_text()
            except (OSError, Py4JError) as error:
                log.warning("could not renew %s: %s", self.entry.path, error)
            else:
                self._written_at = self._written_at if self.lapsed else started_at


_active_leases: dict[tuple[int, str], Lease] = {}


@contextmanager
def turn(claims: Location) -> Iterator[None]:
    """Hold an exclusive lock across threads and jobs, using a lock file in the ``claims`` folder.

    The lock is reentrant. Each context raises on entry and on exit if the lease has expired.
    """
    holder = threading.get_ident(), claims.path
    with (
        nullcontext(_active_leases[holder])
        if holder in _active_leases
        else _hold_lease(claims, holder)
    ) as lease:
        lease.confirm()
        try:
            yield
        finally:
            lease.confirm()


@contextmanager
def _hold_lease(claims: Location, holder: tuple[int, str]) -> Iterator[Lease]:
    lease = _acquire_lease(claims)
    stop_event = threading.Event()
    context = claims.spark.sparkContext
    renewal_thread = threading.Thread(
        target=lease.renew_until, args=[stop_event], daemon=True
    )
    renewal_thread.start()
    _active_leases[holder] = lease
    try:
        context.addJobTag(lease.entry.name)
        yield lease
    finally:
        del _active_leases[holder]
        stop_event.set()
        renewal_thread.join()
        context.removeJobTag(lease.entry.name)
        lease.entry.remove()


def _acquire_lease(claims: Location) -> Lease:
    lock_file = claims.new_entry("claim")
    deadline = time.monotonic() + PATIENCE_SECONDS
    while True:
        written_at = time.monotonic()
        lock_file.write_text()
        mtimes = claims.modification_times()
        now = mtimes.pop(lock_file.name)
        if all(now - renewed_at > EXPIRY_SECONDS for renewed_at in mtimes.values()):
            return Lease(lock_file, written_at)
        lock_file.remove()
        if time.monotonic() > deadline:
            raise WriteConflictError(
                f"another writer kept its claim in {claims.path} for {PATIENCE_SECONDS} seconds"
            )
        time.sleep(random.uniform(0.05, 0.5))
