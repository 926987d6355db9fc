"""A file-based ticket lock for writer processes that share only a directory.

A writer claims the next ticket by atomically creating a numbered file, then waits for all earlier
tickets to end. It sends heartbeats while waiting and writing. A ticket with no heartbeat for
``spark.feedmill.lease.seconds`` is revoked by a waiting writer, so a crashed writer blocks others
for at most that long. Timestamps from different clocks are never compared.

A writer that was merely slow detects the revocation in ``confirm``, before it publishes anything.
"""

import threading
import time
from bisect import bisect_left

from pyspark.sql import SparkSession

from feedmill.sources import files

SILENCE_SETTING = "spark.feedmill.lease.seconds"
DEFAULT_SILENCE = "60"

# Lease acquisition timeout in seconds; 0 fails immediately if the lease is held.
PATIENCE_SETTING = "spark.feedmill.lease.waitSeconds"
DEFAULT_PATIENCE = "inf"

_HEARTBEATS_PER_TIMEOUT = 6
_SHORTEST_PAUSE, _LONGEST_PAUSE = 0.05, 2.0


class StoreBusy(TimeoutError):
    """Timed out waiting for another writer to release the lease."""


class LeaseLost(RuntimeError):
    """The lease expired and was revoked, so other writers may have written since. Rerun the job."""


class Lease:
    """A reentrant, exclusive write lease, held while any ``with`` block on this object is open."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._changing = threading.Lock()
        self._depth = 0

    def __enter__(self) -> "Lease":
        with self._changing:
            if not self._depth:
                self._acquire()
            self._depth += 1
        return self

    def __exit__(self, *exc_info) -> None:
        with self._changing:
            self._depth -= 1
            if not self._depth:
                self._end("done")

    def confirm(self) -> None:
        """Renew the lease if it is nearing expiry, and raise ``LeaseLost`` if it was revoked."""
        if time.monotonic() - self._signed_at > self._silence / 2:
            self._sign()
        if self._has(self._ticket, "revoked"):
            raise LeaseLost(f"another writer has taken over {self.folder}")

    def _acquire(self) -> None:
        self._silence = float(self.spark.conf.get(SILENCE_SETTING, DEFAULT_SILENCE))
        acquire_timeout = float(self.spark.conf.get(PATIENCE_SETTING, DEFAULT_PATIENCE))
        self._signed_at = time.monotonic()
        deadline = self._signed_at + acquire_timeout

        self._ticket = self._first_undrawn()
        while not files.create_if_absent(self.spark, self._file(self._ticket, "drawn")):
            self._ticket += 1
        self._ended = threading.Event()
        threading.Thread(
            target=self._keep_signing, args=[self._ended], daemon=True
        ).start()
        try:
            # Only a "done" ticket guarantees that all tickets before it have ended too.
            for earlier_ticket in reversed(range(self._ticket)):
                if self._outlast(earlier_ticket, deadline) == "done":
                    break
        except BaseException:
            self._end("left")
            raise

    def _outlast(self, ticket: int, deadline: float) -> str:
        """Wait for a ticket to end, revoking it if it expires, and return its terminal state."""
        started_at = last_seen_at = time.monotonic()
        last_heartbeat = self._last_sign(ticket)
        while True:
            for terminal_state in ("done", "left"):
                if self._has(ticket, terminal_state):
                    return terminal_state
            now = time.monotonic()
            is_expired = (
                now - last_seen_at > self._silence
                and self._last_sign(ticket) == last_heartbeat
            )
            if is_expired:
                files.create_if_absent(self.spark, self._file(ticket, "revoked"))
            # The owner heartbeats before checking for revocation, so one side always sees a race.
            if (heartbeat := self._last_sign(ticket)) != last_heartbeat:
                last_heartbeat = heartbeat
                last_seen_at = time.monotonic()
            elif is_expired:
                return "revoked"
            if now >= deadline:
                raise StoreBusy(f"another writer holds {self.folder}")
            time.sleep(
                min(max((now - started_at) / 20, _SHORTEST_PAUSE), _LONGEST_PAUSE)
            )

    def _first_undrawn(self) -> int:
        """Find the first unclaimed ticket by exponential search.

        Ticket numbers are contiguous, so no directory listing is needed.
        """
        upper_bound = 1
        while self._has(upper_bound - 1, "drawn"):
            upper_bound *= 2
        tickets = range(upper_bound - 1)
        return bisect_left(
            tickets,
            True,
            upper_bound // 2,
            key=lambda ticket: not self._has(ticket, "drawn"),
        )

    def _keep_signing(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._silence / _HEARTBEATS_PER_TIMEOUT):
            self._sign()

    def _sign(self) -> None:
        now = time.monotonic()
        files.write(
            self.spark,
            self._file(self._ticket, "alive"),
            repr(now).encode(),
            again=True,
        )
        self._signed_at = now

    def _end(self, terminal_state: str) -> None:
        self._ended.set()
        files.create_if_absent(self.spark, self._file(self._ticket, terminal_state))

    def _last_sign(self, ticket: int) -> int | None:
        return files.modified_at(self.spark, self._file(ticket, "alive"))

    def _has(self, ticket: int, state: str) -> bool:
        return files.exists(self.spark, self._file(ticket, state))

    def _file(self, ticket: int, state: str) -> str:
        return f"{self.folder}/{ticket}.{state}"
