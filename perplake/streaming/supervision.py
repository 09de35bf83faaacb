"""Run multiple streaming queries concurrently, with immediate failure detection and failure isolation."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from perplake.streaming.job import StreamJob

logger = logging.getLogger(__name__)

# Query termination wakes the supervisor immediately. It also polls at this interval for restarts that are due.
POLL_INTERVAL_SECONDS = 0.5
MAX_BACKOFF_SECONDS = 600


@dataclass(frozen=True)
class StreamFailure:
    """Details of a stream failure.

    `in_a_row` is the consecutive failure count. `restart_in` is the delay in seconds before the next restart, or None
    if no restarts remain.
    """

    stream: str
    error: Exception
    in_a_row: int
    restart_in: float | None


class StreamsFailedError(RuntimeError):
    """Raised when streams have exhausted their restarts. Their tables reflect the last completed batch."""

    def __init__(self, failures: list[StreamFailure]):
        super().__init__(
            "; ".join(
                f"{failure.stream} failed: {failure.error}" for failure in failures
            )
        )
        self.failures = failures


class StreamSupervisor:
    """Runs named streaming jobs concurrently and restarts those that fail.

    Each failure is logged and passed to `on_failure` immediately, without waiting for the other streams to finish. The
    stream then restarts from its checkpoint with exponential backoff starting at `pause_seconds`. It fails permanently
    once it has exhausted its `restarts` without completing a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        jobs: Mapping[str, StreamJob],
        *,
        restarts: int = 0,
        pause_seconds: float = 5.0,
        on_failure: Callable[[StreamFailure], None] | None = None,
    ):
        self.jobs = jobs
        self.restarts = restarts
        self.pause_seconds = pause_seconds
        self.on_failure = on_failure
        self._streams = spark.streams
        self._running: dict[str, StreamingQuery] = {}
        self._due: dict[str, float] = {}
        self._failures: Counter[str] = Counter()
        self._given_up: list[StreamFailure] = []
        self._stopping = Event()

    def run(
        self,
        data_dir: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> None:
        """Stream from `data_dir` until all queries end or `stop` is called, then raise if any failed permanently."""
        self._due, self._failures, self._given_up = (
            dict.fromkeys(self.jobs, time.monotonic()),
            Counter(),
            [],
        )
        try:
            while (self._running or self._due) and not self._stopping.is_set():
                self._start_due(data_dir, every, max_files_per_batch)
                # This raises only the session's most recent error, so each query's exception is checked separately.
                with suppress(StreamingQueryException):
                    self._streams.awaitAnyTermination(POLL_INTERVAL_SECONDS)
                self._streams.resetTerminated()
                self._collect_ended()
        finally:
            while self._running:
                self._running.popitem()[1].stop()
        if self._given_up:
            raise StreamsFailedError(self._given_up) from self._given_up[0].error

    def stop(self) -> None:
        """Signal `run` to stop all streams and return. Safe to call from any thread."""
        self._stopping.set()

    def _start_due(
        self, data_dir: str, every: str | None, max_files_per_batch: int | None
    ) -> None:
        for name in [
            name
            for name, start_time in self._due.items()
            if start_time <= time.monotonic()
        ]:
            del self._due[name]
            try:
                self._running[name] = self.jobs[name].follow(
                    data_dir, every, max_files_per_batch
                )
            except Exception as error:
                self._report(name, error)

    def _collect_ended(self) -> None:
        for name in [
            name for name, query in self._running.items() if not query.isActive
        ]:
            query = self._running.pop(name)
            if error := query.exception():
                if any(progress["numInputRows"] for progress in query.recentProgress):
                    self._failures[name] = 0
                self._report(name, error)

    def _report(self, name: str, error: Exception) -> None:
        prior_failures = self._failures[name]
        self._failures[name] += 1
        if prior_failures < self.restarts:
            backoff_seconds = min(
                self.pause_seconds * 2 ** min(prior_failures, 32), MAX_BACKOFF_SECONDS
            )
            failure = StreamFailure(name, error, prior_failures + 1, backoff_seconds)
            self._due[name] = time.monotonic() + backoff_seconds
            logger.error(
                "%s failed and starts again in %g seconds: %s",
                name,
                backoff_seconds,
                error,
            )
        else:
            failure = StreamFailure(name, error, prior_failures + 1, None)
            self._given_up.append(failure)
            logger.error("%s failed and is given up: %s", name, error)
        if self.on_failure:
            try:
                self.on_failure(failure)
            except Exception:
                logger.exception("the failure of %s could not be passed on", name)
