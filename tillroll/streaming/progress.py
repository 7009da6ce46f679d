"""Progress logging for streaming queries: input rows and late rows dropped by the watermark."""

import logging

from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


class MonitoredStream:
    """A streaming query wrapper that logs micro-batch progress while awaiting termination.

    Polling needs only a few JVM calls. A Python listener makes hundreds per batch and falls
    behind when the query is processing a backlog.
    """

    def __init__(self, name: str, query: StreamingQuery):
        self._name = name
        self._query = query
        self._logged_until = ""

    def ends_within(self, timeout_seconds: float) -> bool:
        """Return whether the query terminates within the timeout, raising its error if it failed."""
        terminated = self._query.awaitTermination(timeout_seconds)
        last_progress = self._query.lastProgress
        if last_progress and last_progress.timestamp > self._logged_until:
            self._log_new_batches()
        return bool(terminated)

    def _log_new_batches(self) -> None:
        for progress in self._query.recentProgress:
            if progress.timestamp <= self._logged_until:
                continue
            self._logged_until = progress.timestamp
            log.info(
                "%s: %d rows in %d ms",
                self._name,
                progress.numInputRows,
                progress.batchDuration,
            )
            if dropped_count := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ):
                log.warning(
                    "%s: dropped %d updates to closed windows",
                    self._name,
                    dropped_count,
                )
