"""Starting streaming queries and collecting their observed metrics."""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

AVAILABLE_NOW = "available-now"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``"available-now"`` drains what is there and stops (backfills,
    tests); anything else is a processing-time interval such as
    ``"10 seconds"``."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query to finish (available-now) or the timeout; raise its
    error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Let a query with an interval trigger read all there is, then stop it. Needed
    where micro-batches are capped by offsets on a file topic: available-now would
    end after one of them."""
    def last_batch() -> int:
        return query.lastProgress["batchId"] if query.lastProgress else -1

    try:
        # The first call may return while a new query still has messages to read.
        before = None
        while before != last_batch():
            before = last_batch()
            query.processAllAvailable()
    finally:
        query.stop()
    return query


class MetricsCollector(StreamingQueryListener):
    """What the micro-batches of the watched queries report: messages read, observed
    metrics (``DataFrame.observe``), and rows that came too late for a watermark.

    Spark tells listeners some time after a batch. ``complete`` takes what is missing
    from the query itself, so that nothing is lost when it has ended."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._batches: dict[tuple[str, int], dict[str, dict[str, int]]] = {}

    def add(self, progress: StreamingQueryProgress) -> None:
        if progress.numInputRows == 0 and not progress.observedMetrics:
            return  # waiting for data, under the number of the last batch
        counts = {name: {key: int(value or 0) for key, value in row.asDict().items()}
                  for name, row in (progress.observedMetrics or {}).items()}
        counts["progress"] = {"batches": 1, "messages": progress.numInputRows, "too_late": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators)}
        with self._lock:
            self._batches[str(progress.runId), progress.batchId] = counts

    def complete(self, query: StreamingQuery) -> MetricsCollector:
        for progress in query.recentProgress:
            self.add(progress)
        return self

    @property
    def totals(self) -> dict[str, dict[str, int]]:
        """Sums over all micro-batches, by name of the metric and of its column."""
        totals: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        with self._lock:
            for counts in self._batches.values():
                for name, row in counts.items():
                    for key, value in row.items():
                        totals[name][key] += value
        return totals

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.add(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def attach(spark: SparkSession, collector: MetricsCollector) -> None:
    spark.streams.addListener(collector)


def detach(spark: SparkSession, collector: MetricsCollector) -> None:
    spark.streams.removeListener(collector)
