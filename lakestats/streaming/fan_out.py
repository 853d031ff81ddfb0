"""Writing each micro-batch to several sinks.

``FanOut`` is a ``foreachBatch`` function: it persists the micro-batch once,
skips it when empty, and hands it to every sink in order (for the
statistics stream: the output topic first, then the statistics table).
Sinks write idempotently per batch id, so a batch replayed after a failure
replaces its own output instead of doubling it; readers see each batch's
rows once. Delivery across the sinks is still at least once: a failure
between two sinks leaves the first one written, and the replay rewrites it.

Error policy: ``"raise"`` (default) fails the query so that the batch is
retried from the checkpoint; ``"skip"`` logs the error and lets the stream
go on, which loses that batch in the failed sink and those after it; ``"keep"``
stores the batch for the failed sink, goes on with the others, and lets
``streaming.dead_letters`` write it later.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lakestats.config import TopicSpec
from lakestats.sinks.keyed import KeyedTable
from lakestats.sinks.topics import publish, to_messages
from lakestats.streaming.dead_letters import DeadLetters

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]
#: Names of the two sinks of the statistics stream.
TOPIC, TABLE = "topic", "table"


@dataclass(frozen=True)
class NamedSink:
    """A sink whose refused batches are kept under its name."""

    name: str
    write: Sink

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)


def topic_sink(spec: TopicSpec, keep_nulls: bool = False) -> Sink:
    """Publish every row as a JSON message (null fields omitted)."""
    def write(df: DataFrame, batch_id: int) -> None:
        publish(to_messages(df, keep_nulls=keep_nulls), spec, sequence=batch_id)
    return NamedSink(TOPIC, write)


def writer_of(checkpoint: str) -> str:
    """The name under which the stream of a checkpoint merges its batches."""
    return hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def keyed_sink(table: KeyedTable, checkpoint: str) -> Sink:
    """Merge the rows into a keyed folder table as version ``batch_id`` of the
    stream that ``checkpoint`` belongs to."""
    def write(df: DataFrame, batch_id: int) -> None:
        table.merge(df, batch_id, writer_of(checkpoint))
    return NamedSink(TABLE, write)


@dataclass
class FanOut:
    sinks: list[Sink]
    on_error: str = "raise"
    letters: DeadLetters | None = None
    errors: list[tuple[int, str]] = field(default_factory=list)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            for sink in self.sinks:
                try:
                    sink(batch, batch_id)
                except Exception as err:
                    if self.on_error == "raise":
                        raise
                    self.errors.append((batch_id, str(err).splitlines()[0][:500]))
                    if self.on_error == "skip":
                        log.error("micro-batch %d: sink failed and was skipped: %s", batch_id, err)
                        return
                    self.letters.keep(sink.name, batch, batch_id)
                    log.error("micro-batch %d: kept for sink %s, which failed: %s", batch_id, sink.name, err)
        finally:
            batch.unpersist()
