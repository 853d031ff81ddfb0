"""Table -> topic feeder: every row as one JSON message.

The whole plan runs on the executors (scan, 'nan' -> null, JSON, topic
write); the number of messages sent is observed on the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakestats.config import TopicSpec
from lakestats.functions import nan_to_null_columns
from lakestats.sinks.topics import publish, to_messages


def feeder_messages(table: DataFrame) -> DataFrame:
    """``key`` (null) and ``value``: the row with 'nan' text nulled, nulls
    written as JSON null."""
    return to_messages(nan_to_null_columns(table), keep_nulls=True)


def publish_table(table: DataFrame, spec: TopicSpec) -> int:
    """Publish every row of ``table``; returns the number of messages."""
    obs = Observation("messages_sent")
    messages = feeder_messages(table).observe(obs, F.count(F.lit(1)).alias("sent"))
    publish(messages, spec)
    return obs.get["sent"]
