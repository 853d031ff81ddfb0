"""File topics read by offset: rate cap, starting point, restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakestats.config import TopicSpec
from lakestats.sources.tables import read_table
from lakestats.sources.topics import stream_topic
from lakestats.streaming.runner import drain

NOON = datetime(2026, 2, 1, 12, tzinfo=timezone.utc)


def write_messages(spark, path, offsets, parts=1):
    """Made-up messages: one per minute in partition 0, every third also in 1."""
    rows = [("t", p, k, None, b"{}", NOON + timedelta(minutes=k), 0)
            for k in offsets for p in ((0, 1) if k % 3 == 0 else (0,))]
    spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary,"
                          "timestamp timestamp, timestamp_type int").repartition(parts).write.mode("append").parquet(path)


def test_same_records_as_the_table(spark, odd):
    path = f"{odd}/result_messages.parquet"
    capped = stream_topic(spark, TopicSpec("t", path=path, max_offsets_per_trigger=4000))
    table, work = read_table(spark, odd, "result_messages"), tempfile.mkdtemp()
    assert [(f.name, f.dataType) for f in capped.schema] == [(f.name, f.dataType) for f in table.schema]
    drain(capped.writeStream.format("parquet").option("path", f"{work}/out")
          .option("checkpointLocation", f"{work}/checkpoint").start())
    copied = spark.read.parquet(f"{work}/out")
    assert copied.count() == table.count() and copied.exceptAll(table).count() == 0
