"""Bringing the statistics table in line with the topic.

Failed and repeated writes leave rows that no message accounts for, and leave out
others. The averages are computed again from all messages and compared with the
latest written row of every key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestats.functions import to_decimal_5_2
from lakestats.operators.aggregate import stamp, stream_semantics_avg
from lakestats.operators.messages import parse_messages
from lakestats.operators.sink_reports import latest_per_key
from lakestats.schemas import STATS_KEYS

log = logging.getLogger(__name__)

AVERAGES = ["avg_height", "avg_weight"]


def target_stats(messages: DataFrame, bio: DataFrame) -> DataFrame:
    """The rows that the table should hold: groups with a full key, as the sink
    stores them."""
    groups = stream_semantics_avg(parse_messages(messages), bio).dropna(subset=STATS_KEYS)
    return groups.select(*STATS_KEYS, *(to_decimal_5_2(c).alias(c) for c in AVERAGES))


def differences(target: DataFrame, written: DataFrame) -> DataFrame:
    """Keys that only one of the two has, or with other averages: what to do, and both
    averages. Of rows written at the same time the one with the greater averages counts."""
    held = latest_per_key(written.select(*STATS_KEYS, *AVERAGES, "timestamp"), STATS_KEYS, ["timestamp", *AVERAGES])
    sides = target.select(*STATS_KEYS, F.struct(*AVERAGES).alias("target")).join(
        held.select(*STATS_KEYS, F.struct(*AVERAGES).alias("held")), STATS_KEYS, "full")
    action = (F.when(F.col("held").isNull(), "insert").when(F.col("target").isNull(), "delete").otherwise("update"))
    return sides.where(~F.col("target").eqNullSafe(F.col("held"))).select(
        *STATS_KEYS, action.alias("action"), F.col("held.avg_height").alias("held_height"),
        F.col("held.avg_weight").alias("held_weight"), "target.avg_height", "target.avg_weight")


def repair_stats(target: DataFrame, written: DataFrame, path: str) -> DataFrame:
    """Write the table as it should be to ``path``, one row per key, and return what
    changed. The former table is left as it is."""
    stamp(target).write.parquet(path)
    changes = differences(target.sparkSession.read.parquet(path), written)
    for action, rows in changes.groupBy("action").count().collect():
        log.info("statistics table: %s %d", action, rows)
    return changes
