"""Reports over the result message topic, and the table -> topic feeder.

The given ``result_messages`` table holds a topic's records in the broker's
column layout and is read as a file topic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakestats.config import TopicSpec
from lakestats.operators import messages as ops
from lakestats.operators.as_of import stats_as_of
from lakestats.plans.backfill import publish_missing, repaired_messages, replay_repaired
from lakestats.plans.feeder import publish_table
from lakestats.session import work_dir
from lakestats.sources.tables import read_table, table_path
from lakestats.sources.topics import read_topic

log = logging.getLogger(__name__)

MESSAGES = "result_messages"
INPUT_TOPIC = "athlete-results-in"


def input_topic(root: str, **options) -> TopicSpec:
    """The message table as a file topic."""
    return TopicSpec(INPUT_TOPIC, kind="files", path=table_path(root, MESSAGES), **options)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, input_topic(root))


def parse_result_messages(spark: SparkSession, root: str) -> DataFrame:
    """Position and the five typed fields of every message."""
    return ops.parse_messages(_messages(spark, root))


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages the stream cannot use, with a reason and the raw text."""
    return ops.quarantine(_messages(spark, root))


def topic_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Offset range, count, gaps and repeats per topic partition."""
    return ops.offset_audit(_messages(spark, root))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages older than an earlier message of their partition."""
    return ops.late_messages(_messages(spark, root))


def resent_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads stored more than once, with the time between first and last
    copy and whether it exceeds the distinct-payload stream's horizon."""
    return ops.resent_payloads(_messages(spark, root))


def preview_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """The first five messages of the topic, decoded."""
    return ops.preview(_messages(spark, root), 5)


def publish_results_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish every results row as a JSON message (nulls written, 'nan'
    text as null) to a file topic and return the published key and value."""
    spec = TopicSpec("athlete-results", kind="files", path=work_dir(spark, "results-topic"))
    sent = publish_table(read_table(spark, root, "athlete_event_results"), spec)
    log.info("messages sent: %d", sent)
    return read_topic(spark, spec).select("key", "value")


def results_topic_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Finish an interrupted load: publish the result rows that no message of the
    topic carries, and return them."""
    spec = TopicSpec("athlete-results", kind="files", path=work_dir(spark, "backfill-topic"))
    return publish_missing(read_table(spark, root, "athlete_event_results"), _messages(spark, root),
                           spec, work_dir(spark, "missing-rows"))


def replay_repaired_messages(spark: SparkSession, root: str) -> DataFrame:
    """Send unusable messages whose athlete id can be read once more, repaired; a
    second run sends nothing."""
    spec = TopicSpec(INPUT_TOPIC, kind="files", path=work_dir(spark, "repaired-topic"))
    sent = work_dir(spark, "repaired-messages")
    if not replay_repaired(_messages(spark, root), spec, sent):
        return repaired_messages(_messages(spark, root)).where("athlete_id is not null")
    replay_repaired(_messages(spark, root), spec, sent)
    return spark.read.parquet(sent).drop("run")


def stats_as_of_message(spark: SparkSession, root: str) -> DataFrame:
    """Every message with the written statistics in force when it was produced."""
    return stats_as_of(_messages(spark, root), read_table(spark, root, "enriched_athlete_stats"),
                       read_table(spark, root, "athlete_bio"))
