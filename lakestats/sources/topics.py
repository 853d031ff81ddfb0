"""Reading message topics, bounded (batch) or unbounded (stream).

A ``TopicSpec`` names either a Kafka topic or a folder of Parquet files in
Kafka's record layout. Both give the same columns: topic, partition,
offset, key, value, timestamp, timestamp_type.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakestats.config import TopicSpec
from lakestats.schemas import TOPIC_RECORD_SCHEMA
from lakestats.sources.offset_topic import EARLIEST, FORMAT, LATEST, OffsetTopic


def _file_location(path: str) -> tuple[str, str | None]:
    """Load path and base path for a folder or a single Parquet file."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        parent = path.rsplit("/", 1)[0]
        # A one-character class makes the path a glob matching exactly this
        # entry, which the streaming file source accepts next to a base path.
        return path[:-1] + "[" + path[-1] + "]", parent
    return path, None


def read_topic(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """The topic from the earliest to the latest offset, as a batch."""
    if spec.kind == "kafka":
        return (spark.read.format("kafka").options(**spec.kafka_options())
                .option("subscribe", spec.topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest").load())
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(spec.path)


def stream_topic(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """The topic as an unbounded stream.

    A new stream starts at the spec's ``starting_offsets``: "earliest", "latest" or
    an ISO time; a restarted one goes on from its checkpoint.
    ``max_offsets_per_trigger`` caps the messages of a micro-batch. For a file
    topic both are kept by ``sources.offset_topic``; without them Spark's file
    source reads it, capped by ``max_files_per_trigger``. The two write different
    checkpoints, so a restart needs one of these options again if it had one.
    """
    since = None if spec.starting_offsets in (EARLIEST, LATEST) else \
        datetime.fromisoformat(spec.starting_offsets)
    if since is not None and since.tzinfo is None:
        since = since.replace(tzinfo=timezone.utc)
    if spec.kind == "kafka":
        reader = (spark.readStream.format("kafka").options(**spec.kafka_options())
                  .option("subscribe", spec.topic))
        if since is None:
            reader = reader.option("startingOffsets", spec.starting_offsets)
        else:
            # A partition without newer messages starts at its end.
            reader = (reader.option("startingTimestamp", str(int(since.timestamp() * 1000)))
                      .option("startingOffsetsByTimestampStrategy", "latest"))
        if spec.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(spec.max_offsets_per_trigger))
        return reader.load()
    if spec.max_offsets_per_trigger or spec.starting_offsets != EARLIEST:
        if spec.max_files_per_trigger:
            raise ValueError("a file topic is capped by files or by offsets, not by both")
        spark.dataSource.register(OffsetTopic)
        return (spark.readStream.format(FORMAT).option("path", spec.path)
                .option("start", since.isoformat() if since else spec.starting_offsets)
                .option("most", str(spec.max_offsets_per_trigger or 0)).load())
    return stream_files(spark, spec.path, TOPIC_RECORD_SCHEMA, spec.max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema: StructType | str,
                 max_files: int | None = None) -> DataFrame:
    """Parquet files of a folder as they arrive (or one file), as a stream."""
    location, base = _file_location(path)
    reader = spark.readStream.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(location)
