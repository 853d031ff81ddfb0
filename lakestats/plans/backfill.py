"""Messages a topic lacks: result rows never sent, and unusable messages whose
athlete id can still be read."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestats.config import TopicSpec
from lakestats.functions import nan_to_null_columns
from lakestats.functions.messages import (is_whole_json, object_text, quarantine_reason,
                                          without_repeated_fields)
from lakestats.plans.feeder import publish_table
from lakestats.session import path_exists
from lakestats.sinks.topics import publish

log = logging.getLogger(__name__)

_JSON_TYPES = {"bigint": "BIGINT", "int": "BIGINT", "boolean": "BOOLEAN", "string": "STRING"}


def carried_rows(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that messages carry: objects whose fields all have the JSON type
    of their column, or are null, absent or 'nan' text."""
    fields = F.from_json(object_text("value"), T.StructType(
        [T.StructField(f.name, T.VariantType()) for f in schema]), {"mode": "PERMISSIVE"})
    parsed = messages.select(fields.alias("m")).where("m is not null")
    values, sound = [], F.lit(True)
    for f in schema:
        value, wanted = F.col("m")[f.name], f.dataType.simpleString()
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        text = F.when(kind == "STRING", F.variant_get(value, "$", "string"))
        empty = (kind == "VOID") | F.coalesce(F.lower(text) == "nan", F.lit(False))
        values.append(F.when(~empty, F.try_variant_get(value, "$", wanted)).alias(f.name))
        sound = sound & (empty | (kind == _JSON_TYPES[wanted]))
    return parsed.where(sound).select(*values)


def missing_rows(table: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct rows of ``table`` ('nan' text as null) that no message carries."""
    return nan_to_null_columns(table).subtract(carried_rows(messages, table.schema))


def publish_missing(table: DataFrame, messages: DataFrame, spec: TopicSpec, path: str) -> DataFrame:
    """Publish the missing rows; they are stored at ``path`` first, so that the
    rows sent are the rows returned."""
    missing_rows(table, messages).write.parquet(path)
    rows = table.sparkSession.read.parquet(path)
    log.info("missing rows sent: %d", publish_table(rows, spec))
    return rows


def _readable_id(value: Column) -> Column:
    """A whole number or text of digits, as a 32-bit integer."""
    kind = F.schema_of_variant(value)
    text = F.when(kind == "STRING", F.variant_get(value, "$", "string"))
    number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))
    return F.coalesce(F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int")),
                      F.when(number == F.floor(number), number.cast("decimal(38,0)").try_cast("int")))


def repaired_messages(messages: DataFrame) -> DataFrame:
    """Unusable messages whose athlete id can be read, also inside an array of
    one object, with the id as an integer and all other fields as they were.
    ``athlete_id`` is null for those beyond repair."""
    raw = F.col("value").cast("string")
    inner = F.when(is_whole_json(raw) & (F.json_array_length(raw) == 1), F.get_json_object(raw, "$[0]"))
    text = without_repeated_fields(F.coalesce(object_text("value"), object_text(inner)))
    fields = F.from_json(text, "map<string,variant>", {"mode": "PERMISSIVE"})
    found = (messages.where(quarantine_reason("value").isNotNull())
             .select("topic", "partition", "offset", fields.alias("fields"))
             .withColumn("athlete_id", _readable_id(F.col("fields")["athlete_id"])))
    others = F.map_filter("fields", lambda name, _: name != "athlete_id")
    whole = F.map_concat(others, F.create_map(
        F.lit("athlete_id"), F.parse_json(F.col("athlete_id").cast("string"))))

    def text_of(name: str) -> Column:
        value = F.col("fields")[name]
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")).alias(name)

    return found.select("topic", "partition", "offset", "athlete_id", text_of("sport"), text_of("medal"),
                        text_of("country_noc"), text_of("event"),
                        F.encode(F.to_json(whole), "UTF-8").alias("value"))


def replay_repaired(messages: DataFrame, spec: TopicSpec, sent_path: str) -> int:
    """Publish the repaired messages that ``sent_path`` does not list yet, and list
    them there; returns how many were sent. A run that fails before its messages
    are listed is sent again under the same sequence number, which replaces
    its files on a file topic."""
    spark = messages.sparkSession
    obs = Observation("repairs")
    readable = F.col("athlete_id").isNotNull()
    repaired = repaired_messages(messages).observe(
        obs, F.count_if(readable).alias("repaired"), F.count_if(~readable).alias("beyond")).where(readable)
    run = 0
    if path_exists(spark, sent_path):
        sent = spark.read.parquet(sent_path)
        run = sent.agg(F.max("run")).first()[0] + 1
        repaired = repaired.join(sent, ["topic", "partition", "offset"], "left_anti")
    repaired = repaired.checkpoint()
    count = repaired.count()
    log.info("repaired %d messages, %d beyond repair, %d sent", obs.get["repaired"], obs.get["beyond"], count)
    if count:
        publish(repaired.select(F.lit(None).cast("binary").alias("key"), "value"), spec, sequence=run)
        repaired.withColumn("run", F.lit(run)).write.mode("append").parquet(sent_path)
    return count
