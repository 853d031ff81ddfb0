"""Keyed tables over time: replays, new writers, compaction; options of topics
and databases."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lakestats.config import JdbcConfig, TopicSpec
from lakestats.functions import parse_result_message, parse_stream_event
from lakestats.functions.messages import quarantine_reason
from lakestats.sinks.keyed import KeyedTable
from lakestats.sources.topics import stream_topic
from lakestats.streaming.runner import with_trigger


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, n int")


def _current(table, spark):
    return dict(tuple(r) for r in table.current(spark).select("k", "n").collect())


def test_new_checkpoint_wins_over_older_versions(spark):
    table = KeyedTable(tempfile.mkdtemp() + "/t", ("k",))
    assert table.current(spark) is None
    for version in range(3):
        table.merge(_rows(spark, ("a", version), (f"only{version}", version)), version, "first")
    table.merge(_rows(spark, ("a", 10)), 0, "second")
    assert _current(table, spark) == {"a": 10, "only0": 0, "only1": 1, "only2": 2}
    table.merge(_rows(spark, ("a", 11)), 0, "second")  # a replay replaces its batch
    assert _current(table, spark)["a"] == 11
    assert table.log(spark).where("writer = 'by-second'").count() == 1


def test_compaction_drops_what_it_replaces(spark):
    table = KeyedTable(tempfile.mkdtemp() + "/t", ("k",))
    for version in range(3):
        table.merge(_rows(spark, ("a", version), ("b", -version)), version)
    table.compact(spark)
    assert table.log(spark).count() == 2
    assert _current(table, spark) == {"a": 2, "b": -2}
    table.merge(_rows(spark, ("a", 7)), 3)
    table.merge(_rows(spark, ("b", 8)), 0)
    assert _current(table, spark) == {"a": 7, "b": 8}
    table.compact(spark)
    assert _current(table, spark) == {"a": 7, "b": 8}


def test_message_fields_keep_their_json_type(spark):
    # Made-up messages with fields of every JSON type, trailing text and two objects.
    good = '{"athlete_id": 5, "sport": "Judo", "medal": "Gold", "event": "E", "country_noc": "FRA"}'
    texts = [good, '{"athlete_id": 5, "sport": 7, "medal": true, "event": {"a": 1}, "country_noc": ["x"]}',
             '{"athlete_id": "5", "sport": "\\u00e9 \\"q\\"", "medal": null}', good + " trailing",
             good + good, f"[{good}]", "{}", "7", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    value = F.encode("t", "UTF-8")
    got = df.select("k", parse_stream_event(value).alias("s"), parse_result_message(value).alias("r"),
                    quarantine_reason(value).alias("why")).orderBy("k").collect()
    fields = [tuple(r["s"][c] for c in ("athlete_id", "sport", "medal", "event", "country_noc"))
              for r in got]
    assert fields[0] == (5, "Judo", "Gold", "E", "FRA")
    assert fields[1] == (5, None, None, None, None)
    assert fields[2] == (None, 'é "q"', None, None, None)
    assert all(f == (None,) * 5 for f in fields[3:])
    assert [r["r"]["sport"] for r in got[:3]] == ["Judo", None, 'é "q"']
    assert [r["why"] for r in got] == [None, None, "bad_athlete_id", *["invalid_json"] * 3,
                                       "no_result_fields", *["invalid_json"] * 3]


def test_connection_options(spark):
    # Made-up account of a broker and a database.
    topic = TopicSpec("t", kind="kafka", bootstrap_servers="broker:9092", security_protocol="SASL_SSL",
                      sasl_mechanism="PLAIN", username="u", password="p", extra={"kafka.x": "1"})
    options = topic.kafka_options()
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert options["kafka.security.protocol"] == "SASL_SSL" and options["kafka.x"] == "1"
    assert options["kafka.sasl.jaas.config"].endswith('PlainLoginModule required username="u" password="p";')
    assert JdbcConfig("jdbc:x", "u", "p", "drv", {"fetchsize": "10"}).options() == {
        "url": "jdbc:x", "user": "u", "password": "p", "driver": "drv", "fetchsize": "10"}
    with pytest.raises(ValueError):
        stream_topic(spark, TopicSpec("t", path="/nowhere", max_offsets_per_trigger=10, max_files_per_trigger=1))


def test_trigger_interval():
    class Writer:
        def trigger(self, **options):
            return options

    assert with_trigger(Writer(), "10 seconds") == {"processingTime": "10 seconds"}
    assert with_trigger(Writer(), "available-now") == {"availableNow": True}
