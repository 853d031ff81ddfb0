"""Averages of the result messages that follow the biographies.

The enrichment stream joins each message once, with the biographies of that
moment. Here messages and biographies are two inputs of one stream, and a
biography that arrives or changes later corrects the groups already written, also
while no message comes:

* ``start_bio_feed`` rebuilds the records of landing files as they arrive.
* ``start_following_stats`` keeps, per athlete, the current biography and how many
  messages each group has from them. A message, or another biography, gives the
  pairs that a group gains and loses; a second state adds them up per group. A
  micro-batch so costs what changed, never the history.

Sums are exact integers, so that taking a biography back leaves nothing behind,
whatever its numbers were. Of the records of an athlete the one latest by file name
and line counts, in whatever order the files come.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from lakestats.config import TopicSpec
from lakestats.functions import medal_label, parse_stream_event, strict_number, valid_measure
from lakestats.operators.sink_reports import latest_per_key
from lakestats.schemas import STATS_KEYS
from lakestats.session import DEFAULT_CONF
from lakestats.sinks.keyed import KeyedTable
from lakestats.sources.landing import records_from_lines, well_formed_records
from lakestats.sources.topics import stream_files, stream_topic
from lakestats.streaming.fan_out import FanOut, keyed_sink
from lakestats.streaming.runner import with_trigger

LINES = "file_name string, line_number long, line string"
RECORDS = ("athlete_id long, sex string, height string, weight string, file_name string,"
           "first_line long, batch int")
PAIRS = ("sport string, medal string, sex string, country_noc string, height float, weight float,"
         "pairs long")
GROUPS = ("sport string, medal string, sex string, country_noc string, n long, avg_height double,"
          "avg_weight double")
#: Float values are whole multiples of two to the power of minus this.
FLOAT_BITS = 149
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def start_bio_feed(spark: SparkSession, lines_path: str, records_path: str, checkpoint: str,
                   trigger: str) -> StreamingQuery:
    """Write the records of new landing files to ``records_path``. ``lines_path`` is a
    folder (or file) of landing lines; those of one landing file must arrive together."""
    def write(lines: DataFrame, batch_id: int) -> None:
        records = latest_per_key(well_formed_records(records_from_lines(lines)), ["athlete_id"],
                                 ["file_name", "first_line"])
        (records.withColumn("batch", F.lit(batch_id)).select(*(f.split()[0] for f in RECORDS.split(",")))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(records_path))

    writer = (stream_files(spark, lines_path, LINES).writeStream.foreachBatch(FanOut([write]))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


class AthletePairs(StatefulProcessor):
    """Per athlete: the pairs of messages and biography that each group gains or loses."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # One value, as each call to the state costs more than the work on an athlete.
        self.athlete = handle.getValueState(
            "athlete", "sex string, height float, weight float, valid boolean, file_name string, first_line long,"
            "sports array<string>, medals array<string>, countries array<string>, counts array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers) -> Iterator[Row]:
        came: Counter = Counter()
        state = self.athlete.get()
        before = known = tuple(state[:6]) if state is not None and state[4] is not None else None
        held = {} if state is None else dict(zip(zip(*state[6:9]), state[9]))
        for row in rows:
            if row.file_name is None:
                came[row.sport, row.medal, row.country_noc] += 1
            elif known is None or (row.file_name, row.first_line) > known[4:]:
                known = (row.sex, row.height, row.weight, row.valid, row.file_name, row.first_line)
        if known is not before and (before is None or known[:4] != before[:4]):
            for group, n in held.items():
                yield from self._pairs(group, before, -n)
                yield from self._pairs(group, known, n)
        for group, n in came.items():
            held[group] = held.get(group, 0) + n
            yield from self._pairs(group, known, n)
        if came or known is not before:
            groups = [list(column) for column in zip(*held)] or [[], [], []]
            self.athlete.update((*(known or [None] * 6), *groups, list(held.values())))

    @staticmethod
    def _pairs(group: tuple, biography: tuple | None, n: int) -> Iterator[Row]:
        if biography is not None and biography[3]:
            sport, medal, country = group
            sex, height, weight = biography[:3]
            yield Row(sport=sport, medal=medal, sex=sex, country_noc=country, height=height,
                      weight=weight, pairs=n)

    def close(self) -> None:
        pass


class Total:
    """The exact sum of floats, with those beyond the largest float counted apart."""

    def __init__(self, units: str = "0", endless: int = 0):
        self.units, self.endless = int(units), endless

    def add(self, value: float, times: int) -> None:
        if math.isinf(value):
            self.endless += times
        else:
            self.units += int(math.ldexp(value, FLOAT_BITS)) * times

    def mean(self, n: int) -> float | None:
        if not n:
            return None
        return math.inf if self.endless else float(Fraction(self.units, n << FLOAT_BITS))


class GroupAverages(StatefulProcessor):
    """Per group: its pairs added up. A group left without pairs comes with n = 0."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sums = handle.getValueState("sums", "n long, height string, endless_height long,"
                                         "weight string, endless_weight long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers) -> Iterator[Row]:
        n, *sums = self.sums.get() if self.sums.exists() else (0, "0", 0, "0", 0)
        height, weight = Total(*sums[:2]), Total(*sums[2:])
        for row in rows:
            n += row.pairs
            height.add(row.height, row.pairs)
            weight.add(row.weight, row.pairs)
        self.sums.update((n, str(height.units), height.endless, str(weight.units), weight.endless))
        yield Row(**dict(zip(STATS_KEYS, key)), n=n, avg_height=height.mean(n), avg_weight=weight.mean(n))

    def close(self) -> None:
        pass


def following_table(path: str) -> KeyedTable:
    return KeyedTable(path, tuple(STATS_KEYS))


def current_averages(spark: SparkSession, path: str) -> DataFrame:
    """One row per group with the pairs averaged; groups without pairs are left out."""
    table = following_table(path).current(spark)
    return spark.createDataFrame([], GROUPS) if table is None else table.where("n > 0").select(
        *STATS_KEYS, "n", "avg_height", "avg_weight")


def start_following_stats(spark: SparkSession, topic: TopicSpec, records_path: str, table_path: str,
                          checkpoint: str, trigger: str) -> StreamingQuery:
    """Keep the averages at ``table_path`` in line with the topic and with the records
    that ``start_bio_feed`` writes. The state is kept in RocksDB, which the session
    is set to."""
    spark.conf.set(_STATE_STORE, DEFAULT_CONF[_STATE_STORE])
    # The folder must be there, even if no biography has arrived yet.
    spark.createDataFrame([], RECORDS).write.mode("ignore").partitionBy("batch").parquet(records_path)
    empty = lambda fields: [F.lit(None).cast(kind).alias(name) for name, kind in fields]
    messages = (stream_topic(spark, topic).select(parse_stream_event("value").alias("m"))
                .where("m.athlete_id is not null").select(
        F.col("m.athlete_id").cast("long").alias("athlete_id"), "m.sport",
        medal_label("m.medal").alias("medal"), "m.country_noc",
        *empty([("sex", "string"), ("height", "float"), ("weight", "float"), ("valid", "boolean"),
                ("file_name", "string"), ("first_line", "long")])))
    records = (stream_files(spark, records_path, RECORDS)
               .where("athlete_id is not null")
               .withColumns({"height": strict_number("height"), "weight": strict_number("weight")}).select(
        "athlete_id", *empty([("sport", "string"), ("medal", "string"), ("country_noc", "string")]),
        "sex", "height", "weight",
        F.coalesce(valid_measure("height") & valid_measure("weight"), F.lit(False)).alias("valid"),
        "file_name", "first_line"))
    pairs = messages.unionByName(records).groupBy("athlete_id").transformWithState(
        AthletePairs(), PAIRS, "Append", "none")
    groups = pairs.groupBy(*STATS_KEYS).transformWithState(GroupAverages(), GROUPS, "Append", "none")
    writer = (groups.writeStream.outputMode("append")
              .foreachBatch(FanOut([keyed_sink(following_table(table_path), checkpoint)]))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()
