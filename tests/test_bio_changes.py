"""Statistics that follow the biographies: any order of messages and landing
files gives the averages over current biographies."""

from __future__ import annotations

import json
import math
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from lakestats.config import TopicSpec
from lakestats.operators.bio import valid_bio
from lakestats.jobs.landing import bio_landing_upsert
from lakestats.jobs.messages import parse_result_messages
from lakestats.schemas import BIO_COLUMNS
from lakestats.streaming.bio_changes import (AthletePairs, LINES, Total, current_averages, start_bio_feed,
                                             start_following_stats)


def test_order_does_not_matter(spark):
    # Made-up messages and biographies; athlete 1 changes sex text and height, 2
    # becomes invalid, 3 arrives late.
    batches = [[(1, "a", "nan"), (1, "a", None), (2, "a", "Gold")], [(3, None, "Gold"), (9, "a", "Gold"), (1, "a", "")]]
    files = {"f1": ["1,n,Male,,180,70,,,,", "2,n,Male,,170,60,,,,"], "f2": ["1,n,Female,,190,80,,,,", "2,n,Male,,x,60,,,,",
                                                                           "3,n,,,150,50,,,,"]}
    header = ",".join(BIO_COLUMNS)
    lines = {f: spark.createDataFrame([(f, k, t) for k, t in enumerate([header, *rows], 1)], LINES)
             for f, rows in files.items()}
    messages = [spark.createDataFrame(
        [("t", 0, k, json.dumps({"athlete_id": a, "sport": s, "medal": m, "country_noc": "X"}).encode())
         for k, (a, s, m) in enumerate(rows)], "topic string, partition int, offset long, value binary")
        for rows in batches]
    for order in ("f1 0 f2 1", "0 1 f1 f2", "0 f2 f1 restart 1"):
        work = tempfile.mkdtemp()
        for folder, empty in (("lines", lines["f1"]), ("topic", messages[0])):
            empty.limit(0).write.parquet(f"{work}/{folder}")

        def start():
            return [start_bio_feed(spark, f"{work}/lines", f"{work}/records", f"{work}/c1", "0 seconds"),
                    start_following_stats(spark, TopicSpec("t", path=f"{work}/topic"), f"{work}/records",
                                          f"{work}/table", f"{work}/c2", "0 seconds")]

        queries = start()
        for step in order.split():
            if step == "restart":
                for query in queries:
                    query.stop()
                queries = start()
            elif step in lines:
                lines[step].coalesce(1).write.mode("append").parquet(f"{work}/lines")
            else:
                messages[int(step)].write.mode("append").parquet(f"{work}/topic")
            for query in queries:
                query.processAllAvailable()
        for query in queries:
            query.stop()
        assert sorted((tuple(r) for r in current_averages(spark, f"{work}/table").collect()), key=str) == sorted([
            ("a", "No Medal", "Female", "X", 3, 190.0, 80.0), (None, "Gold", None, "X", 1, 150.0, 50.0)], key=str)


def test_taking_back_leaves_nothing():
    total = Total()
    for value, times in ((180.5, 3), (1e38, 2), (math.inf, 1), (1e38, -2), (math.inf, -1), (0.1, 1)):
        total.add(value, times)
    assert total.mean(4) == (180.5 * 3 + 0.1) / 4
    assert Total(str(total.units), 1).mean(4) == math.inf and Total().mean(0) is None


def test_one_read_and_one_write_of_state_per_athlete():
    """However many groups an athlete's messages are in (made-up results)."""
    calls, stored = [], []

    class Value:
        def get(self):
            calls.append("get")
            return stored[-1] if stored else None

        def update(self, value):
            calls.append("update")
            stored.append(value)

    class Handle:
        def getValueState(self, *_):
            return Value()

    athlete = AthletePairs()
    athlete.init(Handle())
    message = dict(medal="Gold", country_noc="AAA", file_name=None)
    assert not list(athlete.handleInputRows((1,), iter([Row(sport=s, **message) for s in "abca"]), None))
    biography = Row(sex="F", height=170.0, weight=60.0, valid=True, file_name="f", first_line=2)
    pairs = list(athlete.handleInputRows((1,), iter([biography]), None))
    assert calls == ["get", "update"] * 2
    assert {row.sport: row.pairs for row in pairs} == {"a": 2, "b": 1, "c": 1}
