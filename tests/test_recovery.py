"""Backfills, repairs, versions, recovered ids, statistics as of a message and
medal chances, against plain Python over small made-up rows."""

from __future__ import annotations

import json
import math
import random
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lakestats.config import TopicSpec
from lakestats.functions.messages import quarantine_reason
from lakestats.operators.as_of import stats_as_of
from lakestats.operators.chances import medal_chances
from lakestats.operators.recovered_ids import with_recovered_ids
from lakestats.plans.backfill import missing_rows, replay_repaired, repaired_messages
from lakestats.plans.feeder import publish_table
from lakestats.plans.landing_merge import bio_history, merge_history, merge_landing_lines, current_bio
from lakestats.schemas import BIO_COLUMNS, RESULT_COLUMNS, STATS_SINK_SCHEMA, TOPIC_RECORD_SCHEMA
from lakestats.sources.topics import read_topic

RESULTS = ("edition string, edition_id long, country_noc string, sport string, event string, result_id long,"
           "athlete string, athlete_id long, pos string, medal string, is_team_sport boolean")
START = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _messages(spark, values, times=None):
    rows = [("t", 0, k, None, v if v is None or isinstance(v, bytes) else v.encode(),
             times[k] if times else START, 0) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _bio(spark, *rows):
    return spark.createDataFrame([r + (None,) * (10 - len(r)) for r in rows],
                                 "athlete_id long, " + ", ".join(f"{c} string" for c in BIO_COLUMNS[1:]))


def test_stats_as_of_equals_a_scan(spark):
    rng = random.Random(3)
    stamp = lambda: START + timedelta(minutes=rng.randrange(0, 300, 10))
    average = lambda: rng.choice([None, 1, 2, 3])
    stats = [(rng.choice("ab"), rng.choice(["Gold", "No Medal"]), rng.choice(["Male", None]), "X",
              average(), average(), stamp()) for _ in range(60)]
    times = [stamp() for _ in range(80)]
    values = [json.dumps({"athlete_id": rng.choice([1, 2, None]), "sport": rng.choice(["a", "b", None]),
                          "medal": rng.choice(["Gold", "nan", None]), "country_noc": "X"}) for _ in range(78)]
    values += ["broken", None]
    decimal = F.col("avg_height").cast("decimal(5,2)"), F.col("avg_weight").cast("decimal(5,2)")
    table = spark.createDataFrame(stats, "sport string, medal string, sex string, country_noc string,"
                                  "avg_height int, avg_weight int, timestamp timestamp").select(
        "sport", "medal", "sex", "country_noc", decimal[0].alias("avg_height"),
        decimal[1].alias("avg_weight"), "timestamp")
    bio = _bio(spark, (1, "n", "Male"), (1, "n", None), (2, "n", "Male"), (2, "n", "Female"))
    got = {r["offset"]: r for r in stats_as_of(_messages(spark, values, times), table, bio).collect()}
    assert len(got) == len(values) and table.schema == STATS_SINK_SCHEMA
    hits = 0
    for k, value in enumerate(values):
        m = json.loads(value) if value and value != "broken" else {}
        medal = m.get("medal") if m.get("medal") not in (None, "nan", "") else "No Medal"
        least = lambda v: -1 if v is None else v
        rows = [(s[6], least(s[4]), least(s[5])) for s in stats if m.get("athlete_id") == 1 and s[2] == "Male"
                and (s[0], s[1]) == (m.get("sport"), medal) and s[6] <= times[k]]
        r = got[k]
        found = None if r["stats_timestamp"] is None else (
            r["stats_timestamp"].astimezone(timezone.utc), least(r["avg_height"]), least(r["avg_weight"]))
        assert found == max(rows, default=None)
        hits += bool(rows)
    assert hits > 5


def _result(athlete=None, athlete_id=None, code="X", medal=None, edition=1, result=1, sport="s", pos="1"):
    return ("e", edition, code, sport, "ev", result, athlete, athlete_id, pos, medal, False)


def test_recovered_ids(spark):
    results = spark.createDataFrame([
        _result("ÉVA  Straße"), _result("eva"), _result("Éva strasse ", code="Y"), _result(None), _result(" "),
        _result("Twin"), _result("Twin"), _result("Given", 9), _result("given ", None), _result("Twin", 3),
        _result("Éva Strasse", None, code=None)], RESULTS)
    bio = _bio(spark, *[(i, n, None, None, None, None, None, c) for i, n, c in (
        (1, "Éva Strasse", "X"), (1, "éva  strasse", "X"), (2, "Twin", "X"), (4, " ", "X"))])
    got = with_recovered_ids(results, bio)
    assert got.columns == [*RESULT_COLUMNS, "recovered", "candidates"]
    assert sorted((r["athlete"] or "", r["athlete_id"] or 0, r["recovered"], r["candidates"])
                  for r in got.collect() if r["athlete_id"] != 3) == sorted([
        ("ÉVA  Straße", 1, True, 1), ("eva", 0, False, 0), ("Éva strasse ", 0, False, 0), ("", 0, False, 0),
        (" ", 0, False, 0), ("Twin", 0, False, 2), ("Twin", 0, False, 2), ("Given", 9, False, None),
        ("given ", 9, True, 1), ("Éva Strasse", 0, False, 0)], key=lambda r: (r[0], r[1], r[2], r[3] or 0))


def test_biography_versions(spark):
    # Made-up landing files: a value that changes and goes back, and an exact repeat.
    header = ",".join(BIO_COLUMNS)
    files = {"a": ["7,Old,,,,,,,,", "7,Old,,,,,,,,", "8,B,,,,,,,,", "7,New,,,,,,,,"], "b": ["7,New,,,,,,,,", "7,Old,,,,,,,,"]}
    lines = spark.createDataFrame([(f, k, t) for f, rows in files.items() for k, t in enumerate([header, *rows], 1)],
                                  "file_name string, line_number long, line string")
    together, apart = tempfile.mkdtemp(), tempfile.mkdtemp()
    assert merge_history(spark, lines, together) == 2 and merge_history(spark, lines, together) == 0
    for name in "ba":
        merge_history(spark, lines.where(F.col("file_name") == name), apart)
    columns = ["athlete_id", "version", "name", "from_file", "from_line", "to_file", "to_line"]
    rows = [sorted(tuple(r) for r in bio_history(spark, p).select(*columns).collect()) for p in (together, apart)]
    assert rows[0] == rows[1] == [(7, 1, "Old", "a", 2, "a", 5), (7, 2, "New", "a", 5, "b", 3),
                                  (7, 3, "Old", "b", 3, None, None), (8, 1, "B", "a", 4, None, None)]
    merge_landing_lines(spark, lines, current := tempfile.mkdtemp())
    assert {r["athlete_id"]: r["name"] for r in current_bio(spark, current).collect()} == {7: "Old", 8: "B"}


def test_missing_rows_are_sent_once(spark):
    table = spark.createDataFrame([
        _result("A", 1), _result("A", 1), _result("é \"q\"", 2, medal="NaN"), _result("C", None), _result("D", 4)], RESULTS)
    body = lambda **v: json.dumps(dict(zip(RESULT_COLUMNS, _result("A", 1))) | v)
    sent = [body(), body(athlete="é \"q\"", athlete_id=2, medal="nan", extra=5), body(athlete="C", athlete_id="7"),
            body(athlete="D", athlete_id=4.0), body(athlete="D", athlete_id=4) + "x", "[]", None]
    missing = missing_rows(table, _messages(spark, sent))
    assert sorted(r["athlete"] for r in missing.collect()) == ["C", "D"]
    spec = TopicSpec("t", path=tempfile.mkdtemp() + "/topic")
    assert publish_table(missing, spec) == 2
    both = _messages(spark, sent).unionByName(read_topic(spark, spec).drop("sequence"))
    assert missing_rows(table, both).count() == 0


def test_repeated_fields_keep_the_last(spark):
    values = ['{"athlete_id":"5","sport":"a","sport":"b","x":{"k":1}}', '{"athlete_id":"1","athlete_id":"7"}',
              '[{"athlete_id":3,"medal":"é","medal":"é"}]', '{"athlete_id":"8","x":1.50}']
    got = repaired_messages(_messages(spark, values)).orderBy("offset").collect()
    assert [r["athlete_id"] for r in got] == [5, 7, 3, 8] and got[0]["sport"] == "b"
    assert [json.loads(r["value"]) for r in got] == [
        {"athlete_id": 5, "sport": "b", "x": {"k": 1}}, {"athlete_id": 7}, {"athlete_id": 3, "medal": "é"},
        {"athlete_id": 8, "x": 1.5}]


def test_repaired_messages(spark):
    # Made-up messages that the stream cannot use, with and without a readable id.
    values = ['{"athlete_id": "0123", "sport": "a", "x": {"y": [1, null]}, "medal": 5}', '{"athlete_id": 7.0, "event": "é"}',
              '[{"athlete_id": 8, "sport": "b"}]', '[{"athlete_id": 8}, {}]', '{"athlete_id": 7.5}',
              '{"athlete_id": "99999999999"}', '{"athlete_id": 5, "sport": "fine"}', "{}", '{"athlete_id"', None, b"\xff"]
    got = repaired_messages(_messages(spark, values)).where("athlete_id is not null")
    rows = {r["offset"]: r for r in got.collect()}
    assert {k: (r["athlete_id"], r["sport"], r["medal"], r["event"]) for k, r in rows.items()} == {
        0: (123, "a", None, None), 1: (7, None, None, "é"), 2: (8, "b", None, None)}
    assert json.loads(bytes(rows[0]["value"])) == {"athlete_id": 123, "sport": "a", "x": {"y": [1, None]}, "medal": 5}
    assert got.where(quarantine_reason("value").isNotNull()).count() == 0
    spec, sent = TopicSpec("t", path=tempfile.mkdtemp() + "/topic"), tempfile.mkdtemp() + "/sent"
    assert [replay_repaired(_messages(spark, values[:n]), spec, sent) for n in (2, 2, 11, 11)] == [2, 0, 1, 0]
    assert read_topic(spark, spec).count() == 3


def test_medal_chances(spark):
    rng = random.Random(5)
    height = {a: rng.randrange(150, 210) for a in range(600)}
    rows = [_result("n", a, medal="gold " if height[a] > 195 else "nan", edition=e, result=a)
            for a in height for e in (1, 2, 3) if rng.random() < .9]
    bio = _bio(spark, *[(a, "n", "Male", None, str(h), "9" * 44) for a, h in height.items() if a])
    results = spark.createDataFrame(rows, RESULTS)
    got = medal_chances(results, bio).collect()
    assert len(got) == sum(r[1] == 3 for r in rows) and all(0 < r["chance"] < 1 for r in got)
    share = sum(h > 195 for h in height.values()) / len(height)
    loss = lambda r, p: -math.log(p if r["won"] else 1 - p)
    assert sum(loss(r, r["chance"]) for r in got) < .5 * sum(loss(r, share) for r in got)
    changed = results.withColumn("medal", F.when(F.col("edition_id") < 3, F.col("medal")))
    again = {r["athlete_id"]: r["chance"] for r in medal_chances(changed, bio).collect()}
    assert all(math.isclose(again[r["athlete_id"]], r["chance"]) for r in got)
    assert medal_chances(results.where("edition_id = 1"), bio).count() == 0
    never = medal_chances(results.withColumn("medal", F.lit(None).cast("string")), bio).collect()
    assert never and all(0 < r["chance"] < .01 for r in never)
