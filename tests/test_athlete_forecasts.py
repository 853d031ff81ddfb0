"""Ratings, builds among medalists, completed measures and the repair of the statistics
table, against plain Python."""

from __future__ import annotations

import math
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestats.functions.measures import HEIGHT_UNITS, WEIGHT_UNITS, read_measure
from lakestats.jobs import results as jobs
from lakestats.operators.complete_measures import complete_measures
from lakestats.operators.medalist_build import build_among_medalists
from lakestats.schemas import BIO_COLUMNS
from lakestats.sources.tables import read_table

RESULTS = "edition_id long, sport string, event string, athlete_id long, pos string, medal string"
BIO = "athlete_id long, " + ", ".join(f"{c} string" for c in BIO_COLUMNS[1:])


def made_up_results(rng, rows):
    return [(rng.choice([3, 5, 8, 9]), rng.choice("ab"), rng.choice("xyz"), rng.choice([None, *range(12)]),
             rng.choice(["1", "2", "=2", " 3 ", "4", "DNF", "", "11"]), rng.choice(["Gold", " silver", "nan", None, ""]))
            for _ in range(rows)]


def plain_ratings(rows):
    best = {}
    for edition, sport, event, athlete, pos, _ in rows:
        digits = pos.strip().lstrip("=")
        if athlete is not None and digits.isdigit():
            key = edition, sport, event, athlete
            best[key] = min(int(digits), best.get(key, 99))
    events = defaultdict(dict)
    for (edition, sport, event, athlete), place in best.items():
        events[edition, sport, event][athlete] = place
    rating, out = defaultdict(lambda: 1500.0), {}
    for edition in sorted({e for e, _, _ in events}):
        starts = defaultdict(list)
        for (e, sport, _), places in events.items():
            if e == edition and len(places) > 1:
                for athlete, place in places.items():
                    rivals = [a for a in places if a != athlete]
                    score = sum((places[r] > place) + (places[r] == place) / 2 for r in rivals) / len(rivals)
                    mean = sum(rating[sport, r] for r in rivals) / len(rivals)
                    starts[sport, athlete].append((score, 1 / (1 + 10 ** ((mean - rating[sport, athlete]) / 400))))
        for (sport, athlete), found in starts.items():
            score, expected = (sum(x) / len(found) for x in zip(*found))
            before = rating[sport, athlete]
            out[edition, sport, athlete] = (len(found), score, expected, before, before + 32 * (score - expected))
        for (sport, athlete) in starts:
            rating[sport, athlete] = out[edition, sport, athlete][-1]
    return out


def test_build_among_medalists(spark):
    rng = random.Random(2)
    rows = made_up_results(rng, 200)
    people = [(a, None, rng.choice(["Male", "Female", None]), None, rng.choice(["170", "180", "180.5", "x", "9" * 44]),
               rng.choice(["60", "70", None])) for a in range(12) for _ in range(3)]
    bio = spark.createDataFrame([p + (None,) * 4 for p in people], BIO)
    got = {(r.sport, r.athlete_id): tuple(r)[2:] for r in
           build_among_medalists(spark.createDataFrame(rows, RESULTS), bio).collect()}
    value = lambda text: math.inf if text == "9" * 44 else float(text)
    build = {}
    for a, _, sex, _, height, weight in people:
        if sex and height != "x" and weight:
            build[a] = max(build.get(a, (0, 0, "")), (value(height), float(weight), sex))
    medalists = defaultdict(set)
    for _, sport, _, athlete, _, medal in rows:
        if (medal or "").strip().lower() in ("gold", "silver", "bronze"):
            medalists[sport].add(athlete)
    entered = {(r[1], r[3]) for r in rows if r[3] in build}
    assert got.keys() == entered and len(entered) > 10
    for sport, a in entered:
        height, weight, sex = build[a]
        others = [build[m] for m in medalists[sport] if m != a and m in build and build[m][2] == sex]
        share = lambda k, mine: sum((o[k] < mine) + (o[k] == mine) / 2 for o in others) / len(others) if others else None
        assert got[sport, a] == (sex, height, weight, len(others), share(0, height), share(1, weight))


@pytest.mark.parametrize("text, height, weight", [
    ("180", 180, 180), (" 172.5 ", 172.5, 172.5), ("1.80 m", 180, None), ("1.83M", 183, None), ("154 lb", None, 69.85322),
    ("70-75", 72.5, 72.5), ("60, 62 KG", None, 61), ("１８０", 180, 180), ("٧٥ kg", None, 75), ("𝟕𝟓", 75, 75), ("170\n", 170, 170),
    ("0", None, None), ("300", None, None), ("299.9", 299.9, 299.9), ("9" * 44, None, None), ("99999999 m", None, None), ("nan", None, None), ("", None, None),
    ("70 - 75", None, None), (".5", None, None), ("5.", None, None), ("180 cm tall", None, None), ("1.6-1.8 m", 170, None), (None, None, None)])
def test_read_measure(spark, text, height, weight):
    row = spark.range(1).select(F.lit(text).cast("string").alias("t")).select(
        *(read_measure(F.col("t"), units).cast("double") for units in (HEIGHT_UNITS, WEIGHT_UNITS))).first()
    assert [None if v is None else round(v, 5) for v in row] == [height, weight]


@pytest.mark.parametrize("rule, most", [("random", 1.05), ("sex", 0.5), ("sport", 0.5), ("weight", 0.5)])
def test_estimates(spark, rule, most):
    """Held-out error against that of the mean; made-up athletes, one sport each."""
    rng = random.Random(5)
    rows, truth = [], {}
    for a in range(6000):
        sex, sport, weight = rng.choice(["Male", "Female"]), rng.randrange(30), rng.randrange(50, 110)
        height = {"random": rng.randrange(150, 210), "sex": 165 + 15 * (sex == "Male"), "sport": 150 + 2 * sport,
                  "weight": 110 + weight}[rule]
        truth[a] = height
        rows.append((a, sex, None if a % 10 == 0 else str(height), str(weight), f"sport {sport}"))
    table = spark.createDataFrame(rows, "athlete_id long, sex string, height string, weight string, sport string")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())
    got = {r.athlete_id: r for r in complete_measures(table, table).collect()}
    assert len(got) == 6000 and all(r.height_read == (a % 10 > 0) and r.weight_read for a, r in got.items())
    mean = np.mean([h for a, h in truth.items() if a % 10])
    error = lambda guess: np.mean([abs(guess(a) - h) for a, h in truth.items() if a % 10 == 0])
    assert error(lambda a: got[a].height) <= most * error(lambda a: mean)
    assert all(got[a].height == h for a, h in truth.items() if a % 10)


def test_measures_without_any_height(spark):
    table = spark.createDataFrame([(1, None, "x", "70"), (1, None, "", "70.0 kg"), (2, None, None, None)],
                                  "athlete_id long, sex string, height string, weight string")
    none = spark.createDataFrame([], "athlete_id long, sport string")
    assert sorted(map(tuple, complete_measures(table, none).collect())) == [
        (1, None, 70.0, False, True), (2, None, 70.0, False, False)]
    assert complete_measures(table.limit(0), none).count() == 0


def test_jobs_on_the_tables(spark, sf001):
    history = jobs.athlete_rating_history(spark, sf001)
    rows = [tuple(r) for r in read_table(spark, sf001, "athlete_event_results").select(
        "edition_id", "sport", "event", "athlete_id", "pos", "medal").collect()]
    want = plain_ratings(rows)
    got = {tuple(r[:3]): tuple(r[3:]) for r in history.collect()}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(values) for key, values in want.items())
