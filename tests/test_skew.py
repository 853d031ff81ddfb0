"""Hot keys: a bounded hot list, salted joins equal to plain joins, and the
hot key's rows spread over several tasks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lakestats.operators import skew
from lakestats.operators.aggregate import stream_semantics_avg
from lakestats.operators.enrich import enrich_results
from lakestats.operators.teams import teammate_pairs


def _skewed(spark):
    # Made-up results: athlete 1 holds a third of the rows; some rows have
    # no athlete id and some repeat exactly.
    rows = []
    for i in range(3000):
        athlete = 1 if i % 3 == 0 else (None if i % 97 == 0 else 2 + i % 400)
        rows.append(("2000 Summer Games", 40, "AAA", "Swimming", f"e{i % 7}", 5000 + i % 900,
                     "x", athlete, "1", "Gold" if i % 5 == 0 else "nan", True))
    rows += rows[:50]
    results = spark.createDataFrame(
        rows, "edition string, edition_id long, country_noc string, sport string, event string, "
              "result_id long, athlete string, athlete_id long, pos string, medal string, "
              "is_team_sport boolean")
    bio = spark.createDataFrame(
        [(1, "Male", "180", "80"), (1, "Male", "180", "80"), (2, "Female", "170", "60"),
         (3, None, "x", "70")] + [(a, "Male", "175", "70") for a in range(4, 402)],
        "athlete_id long, sex string, height string, weight string")
    bio = bio.select("athlete_id", F.lit("n").alias("name"), "sex", F.lit(None).cast("string")
                     .alias("born"), "height", "weight", F.lit("c").alias("country"),
                     F.lit("AAA").alias("country_noc"))
    return results, bio


def test_hot_keys_bounded(spark):
    results, _ = _skewed(spark)
    hot = [r[0] for r in skew.hot_keys(results, "athlete_id", min_share=0.1).collect()]
    assert hot == [1]
    assert skew.hot_keys(results, "athlete_id", min_share=0.001).count() <= 1000


def test_salted_join_equals_plain_join(spark):
    results, bio = _skewed(spark)
    got = Counter(tuple(r) for r in enrich_results(results, bio, salts=8).collect())
    side = bio.select("athlete_id", "sex", "height", "weight")
    plain = results.join(side, "athlete_id").select(*results.columns, "sex", "height", "weight")
    assert got == Counter(tuple(r) for r in plain.collect())


def test_hot_key_spread_over_tasks(spark):
    results, bio = _skewed(spark)
    hot = skew.hot_keys(results, "athlete_id", min_share=0.1)
    salted = skew.salt_rows(results, "athlete_id", hot, 8, by=list(results.columns))
    salts = {r[0] for r in salted.filter("athlete_id = 1").select(skew.SALT).distinct().collect()}
    assert len(salts) == 8
    assert salted.filter("athlete_id <> 1").filter(F.col(skew.SALT) != 0).count() == 0


def test_group_stats_with_hot_athlete(spark):
    results, bio = _skewed(spark)
    got = {tuple(r[:4]): (r[4], r[5]) for r in stream_semantics_avg(results, bio).collect()}
    pairs = results.join(bio.select("athlete_id", "sex", "height", "weight"), "athlete_id").collect()
    sums = {}
    for r in pairs:
        h, w = float(r["height"]) if r["height"].isdigit() else None, \
            float(r["weight"]) if r["weight"].isdigit() else None
        if not (h and w and h > 0 and w > 0):
            continue
        medal = "No Medal" if r["medal"] in (None, "nan", "") else r["medal"]
        k = (r["sport"], medal, r["sex"], r["country_noc"])
        s = sums.setdefault(k, [0, 0.0, 0.0])
        s[0] += 1
        s[1] += h
        s[2] += w
    assert got == {k: (s[1] / s[0], s[2] / s[0]) for k, s in sums.items()}


def test_team_pairs_with_giant_team(spark):
    # Made-up team result 7 with 60 members plus a few small teams.
    rows = [(7, a, 1, True) for a in range(60)] + [(8, 1, 2, True), (8, 2, 2, True),
                                                   (9, 3, 3, False)]
    df = spark.createDataFrame(rows, "result_id long, athlete_id long, edition_id long, "
                                     "is_team_sport boolean")
    got = {(r[0], r[1]): r[2] for r in teammate_pairs(df, salts=4).collect()}
    assert len(got) == 60 * 59 // 2
    assert got[(1, 2)] == 2 and got[(0, 59)] == 1


def test_hot_keys_are_stored_once(spark, sf001):
    from lakestats.sources.tables import read_table
    results = read_table(spark, sf001, "athlete_event_results")
    hot = skew.hot_keys(results, "athlete_id", min_share=0.0001)
    plan = hot._jdf.queryExecution().executedPlan().toString()
    # A stored list: later uses (each stream micro-batch) never scan the results again.
    assert "ExistingRDD" in plan and "athlete_event_results" not in plan
    assert hot.count() == hot.count() <= 10000
