"""Reports whose result SQL cannot state exactly: checked against brute
force in Python, exact counts within the stated error, or a round trip."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakestats.jobs import messages as message_jobs
from lakestats.jobs import results as jobs
from lakestats.jobs import sink as sink_jobs
from lakestats.operators import teams
from lakestats.sources.tables import read_table


def _norm(name):
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_name_mismatch_brute_force(spark, folder, request):
    root = request.getfixturevalue(folder)
    res = read_table(spark, root, "athlete_event_results").select("athlete_id", "athlete").collect()
    bio = read_table(spark, root, "athlete_bio").select("athlete_id", "name").collect()
    names = defaultdict(set)
    for r in bio:
        names[r["athlete_id"]].add(r["name"])
    want = set()
    for aid, printed in {(r["athlete_id"], r["athlete"]) for r in res if r["athlete_id"] is not None}:
        if aid not in names:
            continue
        keys = {_norm(n) for n in names[aid] if n is not None}
        if _norm(printed) not in keys:
            want.add((aid, printed, tuple(sorted((n for n in names[aid] if n is not None),
                                                 key=lambda s: s.encode()))))
    got = {(r["athlete_id"], r["athlete"], tuple(r["bio_names"]))
           for r in jobs.athlete_name_mismatch(spark, root).collect()}
    assert got == want


def test_name_key_folds_case_and_space(spark):
    # Made-up names: case, no-break and ideographic spaces, NFD accents.
    df = spark.createDataFrame([("  Anna MARIA ",), ("anna maria",), ("Ané",),
                                ("Ané",), ("STRASSE",), ("straße",)], "n string")
    from lakestats.functions import name_key
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3] and keys[4] == keys[5]


def test_approx_distinct_within_error(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in read_table(spark, sf001, "athlete_event_results")
             .filter("athlete_id IS NOT NULL AND country_noc IS NOT NULL")
             .groupBy("country_noc").agg(F.countDistinct("athlete_id"), F.count(F.lit(1))).collect()}
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_athletes_per_country(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    within = 0
    for code, (athletes, rows) in exact.items():
        est, est_rows = got[code]
        assert est_rows == rows
        if athletes <= 100:
            assert est == athletes
        assert abs(est - athletes) <= 0.15 * athletes
        within += abs(est - athletes) <= 0.05 * athletes
    assert within >= 0.95 * len(exact)


def test_approx_quantiles_within_rank_error(spark, sf001):
    from lakestats.functions import strict_number
    res = read_table(spark, sf001, "athlete_event_results")
    bio = read_table(spark, sf001, "athlete_bio")
    sports = res.filter("athlete_id IS NOT NULL").select("athlete_id", "sport").distinct()
    heights = (bio.select("athlete_id", "sex", strict_number("height").alias("h"))
               .filter("sex IS NOT NULL AND h > 0").distinct())
    pop = defaultdict(list)
    for r in sports.join(heights, "athlete_id").select("sport", "sex", "athlete_id", "h").distinct().collect():
        pop[(r["sport"], r["sex"])].append(float(r["h"]))
    got = jobs.approx_height_quantiles_by_sport(spark, sf001).collect()
    assert len(got) == len(pop)
    for r in got:
        values = sorted(pop[(r["sport"], r["sex"])])
        n = len(values)
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, v)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_top_events_heavy_hitters(spark, sf001):
    res = read_table(spark, sf001, "athlete_event_results")
    total = res.count()
    exact = {(r[0], r[1]): r[2] for r in res.groupBy("sport", "event").count().collect()}
    got = jobs.approx_top_events(spark, sf001).collect()
    assert len(got) <= 20 and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    keys = {(r["sport"], r["event"]) for r in got}
    must = {k for k, c in exact.items() if c >= 0.01 * total}
    assert must <= keys or len(got) == 20
    for r in got:
        true = exact[(r["sport"], r["event"])]
        assert true >= 0.005 * total
        assert abs(r["entries"] - true) <= 0.001 * total


def test_publish_round_trip(spark, odd):
    from lakestats.functions import nan_to_null_columns
    table = read_table(spark, odd, "athlete_event_results")
    published = message_jobs.publish_results_to_topic(spark, odd)
    assert published.filter("key IS NOT NULL").count() == 0
    back = Counter()
    for r in published.collect():
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(obj) == table.columns
        back[tuple(obj[c] for c in table.columns)] += 1
    want = Counter(tuple(r) for r in nan_to_null_columns(table).collect())
    assert back == want


def test_teammate_components_long_chain(spark):
    # A made-up chain of team results 1-2, 2-3, ..., 9-10 needs several
    # propagation rounds; 20 and 21 form their own component.
    rows = [(100 + i, i, True) for i in range(1, 10)] + [(100 + i, i + 1, True) for i in range(1, 10)]
    rows += [(200, 20, True), (200, 21, True), (201, 30, True), (202, 31, False)]
    df = spark.createDataFrame(rows, "result_id long, athlete_id long, is_team_sport boolean")
    got = {r[0]: (r[1], r[2]) for r in teams.teammate_components(df).collect()}
    assert got == {**{i: (1, 10) for i in range(1, 11)}, 20: (20, 2), 21: (20, 2), 30: (30, 1)}


def test_teammate_components_awkward_chain(spark):
    """Teams (2, 3), (3, 4), ... with the smallest id at the far end."""
    chain = [*range(2, 401), 1]
    rows = [(k, a, True, 1) for k, pair in enumerate(zip(chain, chain[1:])) for a in pair]
    df = spark.createDataFrame(rows + [(999, 5000, True, 1)],
                               "result_id long, athlete_id long, is_team_sport boolean, edition_id long")
    got = {(r.component, r.size) for r in teams.teammate_components(df).collect()}
    assert got == {(1, 400), (5000, 1)}


def test_teammate_components_random_graph(spark):
    # Made-up random team results; components checked against union-find.
    import random
    rng = random.Random(7)
    rows = []
    for result in range(300):
        for athlete in rng.sample(range(1, 400), rng.randint(1, 4)):
            rows.append((result, athlete, True))
    rows += [(999, 1000 + i, False) for i in range(5)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_result = defaultdict(list)
    for result, athlete, team in rows:
        if team:
            by_result[result].append(athlete)
    for members in by_result.values():
        for m in members:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for athlete in parent:
        groups[find(athlete)].add(athlete)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    df = spark.createDataFrame(rows, "result_id long, athlete_id long, is_team_sport boolean")
    got = {r[0]: (r[1], r[2]) for r in teams.teammate_components(df).collect()}
    assert got == want


def test_sink_latest_and_upsert(spark, odd):
    sink = read_table(spark, odd, "enriched_athlete_stats")
    rows = sink.collect()
    latest = sink_jobs.sink_latest_rows(spark, odd).collect()
    order = sorted(rows, key=lambda r: (-r["timestamp"].timestamp(), r["sport"], r["medal"],
                                        r["sex"], r["country_noc"]))
    assert [r["rank"] for r in latest] == list(range(1, min(5, len(rows)) + 1))
    assert [(r["timestamp"], r["sport"]) for r in latest] == [(r["timestamp"], r["sport"])
                                                             for r in order[:5]]
    upserted = sink_jobs.stats_sink_upsert_by_key(spark, odd).collect()
    keys = [(r["sport"], r["medal"], r["sex"], r["country_noc"]) for r in upserted]
    assert len(keys) == len(set(keys))
    newest = {}
    for r in rows:
        k = (r["sport"], r["medal"], r["sex"], r["country_noc"])
        newest[k] = max(newest.get(k, r["timestamp"]), r["timestamp"])
    assert {k: r["timestamp"] for k, r in zip(keys, upserted)} == newest
    assert Counter(tuple(r) for r in upserted) - Counter(tuple(r) for r in rows) == Counter()


def test_audit_bundle_and_count_by(spark, sf001):
    from lakestats.operators.reports import audit, count_by
    stats = read_table(spark, sf001, "enriched_athlete_stats")
    reports = audit(stats)
    assert set(reports) == {"total", "sample", "top_sports", "medals", "latest"}
    assert reports["total"].first()["rows"] == stats.count()
    assert audit(stats.limit(0)).keys() == {"total"}
    top = count_by(stats, "sport", 3).collect()
    assert len(top) == 3 and top[0]["count"] >= top[1]["count"] >= top[2]["count"]
