"""Conditions of a parallel scan: every row once, in even parts."""

from __future__ import annotations

import random

import pytest

from lakestats.config import JdbcConfig
from lakestats.sources.even_scan import even_predicates
from lakestats.sources.jdbc import read_jdbc
from lakestats.jobs.results import even_scan_predicates
from lakestats.sources.tables import read_table

LOW, HIGH = -2**63, 2**63 - 1


def check(spark, rows, parts, tasks):
    """Every id, also unseen ones and null, fulfils one condition; parts are even."""
    ids = [row[0] for row in rows.collect()]
    assert sum(n for _, n in parts) == len(ids) and len(parts) <= 2 * tasks
    known = sorted({i for i in ids if i is not None})
    probes = {None, 0, LOW, HIGH} | {i + d for i in known[:300] for d in (-1, 0, 1)}
    table = spark.createDataFrame([(i,) for i in probes], "athlete_id long")
    hits = table.selectExpr("athlete_id", *(f"coalesce(cast({p} as int), 0) as p{k}" for k, (p, _) in enumerate(parts)))
    assert all(sum(row[1:]) == 1 for row in hits.collect())
    for predicate, n in parts:
        part = rows.where(predicate)
        assert part.count() == n
        assert n <= 1.25 * len(ids) / tasks or part.distinct().count() == 1


@pytest.mark.parametrize("case", ["skewed", "few", "nulls", "one", "empty", "only nulls"])
def test_made_up_ids(spark, case):
    rng = random.Random(3)
    ids = {"skewed": [int(rng.paretovariate(0.6)) for _ in range(4000)], "few": [1, 2, 3] * 50,
           "nulls": [None] * 500 + list(range(2000)), "one": [7] * 100, "empty": [], "only nulls": [None] * 5}[case]
    rows = spark.createDataFrame([(i,) for i in ids], "athlete_id long")
    check(spark, rows, even_predicates(rows, "athlete_id", 16), 16)


def test_results_table(spark, sf001):
    parts = even_scan_predicates(spark, sf001).orderBy("part_no").collect()
    assert [p.part_no for p in parts] == list(range(1, len(parts) + 1))
    check(spark, read_table(spark, sf001, "athlete_event_results").select("athlete_id"),
          [(p.predicate, p.rows) for p in parts], 16)


def test_scan_gets_one_query_per_condition():
    class Reader:  # stands in for the session, as no database runs here
        read = property(lambda self: self)

        def jdbc(self, url, table, predicates, properties):
            return url, table, predicates, properties

    assert read_jdbc(Reader(), JdbcConfig("jdbc:x", "u", "p"), "t", predicates=["a", "b"]) == (
        "jdbc:x", "t", ["a", "b"], {"user": "u", "password": "p"})
