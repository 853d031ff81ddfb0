"""Gold averages refreshed by deliveries equal those of a full run."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lakestats.jobs import batch as jobs
from lakestats.operators.aggregate import gold_avg_stats
from lakestats.operators.silver import to_silver
from lakestats.plans.refresh import deliver
from lakestats.sources.tables import read_table


def _rows(gold):
    return {(r["sport"], r["medal"], r["sex"], r["country_noc"]): (round(r["avg_weight"], 6), round(r["avg_height"], 6))
            for r in gold.collect()}


def test_deliveries_equal_a_full_run(spark, odd):
    silver = [to_silver(read_table(spark, odd, t)) for t in ("athlete_event_results", "athlete_bio")]
    got = jobs.lake_incremental_refresh(spark, odd)
    assert _rows(got) == _rows(gold_avg_stats(*silver))
    late = got.groupBy("last_edition_id").agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).orderBy(
        "last_edition_id").collect()
    assert all(x["b"] <= y["a"] or x["a"] == y["a"] for x, y in zip(late, late[1:]))


def test_an_edition_delivered_again_is_replaced(spark, odd):
    results = read_table(spark, odd, "athlete_event_results")
    bio = to_silver(read_table(spark, odd, "athlete_bio")).checkpoint()
    first, last = results.agg(F.min("edition_id"), F.max("edition_id")).first()
    lake = tempfile.mkdtemp()
    one, two = results.where(F.col("edition_id") == first), results.where(F.col("edition_id") == last)
    deliver(spark, lake, one, bio)
    before = deliver(spark, lake, two, bio).drop("timestamp").checkpoint()
    assert before.exceptAll(deliver(spark, lake, one, bio).drop("timestamp")).count() == 0
    fewer = two.where("sport < 'M'")
    gold = deliver(spark, lake, fewer, bio)
    assert _rows(gold) == _rows(gold_avg_stats(to_silver(one.unionByName(fewer)), bio))
    assert gold.count() < before.count()
