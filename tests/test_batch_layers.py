"""Batch layers: gold values, processing time, stage counts, schemas and the
missing-table policy."""

from __future__ import annotations

import tempfile

import pytest

from lakestats.jobs import batch as jobs
from lakestats.jobs.sql import reference_sql
from lakestats.plans import batch as plans
from lakestats.sinks.layers import write_layer
from lakestats.sources.layers import MissingLayerTable
from lakestats.sources.tables import read_table

SQL = reference_sql()


def test_stage_report_laws(spark, sf001):
    counts = dict(jobs.batch_stage_report(spark, sf001).collect())
    assert counts["silver_bio"] <= counts["bronze_bio"]
    assert counts["silver_results"] <= counts["bronze_results"]
    assert counts["gold"] <= counts["complete"] <= counts["joined"]


def test_medal_distribution_sums_to_gold(spark, sf001):
    dist = jobs.gold_medal_distribution(spark, sf001).collect()
    gold = jobs.silver_to_gold_avg_stats(spark, sf001).count()
    assert sum(r["groups"] for r in dist) == gold
    assert all(r["medal"] is not None for r in dist)


def test_layer_schema_report(spark, sf001):
    rows = jobs.layer_schema_report(spark, sf001).collect()
    gold = [(r["column_name"], r["data_type"]) for r in sorted(rows, key=lambda r: r["position"])
            if r["layer"] == "gold"]
    assert gold == [("sport", "string"), ("medal", "string"), ("sex", "string"),
                    ("country_noc", "string"), ("avg_weight", "double"),
                    ("avg_height", "double"), ("timestamp", "timestamp")]
    bronze = read_table(spark, sf001, "athlete_event_results")
    silver = [(r["column_name"], r["data_type"]) for r in sorted(rows, key=lambda r: r["position"])
              if r["table_name"] == "athlete_event_results"]
    assert silver == [(f.name, f.dataType.simpleString()) for f in bronze.schema.fields]


def test_silver_is_idempotent(spark, odd):
    silver = jobs.bronze_to_silver_results(spark, odd)
    from lakestats.operators.silver import to_silver
    assert to_silver(silver).exceptAll(silver).count() == 0
    assert silver.count() == silver.distinct().count()


def test_missing_layer_policy(spark, sf001):
    lake = tempfile.mkdtemp(prefix="lake-")
    write_layer(read_table(spark, sf001, "athlete_bio"), lake, "bronze", "athlete_bio")
    report = plans.bronze_to_silver(spark, lake)
    assert report.skipped == ["athlete_event_results"]
    assert report.counts["silver:athlete_bio"] > 0
    with pytest.raises(MissingLayerTable):
        plans.silver_to_gold(spark, lake, report)


def test_semantics_divergence_matches_null_keys(spark):
    from lakestats.operators.aggregate import semantics_divergence
    schema = "sport string, medal string, sex string, country_noc string, avg_height double, avg_weight double"
    batch = spark.createDataFrame([("Rowing", "Gold", "M", "NOR", 190.0, 90.0),
                                   ("Rowing", "nan", "M", "NOR", 180.0, 80.0)], schema)
    stream = spark.createDataFrame([("Rowing", "Gold", "M", "NOR", 188.0, 91.0),
                                    ("Rowing", "No Medal", None, "NOR", 170.0, 70.0),
                                    (None, "No Medal", None, None, 160.0, 60.0)], schema)
    got = {(r["sport"], r["medal"], r["sex"], r["country_noc"]):
           (r["presence"], r["height_diff"], r["weight_diff"])
           for r in semantics_divergence(batch, stream).collect()}
    assert got == {("Rowing", "Gold", "M", "NOR"): ("both", -2.0, 1.0),
                   ("Rowing", "nan", "M", "NOR"): ("batch_only", None, None),
                   ("Rowing", "No Medal", None, "NOR"): ("stream_only", None, None),
                   (None, "No Medal", None, None): ("stream_only", None, None)}
    twice = semantics_divergence(stream, stream).collect()
    assert len(twice) == 3 and {r["presence"] for r in twice} == {"both"}


def test_gold_averages_the_numeric_columns_there_are(spark):
    # Made-up athletes with a further measure; 21 medal texts.
    lake = tempfile.mkdtemp(prefix="lake-")
    bio = spark.createDataFrame([(1, "Male", "180 cm", "80", "190"), (2, "Male", "170", "70", None)],
                                "athlete_id long, sex string, height string, weight string, arm_span string")
    results = spark.createDataFrame([(a, "Rowing", f"medal {m}", "NOR") for a in (1, 2) for m in range(21)],
                                    "athlete_id long, sport string, medal string, country_noc string")
    write_layer(bio, lake, "silver", "athlete_bio")
    write_layer(results, lake, "silver", "athlete_event_results")
    report = plans.silver_to_gold(spark, lake, measures=("weight", "height", "arm_span", "reach"))
    assert sum(name.startswith("gold:") for name in report.counts) == 21
    gold = spark.read.parquet(f"{lake}/gold/avg_stats")
    assert gold.columns[4:-1] == ["avg_weight", "avg_height", "avg_arm_span"]
    assert {tuple(r)[4:7] for r in gold.collect()} == {(75.0, 175.0, 190.0)}
    write_layer(bio.drop("weight"), lake, "silver", "athlete_bio")
    with pytest.raises(ValueError, match="no column weight"):
        plans.silver_to_gold(spark, lake)
