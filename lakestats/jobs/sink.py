"""Audit reports over the statistics sink table ``enriched_athlete_stats``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestats.operators import sink_reports as ops
from lakestats.plans.repair import repair_stats, target_stats
from lakestats.schemas import STATS_KEYS
from lakestats.session import work_dir
from lakestats.sinks.keyed import KeyedTable
from lakestats.sources.tables import read_table

SINK = "enriched_athlete_stats"


def _sink(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SINK)


def sink_audit_total(spark: SparkSession, root: str) -> DataFrame:
    """Total rows of the statistics sink."""
    return ops.total_rows(_sink(spark, root))


def sink_top_sports(spark: SparkSession, root: str) -> DataFrame:
    """The ten sports with most rows in the sink."""
    return ops.top_sports(_sink(spark, root), 10)


def sink_medal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per medal label in the sink, most first."""
    return ops.medal_counts(_sink(spark, root))


def sink_latest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five most recently written sink rows."""
    return ops.latest_rows(_sink(spark, root), 5)


def stats_sink_upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The sink merged into a keyed table: one current row per primary key,
    the latest written one. The older half of the history is loaded first, then
    the newer half inserts new keys and replaces older rows."""
    sink = _sink(spark, root)
    table = KeyedTable(work_dir(spark, "stats-by-key"), tuple(STATS_KEYS), ("timestamp",))
    middle = F.lit(sink.agg(F.percentile_approx("timestamp", 0.5)).first()[0])
    newer = F.coalesce(F.col("timestamp") > middle, F.lit(False))
    table.merge(sink.where(~newer), 0)
    table.merge(sink.where(newer), 1)
    return table.current(spark).select(*sink.columns)


def repair_statistics_table(spark: SparkSession, root: str) -> DataFrame:
    """What the statistics table holds wrongly by the topic, and its repair."""
    target = target_stats(read_table(spark, root, "result_messages"), read_table(spark, root, "athlete_bio"))
    return repair_stats(target, read_table(spark, root, "enriched_athlete_stats"), work_dir(spark, "repaired-stats"))
