"""The batch layers run over the given tables as the bronze layer.

Silver and gold are written under a new folder of the session's shared
working area; each function returns what was written (or the counts and
schemas observed while writing it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestats.operators.silver import to_silver
from lakestats.plans import batch as plans
from lakestats.plans.refresh import deliver
from lakestats.sinks.layers import write_layer
from lakestats.session import work_dir
from lakestats.sources.layers import layer_path
from lakestats.sources.tables import read_table


def _bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in plans.BATCH_TABLES}


def _silver(spark: SparkSession, root: str, lake: str) -> plans.StageReport:
    return plans.bronze_to_silver(spark, lake, plans.BATCH_TABLES,
                                  bronze_tables=_bronze(spark, root))


def _gold(spark: SparkSession, root: str) -> tuple[str, plans.StageReport]:
    lake = work_dir(spark, "batch")
    report = _silver(spark, root, lake)
    plans.silver_to_gold(spark, lake, report)
    return lake, report


def bronze_to_silver_bio(spark: SparkSession, root: str) -> DataFrame:
    """Silver biographies: every text column cleaned, identical rows dropped."""
    lake = work_dir(spark, "silver")
    plans.bronze_to_silver(spark, lake, ("athlete_bio",), bronze_tables=_bronze(spark, root))
    return spark.read.parquet(layer_path(lake, "silver", "athlete_bio"))


def bronze_to_silver_results(spark: SparkSession, root: str) -> DataFrame:
    """Silver results: every text column cleaned, identical rows dropped."""
    lake = work_dir(spark, "silver")
    plans.bronze_to_silver(spark, lake, ("athlete_event_results",),
                           bronze_tables=_bronze(spark, root))
    return spark.read.parquet(layer_path(lake, "silver", "athlete_event_results"))


def silver_to_gold_avg_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold avg_stats written by the batch run from the given tables."""
    lake, _ = _gold(spark, root)
    return spark.read.parquet(layer_path(lake, "gold", plans.GOLD_TABLE))


def gold_medal_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Gold groups per medal text, from the written gold table."""
    lake, _ = _gold(spark, root)
    return plans.medal_distribution(spark.read.parquet(layer_path(lake, "gold", plans.GOLD_TABLE)))


STAGES = [("bronze_bio", "bronze:athlete_bio"), ("bronze_results", "bronze:athlete_event_results"),
          ("silver_bio", "silver:athlete_bio"), ("silver_results", "silver:athlete_event_results"),
          ("joined", "joined"), ("complete", "complete"), ("gold", "gold")]


def batch_stage_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every stage from bronze to gold, observed while writing."""
    _, report = _gold(spark, root)
    rows = [(stage, report.counts[key]) for stage, key in STAGES]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def silver_duplicates_removed(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after the silver step per table, and the difference."""
    report = _silver(spark, root, work_dir(spark, "silver"))
    rows = [(t, report.counts[f"bronze:{t}"], report.counts[f"silver:{t}"],
             report.duplicates_removed(t)) for t in plans.BATCH_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, duplicates_removed bigint")


def layer_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Column names, types and order of the written silver and gold tables."""
    _, report = _gold(spark, root)
    rows = []
    for layer, table in [("silver", "athlete_bio"), ("silver", "athlete_event_results"),
                         ("gold", plans.GOLD_TABLE)]:
        for pos, (name, dtype) in enumerate(report.schemas[(layer, table)], start=1):
            rows.append((layer, table, pos, name, dtype))
    schema = T.StructType([T.StructField("layer", T.StringType()),
                           T.StructField("table_name", T.StringType()),
                           T.StructField("position", T.IntegerType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


#: Deliveries into which the editions are split.
DELIVERIES = 3


def lake_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages brought up to date delivery by delivery, in the order of the
    editions; rows without an edition come with the first one."""
    lake = work_dir(spark, "refresh")
    bio = spark.read.parquet(write_layer(to_silver(read_table(spark, root, "athlete_bio")),
                                         lake, "silver", "athlete_bio"))
    results = read_table(spark, root, "athlete_event_results")
    ranked = results.select("edition_id").dropna().distinct()
    cuts = ranked.agg(F.percentile("edition_id", [k / DELIVERIES for k in range(1, DELIVERIES)])).first()[0]
    part = F.lit(0)
    for cut in cuts or []:
        part = part + F.coalesce(F.col("edition_id") > cut, F.lit(False)).cast("int")
    for k in range(DELIVERIES):
        gold = deliver(spark, lake, results.where(part == k), bio)
    return gold
