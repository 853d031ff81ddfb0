"""Refresh of silver results and gold averages by deliveries of whole editions.

Silver results are partitioned by edition, and a delivery replaces the
partitions of its editions. Of every edition the sums of its gold groups are
kept; gold adds them up. A delivery so costs its own rows and one pass over the
sums, however long the history is.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestats.operators.aggregate import complete_rows, gold_pairs
from lakestats.operators.silver import to_silver
from lakestats.plans.batch import GOLD_TABLE, report_medals
from lakestats.schemas import STATS_KEYS
from lakestats.sinks.keyed import KeyedTable
from lakestats.sinks.layers import write_layer
from lakestats.sources.layers import layer_path

log = logging.getLogger(__name__)

RESULTS = "athlete_event_results"


def edition_sums(path: str) -> KeyedTable:
    return KeyedTable(path, ("edition_id", *STATS_KEYS))


def deliver(spark: SparkSession, lake_root: str, delivery: DataFrame, silver_bio: DataFrame) -> DataFrame:
    """Take in all result rows of one or more editions and return the gold table.

    An edition delivered before is replaced: its former groups count as empty
    unless they come again. A failed delivery may simply be repeated.
    """
    path = layer_path(lake_root, "silver", RESULTS)
    (to_silver(delivery).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("edition_id").parquet(path))
    editions = delivery.select(F.col("edition_id").alias("delivered")).distinct()
    delivered = lambda rows: rows.join(editions, rows["edition_id"].eqNullSafe(F.col("delivered")), "left_semi")
    silver = delivered(spark.read.schema(delivery.schema).parquet(path))

    pairs = complete_rows(gold_pairs(silver, silver_bio, by=["edition_id"]), ["weight", "height", *STATS_KEYS])
    total = lambda c: F.sum(F.col(c).cast("double") * F.col("pairs")).alias(c)
    sums = pairs.groupBy("edition_id", *STATS_KEYS).agg(
        total("weight"), total("height"), F.sum("pairs").cast("bigint").alias("n"))
    table = edition_sums(layer_path(lake_root, "gold", "edition_sums"))
    former = table.current(spark)
    if former is not None:
        empty = delivered(former).select("edition_id", *STATS_KEYS, *(
            F.lit(0).cast(t).alias(c) for c, t in (("weight", "double"), ("height", "double"), ("n", "bigint"))))
        sums = sums.unionByName(empty).groupBy("edition_id", *STATS_KEYS).agg(
            *(F.sum(c).alias(c) for c in ("weight", "height", "n")))
    table.merge(sums.withColumn("delivered_at", F.current_timestamp()), time.time_ns())

    gold = (table.current(spark).groupBy(*STATS_KEYS).agg(
        (F.sum("weight") / F.nullif(F.sum("n"), F.lit(0))).alias("avg_weight"),
        (F.sum("height") / F.nullif(F.sum("n"), F.lit(0))).alias("avg_height"),
        F.sum("n").alias("n"), F.max(F.when(F.col("n") > 0, F.col("edition_id"))).alias("last_edition_id"),
        F.max("delivered_at").alias("timestamp")).where("n > 0"))
    gold = spark.read.parquet(write_layer(gold, lake_root, "gold", GOLD_TABLE))
    for _ in report_medals(gold):
        pass
    return gold
