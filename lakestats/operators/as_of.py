"""Statistics in force when a message was produced.

An as-of join per (sport, medal, sex, country). A group may hold a third of all
messages, so time is cut into hours: one running maximum inside each hour of a
group, and one over the last statistics of its hours, carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestats.functions import medal_label, parse_stream_event
from lakestats.schemas import STATS_KEYS

_FOUND = ["stats_timestamp", "avg_height", "avg_weight"]


def shared_sex(bio: DataFrame) -> DataFrame:
    """Per athlete the sex on which all biography rows agree."""
    return (bio.groupBy("athlete_id").agg(F.min("sex").alias("sex"), F.max("sex").alias("other"))
            .where("sex = other").select("athlete_id", "sex"))


def stats_as_of(messages: DataFrame, stats: DataFrame, bio: DataFrame) -> DataFrame:
    """Every message with the statistics row of its group written last before
    it or at the same time; the greatest averages win a tie, a null is the
    least. Messages without a group, a time or such a row get nulls."""
    position = ["topic", "partition", "offset", "timestamp"]
    keyed = (messages.select(*position, parse_stream_event("value").alias("m"))
             .select(*position, "m.athlete_id", "m.sport", medal_label("m.medal").alias("medal"),
                     "m.country_noc")
             .join(shared_sex(bio), "athlete_id", "left").drop("athlete_id"))
    whole = F.lit(True)
    for key in [*STATS_KEYS, "timestamp"]:
        whole = whole & F.col(key).isNotNull()
    asked = keyed.where(whole).withColumn("asked", F.lit(True))
    # Structs compare field by field with nulls first, as the tie rule wants.
    row = F.struct(F.col("timestamp").alias("stats_timestamp"), "avg_height", "avg_weight")
    written = stats.where(whole).select(*STATS_KEYS, "timestamp", row.alias("row"))
    hour = F.date_trunc("hour", "timestamp")
    both = asked.unionByName(written, allowMissingColumns=True).withColumn("hour", hour)
    hours = Window.partitionBy(*STATS_KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*STATS_KEYS, "hour").agg(F.max("row").alias("last"))
               .select(*STATS_KEYS, "hour", F.max("last").over(hours).alias("carried")))
    inside = Window.partitionBy(*STATS_KEYS, "hour").orderBy("timestamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = (both.withColumn("latest", F.max("row").over(inside)).where("asked")
             .join(carried, [*STATS_KEYS, "hour"], "left")
             .withColumn("found", F.coalesce("latest", "carried")))
    columns = [*position, "sport", "medal", "sex", "country_noc"]
    return found.select(*columns, *(F.col(f"found.{c}").alias(c) for c in _FOUND)).unionByName(
        keyed.where(~whole).select(*columns), allowMissingColumns=True)
