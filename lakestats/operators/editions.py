"""Participation per edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestats.functions import trim_space

# A copy marker at the end of an event name: '*', '†' or ' (!)'.
EVENT_MARKER_PATTERN = r"(\*|†| \(!\))\z"


def event_name(c: Column | str) -> Column:
    """Event text trimmed, with one final copy marker removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(trim_space(col), EVENT_MARKER_PATTERN, "")


def edition_participation(results: DataFrame) -> DataFrame:
    """Athletes, countries, sports, events and entries per edition."""
    rows = results.select(
        "edition_id", "edition", "athlete_id", "country_noc", "sport", "result_id",
        event_name("event").alias("event_key"))
    return rows.groupBy("edition_id").agg(
        F.min("edition").alias("edition"),
        F.countDistinct("athlete_id").alias("athletes"),
        F.countDistinct("country_noc").alias("countries"),
        F.countDistinct("sport").alias("sports"),
        F.countDistinct(F.struct("sport", "event_key")).alias("events"),
        F.countDistinct(F.when(F.col("athlete_id").isNotNull(),
                               F.struct("result_id", "athlete_id"))).alias("entries"))
