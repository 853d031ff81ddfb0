"""Medal tables, rankings and medal consistency checks over the results.

A medal is one distinct (edition, country, result, medal kind): repeated
rows, team members and copies of a row that differ only in the event text
count once. Medal kinds come from ``medal_kind`` (Gold, Silver, Bronze;
anything else is no medal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestats.functions import medal_kind, place


def _kind_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(F.col("kind") == "Gold").alias("gold"),
        F.count_if(F.col("kind") == "Silver").alias("silver"),
        F.count_if(F.col("kind") == "Bronze").alias("bronze"))


def distinct_medals(results: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (edition_id, country_noc, result_id, kind[, extra]) of rows
    with a country and a medal."""
    return (results.select("edition_id", "country_noc", "result_id", *extra,
                           medal_kind("medal").alias("kind"))
            .filter(F.col("country_noc").isNotNull() & F.col("kind").isNotNull())
            .distinct())


def medal_table(medals: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total per (edition_id, country_noc) from
    distinct medals."""
    return (_kind_counts(medals, ["edition_id", "country_noc"])
            .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")))


def medal_table_by_country(results: DataFrame) -> DataFrame:
    return medal_table(distinct_medals(results))


def country_rank(table: DataFrame) -> DataFrame:
    """Rank countries within each edition by gold, silver, bronze
    (ties share a rank, the next rank is skipped). One window per edition;
    an edition holds at most a few hundred countries."""
    w = Window.partitionBy("edition_id").orderBy(
        F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return table.select("edition_id", "country_noc", "gold", "silver", "bronze",
                        F.rank().over(w).cast("int").alias("rank"))


def medal_counts_rollup(results: DataFrame) -> DataFrame:
    """Distinct medals per (country, sport), per country and in total."""
    medals = (results.select("edition_id", "country_noc", "sport", "result_id",
                             medal_kind("medal").alias("kind"))
              .filter(F.col("country_noc").isNotNull() & F.col("kind").isNotNull())
              .distinct())
    rolled = medals.rollup("country_noc", "sport").agg(
        F.count(F.lit(1)).alias("medals"),
        F.grouping_id().alias("gid"))
    level = (F.lit(2) - F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2))
    return rolled.select(level.cast("int").alias("level"), "country_noc", "sport", "medals")


def top_medalists(results: DataFrame, top: int = 3) -> DataFrame:
    """Per sport, athletes whose rank by distinct medals is within ``top``
    (rank = 1 + athletes with strictly more medals; ties kept).

    The rank is computed on the per-sport histogram of medal counts (one
    row per distinct count), not with a window over all athletes of a
    sport, so a large sport never lands in one task.
    """
    medals = (results.select("sport", "athlete_id", "result_id",
                             medal_kind("medal").alias("kind"))
              .filter(F.col("athlete_id").isNotNull() & F.col("kind").isNotNull())
              .distinct())
    per_athlete = medals.groupBy("sport", "athlete_id").agg(
        F.count(F.lit(1)).alias("medals"),
        F.count_if(F.col("kind") == "Gold").alias("gold"))
    hist = per_athlete.groupBy("sport", "medals").agg(F.count(F.lit(1)).alias("athletes"))
    ahead = Window.partitionBy("sport").orderBy(F.desc("medals")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = (hist.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("athletes").over(ahead), F.lit(0)))
                             .cast("int"))
             .filter(F.col("rank") <= top).select("sport", "medals", "rank"))
    return per_athlete.join(ranks, ["sport", "medals"]).select(
        "sport", "athlete_id", "medals", "gold", "rank")


def medal_position_conflicts(results: DataFrame) -> DataFrame:
    """Distinct result rows whose medal disagrees with the place."""
    rows = results.distinct().select("result_id", "athlete_id", "pos", "medal",
                                     place("pos").alias("place"),
                                     medal_kind("medal").alias("kind"))
    expected = (F.when(F.col("place") == 1, "Gold").when(F.col("place") == 2, "Silver")
                .when(F.col("place") == 3, "Bronze"))
    medal_place = (F.when(F.col("kind") == "Gold", 1).when(F.col("kind") == "Silver", 2)
                   .when(F.col("kind") == "Bronze", 3))
    podium_wrong = F.col("place").isin(1, 2, 3) & ~F.coalesce(F.col("kind") == expected, F.lit(False))
    medal_wrong = (F.col("kind").isNotNull() & F.col("place").isNotNull()
                   & (F.col("place") != medal_place))
    return rows.filter(podium_wrong | medal_wrong).select(
        "result_id", "athlete_id", "pos", "medal", "place")


def team_medal_conflicts(results: DataFrame) -> DataFrame:
    """Team results whose rows carry more than one medal label."""
    team = results.filter(F.col("is_team_sport")).select(
        "result_id", F.coalesce(medal_kind("medal"), F.lit("none")).alias("label"))
    return (team.groupBy("result_id")
            .agg(F.sort_array(F.collect_set("label")).alias("labels"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.size("labels") >= 2))
