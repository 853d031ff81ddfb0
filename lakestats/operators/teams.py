"""Team results: sizes, teammate pairs and teammate networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestats.operators import skew
from lakestats.operators.components import connected_components

def _team_rows(results: DataFrame) -> DataFrame:
    return results.filter(F.col("is_team_sport"))


def team_result_sizes(results: DataFrame) -> DataFrame:
    """Per team result: distinct members, rows without id, rows, editions."""
    return _team_rows(results).groupBy("result_id").agg(
        F.countDistinct("athlete_id").alias("members"),
        F.count_if(F.col("athlete_id").isNull()).alias("unknown_members"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("edition_id").alias("editions"))


def team_members(results: DataFrame) -> DataFrame:
    """Distinct (result_id, athlete_id) of team rows with a known athlete."""
    return (_team_rows(results).filter(F.col("athlete_id").isNotNull())
            .select("result_id", "athlete_id").distinct())


def teammate_pairs(results: DataFrame, salts: int = skew.DEFAULT_SALTS) -> DataFrame:
    """Unordered athlete pairs sharing team results, with the count of
    shared results and the first edition among them.

    The self-join emits each pair once per shared result (a < b), which is
    exactly the size of the answer before counting. Members of very large
    team results (``skew.hot_keys``) are salted on one side and copied per
    salt on the other, so such a result is paired by many tasks.
    """
    team = _team_rows(results).filter(F.col("athlete_id").isNotNull())
    members = team.select("result_id", "athlete_id").distinct()
    first_edition = team.groupBy("result_id").agg(F.min("edition_id").alias("edition_id"))
    hot = skew.hot_keys(members, "result_id")
    a = skew.salt_rows(members.select("result_id", F.col("athlete_id").alias("athlete_a")),
                       "result_id", hot, salts, by=["athlete_a"])
    b = skew.replicate_hot(members.select("result_id", F.col("athlete_id").alias("athlete_b")),
                           "result_id", hot, salts)
    pairs = (a.join(b, ["result_id", skew.SALT])
             .filter(F.col("athlete_a") < F.col("athlete_b")).drop(skew.SALT))
    return (pairs.join(first_edition, "result_id")
            .groupBy("athlete_a", "athlete_b")
            .agg(F.count(F.lit(1)).alias("shared"),
                 F.min("edition_id").alias("first_edition_id")))


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected components of athletes linked by shared team results, named
    by their smallest athlete id.

    Every member of a team result is linked to its smallest one, so a very
    large team costs its member count, not its square. The number of rounds
    grows with the logarithm of the longest chain of teams.
    """
    members = team_members(results)
    hubs = members.groupBy("result_id").agg(F.min("athlete_id").alias("hub"))
    components = connected_components(
        members.join(hubs, "result_id").filter("athlete_id <> hub").select("athlete_id", "hub"))
    labels = (members.select("athlete_id").distinct()
              .join(components.withColumnRenamed("node", "athlete_id"), "athlete_id", "left")
              .select("athlete_id", F.coalesce("component", "athlete_id").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("athlete_id", "component", "size")
