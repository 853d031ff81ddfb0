"""Chances of a medal in the latest edition, learned from earlier ones.

A random forest over the athlete's measures, sex and earlier success. Medals
of the latest edition are never read for a chance. Leaves hold at least half a
percent of the entries, and each chance is mixed with the overall share of
winners, so no chance is zero or one.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestats.functions import lenient_number, medal_kind

FEATURES = ["height", "weight", "female", "earlier_entries", "earlier_wins", "earlier_share"]
#: Weight of the overall share in each chance.
PRIOR = 0.02
#: Heights and weights from here on (cm, kg) are typing errors.
UNREAL = 1000


def entries(results: DataFrame, bio: DataFrame) -> DataFrame:
    """One row per edition, sport and athlete: whether a medal was won, and what
    was known before the edition. -1 stands for an unknown measure."""
    won = (results.where("athlete_id is not null and edition_id is not null")
           .groupBy("edition_id", "sport", "athlete_id")
           .agg(F.coalesce(F.max(medal_kind("medal").isNotNull()), F.lit(False)).alias("won")))
    before = Window.partitionBy("athlete_id").orderBy("edition_id").rangeBetween(Window.unboundedPreceding, -1)
    measure = lambda name: F.avg(F.when(lenient_number(name) < UNREAL, lenient_number(name))).alias(name)
    people = bio.groupBy("athlete_id").agg(
        measure("height"), measure("weight"),
        F.avg((F.col("sex") == "Female").cast("int")).alias("female"))
    known = won.select("*", F.count(F.lit(1)).over(before).alias("earlier_entries"),
                       F.count_if("won").over(before).alias("earlier_wins")).withColumn(
        "earlier_share", F.try_divide("earlier_wins", "earlier_entries"))
    return known.join(people, "athlete_id", "left").fillna(-1.0, FEATURES)


def medal_chances(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Per entry of the latest edition its chance of a medal and the fair odds;
    no rows without an earlier edition."""
    rows = entries(results, bio).checkpoint()
    latest = F.lit(rows.agg(F.max("edition_id")).first()[0])
    earlier, now = rows.where(F.col("edition_id") < latest), rows.where(F.col("edition_id") == latest)
    count, wins = earlier.agg(F.count(F.lit(1)), F.count_if("won")).first()
    if not count:
        now = now.where(F.lit(False))
    share = (wins + 0.5) / (count + 1)
    chance = F.lit(share)
    if 0 < wins < count:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        # Over 0 and 1, the mean of a leaf is its share of winners.
        forest = RandomForestRegressor(
            labelCol="label", numTrees=20, maxDepth=6, maxBins=256, featureSubsetStrategy="all",
            minInstancesPerNode=max(5, count // 200), seed=1)
        model = forest.fit(vectors.transform(earlier.withColumn("label", F.col("won").cast("double"))))
        now = model.transform(vectors.transform(now))
        chance = F.col("prediction") * (1 - PRIOR) + share * PRIOR
    return now.withColumn("chance", chance).select(
        "edition_id", "sport", "athlete_id", "won", "chance", (1 / F.col("chance")).alias("fair_odds"))
