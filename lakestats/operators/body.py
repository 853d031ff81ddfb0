"""Body measures per group: body mass index and the sex-by-medal cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestats.functions import medal_label, strict_number
from lakestats.operators.aggregate import weighted_avg
from lakestats.operators.bio import valid_bio
from lakestats.operators.enrich import pair_counts


def bmi_by_sport_sex(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Mean, least and greatest BMI per (sport, sex) over distinct
    (athlete, bmi) of result-biography pairs."""
    h = strict_number("height").cast("double")
    w = strict_number("weight").cast("double")
    metres = h / 100
    measures = (bio.select("athlete_id", "sex", h.alias("h"), w.alias("w"),
                           (w / (metres * metres)).alias("bmi"))
                .filter(F.col("sex").isNotNull() & (F.col("h") > 0) & (F.col("w") > 0))
                .select("athlete_id", "sex", "bmi").distinct())
    sports = (results.filter(F.col("athlete_id").isNotNull())
              .select("athlete_id", "sport").distinct())
    population = sports.join(measures, "athlete_id").select(
        "sport", "sex", "athlete_id", "bmi").distinct()
    return population.groupBy("sport", "sex").agg(
        F.countDistinct("athlete_id").alias("athletes"),
        F.avg("bmi").alias("avg_bmi"), F.min("bmi").alias("min_bmi"),
        F.max("bmi").alias("max_bmi"))


def avg_stats_cube(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Pair count and average height and weight for every combination of
    sex and medal label, with sub-totals and the grand total."""
    labelled = results.select("athlete_id", medal_label("medal").alias("medal"))
    pairs = pair_counts(labelled, ["medal"], valid_bio(bio), ["sex", "height", "weight"])
    cubed = pairs.cube("sex", "medal").agg(
        F.sum("pairs").alias("n"),
        weighted_avg("height").alias("avg_height"),
        weighted_avg("weight").alias("avg_weight"),
        F.grouping("sex").alias("gs"), F.grouping("medal").alias("gm"))
    return cubed.select("sex", "medal", (F.col("gs") == 1).alias("all_sex"),
                        (F.col("gm") == 1).alias("all_medal"), "n",
                        "avg_height", "avg_weight")
