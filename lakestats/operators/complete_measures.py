"""A height and a weight for every athlete, read or else estimated.

Estimates come from a linear model per measure over the athletes who have it: on sex,
the sports entered and the other measure. They stay within what was read.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestats.functions.measures import HEIGHT_UNITS, WEIGHT_UNITS, read_measure

log = logging.getLogger(__name__)

#: Labels (sexes and sports) that a model knows at most, the most frequent ones.
LABELS = 1000
#: Keeps labels of few athletes near the mean.
RIDGE = 0.01


def known_measures(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Per athlete the means of the different heights and weights read, and labels for
    sex and sports."""
    def mean(name: str, units: dict[str, str]) -> Column:
        # Two spellings of one value are one value.
        value = read_measure(F.col(name), units)
        return F.try_divide(F.sum_distinct(value).cast("double"), F.count_distinct(value)).alias(name)

    sexes = F.collect_set(F.concat(F.lit("sex "), F.col("sex")))
    people = bio.groupBy("athlete_id").agg(mean("height", HEIGHT_UNITS), mean("weight", WEIGHT_UNITS), sexes.alias("sexes"))
    entered = results.select("athlete_id", "sport").dropna().distinct().groupBy("athlete_id").agg(
        F.collect_set(F.concat(F.lit("sport "), F.col("sport"))).alias("sports"))
    labels = F.concat(F.array(F.lit("athlete")), "sexes", F.coalesce("sports", F.array().cast("array<string>")))
    return people.join(entered, "athlete_id", "left").select("athlete_id", "height", "weight", labels.alias("labels"))


def _estimate(people: DataFrame, measure: str, other: str) -> DataFrame:
    """``people`` with an estimate of ``measure`` for everyone, null if nobody has it."""
    found = people.agg(F.count(measure), F.avg(measure), F.min(measure), F.max(measure), F.avg(other)).first()
    count, mean, least, most, usual = found
    name = f"{measure}_estimate"
    if not count or least == most:
        return people.withColumn(name, F.lit(mean).cast("double"))
    features = people.withColumns({"known": F.col(other).isNotNull().cast("double"),
                                   "other": F.coalesce(other, F.lit(usual), F.lit(0.0))})
    model = Pipeline(stages=[
        CountVectorizer(inputCol="labels", outputCol="label_vector", vocabSize=LABELS, binary=True),
        VectorAssembler(inputCols=["known", "other", "label_vector"], outputCol="features"),
        LinearRegression(labelCol=measure, predictionCol=name, regParam=RIDGE, solver="normal"),
    ]).fit(features.where(F.col(measure).isNotNull()))
    within = F.greatest(F.lit(least), F.least(F.lit(most), F.col(name)))
    return model.transform(features).select(*people.columns, within.alias(name))


def complete_measures(bio: DataFrame, results: DataFrame) -> DataFrame:
    """One row per athlete: height and weight, and whether each was read."""
    people = known_measures(bio, results).checkpoint()
    for measure, other in (("height", "weight"), ("weight", "height")):
        people = _estimate(people, measure, other)
    value: Column = lambda name: F.coalesce(name, f"{name}_estimate").alias(name)
    read: Column = lambda name: F.col(name).isNotNull().alias(f"{name}_read")
    for name in ("height", "weight"):
        known, unknown = people.agg(F.count(name), F.count_if(F.col(name).isNull())).first()
        log.info("%ss read: %d, estimated: %d", name, known, unknown)
    return people.select("athlete_id", value("height"), value("weight"), read("height"), read("weight"))
