"""How an athlete's build compares with that of a sport's medalists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestats.functions import medal_kind
from lakestats.operators.bio import valid_bio


def builds(bio: DataFrame) -> DataFrame:
    """Sex, height and weight per athlete: of valid biographies with a sex the one
    with the greatest height, then weight, then sex."""
    best = F.max(F.struct("height", "weight", "sex"))
    return (valid_bio(bio).where("sex is not null").groupBy("athlete_id").agg(best.alias("b"))
            .select("athlete_id", "b.sex", "b.height", "b.weight"))


def _share_below(people: DataFrame, measure: str, name: str) -> DataFrame:
    """The share of other medalists of a sport and sex below each value found there,
    equal ones counting half; for medalists themselves and for others."""
    group = Window.partitionBy("sport", "sex")
    below = F.coalesce(F.sum("medalists").over(group.orderBy(measure).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = people.groupBy("sport", "sex", measure).agg(F.count_if("medalist").alias("medalists"))
    ranked = counted.select("sport", "sex", measure, below.alias("below"), F.col("medalists").alias("equal"),
                            F.sum("medalists").over(group).alias("all"))
    share = lambda self: F.try_divide(F.col("below") + (F.col("equal") - self) / 2, F.col("all") - self)
    return ranked.select("sport", "sex", measure, F.col("all").alias(f"all_{measure}"),
                         share(0).alias(name), share(1).alias(f"{name}_others"))


def build_among_medalists(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Per sport and athlete with a known build: the number of other medalists of the
    same sex, and the shares of them who are shorter and lighter.

    Athletes are compared with counts per distinct height and weight, not with each
    other, so a popular sport costs no more than its athletes."""
    entered = results.where("athlete_id is not null").groupBy("sport", "athlete_id").agg(
        F.coalesce(F.max(medal_kind("medal").isNotNull()), F.lit(False)).alias("medalist"))
    people = entered.join(builds(bio), "athlete_id")
    found = people.join(_share_below(people, "height", "taller_than"), ["sport", "sex", "height"]).join(
        _share_below(people, "weight", "heavier_than"), ["sport", "sex", "weight"])
    mine = lambda name: F.when(F.col("medalist"), F.col(f"{name}_others")).otherwise(F.col(name)).alias(name)
    return found.select("sport", "athlete_id", "sex", "height", "weight",
                        (F.col("all_height") - F.col("medalist").cast("int")).alias("medalists"),
                        mine("taller_than"), mine("heavier_than"))
