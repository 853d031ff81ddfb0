"""Missing athlete ids of result rows, found again by name and country."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Composed characters, single spaces, no case; null for blank names."""
    return names.map(lambda n: None if n is None else " ".join(
        unicodedata.normalize("NFC", n).split()).casefold() or None)


def known_ids(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Per name and country code the number of athlete ids seen with them, and
    the least of these. Distinct triples are taken before names are rewritten."""
    seen = (bio.select(F.col("name").alias("athlete"), "country_noc", "athlete_id")
            .unionByName(results.select("athlete", "country_noc", "athlete_id"))
            .dropna().distinct())
    return (seen.select(plain_name("athlete").alias("plain"), "country_noc", "athlete_id").distinct()
            .where("plain is not null").groupBy("plain", "country_noc")
            .agg(F.min("athlete_id").alias("known_id"), F.count(F.lit(1)).alias("ids")))


def with_recovered_ids(results: DataFrame, bio: DataFrame) -> DataFrame:
    """All result rows; a missing id is filled in if exactly one is known for
    the name and country. Only rows without an id take part in the join."""
    given = results.where("athlete_id is not null").select(
        "*", F.lit(False).alias("recovered"), F.lit(None).cast("bigint").alias("candidates"))
    missing = results.where("athlete_id is null").withColumn("plain", plain_name("athlete"))
    one = F.coalesce(F.col("ids") == 1, F.lit(False))
    filled = missing.join(known_ids(results, bio), ["plain", "country_noc"], "left").select(
        *(F.when(one, F.col("known_id")).alias(c) if c == "athlete_id" else F.col(c)
          for c in results.columns),
        one.alias("recovered"), F.coalesce("ids", F.lit(0)).cast("bigint").alias("candidates"))
    return given.unionByName(filled)
