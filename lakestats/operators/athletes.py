"""Per-athlete views of the results and cross-checks against biographies.

Results are reduced to per-athlete keys (distinct editions, codes, names)
before any join or window, so the most active athlete never weighs more
than a few rows downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestats.functions import birth_year, edition_year, medal_kind, name_key
from lakestats.functions.labels import MEDAL_KINDS


def _with_id(results: DataFrame) -> DataFrame:
    return results.filter(F.col("athlete_id").isNotNull())


def career_summary(results: DataFrame) -> DataFrame:
    """Entries, editions, sports, first and last edition and medals.

    Each row gives one key per distinct count; keys combine before the shuffle, so an
    athlete weighs as much as the different results, not as the rows."""
    kind = medal_kind("medal")
    key = lambda name, value, won: F.struct(
        F.lit(name).alias("of"), value.cast("string").alias("value"), won.alias("kind"))
    keys = F.array(key("result", F.col("result_id"), kind), key("sport", F.col("sport"), F.lit(None).cast("string")),
                   key("edition", F.col("edition_id"), F.lit(None).cast("string")))
    distinct = (_with_id(results).select("athlete_id", F.explode(keys).alias("key"))
                .groupBy("athlete_id", "key.of", "key.value")
                .agg(*(F.max(F.col("key.kind") == medal).alias(medal) for medal in MEDAL_KINDS)))
    is_a = lambda name: (F.col("of") == name) & F.col("value").isNotNull()
    edition = F.when(is_a("edition"), F.col("value").cast("bigint"))
    return distinct.groupBy("athlete_id").agg(
        F.count_if(is_a("result")).alias("entries"), F.count_if(is_a("edition")).alias("editions"),
        F.count_if(is_a("sport")).alias("sports"), F.min(edition).alias("first_edition_id"),
        F.max(edition).alias("last_edition_id"),
        *(F.count_if(is_a("result") & F.col(medal)).alias(medal.lower()) for medal in MEDAL_KINDS))


def edition_history(results: DataFrame) -> DataFrame:
    """Per athlete and edition: position among the athlete's editions,
    medals won, and the previous edition with its medals."""
    rows = _with_id(results).withColumn("kind", medal_kind("medal"))
    per_edition = rows.groupBy("athlete_id", "edition_id").agg(
        F.countDistinct(F.when(F.col("kind").isNotNull(),
                               F.struct("result_id", "kind"))).alias("medals"))
    w = Window.partitionBy("athlete_id").orderBy("edition_id")
    return per_edition.select(
        "athlete_id", "edition_id",
        F.row_number().over(w).cast("int").alias("n"),
        "medals",
        F.lag("edition_id").over(w).alias("prev_edition_id"),
        F.lag("medals").over(w).alias("prev_medals"))


def country_switchers(results: DataFrame) -> DataFrame:
    """Athletes with results for at least two country codes."""
    rows = _with_id(results).filter(F.col("country_noc").isNotNull())
    return (rows.groupBy("athlete_id")
            .agg(F.sort_array(F.collect_set("country_noc")).alias("countries"),
                 F.min("edition_id").alias("first_edition_id"),
                 F.max("edition_id").alias("last_edition_id"))
            .withColumn("n", F.size("countries").cast("int"))
            .filter(F.col("n") >= 2)
            .select("athlete_id", "countries", "n", "first_edition_id", "last_edition_id"))


def age_at_edition(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Age at each edition from the birth year and the edition year."""
    births = (bio.select("athlete_id", birth_year("born").alias("by"))
              .groupBy("athlete_id").agg(F.min("by").alias("birth_year"))
              .filter(F.col("birth_year").isNotNull()))
    editions = (_with_id(results)
                .groupBy("athlete_id", "edition_id")
                .agg(F.min(edition_year("edition")).alias("edition_year")))
    return editions.join(births, "athlete_id").select(
        "athlete_id", "edition_id", F.col("birth_year").cast("int").alias("birth_year"),
        F.col("edition_year").cast("int").alias("edition_year"),
        (F.col("edition_year") - F.col("birth_year")).cast("int").alias("age"))


def name_mismatch(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Result names that match none of the biography names of the id once
    Unicode form, spacing and case are normalised."""
    printed = (_with_id(results).select("athlete_id", "athlete").distinct()
               .withColumn("key", name_key("athlete")))
    bio_names = bio.select("athlete_id", "name").distinct()
    bio_keys = (bio_names.filter(F.col("name").isNotNull())
                .withColumn("key", name_key("name")).select("athlete_id", "key").distinct())
    with_bio = bio.select("athlete_id").distinct()
    unmatched = (printed.join(with_bio, "athlete_id", "left_semi")
                 .join(bio_keys, ["athlete_id", "key"], "left_anti"))
    lists = bio_names.groupBy("athlete_id").agg(
        F.sort_array(F.collect_set("name")).alias("bio_names"))
    return unmatched.join(lists, "athlete_id").select("athlete_id", "athlete", "bio_names")


def country_code_mismatch(results: DataFrame, bio: DataFrame) -> DataFrame:
    """(athlete, result code) pairs whose code is none of the athlete's
    biography codes; rows and distinct editions of those results."""
    pairs = (_with_id(results).filter(F.col("country_noc").isNotNull())
             .groupBy("athlete_id", "country_noc")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.countDistinct("edition_id").alias("editions")))
    ids = bio.select("athlete_id").distinct()
    codes = bio.select("athlete_id", "country_noc").filter(
        F.col("country_noc").isNotNull()).distinct()
    return (pairs.join(ids, "athlete_id", "left_semi")
            .join(codes, ["athlete_id", "country_noc"], "left_anti")
            .select("athlete_id", "country_noc", "rows", "editions"))


def orphan_results(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Per sport, result rows whose athlete has no biography."""
    per_athlete = results.groupBy("sport", "athlete_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = bio.select("athlete_id").distinct()
    orphans = per_athlete.join(ids, "athlete_id", "left_anti")
    return orphans.groupBy("sport").agg(
        F.sum("rows").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("athlete_id").isNull(), F.col("rows"))),
                   F.lit(0)).alias("null_id_rows"),
        F.count("athlete_id").alias("orphan_athletes"))
