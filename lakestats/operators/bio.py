"""Biography operators: measure readings, the stream's valid biographies,
retention, repeated ids and conflicting measures, birth text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestats.functions import (birth_date, birth_place, birth_year, circa, clean_text,
                                 lenient_number, strict_number, valid_measure)
from lakestats.schemas import BIO_COLUMNS


def strict_measures(bio: DataFrame) -> DataFrame:
    """Raw height and weight text with their strict readings, every row."""
    return bio.select("athlete_id", "height", "weight",
                      strict_number("height").alias("height_value"),
                      strict_number("weight").alias("weight_value"))


def lenient_measures(bio: DataFrame) -> DataFrame:
    """Raw height and weight text with their lenient readings, every row."""
    return bio.select("athlete_id", "height", "weight",
                      lenient_number("height").alias("height_value"),
                      lenient_number("weight").alias("weight_value"))


def reading_disagreements(bio: DataFrame) -> DataFrame:
    """Height and weight texts that the two halves read differently.

    Per (measure, raw text): the stream's strict reading of the raw text,
    the gold step's lenient reading of the cleaned text (gold reads the
    silver layer), the biography rows carrying the text, and which side
    reads a number ('gold_only', 'stream_only' or 'different' values).
    Texts read alike, both null included, are left out. Rows are counted
    per distinct text first (map-side), so each text is parsed once and a
    text on a third of all rows, such as the empty one, costs one row per
    task in the shuffle.
    """
    pairs = F.array(F.struct(F.lit("height").alias("measure"), F.col("height").alias("text")),
                    F.struct(F.lit("weight").alias("measure"), F.col("weight").alias("text")))
    texts = bio.select(F.explode(pairs).alias("m")).select("m.measure", "m.text")
    counted = texts.groupBy("measure", "text").agg(F.count(F.lit(1)).alias("rows"))
    read = counted.select("measure", "text", strict_number("text").alias("stream_value"),
                          lenient_number(clean_text("text")).alias("gold_value"), "rows")
    side = (F.when(F.col("stream_value").isNull(), F.lit("gold_only"))
            .when(F.col("gold_value").isNull(), F.lit("stream_only"))
            .otherwise(F.lit("different")))
    return (read.filter(~F.col("stream_value").eqNullSafe(F.col("gold_value")))
            .select("measure", "text", "stream_value", "gold_value", side.alias("reading"),
                    "rows"))


def valid_bio(bio: DataFrame) -> DataFrame:
    """The stream's static side: rows whose strict height and weight are
    both positive, measures typed as floats; repeats kept."""
    parsed = bio.select("athlete_id", "name", "sex", "born",
                        strict_number("height").alias("height"),
                        strict_number("weight").alias("weight"),
                        "country", "country_noc")
    return parsed.filter(valid_measure("height") & valid_measure("weight"))


def retention(bio: DataFrame) -> DataFrame:
    """One row: all rows, rows kept by the strict filter, kept percent.

    One pass over the table; the percentage is rounded half up on the exact
    decimal quotient.
    """
    valid = valid_measure(strict_number("height")) & valid_measure(strict_number("weight"))
    counts = bio.agg(F.count(F.lit(1)).alias("rows_total"),
                     F.count_if(valid).alias("rows_valid"))
    pct = F.when(F.col("rows_total") > 0,
                 F.round(F.col("rows_valid").cast("decimal(38,6)") * 100
                         / F.col("rows_total").cast("decimal(38,6)"), 1).cast("double"))
    return counts.select("rows_total", "rows_valid", pct.alias("pct_valid"))


def duplicate_ids(bio: DataFrame) -> DataFrame:
    """Ids with more than one biography row: rows and distinct rows."""
    return (bio.groupBy("athlete_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.struct(*BIO_COLUMNS)).alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def measure_conflicts(bio: DataFrame) -> DataFrame:
    """Ids whose rows give more than one numeric height or weight."""
    parsed = bio.select("athlete_id", strict_number("height").alias("h"),
                        strict_number("weight").alias("w"))
    return (parsed.groupBy("athlete_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("h").alias("heights"),
                 F.countDistinct("w").alias("weights"),
                 F.min("h").alias("min_height"), F.max("h").alias("max_height"),
                 F.min("w").alias("min_weight"), F.max("w").alias("max_weight"))
            .filter((F.col("heights") > 1) | (F.col("weights") > 1))
            .select("athlete_id", "rows", "min_height", "max_height",
                    "min_weight", "max_weight"))


def born_parts(bio: DataFrame) -> DataFrame:
    """Birth date, year, circa flag and place read from the birth text."""
    return bio.select("athlete_id", "born",
                      birth_date("born").alias("birth_date"),
                      birth_year("born").alias("birth_year"),
                      circa("born").alias("circa"),
                      birth_place("born").alias("place"))


def result_ids(results: DataFrame) -> DataFrame:
    """Distinct non-null athlete ids of the results (map-side deduplicated,
    so a very active athlete does not weigh on one task)."""
    return results.select("athlete_id").filter(F.col("athlete_id").isNotNull()).distinct()


def without_results(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Biographies of ids with no result row: row count and the country
    code when all rows agree (null counts as a value)."""
    lonely = bio.join(result_ids(results), "athlete_id", "left_anti")
    return (lonely.groupBy("athlete_id")
            .agg(F.count(F.lit(1)).alias("bio_rows"),
                 F.countDistinct(F.struct("country_noc")).alias("codes"),
                 F.max("country_noc").alias("code"))
            .select("athlete_id", "bio_rows",
                    F.when(F.col("codes") == 1, F.col("code")).alias("country_noc")))
