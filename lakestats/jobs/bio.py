"""Reports over the athlete biographies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestats.operators import bio as ops
from lakestats.operators import quality
from lakestats.sources.tables import read_table

BIO = "athlete_bio"


def _bio(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BIO)


def strict_measure_parse(spark: SparkSession, root: str) -> DataFrame:
    """Strict readings of height and weight, one row per biography row."""
    return ops.strict_measures(_bio(spark, root))


def lenient_measure_parse(spark: SparkSession, root: str) -> DataFrame:
    """Lenient readings of height and weight, one row per biography row."""
    return ops.lenient_measures(_bio(spark, root))


def stream_valid_bio(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment stream's static side: valid biographies."""
    return ops.valid_bio(_bio(spark, root))


def stream_bio_retention(spark: SparkSession, root: str) -> DataFrame:
    """Biographies kept by the strict filter, and the kept percent."""
    return ops.retention(_bio(spark, root))


def bio_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids with more than one biography row."""
    return ops.duplicate_ids(_bio(spark, root))


def bio_measure_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose biography rows disagree on numeric height or weight."""
    return ops.measure_conflicts(_bio(spark, root))


def bio_born_parse(spark: SparkSession, root: str) -> DataFrame:
    """Birth date, year, circa flag and place of every biography row."""
    return ops.born_parts(_bio(spark, root))


def bio_without_results(spark: SparkSession, root: str) -> DataFrame:
    """Biographies of athletes without any result row."""
    return ops.without_results(_bio(spark, root), read_table(spark, root, "athlete_event_results"))


def bio_field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per biography column: nulls, blank text, 'nan' text and unreadable
    measures."""
    return quality.field_completeness(_bio(spark, root))


def measure_reading_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Height and weight texts the stream (strict, raw text) and the gold
    step (lenient, cleaned text) read differently, with the rows carrying
    each text."""
    return ops.reading_disagreements(_bio(spark, root))
