"""Landing biography files, given as their physical lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestats.plans.landing_merge import bio_history, current_bio, merge_history, \
    merge_landing_lines
from lakestats.schemas import BIO_COLUMNS
from lakestats.session import work_dir
from lakestats.sinks.layers import write_layer
from lakestats.sources.landing import (quarantined_records, records_from_lines,
                                       well_formed_records)
from lakestats.sources.tables import read_table

LINES = "bio_landing_lines"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return records_from_lines(read_table(spark, root, LINES))


def landing_bio_records(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed biography records (ten fields), typed, written as the bronze
    biography table."""
    records = well_formed_records(_records(spark, root)).select(*BIO_COLUMNS)
    return spark.read.parquet(write_layer(records, work_dir(spark, "lake"), "bronze", "athlete_bio"))


def landing_bio_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records with the wrong number of fields, with file and first line."""
    return quarantined_records(_records(spark, root))


def bio_landing_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Landing files merged into the current biography table by athlete id;
    a rerun skips the files already merged."""
    path = work_dir(spark, "bio-current")
    lines = read_table(spark, root, LINES)
    merge_landing_lines(spark, lines, path)
    merge_landing_lines(spark, lines, path)
    return current_bio(spark, path)


def bio_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each biography in the landing files, with the records that
    started and ended it; a rerun skips the files already merged."""
    path = work_dir(spark, "bio-history")
    lines = read_table(spark, root, LINES)
    merge_history(spark, lines, path)
    merge_history(spark, lines, path)
    return bio_history(spark, path)
