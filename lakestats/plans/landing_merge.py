"""Incremental merge of landing biography files into a current table.

Records of the landing files (well-formed ones, see
``sources.landing``) are merged into a keyed folder table by athlete id.
Files apply in file-name order and records in line order: each record
carries its (file_name, first_line) as the order, and the current view
keeps the greatest per id, so merging files one by one or all at once
gives the same table. A log of merged file names makes a rerun skip files
already merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestats.operators.sink_reports import latest_per_key
from lakestats.schemas import BIO_COLUMNS
from lakestats.session import path_exists
from lakestats.sinks.keyed import KeyedTable
from lakestats.sources.landing import records_from_lines, well_formed_records


def bio_table(path: str) -> KeyedTable:
    return KeyedTable(f"{path}/current", ("athlete_id",), ("file_name", "first_line"))


def merged_files(spark: SparkSession, path: str) -> DataFrame | None:
    files = f"{path}/merged_files"
    return spark.read.parquet(files) if path_exists(spark, files) else None


def _merge_new_files(spark: SparkSession, lines: DataFrame, path: str, table: KeyedTable,
                     reduce: Callable[[DataFrame], DataFrame]) -> int:
    """Merge the records of files not merged before; returns the number of files. A
    merge that failed before they were logged is done again under the same version."""
    done = merged_files(spark, path)
    version = 0
    if done is not None:
        version = done.agg(F.max("version")).first()[0] + 1
        lines = lines.join(done.select("file_name"), "file_name", "left_anti")
    files = lines.select("file_name").distinct().checkpoint()
    new_files = files.count()
    if new_files == 0:
        return 0
    table.merge(reduce(well_formed_records(records_from_lines(lines))), version)
    files.withColumn("version", F.lit(version)).write.mode("append").parquet(
        f"{path}/merged_files")
    return new_files


def merge_landing_lines(spark: SparkSession, lines: DataFrame, path: str) -> int:
    """Merge new files into the current table, reduced to one row per id first."""
    return _merge_new_files(spark, lines, path, bio_table(path), lambda records: latest_per_key(
        records, ["athlete_id"], ["file_name", "first_line"]))


def current_bio(spark: SparkSession, path: str) -> DataFrame | None:
    """The merged table: one row per athlete id, all ten columns; None before any merge."""
    current = bio_table(path).current(spark)
    return None if current is None else current.select(*BIO_COLUMNS)


def record_table(path: str) -> KeyedTable:
    return KeyedTable(f"{path}/records", ("file_name", "first_line"))


def merge_history(spark: SparkSession, lines: DataFrame, path: str) -> int:
    """Merge new files into the history, which keeps every record by position, so
    that files may come in any order."""
    return _merge_new_files(spark, lines, path, record_table(path), lambda records: records)


def bio_history(spark: SparkSession, path: str) -> DataFrame:
    """The versions of each biography: a record that differs from the one before
    it starts a new version, which ends where the next one starts."""
    w = Window.partitionBy("athlete_id").orderBy("file_name", "first_line")
    values = F.struct(*BIO_COLUMNS[1:])
    starts = (record_table(path).current(spark)
              .select("*", F.row_number().over(w).alias("n"), F.lag(values).over(w).alias("before"))
              .where((F.col("n") == 1) | ~values.eqNullSafe(F.col("before"))))
    return starts.select(
        "athlete_id", F.row_number().over(w).alias("version"), *BIO_COLUMNS[1:],
        F.col("file_name").alias("from_file"), F.col("first_line").alias("from_line"),
        F.lead("file_name").over(w).alias("to_file"), F.lead("first_line").over(w).alias("to_line"))
