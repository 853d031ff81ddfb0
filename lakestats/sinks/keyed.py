"""Keyed folder tables: merge (upsert) by key without a table format.

Each merge writes the incoming rows as one Parquet partition, named by its
writer (a stream's checkpoint, say) and version (the micro-batch). Writing it
again replaces it, so replayed micro-batches and rerun merges are idempotent,
and a stream with a new checkpoint never touches the rows of an older one. The
current table is the latest row per key: by the table's order columns, then by
the time of the merge.

Only the changed rows are written per merge. ``compact`` writes the current
rows as a new generation; readers and later merges use the newest generation
only, so reads stop growing with the number of merges, and a merge reads nothing
but the list of compactions. Former generations stay on disk for the store's
retention rules to remove.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestats.operators.sink_reports import latest_per_key
from lakestats.session import path_exists

GENERATION, WRITER, VERSION, MERGED_AT = "generation", "writer", "version", "merged_at"


#: List of the finished compactions; Spark passes over the name when it reads the table.
COMPACTIONS = "_compactions"


def _read_if_there(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return (spark.read.option("basePath", base) if base else spark.read).parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):  # a folder without files
            return None
        raise


@dataclass(frozen=True)
class KeyedTable:
    """A folder table keyed by ``keys``; the row with the greatest
    ``order`` values wins, then the one merged last."""

    path: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()

    def _newest(self, spark: SparkSession) -> int:
        """The generation that the last compaction finished."""
        done = _read_if_there(spark, f"{self.path}/{COMPACTIONS}")
        return 0 if done is None else done.agg(F.max(GENERATION)).first()[0]

    def _write(self, rows: DataFrame, generation: int, writer: str, version: int) -> None:
        (rows.withColumn(MERGED_AT, F.lit(time.time_ns()))
         .withColumn(GENERATION, F.lit(generation)).withColumn(WRITER, F.lit(f"by-{writer}"))
         .withColumn(VERSION, F.lit(version).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(GENERATION, WRITER, VERSION).parquet(self.path))

    def merge(self, rows: DataFrame, version: int, writer: str = "merge") -> None:
        """Write ``rows`` as ``version`` of ``writer`` (replacing an earlier write of it)."""
        self._write(rows, self._newest(rows.sparkSession), writer, version)

    def log(self, spark: SparkSession) -> DataFrame | None:
        """All rows written since the last compaction, with writer, version and
        time of the merge, or None before any merge."""
        rows = _read_if_there(spark, f"{self.path}/{GENERATION}={self._newest(spark)}", self.path)
        return None if rows is None else rows.drop(GENERATION)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The latest row per key."""
        log = self.log(spark)
        if log is None:
            return None
        latest = latest_per_key(log, list(self.keys), [*self.order, MERGED_AT, VERSION])
        return latest.drop(MERGED_AT, WRITER, VERSION)

    def compact(self, spark: SparkSession) -> None:
        """Start a new generation with the current rows. Run it while no merge
        is under way: a merge into the former generation would be lost."""
        current = self.current(spark)
        if current is not None:
            newest = self._newest(spark) + 1
            self._write(current, newest, "compaction", 0)
            spark.createDataFrame([(newest,)], f"{GENERATION} int").write.mode("append").parquet(
                f"{self.path}/{COMPACTIONS}")
