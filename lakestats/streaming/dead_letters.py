"""Micro-batches that a sink refused, kept until it takes them.

They lie as Parquet below one folder, by sink and micro-batch, so they outlive the
stream. ``recover`` writes them to the sink that refused them, in their order, and
notes each one. The sinks replace what they hold of a micro-batch, so that one
written twice, after a failure in between, still counts once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakestats.session import path_exists

log = logging.getLogger(__name__)

RECOVERED = "sink string, batch_id long"


@dataclass(frozen=True)
class DeadLetters:
    path: str

    def _folder(self, sink: str, batch_id: int) -> str:
        return f"{self.path}/batches/{sink}/{batch_id}"

    def keep(self, sink: str, batch: DataFrame, batch_id: int) -> None:
        """Store a refused micro-batch, then list it."""
        batch.write.mode("overwrite").parquet(self._folder(sink, batch_id))
        self._note("refused", sink, batch_id, batch.sparkSession)

    def _note(self, table: str, sink: str, batch_id: int, spark: SparkSession) -> None:
        spark.createDataFrame([(sink, batch_id)], RECOVERED).coalesce(1).write.mode("append").parquet(
            f"{self.path}/{table}")

    def _noted(self, spark: SparkSession, table: str) -> DataFrame:
        if not path_exists(spark, f"{self.path}/{table}"):
            return spark.createDataFrame([], RECOVERED)
        return spark.read.schema(RECOVERED).parquet(f"{self.path}/{table}").distinct()

    def refused(self, spark: SparkSession) -> DataFrame:
        """(sink, batch_id) of every micro-batch refused so far."""
        return self._noted(spark, "refused")

    def recovered(self, spark: SparkSession) -> DataFrame:
        """Those that were written later."""
        return self._noted(spark, "recovered")

    def recover(self, spark: SparkSession, sinks: dict[str, Callable[[DataFrame, int], None]]) -> int:
        """Write what the given sinks refused and have not taken since; returns the
        number of micro-batches. An error stops it; the rest stays for the next run."""
        waiting = self.refused(spark).subtract(self.recovered(spark)).orderBy("batch_id").collect()
        done = 0
        for sink, batch_id in waiting:
            if sink in sinks:
                sinks[sink](spark.read.parquet(self._folder(sink, batch_id)), batch_id)
                self._note("recovered", sink, batch_id, spark)
                done += 1
        log.info("micro-batches refused: %d, recovered now: %d", len(waiting), done)
        return done
