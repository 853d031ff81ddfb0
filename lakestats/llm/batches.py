"""Memory of Python workers that read whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Texts in one Arrow batch; a longer text is a batch of its own.
MOST_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's bytes per Arrow batch to ``MOST_BYTES``: a worker holds
    several copies of a batch, as Arrow data, strings and results."""
    spark.conf.set(BYTES, MOST_BYTES)
