"""Medallion layers: one Parquet folder per table per layer.

``<root>/<layer>/<table>``, for example ``<root>/silver/athlete_bio``.
A missing input is handled by policy: the silver step skips a missing
bronze table with a warning, the gold step fails. Existence is decided by
Spark's own path resolution, so it works on HDFS and object stores alike.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class MissingLayerTable(RuntimeError):
    """A layer table the step cannot run without is absent."""


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def _is_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err) \
        or "Path does not exist" in str(err)


def read_layer(spark: SparkSession, root: str, layer: str, table: str,
               missing: str = "fail") -> DataFrame | None:
    """Read a layer table.

    ``missing="skip"`` returns None with a warning when the table is absent;
    ``missing="fail"`` raises ``MissingLayerTable``.
    """
    path = layer_path(root, layer, table)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        if missing == "skip":
            log.warning("layer table %s/%s is missing at %s; skipped", layer, table, path)
            return None
        raise MissingLayerTable(f"required table {layer}/{table} is missing at {path}") from err
