"""Writing medallion layer tables (Parquet, overwrite)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakestats.sources.layers import layer_path


def write_layer(df: DataFrame, root: str, layer: str, table: str) -> str:
    """Overwrite ``<root>/<layer>/<table>`` with ``df``; returns the path.

    A layer is never written over the path it is read from (each step
    reads the previous layer), which Spark would refuse.
    """
    path = layer_path(root, layer, table)
    df.write.mode("overwrite").parquet(path)
    return path
