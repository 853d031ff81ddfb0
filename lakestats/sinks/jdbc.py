"""JDBC appends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakestats.config import JdbcConfig


def append_jdbc(df: DataFrame, cfg: JdbcConfig, table: str) -> None:
    """Append rows to a table, one connection per task."""
    df.write.format("jdbc").options(**cfg.options()).option("dbtable", table) \
        .mode("append").save()


def jdbc_sink(cfg: JdbcConfig, table: str):
    """A micro-batch sink appending to a JDBC table (see
    ``streaming.fan_out``). Appends are not idempotent: a replayed batch
    appends again, so readers collapse by key (``sink_reports.upsert_by_key``)."""
    def write(df: DataFrame, batch_id: int) -> None:
        append_jdbc(df, cfg, table)
    return write
