"""JDBC table scans, split into parallel range queries when a numeric
partition column is given (a single connection otherwise)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestats.config import JdbcConfig


def read_jdbc(spark: SparkSession, cfg: JdbcConfig, table: str,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """A table scan; with a numeric partition column and bounds the scan
    is split into ``num_partitions`` parallel range queries. Column lists
    and simple comparisons are pushed into the database's SQL. With
    ``predicates`` (see ``sources.even_scan``) each condition is one query."""
    if predicates:
        options = cfg.options()
        return spark.read.jdbc(options.pop("url"), table, predicates=predicates, properties=options)
    reader = spark.read.format("jdbc").options(**cfg.options()).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
