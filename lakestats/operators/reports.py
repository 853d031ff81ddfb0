"""Generic report building blocks: counts per group, previews, the sink
audit bundle, and rendering of decoded messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestats.operators import sink_reports


def count_by(df: DataFrame, column: str, n: int | None = None) -> DataFrame:
    """Rows per value of ``column``, most first, ties by value; the first
    ``n`` only when given (a top-k plan: one partial top-k per task)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    ordered = counts.orderBy(F.desc("count"), F.asc(column))
    return ordered.limit(n) if n is not None else ordered


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look (no order implied)."""
    return df.limit(n)


def pretty_json(*cols: str | Column) -> Column:
    """The given columns as indented JSON text, nulls written."""
    return F.to_json(F.struct(*cols), {"pretty": "true", "ignoreNullFields": "false"})


def audit(stats: DataFrame) -> dict[str, DataFrame]:
    """The statistics sink audit: total rows, a sample, top sports, rows per
    medal and the latest rows. When the table is empty only the total is
    returned. One small action decides emptiness."""
    reports = {"total": sink_reports.total_rows(stats)}
    if stats.isEmpty():
        return reports
    reports["sample"] = preview(stats, 5)
    reports["top_sports"] = sink_reports.top_sports(stats, 10)
    reports["medals"] = sink_reports.medal_counts(stats)
    reports["latest"] = sink_reports.latest_rows(stats, 5)
    return reports
