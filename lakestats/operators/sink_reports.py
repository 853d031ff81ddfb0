"""Audit reports of the statistics sink table and its keyed view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestats.functions import key_fits, to_decimal_5_2
from lakestats.schemas import STATS_KEYS


def total_rows(stats: DataFrame) -> DataFrame:
    """One row with the table's row count."""
    return stats.agg(F.count(F.lit(1)).alias("rows"))


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    # The window runs over at most ``n`` rows, after the top-k limit.
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_sports(stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sports with most rows; ties broken by sport."""
    counts = stats.groupBy("sport").agg(F.count(F.lit(1)).alias("count"))
    return _ranked(counts, [F.desc("count"), F.asc("sport")], n).select("rank", "sport", "count")


def medal_counts(stats: DataFrame) -> DataFrame:
    """Rows per medal label, most first, then by label."""
    return (stats.groupBy("medal").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("medal")))


def latest_rows(stats: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently written rows."""
    order = [F.desc("timestamp")] + [F.asc(k) for k in STATS_KEYS]
    return _ranked(stats, order, n).select(
        "rank", *STATS_KEYS, "avg_height", "avg_weight", "timestamp")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value(s).

    ``max_by`` over a struct runs as a partial aggregate, so a key with many
    versions is reduced on the map side before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("row")).select(
        *keys, *[F.col(f"row.{c}").alias(c) for c in others])


def upsert_by_key(stats: DataFrame) -> DataFrame:
    """The sink collapsed to its primary key: latest written row per key."""
    return latest_per_key(stats, STATS_KEYS, ["timestamp"]).select(*stats.columns)


def conform_stats(df: DataFrame) -> DataFrame:
    """Averages cast to DECIMAL(5,2) and a flag for keys wider than the
    sink's columns."""
    return df.select(*STATS_KEYS,
                     to_decimal_5_2("avg_height").alias("avg_height"),
                     to_decimal_5_2("avg_weight").alias("avg_weight"),
                     key_fits().alias("fits"), "timestamp")
