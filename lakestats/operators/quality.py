"""Data-quality reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestats.functions import strict_number, trim_space
from lakestats.operators.editions import event_name
from lakestats.schemas import BIO_COLUMNS

MEASURES = ("height", "weight")


def field_completeness(bio: DataFrame) -> DataFrame:
    """Per biography column: rows, nulls, blank text, 'nan' text (any case)
    and, for height and weight, other text the strict reading rejects.

    One aggregation pass computes every count; the wide row is then turned
    into one row per column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in BIO_COLUMNS:
        text = F.col(c).cast("string")
        blank = trim_space(text) == ""
        nan = F.lower(trim_space(text)) == "nan"
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_if(blank).alias(f"{c}__blanks"),
                 F.count_if(nan).alias(f"{c}__nan")]
        if c in MEASURES:
            aggs.append(F.count_if(text.isNotNull() & ~blank & ~nan
                                   & strict_number(text).isNull()).alias(f"{c}__unreadable"))
    wide = bio.agg(*aggs)
    parts = []
    for c in BIO_COLUMNS:
        unreadable = f"`{c}__unreadable`" if c in MEASURES else "CAST(NULL AS BIGINT)"
        parts.append(f"'{c}', `{c}__nulls`, `{c}__blanks`, `{c}__nan`, {unreadable}")
    stacked = wide.selectExpr(
        "rows", f"stack({len(BIO_COLUMNS)}, {', '.join(parts)}) "
                "AS (column_name, nulls, blanks, nan_texts, unreadable)")
    return stacked.select("column_name", "rows", "nulls", "blanks", "nan_texts", "unreadable")


def event_copy_variants(results: DataFrame) -> DataFrame:
    """Result entries recorded under several event texts that differ only
    by a trailing copy marker ('*', '†', ' (!)') or surrounding space:
    per (edition, result, athlete, event name) with more than one raw event
    text, the texts in ascending order and the row count."""
    keyed = results.select("edition_id", "result_id", "athlete_id", "event",
                           event_name("event").alias("event_name"))
    return (keyed.groupBy("edition_id", "result_id", "athlete_id", "event_name")
            .agg(F.sort_array(F.collect_set("event")).alias("variants"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.size("variants") > 1))
