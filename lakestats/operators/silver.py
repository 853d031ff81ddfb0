"""Silver step: clean every text column, then drop identical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakestats.functions import clean_string_columns


def to_silver(df: DataFrame) -> DataFrame:
    """Cleaned, distinct rows; columns, order and types as the input.

    ``dropDuplicates`` over all columns runs as a hash aggregate with a
    map-side partial step, so repeated rows are removed before the shuffle.
    Rows that become equal only after cleaning are merged too.
    """
    return clean_string_columns(df).dropDuplicates()
