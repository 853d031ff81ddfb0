"""Medal labels and 'nan' text.

Two views of the medal column exist:

* ``medal_label`` is the stream's grouping label: null, 'nan' and '' become
  'No Medal', everything else is kept exactly (case-sensitive);
* ``medal_kind`` is the medal a row actually carries for medal tables:
  'gold', 'silver', 'bronze' in any case and with surrounding white space
  give Gold, Silver, Bronze; anything else is no medal (null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestats.functions.text import trim_space

NO_MEDAL = "No Medal"
MEDAL_KINDS = ("Gold", "Silver", "Bronze")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def medal_label(c: Column | str) -> Column:
    """The stream's medal label: null, 'nan', '' -> 'No Medal'."""
    m = _col(c)
    return F.when(m.isNull() | m.isin("nan", ""), F.lit(NO_MEDAL)).otherwise(m)


def medal_kind(c: Column | str) -> Column:
    """Gold, Silver or Bronze for a row carrying a medal, else null."""
    key = F.lower(trim_space(_col(c)))
    return (F.when(key == "gold", F.lit("Gold"))
            .when(key == "silver", F.lit("Silver"))
            .when(key == "bronze", F.lit("Bronze")))


def nan_to_null(c: Column | str, data_type=None) -> Column:
    """Null for a value whose text, lower-cased, is exactly 'nan'."""
    v = _col(c)
    return F.when(F.lower(v.cast("string")) == "nan", F.lit(None)).otherwise(v)


def nan_to_null_columns(df: DataFrame) -> DataFrame:
    """``nan_to_null`` on every column in one projection; types are kept."""
    return df.select([nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name)
                      for f in df.schema.fields])
