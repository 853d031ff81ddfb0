"""Average height and weight per group, in batch and stream semantics.

Batch (gold) semantics: cleaned silver tables, lenient numbers, only
complete rows, no medal relabelling, weight before height.
Stream semantics: strict numbers, positive measures, medal label
('No Medal' for null, 'nan', ''), null groups kept, height before weight.

Averages are means of 32-bit values accumulated in double. The group
statistics are computed from pre-aggregated pairs (see
``enrich.pair_counts``): the sum over pairs of a value is the sum over
collapsed rows of ``pairs * value``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestats.functions import lenient_number, medal_label
from lakestats.operators.bio import valid_bio
from lakestats.operators.enrich import pair_counts
from lakestats.schemas import STATS_KEYS


def stamp(df: DataFrame, name: str = "timestamp") -> DataFrame:
    """Add the processing time, one value per query or micro-batch."""
    return df.withColumn(name, F.current_timestamp())


def weighted_avg(value: Column | str, weight: Column | str = "pairs") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.sum(w * v.cast("double")) / F.sum(F.when(v.isNotNull(), w))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where all the given columns are non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


#: Biography columns that every gold row averages.
GOLD_MEASURES = ("weight", "height")


def lenient_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """The named columns read leniently as numbers; those that ``df`` lacks are
    passed over."""
    return df.withColumns({c: lenient_number(c) for c in names if c in df.columns})


def present_measures(bio: DataFrame, measures: Iterable[str]) -> list[str]:
    """Those of the measures that the biographies have; an error if one is missing
    that the gold table can't do without."""
    missing = [c for c in GOLD_MEASURES if c not in bio.columns]
    if missing:
        raise ValueError(f"the biographies have no column {' and no column '.join(missing)}")
    return [c for c in measures if c in bio.columns]


def gold_pairs(silver_results: DataFrame, silver_bio: DataFrame, by: list[str] | None = None,
               measures: Iterable[str] = GOLD_MEASURES) -> DataFrame:
    """Collapsed pairs of the gold step: results keys, biography sex and
    lenient measures, ``pairs`` = matching result rows. ``by`` names further
    columns of the results to keep apart."""
    present = present_measures(silver_bio, measures)
    bio = lenient_columns(silver_bio.select("athlete_id", "sex", *present), present)
    return pair_counts(silver_results, [*(by or []), "sport", "medal", "country_noc"], bio,
                       ["sex", *present])


def gold_avg_stats(silver_results: DataFrame, silver_bio: DataFrame) -> DataFrame:
    """Gold ``avg_stats``: average weight and height per sport, medal, sex
    and country over complete pairs, stamped with the processing time."""
    pairs = complete_rows(gold_pairs(silver_results, silver_bio),
                          ["weight", "height", "sport", "medal", "sex", "country_noc"])
    agg = pairs.groupBy(*STATS_KEYS).agg(weighted_avg("weight").alias("avg_weight"),
                                         weighted_avg("height").alias("avg_height"))
    return stamp(agg)


def stream_pairs(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Collapsed pairs in stream semantics: medal label, valid biographies."""
    labelled = results.select("athlete_id", "sport", medal_label("medal").alias("medal"),
                              "country_noc")
    return pair_counts(labelled, ["sport", "medal", "country_noc"], valid_bio(bio),
                       ["sex", "height", "weight"])


def stream_semantics_avg(results: DataFrame, bio: DataFrame) -> DataFrame:
    """The enrichment stream's statistics over a finite set of results:
    average height and weight per sport, medal label, sex and country."""
    agg = (stream_pairs(results, bio).groupBy(*STATS_KEYS)
           .agg(weighted_avg("height").alias("avg_height"),
                weighted_avg("weight").alias("avg_weight")))
    return agg


def semantics_divergence(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Batch and stream averages of the same group side by side.

    ``batch`` and ``stream`` hold ``avg_height`` and ``avg_weight`` per
    sport, medal, sex and country. Groups are matched on exact key text,
    null keys matching null keys (the stream keeps null groups); a group
    found on one side only has nulls for the other. ``*_diff`` is stream
    minus batch. Both sides hold one row per group, so the join is
    bounded by the number of groups, not by the rows averaged.
    """
    b = batch.select(*[F.col(k).alias(f"b_{k}") for k in STATS_KEYS],
                     F.col("avg_height").alias("batch_avg_height"),
                     F.col("avg_weight").alias("batch_avg_weight"), F.lit(True).alias("_in_b"))
    s = stream.select(*[F.col(k).alias(f"s_{k}") for k in STATS_KEYS],
                      F.col("avg_height").alias("stream_avg_height"),
                      F.col("avg_weight").alias("stream_avg_weight"), F.lit(True).alias("_in_s"))
    cond = None
    for k in STATS_KEYS:
        c = F.col(f"b_{k}").eqNullSafe(F.col(f"s_{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(s, cond, "full_outer")
    presence = (F.when(F.col("_in_b") & F.col("_in_s"), F.lit("both"))
                .when(F.col("_in_b"), F.lit("batch_only")).otherwise(F.lit("stream_only")))
    return joined.select(
        *[F.when(F.col("_in_b"), F.col(f"b_{k}")).otherwise(F.col(f"s_{k}")).alias(k)
          for k in STATS_KEYS],
        "batch_avg_height", "stream_avg_height",
        (F.col("stream_avg_height") - F.col("batch_avg_height")).alias("height_diff"),
        "batch_avg_weight", "stream_avg_weight",
        (F.col("stream_avg_weight") - F.col("batch_avg_weight")).alias("weight_diff"),
        presence.alias("presence"))
