"""Joining results with biographies.

Both jobs pair every result row with every biography row of the same
athlete id (inner equi-join, null ids never match, repeated biography ids
multiply rows). ``country_noc`` always comes from the result side, so the
biography side is narrowed to the columns it contributes before the join.

Skew: one athlete may hold a large share of all results. Where only group
statistics are needed, ``pair_counts`` first collapses the results to one
row per (athlete, grouping keys) with a count (partial aggregation on the
map side), so the join sees a handful of rows for even the most active
athlete. Where the pairs themselves are the output, the rows of hot
athletes are salted over several tasks (``operators.skew``); the
biography rows of those athletes are copied once per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestats.operators import skew
from lakestats.schemas import RESULT_COLUMNS


def enrich_results(results: DataFrame, bio: DataFrame,
                   bio_columns: tuple[str, ...] = ("sex", "height", "weight"),
                   hot: DataFrame | None = None, salts: int = skew.DEFAULT_SALTS) -> DataFrame:
    """Every result row paired with each biography row of its athlete.

    ``hot`` (bounded, see ``skew.hot_keys``) names athletes whose result
    rows are spread over ``salts`` tasks; by default they are found from
    the results themselves."""
    side = bio.select("athlete_id", *bio_columns)
    hot = skew.hot_keys(results, "athlete_id") if hot is None else hot
    salted = skew.salt_rows(results, "athlete_id", hot, salts, by=list(results.columns))
    copies = skew.replicate_hot(side, "athlete_id", hot, salts)
    return salted.join(copies, ["athlete_id", skew.SALT], "inner").select(
        *[c for c in results.columns], *bio_columns)


def enrich_events(events: DataFrame, bio: DataFrame, salted: bool = False) -> DataFrame:
    """Stream-static enrichment: message fields plus sex, height and weight
    of each valid biography of the athlete (condition join, event side keeps
    its key column). With ``salted`` both sides carry a ``_salt`` column
    (see ``operators.skew``) that is part of the join condition."""
    cols = ["height", "weight", "sex"] + ([skew.SALT] if salted else [])
    side = bio.select(F.col("athlete_id").alias("bio_athlete_id"), *cols)
    cond = events["athlete_id"] == side["bio_athlete_id"]
    if salted:
        side = side.withColumnRenamed(skew.SALT, "bio_salt")
        cond = (events["athlete_id"] == side["bio_athlete_id"]) & (events[skew.SALT] == side["bio_salt"])
    joined = events.join(side, cond, "inner")
    keep = [c for c in events.columns if c != skew.SALT]
    return joined.select(*[events[c] for c in keep], "height", "weight", "sex")


def pair_counts(results: DataFrame, keys: list[str], bio: DataFrame,
                bio_columns: list[str]) -> DataFrame:
    """Pairs of results and biographies, collapsed: one row per
    (result keys, biography row) with ``pairs`` = number of result rows.

    Equivalent to grouping the joined pairs by ``keys + bio_columns`` while
    keeping repeated biography rows apart; the join input is pre-aggregated
    so the largest athlete contributes few rows.
    """
    counted = (results.filter(F.col("athlete_id").isNotNull())
               .groupBy("athlete_id", *keys).agg(F.count(F.lit(1)).alias("pairs")))
    side = bio.select("athlete_id", *bio_columns)
    return counted.join(side, "athlete_id", "inner")
