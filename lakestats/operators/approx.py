"""Approximate statistics with mergeable sketches.

Each sketch is built per task and merged in the final aggregation, so the
memory per group is fixed and hot groups cost no more than others:

* distinct athletes per country: theta sketch with 2^14 nominal entries
  (exact up to 16,384 distinct values, about 0.8 % standard error above);
* height quartiles: ``percentile_approx`` with accuracy 10,000 (rank error
  at most n / 10,000);
* most entered events: frequent-items sketch (``approx_top_k``) tracking
  10,000 items, whose count error is far below 0.1 % of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestats.functions import strict_number

THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10000
TOP_K_TRACKED = 10000


def distinct_athletes_per_country(results: DataFrame) -> DataFrame:
    """Estimated distinct athletes and exact rows per country code."""
    rows = results.filter(F.col("athlete_id").isNotNull() & F.col("country_noc").isNotNull())
    return rows.groupBy("country_noc").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("athlete_id", THETA_LG_ENTRIES))
        .cast("bigint").alias("athletes"),
        F.count(F.lit(1)).alias("rows"))


def height_quantiles(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Approximate quartiles of height per (sport, sex) over distinct
    (athlete, height) of result-biography pairs with a positive strict
    height. Results are first reduced to distinct (athlete, sport)."""
    sports = results.filter(F.col("athlete_id").isNotNull()).select("athlete_id", "sport").distinct()
    heights = (bio.select("athlete_id", "sex", strict_number("height").alias("height"))
               .filter(F.col("sex").isNotNull() & (F.col("height") > 0)).distinct())
    population = sports.join(heights, "athlete_id").select(
        "sport", "sex", "athlete_id", "height").distinct()
    q = F.percentile_approx(F.col("height").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (population.groupBy("sport", "sex")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sport", "sex", "n", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def top_events(results: DataFrame, max_rows: int = 20, must_share: float = 0.01,
               never_share: float = 0.005) -> DataFrame:
    """Heavy-hitter events (sport, event): every event with at least
    ``must_share`` of the rows, none below ``never_share``, at most
    ``max_rows``, ranked by estimated entries then sport and event.

    One aggregation: a frequent-items sketch of the event key plus the exact
    row count; candidates are kept when their estimate reaches the midpoint
    of the two shares.
    """
    key = F.to_json(F.struct(F.col("sport").alias("s"), F.col("event").alias("e")))
    agg = results.select(key.alias("k")).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(k, {max(max_rows * 5, 100)}, {TOP_K_TRACKED})").alias("top"))
    threshold = (must_share + never_share) / 2
    items = agg.select("total", F.explode("top").alias("t")).select(
        "total",
        F.from_json(F.col("t.item"), "s string, e string").alias("key"),
        F.col("t.count").cast("bigint").alias("entries"))
    kept = items.filter(F.col("entries") >= F.col("total") * threshold)
    ordered = kept.select(F.sort_array(F.collect_list(F.struct(
        (-F.col("entries")).alias("neg"), F.col("key.s").alias("sport"),
        F.col("key.e").alias("event"), "entries"))).alias("rows"))
    return ordered.select(F.posexplode(F.slice("rows", 1, max_rows))).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.sport").alias("sport"),
        F.col("col.event").alias("event"), F.col("col.entries").alias("entries"))
