"""Reports over the competition results (and biographies where needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestats.functions import nan_to_null_columns, place, status, tied
from lakestats.operators import (aggregate, approx, athletes, body, chances, complete_measures,
                                 editions, enrich, medalist_build, medals, quality, ratings, teams)
from lakestats.operators.recovered_ids import with_recovered_ids
from lakestats.operators.silver import to_silver
from lakestats.session import checkpoint_root, work_dir
from lakestats.sources.even_scan import even_predicates
from lakestats.sources.tables import read_table

RESULTS = "athlete_event_results"
BIO = "athlete_bio"


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESULTS)


def _bio(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BIO)


def medal_table_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Gold, silver, bronze and total per edition and country; a team medal
    counts once per country."""
    return medals.medal_table_by_country(_results(spark, root))


def country_rank_per_edition(spark: SparkSession, root: str) -> DataFrame:
    """Countries of each edition ranked by gold, then silver, then bronze."""
    return medals.country_rank(medals.medal_table_by_country(_results(spark, root)))


def medal_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct medals per country and sport, per country, and in total."""
    return medals.medal_counts_rollup(_results(spark, root))


def top_medalists_per_sport(spark: SparkSession, root: str) -> DataFrame:
    """Per sport, the athletes in the top three medal ranks, ties kept."""
    return medals.top_medalists(_results(spark, root))


def medal_position_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct result rows whose medal disagrees with the place."""
    return medals.medal_position_conflicts(_results(spark, root))


def team_medal_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Team results whose members carry different medals."""
    return medals.team_medal_conflicts(_results(spark, root))


def athlete_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Entries, editions, sports, first and last edition, medals per athlete."""
    return athletes.career_summary(_results(spark, root))


def athlete_edition_history(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete and edition: medals then and at the previous edition."""
    return athletes.edition_history(_results(spark, root))


def country_switchers(spark: SparkSession, root: str) -> DataFrame:
    """Athletes who entered for more than one country code."""
    return athletes.country_switchers(_results(spark, root))


def age_at_edition(spark: SparkSession, root: str) -> DataFrame:
    """Age of each athlete at each edition entered."""
    return athletes.age_at_edition(_results(spark, root), _bio(spark, root))


def athlete_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Printed result names matching no biography name of the athlete."""
    return athletes.name_mismatch(_results(spark, root), _bio(spark, root))


def country_code_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Results entered for a code other than every biography code."""
    return athletes.country_code_mismatch(_results(spark, root), _bio(spark, root))


def orphan_results(spark: SparkSession, root: str) -> DataFrame:
    """Result rows without a biography, per sport."""
    return athletes.orphan_results(_results(spark, root), _bio(spark, root))


def team_result_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members, unknown members, rows and editions of every team result."""
    return teams.team_result_sizes(_results(spark, root))


def teammate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Athlete pairs sharing team results."""
    return teams.teammate_pairs(_results(spark, root))


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected teammate networks: component id and size per athlete."""
    return teams.teammate_components(_results(spark, root))


def edition_participation(spark: SparkSession, root: str) -> DataFrame:
    """Athletes, countries, sports, events and entries per edition."""
    return editions.edition_participation(_results(spark, root))


def enrich_results_with_bio(spark: SparkSession, root: str) -> DataFrame:
    """Every result row paired with the sex, height and weight text of each
    biography of its athlete."""
    return enrich.enrich_results(_results(spark, root), _bio(spark, root))


def result_position_parse(spark: SparkSession, root: str) -> DataFrame:
    """Place, tie flag and status read from the position text."""
    return _results(spark, root).select("result_id", "athlete_id", "pos",
                                        place("pos").alias("place"), tied("pos").alias("tied"),
                                        status("pos").alias("status"))


def nan_to_null_results(spark: SparkSession, root: str) -> DataFrame:
    """Result rows with every 'nan' value (any case) replaced by null."""
    return nan_to_null_columns(_results(spark, root))


def bmi_by_sport_sex(spark: SparkSession, root: str) -> DataFrame:
    """Mean, least and greatest body mass index per sport and sex."""
    return body.bmi_by_sport_sex(_results(spark, root), _bio(spark, root))


def avg_stats_cube(spark: SparkSession, root: str) -> DataFrame:
    """Average height and weight over every sex and medal-label combination."""
    return body.avg_stats_cube(_results(spark, root), _bio(spark, root))


def approx_distinct_athletes_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct athletes and exact rows per country code."""
    return approx.distinct_athletes_per_country(_results(spark, root))


def approx_height_quantiles_by_sport(spark: SparkSession, root: str) -> DataFrame:
    """Approximate height quartiles per sport and sex."""
    return approx.height_quantiles(_results(spark, root), _bio(spark, root))


def approx_top_events(spark: SparkSession, root: str) -> DataFrame:
    """The most entered events, found with a frequent-items sketch."""
    return approx.top_events(_results(spark, root))


def event_copy_variants(spark: SparkSession, root: str) -> DataFrame:
    """Result entries stored under event texts differing only by a copy
    marker."""
    return quality.event_copy_variants(_results(spark, root))


def stream_semantics_batch(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment stream's statistics recomputed in batch from every
    result row (a backfill of the stream): average height and weight per
    sport, medal label, sex and country over results paired with valid
    biographies."""
    return aggregate.stream_semantics_avg(_results(spark, root), _bio(spark, root))


def batch_stream_avg_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Where the batch and the stream semantics disagree: per group, the
    gold averages (cleaned, deduplicated, lenient numbers, complete rows)
    beside the stream's (raw rows, strict positive numbers, medal label),
    with their differences and the side(s) the group appears on."""
    results, bio = _results(spark, root), _bio(spark, root)
    gold = aggregate.gold_avg_stats(to_silver(results), to_silver(bio)).drop("timestamp")
    return aggregate.semantics_divergence(gold, aggregate.stream_semantics_avg(results, bio))


def results_with_recovered_ids(spark: SparkSession, root: str) -> DataFrame:
    """Result rows with missing athlete ids filled in by name and country."""
    return with_recovered_ids(_results(spark, root), _bio(spark, root))


def medal_chances(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a medal and fair odds per entry of the latest edition."""
    checkpoint_root(spark)
    return chances.medal_chances(_results(spark, root), _bio(spark, root))


#: Tasks of a parallel read of the results table.
SCAN_TASKS = 16


def even_scan_predicates(spark: SparkSession, root: str) -> DataFrame:
    """Conditions on the athlete id that split the results evenly over tasks."""
    parts = even_predicates(_results(spark, root), "athlete_id", SCAN_TASKS)
    return spark.createDataFrame([(k, *part) for k, part in enumerate(parts, 1)],
                                 "part_no int, predicate string, rows bigint")


def build_among_medalists(spark: SparkSession, root: str) -> DataFrame:
    """Height and weight of every athlete against those of the sport's medalists."""
    return medalist_build.build_among_medalists(_results(spark, root), _bio(spark, root))


def athlete_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Rating of every athlete per sport before and after each edition."""
    return ratings.rating_history(_results(spark, root), work_dir(spark, "ratings"))


def complete_bio_measures(spark: SparkSession, root: str) -> DataFrame:
    """A height and a weight for every athlete, read or estimated."""
    checkpoint_root(spark)
    return complete_measures.complete_measures(_bio(spark, root), _results(spark, root))
