"""The batch layers: landing CSV -> bronze -> silver -> gold.

Each step reads the previous layer and overwrites its own tables under a
caller-given lake root. Row counts are taken with ``DataFrame.observe`` on
the written plans, so reporting costs no extra pass over the data. A
failing step raises and stops the later ones.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakestats.operators.aggregate import (GOLD_MEASURES, complete_rows, gold_pairs, present_measures,
                                           stamp, weighted_avg)
from lakestats.operators.silver import to_silver
from lakestats.schemas import STATS_KEYS
from lakestats.sinks.layers import write_layer
from lakestats.sources.landing import read_landing_csv, read_split_csv
from lakestats.sources.layers import read_layer

log = logging.getLogger(__name__)

BATCH_TABLES = ("athlete_bio", "athlete_event_results")
GOLD_TABLE = "avg_stats"
# Column for the raw text of landing records that cannot be read.
MALFORMED = "malformed_record"


@dataclass
class StageReport:
    """Counts and schemas observed while the batch layers were written."""

    counts: dict[str, int] = field(default_factory=dict)
    schemas: dict[tuple[str, str], list[tuple[str, str]]] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def duplicates_removed(self, table: str) -> int:
        return self.counts[f"bronze:{table}"] - self.counts[f"silver:{table}"]


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _schema(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def landing_to_bronze(spark: SparkSession, landing_root: str, lake_root: str,
                      tables: tuple[str, ...] = BATCH_TABLES, multiline: bool = True,
                      report: StageReport | None = None, null_texts: dict[str, str] | None = None,
                      stray_quotes: bool = False) -> StageReport:
    """Read ``<landing_root>/<table>`` CSV files (header, inferred types)
    and write them unchanged as bronze Parquet tables. Records with too few or
    too many fields go to the quarantine layer, with their raw text.

    ``multiline`` lets quoted fields hold line breaks. Large files are read by
    several tasks all the same, unless they have ``stray_quotes``, single ones in
    fields that are not quoted; then each file is read by one task.
    ``null_texts`` names, per table, the text that stands for a null.
    """
    report = report or StageReport()
    for table in tables:
        path, null_text = f"{landing_root.rstrip('/')}/{table}", (null_texts or {}).get(table, "")
        if multiline and not stray_quotes:
            df = read_split_csv(spark, path, null_text=null_text, malformed=MALFORMED)
        else:
            df = read_landing_csv(spark, path, multiline=multiline, null_text=null_text, malformed=MALFORMED)
        obs = Observation(f"landing_{table}")
        sound = F.col(MALFORMED).isNull()
        observed = df.observe(obs, F.count_if(sound).alias("rows"), F.count_if(~sound).alias("malformed"))
        rejected, df = df.where(~sound), observed.where(sound).drop(MALFORMED)
        write_layer(df, lake_root, "bronze", table)
        report.counts[f"landing:{table}"] = obs.get["rows"]
        report.counts[f"malformed:{table}"] = obs.get["malformed"]
        if obs.get["malformed"]:
            write_layer(rejected, lake_root, "quarantine", table)
            log.warning("%s: %d malformed records set aside", table, obs.get["malformed"])
        report.schemas[("bronze", table)] = _schema(df)
        log.info("bronze %s: %d rows", table, report.counts[f"landing:{table}"])
    return report


def bronze_to_silver(spark: SparkSession, lake_root: str,
                     tables: tuple[str, ...] = BATCH_TABLES,
                     report: StageReport | None = None,
                     bronze_tables: dict[str, DataFrame] | None = None) -> StageReport:
    """Clean every text column and drop identical rows; a missing bronze
    table is skipped with a warning. ``bronze_tables`` may supply bronze
    tables kept elsewhere instead of the lake's bronze layer."""
    report = report or StageReport()
    for table in tables:
        if bronze_tables is not None:
            bronze = bronze_tables.get(table)
            if bronze is None:
                log.warning("bronze table %s is missing; skipped", table)
        else:
            bronze = read_layer(spark, lake_root, "bronze", table, missing="skip")
        if bronze is None:
            report.skipped.append(table)
            continue
        bronze, read_obs = _count(bronze, f"bronze_{table}")
        silver, written_obs = _count(to_silver(bronze), f"silver_{table}")
        write_layer(silver, lake_root, "silver", table)
        report.counts[f"bronze:{table}"] = read_obs.get["rows"]
        report.counts[f"silver:{table}"] = written_obs.get["rows"]
        report.schemas[("silver", table)] = _schema(silver)
        log.info("silver %s: %d read, %d written, %d duplicates removed", table,
                 report.counts[f"bronze:{table}"], report.counts[f"silver:{table}"],
                 report.duplicates_removed(table))
    return report


def gold_plan(silver_results: DataFrame, silver_bio: DataFrame,
              measures: Iterable[str] = GOLD_MEASURES) -> tuple[DataFrame, Observation, Observation]:
    """Gold ``avg_stats`` with observations of joined and complete pairs. Further
    ``measures`` are averaged if the biographies have them."""
    joined_obs, complete_obs = Observation("joined"), Observation("complete")
    pairs = gold_pairs(silver_results, silver_bio, measures=measures).observe(
        joined_obs, F.coalesce(F.sum("pairs"), F.lit(0)).alias("rows"))
    complete = complete_rows(pairs, ["weight", "height", "sport", "medal", "sex",
                                     "country_noc"]).observe(
        complete_obs, F.coalesce(F.sum("pairs"), F.lit(0)).alias("rows"))
    gold = stamp(complete.groupBy(*STATS_KEYS).agg(*(
        weighted_avg(c).alias(f"avg_{c}") for c in present_measures(silver_bio, measures))))
    return gold, joined_obs, complete_obs


def silver_to_gold(spark: SparkSession, lake_root: str, report: StageReport | None = None,
                   measures: Iterable[str] = GOLD_MEASURES) -> StageReport:
    """Join the silver tables, average per group and write gold; fails when
    a silver table is missing. The group count per medal is reported from
    the written table. ``measures`` names the numeric columns of the biographies."""
    report = report or StageReport()
    bio = read_layer(spark, lake_root, "silver", "athlete_bio", missing="fail")
    results = read_layer(spark, lake_root, "silver", "athlete_event_results", missing="fail")
    gold, joined_obs, complete_obs = gold_plan(results, bio, measures)
    gold, gold_obs = _count(gold, "gold")
    path = write_layer(gold, lake_root, "gold", GOLD_TABLE)
    report.counts["joined"] = joined_obs.get["rows"]
    report.counts["complete"] = complete_obs.get["rows"]
    report.counts["gold"] = gold_obs.get["rows"]
    report.schemas[("gold", GOLD_TABLE)] = _schema(spark.read.parquet(path))
    for medal, groups in report_medals(spark.read.parquet(path)):
        report.counts[f"gold:{medal}"] = groups
    log.info("gold: %d pairs joined, %d complete, %d groups", report.counts["joined"],
             report.counts["complete"], report.counts["gold"])
    return report


def medal_distribution(gold: DataFrame) -> DataFrame:
    """Gold groups per medal text."""
    return gold.groupBy("medal").agg(F.count(F.lit(1)).alias("groups"))


def report_medals(gold: DataFrame) -> Iterator[tuple[str, int]]:
    """Log and give the number of gold groups of every medal text, most first."""
    for medal, groups in medal_distribution(gold).orderBy(F.desc("groups"), "medal").toLocalIterator():
        log.info("gold groups with medal %s: %d", medal, groups)
        yield medal, groups


def run_batch(spark: SparkSession, landing_root: str, lake_root: str,
              tables: tuple[str, ...] = BATCH_TABLES,
              null_texts: dict[str, str] | None = None) -> StageReport:
    """Landing to bronze, bronze to silver, silver to gold, in order."""
    report = landing_to_bronze(spark, landing_root, lake_root, tables, null_texts=null_texts)
    bronze_to_silver(spark, lake_root, tables, report)
    silver_to_gold(spark, lake_root, report)
    return report


def run_from_bronze(spark: SparkSession, lake_root: str,
                    tables: tuple[str, ...] = BATCH_TABLES) -> StageReport:
    """Bronze to silver to gold for bronze tables already in place."""
    report = bronze_to_silver(spark, lake_root, tables)
    silver_to_gold(spark, lake_root, report)
    return report
