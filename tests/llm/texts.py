"""Invented texts and document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
#: Extra columns whose names the operators also use inside.
CLASHING = "key string, node long, part long, task long, kept boolean, found string, row int"


def words(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    """Made-up words of two to eight letters."""
    pool = random.Random(5)
    names = ["".join(pool.choices("abcdefghijklmnoprstuvwé", k=pool.randint(2, 8)))
             for _ in range(vocabulary)]
    return rng.choices(names, k=count)


def table(spark: SparkSession, texts: list, langs: list | None = None,
          sources: list | None = None) -> DataFrame:
    """A documents table with ids 0, 1, ... and clashing extra columns."""
    rows = [(k, t, langs[k] if langs else "en", sources[k] if sources else f"src{k % 3}",
             None if t is None else len(t), "x", 1, 2, 3, False, "y", 4) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{SCHEMA}, {CLASHING}")


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
