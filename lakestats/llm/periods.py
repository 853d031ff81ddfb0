"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of at least ``FEWEST_WORDS`` words and ``FEWEST_PERIODS``
periods in which words one period apart are equal, as long as it can be; its
period is the smallest one it has. Runs are found exactly, by seed and extend:

* A run of period p overlaps itself, shifted by p, on a known number of words.
  Sequences of that many words (at least p) are looked up in the text. For periods
  from 1, 2, 4, ... up to twice that, one length serves them all.
* An occurrence and the next one are a seed on the diagonal of their distance.
  In a run the next occurrence is always one period away, so no other pairs are
  needed: within a run shorter distances would make its period smaller.
* A seed is extended along its diagonal as far as the words agree. A table of the
  furthest word covered on each diagonal skips the seeds inside that stretch.

Words are separated by space and \\t \\n \\v \\f \\r. Nulls, empty texts and texts
without a run give an empty list of runs. Rows are treated each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakestats.llm.batches import bound_batches
from lakestats.llm.words import as_bytes, window_hashes, word_hashes

FEWEST_WORDS = 6
FEWEST_PERIODS = 4


def least_overlap(period: int) -> int:
    """Words on which any run of a period equals itself one period later."""
    return max(FEWEST_WORDS - period, (FEWEST_PERIODS - 1) * period)


def agreement(words: np.ndarray, start: int, lag: int) -> int:
    """How many words from ``start`` on equal the word ``lag`` further, one by one."""
    at, end, step = start, len(words) - lag, 64
    while at < end:
        stop = min(at + step, end)
        differ = words[at:stop] != words[at + lag:stop + lag]
        first = int(differ.argmax())
        if differ[first]:
            return at + first - start
        at, step = stop, 2 * step
    return end - start


def seeds(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``size`` words occur again, and how much further."""
    grams = window_hashes(words, size)
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    again = np.flatnonzero(ranked[1:] == ranked[:-1])
    return order[again], order[again + 1] - order[again]


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    runs = []
    shortest = 1
    while max(FEWEST_WORDS, FEWEST_PERIODS * shortest) <= len(words):
        at, lag = seeds(words, least_overlap(shortest))
        if not len(at):
            break  # then no longer sequence occurs twice either
        near = (lag >= shortest) & (lag < 2 * shortest)
        # One number per seed, in the order of the diagonals.
        diagonal = np.sort(lag[near] * len(words) + at[near])
        covered: dict[int, int] = {}
        k = 0
        while k < len(diagonal):
            period, start = divmod(int(diagonal[k]), len(words))
            if start < covered.get(period, 0):
                k = int(np.searchsorted(diagonal, period * len(words) + covered[period]))
                continue
            overlap = agreement(words, start, period)
            covered[period] = start + overlap
            if overlap >= least_overlap(period):
                runs.append((start, overlap + period, period))
            k += 1
        shortest *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def outside_repetitions(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay when every run is cut down to its first period."""
    steps = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return np.cumsum(steps[:-1]) == 0


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, collapsed = [], []
        for text in batch.column("text").to_pylist():
            data = as_bytes(text)
            runs = periodic_runs(word_hashes(data))
            words = data.tobytes().split()
            if runs:
                words = compress(words, outside_repetitions(len(words), runs).tolist())
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            collapsed.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, RUNS), pa.array(collapsed, pa.string())],
            names=["doc_id", "runs", "collapsed"])


def runs_and_rest(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, its ``runs`` (start, length and period in words) and the
    text ``collapsed``: every run cut to its first period, words joined by a space."""
    bound_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _find, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>,"
        "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the one with the most periods (then the first,
    then the shortest period; nulls without any), and digests of runs and rest."""
    # Quotients of word counts are equal as doubles only if they are equal.
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("before"),
        (-run["period"]).alias("shorter"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(
        ",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return runs_and_rest(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.before")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.shorter")).alias("period"),
        F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
