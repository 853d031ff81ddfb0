"""Quality rules: layout and repetition counts, and tokenizer fertility.

Fertility says how well a public vocabulary fits a text: characters per
token, the share of tokens that are only bytes of a character, and the entropy of
the tokens. A text outside the wide band of its script is rejected, and so is one
with far fewer characters per token than the corpus has in its language: the
floor follows from the quartiles of all texts that pass the base rules, so it
needs no labels and stands while less than a quarter of them is junk.

Null texts have no words and fail the base rules. Repeated rows are judged one
by one; the text's row is kept or dropped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestats.llm.batches import bound_batches
from lakestats.llm.bpe import encode_text, encoding_of
from lakestats.llm.words import IS_SPACE, as_bytes, running_hash, span_hash, window_hashes, \
    word_spans
from lakestats.session import work_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"


class Band(NamedTuple):
    """Accepted fertility of one script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float  # bits per token


#: By script; ``other`` is for the rest.
BANDS = {
    "latin": Band(1.2, 12.0, 0.40, 4.0),
    "cyrillic": Band(0.8, 12.0, 0.60, 4.0),
    "greek": Band(0.4, 12.0, 0.90, 4.0),
    "han": Band(0.2, 6.0, 1.0, 4.0),
    "other": Band(0.1, 12.0, 1.0, 3.0),
}
#: The floor of a language lies so many quartile ranges below its median. A range
#: counts as this share of the median at least, so copies of one text set no band.
RANGES_BELOW = 2.0
LEAST_RANGE = 0.02
#: Languages with fewer texts have no floor of their own.
MIN_TEXTS = 100
#: First and last code point of the scripts that have a band.
SCRIPTS = {"latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)), "greek": ((0x370, 0x3FF),),
           "cyrillic": ((0x400, 0x52F),), "han": ((0x3040, 0x30FF), (0x3400, 0x9FFF))}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
          "base_failed boolean, script string, chars_per_token double, byte_share double,"
          "token_entropy double, kept boolean")


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated 3-word windows."""
    data = as_bytes(text)
    start, end = word_spans(data)
    chars = int(np.count_nonzero(((data & 0xC0) != 0x80) & ~IS_SPACE[data]))
    windows = window_hashes(span_hash(running_hash(data), start, end), 3)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    repeated = np.zeros(len(start), bool)
    for k in range(3):
        repeated[again + k] = True
    seen: set[str] = set()
    copies = 0
    for line in text.split("\n"):
        if line in seen:
            copies += 1
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    return len(start), chars, int(_SYMBOL[data].sum()), copies, int(repeated.sum())


def script_of(text: str) -> str:
    """The script of most letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    counts = {name: sum(int(np.count_nonzero((codes >= a) & (codes <= b))) for a, b in spans)
              for name, spans in SCRIPTS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else "other"


class Fertility:
    """Token statistics by one byte-level vocabulary. A token that is no whole
    character by itself is a fallback byte."""

    def __init__(self, rank_file: bytes):
        self._encoding = encoding_of(rank_file)
        self._is_byte = np.zeros(self._encoding.n_vocab, bool)
        for token in self._encoding.token_byte_values():
            try:
                token.decode()
            except UnicodeDecodeError:
                self._is_byte[self._encoding.encode_single_token(token)] = True

    def __call__(self, text: str, chars: int) -> tuple[float, float, float]:
        """Characters per token, byte-fallback share, entropy in bits per token."""
        ids = encode_text(self._encoding, text)
        if not len(ids) or not chars:
            return 0.0, 0.0, 0.0
        tokens, counts = np.unique(ids, return_counts=True)
        share = counts / len(ids)
        return (chars / len(ids), float(share[self._is_byte[tokens]].sum()),
                float(-(share * np.log2(share)).sum()))


@lru_cache(maxsize=1)
def _fertility(rank_file: bytes) -> Fertility:
    return Fertility(rank_file)


def judge(text: str | None, fertility: Fertility) -> tuple:
    text = text or ""
    words, chars, symbols, lines, repeats = base_counts(text)
    failed = words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * words
    script = script_of(text)
    per_token, byte_share, entropy = fertility(text, chars)
    band = BANDS[script]
    fits = (band.min_chars_per_token <= per_token <= band.max_chars_per_token
            and byte_share <= band.max_byte_share and entropy >= band.min_entropy)
    return (words, chars, symbols, lines, repeats, failed, script, per_token, byte_share,
            entropy, fits and not failed)


def assess(spark: SparkSession, rank_path: str, text: Column) -> Column:
    """A struct of all counts, the fertility figures and whether they fit the script.
    The vocabulary file (under a megabyte, fixed) is read by the driver and broadcast."""
    bound_batches(spark)
    with open(rank_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    names = [part.split()[0] for part in RESULT.split(",")]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fertility = _fertility(ranks.value)
        for texts in batches:
            yield pd.DataFrame([judge(t, fertility) for t in texts], columns=names)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, RESULT).asNondeterministic()(text)


def language_floors(assessed: DataFrame) -> dict[str, float]:
    """Least characters per token by language, from ``lang`` and the assessed
    columns of a whole corpus; one row per language reaches the driver."""
    quartiles = (assessed.where("not base_failed and lang is not null").groupBy("lang")
                 .agg(F.count(F.lit(1)).alias("texts"),
                      F.percentile_approx("chars_per_token", [0.25, 0.5, 0.75]).alias("q"))
                 .where(F.col("texts") >= MIN_TEXTS))
    return {lang: middle - RANGES_BELOW * max(high - low, LEAST_RANGE * middle)
            for lang, _, (low, middle, high) in quartiles.collect()}


def _passes(kept: Column, chars_per_token: Column, lang: Column, floors: dict[str, float]) -> Column:
    floor = F.coalesce(*(F.when(lang == k, F.lit(v)) for k, v in floors.items()), F.lit(0.0))
    return kept & (chars_per_token >= floor)


def quality_report(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document its counts, fertility and verdict. The counts are stored in
    the shared working folder, so no text is tokenized twice."""
    spark = docs.sparkSession
    path = work_dir(spark, "fertility")
    judged = assess(spark, rank_path, F.col("text"))
    docs.select("doc_id", "lang", judged.alias("q")).select("doc_id", "lang", "q.*").write.parquet(path)
    rows = spark.read.parquet(path)
    kept = _passes(F.col("kept"), F.col("chars_per_token"), F.col("lang"), language_floors(rows))
    return rows.withColumn("kept", kept).drop("lang")


def keep_good(docs: DataFrame, rank_path: str) -> DataFrame:
    """The documents that pass, with their columns as they were. Texts are
    tokenized twice, which costs less than storing them with their figures."""
    judged = assess(docs.sparkSession, rank_path, F.col("text"))
    floors = language_floors(docs.select("lang", judged.alias("q")).select("lang", "q.*"))
    q = "_".join(["quality", *docs.columns])  # no column has this name
    passes = _passes(F.col(q)["kept"], F.col(q)["chars_per_token"], F.col("lang"), floors)
    return docs.withColumn(q, judged).where(passes).drop(q)
