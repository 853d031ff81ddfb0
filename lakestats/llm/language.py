"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every labelled training text; the log-probability
matrix (languages x buckets, so bounded by the number of languages) is
broadcast and texts are scored in numpy.

A text that is null or has no letter is ``und`` with score 0. Repeated rows,
ties (the first language by name wins) and extra columns are fine; without any
training text every prediction is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from lakestats.llm.batches import bound_batches

BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
SLICE = 1 << 20
#: N-grams that pick rows of the matrix at a time.
SCORED_AT_ONCE = 1 << 19
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
UNDETERMINED = "und"


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased text, in slices of bounded length.
    Digits and punctuation count as one common separator."""
    for at in range(0, len(text), SLICE):
        part = text[max(0, at - max(NGRAMS) + 1):at + SLICE].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).copy()
        codes[(codes < 65) | ((codes > 90) & (codes < 97)) | ((codes > 122) & (codes < 192))] = 32
        for n in NGRAMS:
            total = np.full(max(0, len(codes) - n + 1), n, np.uint32)
            for k in range(n):
                total = (total ^ codes[k:k + len(total)]) * _FACTORS[k]
                total ^= total >> np.uint32(15)
            yield total % np.uint32(BUCKETS)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts of one partition, as sparse rows."""
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"]):
            row = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for buckets in ngram_buckets(text):
                row += np.bincount(buckets, minlength=BUCKETS)
    for lang, row in counts.items():
        used = np.flatnonzero(row)
        yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": row[used]})


class LanguageModel:
    """Languages in name order and their log-probabilities per bucket."""

    def __init__(self, languages: list[str], log_probability: np.ndarray):
        self.languages, self.log_probability = languages, log_probability

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Learn from the columns ``text`` and ``lang``; rows with a null are skipped.
        What reaches the driver has at most languages x BUCKETS rows."""
        rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
                .mapInPandas(_count, "lang string, bucket int, n long")
                .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
        languages = sorted(rows["lang"].unique())
        counts = np.ones((BUCKETS, len(languages)))  # add-one smoothing
        counts[rows["bucket"], np.searchsorted(languages, rows["lang"].to_numpy(str))
               if languages else []] += rows["n"]
        return cls(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))

    def scores(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and posterior of every text, scored together: the n-grams of all
        texts pick rows of the matrix, which are added up text by text."""
        total = np.zeros((len(texts), len(self.languages)))
        known = [k for k, text in enumerate(texts) if self.languages and has_letter(text)]
        waiting, owners, size = [], [], 0
        for k in known:
            for buckets in ngram_buckets(texts[k]):
                if len(buckets):
                    waiting.append(buckets)
                    owners.append(k)
                    size += len(buckets)
            if size > SCORED_AT_ONCE or k == known[-1]:
                starts = np.cumsum([0, *map(len, waiting[:-1])])
                sums = np.add.reduceat(self.log_probability[np.concatenate(waiting)], starts, axis=0, dtype=np.float64)
                np.add.at(total, owners, sums)
                waiting, owners, size = [], [], 0
        found = [(UNDETERMINED, 0.0)] * len(texts)
        for k in known:
            best = int(total[k].argmax())
            found[k] = self.languages[best], float(1 / np.exp(total[k] - total[k, best]).sum())
        return found


def predict(spark, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (the posterior, equal priors)."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.scores(list(texts)), columns=["lang", "score"])

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, "lang string, score double").asNondeterministic()(text)


def cross_predicted(docs: DataFrame) -> DataFrame:
    """Learn on four fifths of the documents (by the checksum of their id) and
    predict all of them; ``held_out`` marks the fifth never learned from."""
    bound_batches(docs.sparkSession)
    held_out = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0)
    model = LanguageModel.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        predict(docs.sparkSession, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
