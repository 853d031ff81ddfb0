"""Language identification: held-out accuracy and odd rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakestats.llm.language import BUCKETS, LanguageModel, cross_predicted, ngram_buckets, predict
from lakestats.sources.tables import read_table
from tests.llm.texts import by_id, table, words


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = cross_predicted(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97


def test_labels_are_no_input_of_a_prediction(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    changed = docs.withColumn("lang", F.when(~held_out, F.col("lang")).otherwise("xx"))
    first, second = by_id(cross_predicted(docs)), by_id(cross_predicted(changed))
    assert first == second


def test_odd_rows(spark):
    texts = ["the cat and the dog", "der Hund und die Katze", None, "", "123 !?", "thé"] * 4
    docs = table(spark, texts, langs=["en", "de", None, "en", "de", None] * 4)
    model = LanguageModel.fit(docs)
    assert model.languages == ["de", "en"]
    rows = docs.select("doc_id", predict(spark, model, F.col("text")).alias("p")).select("doc_id", "p.*")
    found = [by_id(rows)[k].lang for k in range(6)]
    assert found[:5] == ["en", "de", "und", "und", "und"] and found[5] in ("de", "en")
    assert all(0 <= r.score <= 1 for r in rows.collect())
    assert cross_predicted(docs.limit(0)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in cross_predicted(unlabelled).collect()} == {"und"}


def test_scores_equal_bayes_rule(spark):
    """Posterior of each language, from counts kept in plain dictionaries."""
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.choice([3, 10, 40]), vocabulary)) for vocabulary in (60, 80, 100) for _ in range(20)]
    langs = ["aa"] * 20 + ["bb"] * 20 + ["cc"] * 20
    docs = table(spark, texts, langs=langs)
    grams = [[int(b) for part in ngram_buckets(text) for b in part] for text in texts]
    counts = defaultdict(Counter)
    for found, lang in zip(grams, langs):
        counts[lang].update(found)
    rows = by_id(docs.select("doc_id", predict(spark, LanguageModel.fit(docs), F.col("text")).alias("p")).select("doc_id", "p.*"))
    for k, found in enumerate(grams):
        logs = {lang: sum(math.log((c[b] + 1) / (c.total() + BUCKETS)) for b in found) for lang, c in counts.items()}
        best = max(logs, key=logs.get)
        assert rows[k].lang == best
        assert rows[k].score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), rel=1e-2)
