"""Texts of millions of characters go through whole."""

import random

from lakestats.llm import jaccard, pages, repeats, surrogates
from tests.llm.texts import by_id, table, words


def long_text(seed, count=400_000):
    return " ".join(words(random.Random(seed), count, vocabulary=50_000))


def test_similar_long_texts_link(spark):
    text = long_text(1)
    docs = table(spark, [text, text + " and a few words more", long_text(2), "short"])
    rows = by_id(jaccard.components(docs, words=3, percent=90))
    assert [rows[k].component_id for k in range(4)] == [0, 0, 2, 3]
    assert rows[0].n_shingles > 390_000


def test_repeated_passage_at_the_end_of_long_texts(spark):
    passage = long_text(9, 200)
    rows = by_id(repeats.remaining_texts(table(spark, [f"{long_text(3)}\n{passage}", f"{long_text(4)}\t{passage}"])))
    assert [rows[k].text[-30:] == long_text(3 + k)[-30 + 1:] + "\n\t"[k] for k in range(2)] == [True, True]
    assert all(row.n_spans == 1 and row.n_removed == len(passage.encode()) for row in rows.values())


def test_surrogates_at_the_end_of_a_long_text(spark):
    text = f"{long_text(5)} write to jo.doe@mail.example"  # a made-up address
    row = surrogates.surrogate_texts(table(spark, [text]), b"key").first()
    assert "jo.doe" not in row.text and row.text.startswith(text[:-20]) and len(row.text) > len(text) - 20


def test_long_page(spark):
    story = long_text(6)
    html = f"<nav>Menu</nav><article><p>{story}</p><p>The end.</p></article>"
    rows = spark.createDataFrame([(1, "http://a.example/", html)], "page_id long, url string, html string")
    assert pages.page_texts(rows).first().text == f"{story}\nThe end."
