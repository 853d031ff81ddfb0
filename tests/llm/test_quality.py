"""Quality counts against a plain version, and the fertility bands."""

import os
import random
import re

import pytest

from lakestats.llm import quality
from tests.llm.texts import by_id, table, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def plain_counts(text):
    found = WORD.findall(text)
    windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = text.split("\n")
    copies = sum(bool(WORD.search(line)) and line in lines[:k] for k, line in enumerate(lines))
    return (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), copies, len(repeated))


def made_text(rng, count):
    return "".join(w + rng.choice([" ", " ", "\n", "\t", "\n\n", " ", "# "]) for w in
                   words(rng, count, vocabulary=rng.choice([5, 30, 400])))


def test_counts(spark, rank_path):
    rng = random.Random(4)
    texts = [made_text(rng, rng.choice([1, 10, 49, 50, 200])) for _ in range(60)]
    texts += [None, "", " \n\x0b", "a b c a b c", "x\nx\n\nx \n y\n"]
    rows = by_id(quality.quality_report(table(spark, texts), rank_path))
    for k, text in enumerate(texts):
        counts = plain_counts(text or "")
        assert tuple(rows[k])[1:6] == counts, text
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert rows[k].base_failed == failed
        assert not (failed and rows[k].kept)


def test_fertility_rejects_what_no_language_looks_like(spark, rank_path):
    rng = random.Random(6)
    prose = ("The council met on Tuesday to discuss the new bridge, and after a long debate most "
             "members agreed that work should begin before winter. ").split()
    good = " ".join(rng.sample(prose, len(prose)) + rng.sample(prose, len(prose)) + prose)
    noise = " ".join("".join(rng.choices("ÃÐŸ¤§¶ÞþøÆ", k=9)) for _ in range(80))
    monotone = " ".join("ab" * (k + 1) for k in range(60))
    rows = by_id(quality.quality_report(table(spark, [good, noise, monotone]), rank_path))
    assert [rows[k].kept for k in range(3)] == [True, False, False]
    assert not any(rows[k].base_failed for k in range(3))


def test_floors_follow_the_corpus(spark, rank_path):
    rng = random.Random(8)
    prose = ("The council met on Tuesday to discuss the new bridge, and after a long debate most of its "
             "members agreed that work should begin before winter. Nobody asked who would pay for the "
             "steel, although prices had doubled since the first plans were drawn by local engineers. ").split()
    good = [" ".join(rng.choices(prose, k=150)) for _ in range(150)]
    # Made-up junk: random letters and digits, as encoded data has them.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    junk = [" ".join("".join(rng.choices(a, k=10)) for _ in range(200))
            for a in (letters, "0123456789abcdef", "bcdfghjklmnpqrstvwxz")]
    docs = table(spark, good + junk + junk[:1], ["en"] * 153 + ["xx"])
    rows = by_id(quality.quality_report(docs, rank_path))
    assert sum(rows[k].kept for k in range(150)) >= 145
    assert not any(rows[k].base_failed or rows[k].kept for k in (150, 151, 152))
    assert rows[153].kept  # too few texts of its language to set a floor
    assert {r.doc_id for r in quality.keep_good(docs, rank_path).collect()} == {k for k, r in rows.items() if r.kept}


def test_keep_good_returns_rows_as_they_were(spark, rank_path):
    docs = table(spark, [" ".join(words(random.Random(1), 300)), "too short", None])
    kept = quality.keep_good(docs, rank_path)
    assert kept.columns == docs.columns and kept.collect() == docs.limit(1).collect()
    assert quality.keep_good(docs.limit(0), rank_path).count() == 0
