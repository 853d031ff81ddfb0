"""Periodic runs against a search of every start and period."""

import hashlib
import random

import numpy as np
import pytest

from lakestats.llm.periods import periodic_runs, run_report, runs_and_rest
from tests.llm.texts import by_id, table, words


def every_run(w):
    """All runs by definition: maximal for their period, which is the smallest."""
    n, runs = len(w), []
    for p in range(1, n // 4 + 1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and w[end] == w[end + p]:
                end += 1
            length = end - start + p
            if length >= max(6, 4 * p) and not any(
                    all(w[i] == w[i + q] for i in range(start, start + length - q)) for q in range(1, p)):
                runs.append((start, length, p))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_equals_search_of_all_periods(letters):
    rng = random.Random(letters)
    for _ in range(400):
        w = rng.choices(range(1, letters + 1), k=rng.randrange(40))
        for _ in range(rng.randrange(4)):  # repetitions in changing company
            piece = rng.choices(range(1, letters + 1), k=rng.randrange(1, 9))
            at = rng.randrange(len(w) + 1)
            w[at:at] = (piece * 7)[:rng.randrange(len(piece) * 7)]
        values = np.array([hash((7, x)) & (2**63 - 1) for x in w], np.uint64)
        assert periodic_runs(values) == every_run(w)


def test_report(spark):
    line = "buy now at shop"
    texts = [None, "", "one two three", "a a a a a", "x a a a a a a\ny",
             f"start {' '.join([line] * 5)} buy now end",
             " ".join(["p q"] * 4 + ["r"] + ["s"] * 8), "café x " * 9]
    docs = table(spark, texts)
    rows = by_id(runs_and_rest(docs))
    assert [[tuple(r) for r in rows[k].runs] for k in range(len(texts))] == [
        [], [], [], [], [(1, 6, 1)], [(1, 22, 4)], [(0, 8, 2), (9, 8, 1)], [(0, 9, 1)]]
    assert [rows[k].collapsed for k in range(len(texts))] == [
        "", "", "one two three", "a a a a a", "x a y", f"start {line} end", "p q r s", "café x"]
    report = by_id(run_report(docs))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[0]) == (0, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(report[5])[1:6] == (1, 1, 22, 4, 5500)
    assert tuple(report[6]) == (6, 2, 9, 8, 1, 8000, digest("0,8,2\n9,8,1\n"), digest("p q r s"))
    assert run_report(docs.limit(0)).count() == 0
    assert runs_and_rest(docs.union(docs)).count() == 2 * len(texts)


def test_very_long_texts(spark):
    rng = random.Random(8)
    phrase = words(rng, 50_000, vocabulary=9000)
    texts = [" ".join(phrase * 5), "z " * 300_000, " ".join(["u v w x y"] * 3 + ["u"]) + " "]
    rows = by_id(runs_and_rest(table(spark, texts * 2)))
    assert [tuple(r) for r in rows[0].runs if r.period > 9] == [(0, 250_000, 50_000)]
    assert len(rows[0].collapsed.split()) <= 50_000
    assert [tuple(r) for r in rows[1].runs] == [(0, 300_000, 1)] and rows[1].collapsed == "z"
    assert rows[2].runs == []
