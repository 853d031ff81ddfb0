"""The similarity join against all pairs of exact sets."""

import random
import re

import numpy as np
import pytest

from lakestats.llm import jaccard
from tests.llm.texts import by_id, table, words


def exact_sets(texts, size):
    out = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(found))
        out.append({tuple(found[k:k + n]) for k in range(len(found) - n + 1)} if n else set())
    return out


def exact_components(sets, percent):
    label = list(range(len(sets)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return [root(k) for k in range(len(sets))]


def near_copies(rng, count):
    """Texts with copies that differ by from none to many changed words."""
    out = []
    while len(out) < count:
        base = words(rng, rng.choice([3, 8, 20, 60, 250]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "Third"])
            if rng.random() < 0.4:  # also much longer or shorter ones
                copy += words(rng, rng.randrange(len(base) // 4 + 1))
            out.append(" ".join(copy))
    return out[:count]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_components(spark, size, percent):
    rng = random.Random(size)
    texts = near_copies(rng, 220) + [None, None, "", "", " \n ", "one", "ONE", "one two", "Two one"]
    rng.shuffle(texts)
    sets = exact_sets(texts, size)
    rows = by_id(jaccard.components(table(spark, texts), size, percent))
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [rows[k].component_id for k in range(len(texts))] == exact_components(sets, percent)


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    """A chain of near copies in one group, with blocks far smaller than it."""
    monkeypatch.setattr(jaccard, "BLOCK", 300)
    rng, base = random.Random(3), None
    texts = []
    for _ in range(60):
        base = list(base or words(rng, 120))
        base[rng.randrange(120)] = f"w{rng.random()}"
        texts.append(" ".join(base))
    rows = by_id(jaccard.components(table(spark, texts), 3, 90))
    assert [rows[k].component_id for k in range(60)] == exact_components(exact_sets(texts, 3), 90)


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_parts(percent):
    """Of any two linked sets each has as many common parts as it is told."""
    rng = np.random.default_rng(percent)
    for _ in range(400):
        size = int(rng.integers(1, 900))
        small = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        more = int(rng.integers(0, size * (100 - percent) // percent + 1))
        large = np.unique(np.append(small, rng.integers(0, 2**63, more, dtype=np.uint64)))
        swap = (len(small) * 100 - percent * len(large)) // (100 + percent)
        large = np.sort(np.append(large[swap:], rng.integers(0, 2**63, swap, dtype=np.uint64)))
        both = len(np.intersect1d(small, large))
        if 100 * both < percent * (len(small) + len(large) - both):
            continue
        a, b = jaccard.signatures(small, percent), jaccard.signatures(large, percent)
        assert any(len(np.intersect1d(parts, others)) >= max(common, least)
                   for common, parts in a for least, others in b)


def test_skipping_search_equals_counting():
    rng = random.Random(8)
    sets = [np.unique([hash(s) & (2**63 - 1) for s in found]).astype(np.uint64)
            for found in exact_sets(near_copies(rng, 150), 3)]
    label = jaccard.linked(sets, 90)
    exact = exact_components([set(s.tolist()) for s in sets], 90)
    assert len(set(zip(label.tolist(), exact))) == len(set(label.tolist())) == len(set(exact))


def test_one_of_each_keeps_rows_whole(spark):
    long = " ".join(words(random.Random(2), 100))
    docs = table(spark, [long, long, long + " end", "other text", None, "", None])
    docs = docs.union(docs.where("doc_id = 3"))
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]
    assert jaccard.one_of_each(docs.limit(0)).count() == 0
    assert jaccard.components(docs.limit(0)).count() == 0
