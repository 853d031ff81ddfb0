"""Exact duplicates against grouping by the text without white space."""

import hashlib
import random
from collections import defaultdict

import pytest

from lakestats.llm import exact
from tests.llm.texts import by_id, table, words


def grouped(texts):
    """Expected (keep_id, group_size, kept, sha256) per text."""
    bare = ["".join(c for c in t or "" if c not in " \t\n\v\f\r") for t in texts]
    groups = defaultdict(list)
    for k, text in enumerate(bare):
        groups[text].append((-len(texts[k] or ""), k))
    return [(min(groups[t])[1], len(groups[t]), min(groups[t])[1] == k,
             hashlib.sha256(t.encode()).hexdigest()) for k, t in enumerate(bare)]


def made_texts():
    rng = random.Random(4)
    base = [" ".join(words(rng, n)) for n in (1, 2, 30, 200, 4000)]
    texts = [None, "", " \n\t", " ", "a", "ab", "a b", "abc", "b", "a\x00", "\x1c", "\U0001F600 é"]
    for _ in range(60):
        text = rng.choice(base)
        cut = rng.randrange(len(text))
        texts += [text, text[:cut] + rng.choice(["", " ", "\n\n", "\r", "x"]) + text[cut:], text[:cut]]
    return texts + [base[3]] * 200


@pytest.mark.parametrize("budget", [exact.BUDGET, 3000])
def test_equals_plain_grouping(spark, monkeypatch, budget):
    """Also with tries so small that subtrees are handed on all the time."""
    monkeypatch.setattr(exact, "BUDGET", budget)
    texts = made_texts()
    rows = by_id(exact.exact_groups(table(spark, texts).repartition(5)))
    assert [tuple(rows[k])[1:] for k in range(len(texts))] == grouped(texts)


def test_one_of_fully_repeated_rows_stays(spark):
    docs = table(spark, ["same text", "sametext", None])
    rows = exact.exact_groups(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == [
        (0, 0, 4, False), (0, 0, 4, True), (1, 0, 4, False), (1, 0, 4, False),
        (2, 2, 2, False), (2, 2, 2, True)]
    assert exact.exact_groups(docs.limit(0)).count() == 0


def test_null_and_text_ids(spark):
    rows = exact.exact_groups(spark.createDataFrame(
        [(None, "x"), ("b", "x"), ("c", "x ")], "doc_id string, text string")).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in rows} == {
        (None, "c", False), ("b", "c", False), ("c", "c", True)}


def test_trie_gives_back_every_string():
    rng = random.Random(2)
    strings = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(500)]
    trie = exact.PatriciaTrie()
    for k, string in enumerate(strings):
        trie.node_of(string).add((k,), 1, k)
    found = {text: (node.best[0], node.copies) for text, node in trie.take_all()}
    assert found == {s: (strings.index(s), strings.count(s)) for s in strings}
    assert trie.size == 0 and trie.root.best is None
