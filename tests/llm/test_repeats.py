"""Removal of repeated strings against a count of all strings of that length."""

import hashlib
import random
from collections import Counter

import pytest

from lakestats.llm import repeats
from tests.llm.texts import by_id, table, words


def exact(texts, length=repeats.LENGTH):
    datas = [(t or "").encode() for t in texts]
    times = Counter(d[k:k + length] for d in datas for k in range(len(d) - length + 1))
    out = []
    for data in datas:
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if times[data[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_texts():
    rng = random.Random(11)
    prose = lambda n: " ".join(words(rng, n))
    shared = [prose(n) for n in (60, 75, 90, 140, 400)]
    texts = [prose(rng.choice([0, 5, 90, 300])) for _ in range(25)]
    for _ in range(40):  # passages in changing company, also cut
        parts = []
        for passage in rng.choices(shared, k=rng.choice([1, 2, 3])):
            a = rng.choice([0, 0, 3, 50])
            parts += [prose(rng.choice([0, 1, 40])), passage[a:len(passage) - rng.choice([0, 0, 7, 90])]]
        texts.append(" ".join(parts))
    texts += [texts[30]] * 3 + [None, "", "a" * 399, "a" * 400, "a" * 900, "ab" * 700, "é" * 250]
    period = prose(10)
    return texts + [period * 30, prose(20) + period * 12]


@pytest.mark.parametrize("batch", [repeats.BATCH, 4])
def test_equals_exact_count(spark, monkeypatch, batch):
    """Also with anchors split as if each had very many surroundings."""
    monkeypatch.setattr(repeats, "BATCH", batch)
    texts = made_texts()
    rows = by_id(repeats.deduplicated(table(spark, texts)))
    assert [tuple(rows[k])[1:] for k in range(len(texts))] == exact(texts)


def test_repeated_rows_and_empty_table(spark):
    docs = table(spark, [" ".join(words(random.Random(3), 200)), "short"])
    rows = repeats.deduplicated(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.n_removed == r.n_bytes) for r in rows) == [
        (0, True), (0, True), (1, False), (1, False)]
    assert repeats.deduplicated(docs.limit(0)).count() == 0


def test_deep_shallow_order_sorts():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.choice([0, 3, 20, 60]))) for _ in range(400)]
    texts += [b"a" * 40 + t for t in texts[:100]] + texts[:50]
    order = repeats.deep_shallow_order(texts, list(range(len(texts))))
    assert [texts[k] for k in order] == sorted(texts) and len(set(order)) == len(texts)


def test_remaining_text(spark):
    rng = random.Random(9)
    own, shared = " ".join(words(rng, 50)), " ".join(words(rng, 120))
    rows = by_id(repeats.remaining_texts(table(spark, [f"{own} é{shared}", f"other è{shared}", own])))
    assert [rows[k].text for k in range(3)] == [f"{own} é", "other è", own]
    # These two first characters end in the same byte, which is repeated too.
    rows = by_id(repeats.remaining_texts(table(spark, ["Ĥ" + shared, "¤" + shared])))
    assert rows[0].text == rows[1].text == "\ufffd"
