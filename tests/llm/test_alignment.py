"""Alignment of two tokenizations against sets of end offsets, text by text."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from tokenizers import Tokenizer

from lakestats.llm import alignment
from tests.llm.texts import by_id, table, words


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name)
            for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@lru_cache
def tokenizer_of(file):
    """The library that the vocabulary file is made for."""
    tokenizer = Tokenizer.from_str(file.decode())
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_engines_agree_on_every_character(paths):
    """Also on what is a letter, a number or a space."""
    with open(paths[0], "rb") as file:
        data = file.read()
    characters = [chr(k) for k in range(0x110000) if not 0xD800 <= k < 0xE000]
    for start in range(0, len(characters), 50_000):
        texts = [f"a{c}b1{c}2 {c}{c}.{c} \n{c} " for c in characters[start:start + 50_000]]
        expected = tokenizer_of(data).encode_batch_fast(texts, add_special_tokens=False)
        assert alignment.byte_level(data)[0].encode_ordinary_batch(texts, num_threads=2) == [
            e.ids for e in expected]


def plain_groups(text, a_file, b_file):
    """(A ids, B ids) of every group of one text, with plain Python sets."""
    a_model = tokenizer_of(a_file)
    (_, a_vocabulary), (b_model, b_vocabulary) = alignment.byte_level(a_file), alignment.pieces(b_file)
    if not text:
        return []
    sides = []
    for ids, vocabulary in ((a_model.encode(" " + text, add_special_tokens=False).ids, a_vocabulary),
                            (b_model.encode(text), b_vocabulary)):
        ends, at = [], 0
        for token in ids:
            at += len(vocabulary.tokens[token])
            ends.append(at)
        if b"".join(vocabulary.tokens[token] for token in ids) != (" " + text).encode():
            return []
        sides.append((ids, ends))
    cuts = sorted(set(sides[0][1]) & set(sides[1][1]))
    return [tuple([t for t, end in zip(ids, ends) if start < end <= stop] for ids, ends in sides)
            for start, stop in zip([0, *cuts], cuts)]


def expected(texts, paths):
    files = [open(path, "rb").read() for path in paths]
    every = [plain_groups(text, *files) for text in texts]
    links = [[(a, b) for group in groups for a in group[0] for b in group[1]] for groups in every]
    count = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (a, _), docs in count.items():
        best[a] = max(best[a], docs)
    rows = []
    for groups, found in zip(every, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups),
                     len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return rows


def made_texts():
    rng = random.Random(6)
    texts = [None, "", " ", "a", "\n\n", "  two  spaces ", "<|endoftext|> <s> </s> <unk>", "▁",
             "日本語のテキスト 😀😀 naïve", "=" * 300, "1234567890" * 40, "ﬁ ² ½ Å", "\x00\x01", "áe"]
    for _ in range(60):
        gap = rng.choice([" ", "  ", "\n", ", ", "-"])
        texts.append(gap.join(words(rng, rng.choice([1, 5, 60, 300]))))
    return texts + texts[20:30]


@pytest.mark.parametrize("stretch, block", [(alignment.STRETCH, alignment.BLOCK), (3, 1000)])
def test_equals_plain_alignment(spark, monkeypatch, paths, stretch, block):
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    monkeypatch.setattr(alignment, "BLOCK", block)
    texts = made_texts()
    rows = by_id(alignment.alignment_report(table(spark, texts).repartition(3), *paths))
    assert [tuple(rows[k])[1:] for k in range(len(texts))] == expected(texts, paths)


def test_groups_are_given_as_text(spark, paths):
    rows = by_id(alignment.aligned_tokens(table(spark, ["unbelievable thing", None]), *paths))
    groups = plain_groups("unbelievable thing", *(open(path, "rb").read() for path in paths))
    assert rows[0].groups == ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups)
    assert rows[1].groups == "" and rows[1].n_a == 0


def test_repeated_rows_empty_table_and_long_text(spark, paths):
    text = " ".join(words(random.Random(1), 120_000))
    docs = table(spark, [text, "short one"])
    rows = alignment.alignment_report(docs.union(docs), *paths).collect()
    assert len(rows) == 4 and len({tuple(row) for row in rows}) == 2
    assert alignment.alignment_report(docs.limit(0), *paths).count() == 0
