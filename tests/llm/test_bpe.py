"""Byte-level BPE against the tokenizer library on whole texts."""

import hashlib
import os
import random

import numpy as np
import pytest

from lakestats.llm.bpe import ByteBpe, CHUNK, encode_text, encoding_of, token_digests, tokenized
from tests.llm.texts import by_id, table, words


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(rank_path):
    with open(rank_path, "rb") as file:
        return encoding_of(file.read())


def test_long_texts_are_cut_at_safe_boundaries(encoding):
    rng = random.Random(1)
    gaps = [" ", "  ", "\n", "\n\n ", " ", "\t ", " \r\n", "  ", "'s ", "  9 "]
    text = "".join(w + rng.choice(gaps) for w in words(rng, 60_000))
    assert len(text) > 3 * CHUNK
    assert encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)


@pytest.mark.parametrize("text", ["", " ", "a", "\n" * 1999, "x" + " " * 1500 + "y", "á \U0001F600",
                                  "<|endoftext|>", "日本語のテキスト" * 50, "\x00\x01 \x7f"])
def test_odd_texts(encoding, text):
    assert encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_very_long_gap_round_trips(encoding):
    text = "word" + " " * 300_000 + "next\n" + "\n" * 5_000
    ids = encode_text(encoding, text)
    assert encoding.decode_bytes(ids.tolist()) == text.encode()
    assert ids.tolist()[:1] == encoding.encode_ordinary("word")
    assert encoding.encode_ordinary(" next")[0] in ids


def test_digests(spark, rank_path, encoding):
    texts = [None, "", "A plain text.", "A plain text.", "naïve “quotes” and 12,345.67\n\n"]
    rows = by_id(token_digests(table(spark, texts), ByteBpe(spark, rank_path)))
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        assert rows[k].n_tokens == len(ids)
        assert rows[k].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_tokenized_ids_decode_to_the_text(spark, rank_path, encoding):
    rows = by_id(tokenized(table(spark, [None, "Some text"]), ByteBpe(spark, rank_path)))
    assert rows[0].n_tokens == 0 and rows[0].ids == b""
    assert encoding.decode(np.frombuffer(rows[1].ids, "<u4").tolist()) == "Some text"
    assert tokenized(table(spark, ["x"]).limit(0), ByteBpe(spark, rank_path)).count() == 0
