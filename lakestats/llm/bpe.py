"""Byte-level BPE encoding and decoding with a local rank file (tiktoken).

Token ids travel as packed little-endian unsigned 32-bit integers in a binary
column: four bytes a token, no per-token objects in the JVM.

Nulls count as empty texts and give no tokens; repeated rows are encoded each
on their own; other columns are untouched.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestats.llm.batches import bound_batches

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Characters encoded in one call; longer texts are cut at safe boundaries.
CHUNK = 1 << 16
#: White space as the split pattern sees it (Unicode White_Space).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No token spans the gap between a non-space and the white space after it.
_SAFE_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
#: The split pattern backtracks over white space; such long runs overflow it.
_LONG_GAP = re.compile(f"[{_SPACE}]{{2000,}}")


@lru_cache(maxsize=2)
def encoding_of(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any length, equal to one ``encode_ordinary`` call."""
    ids: list[int] = []
    start = 0
    for gap in _LONG_GAP.finditer(text):
        # The last space of a run belongs to the word after it.
        stop = gap.end() - (gap.end() < len(text))
        _encode_chunks(encoding, text[start:gap.start()], ids)
        ids += encoding._encode_single_piece(text[gap.start():stop])
        start = stop
    _encode_chunks(encoding, text[start:] if start else text, ids)
    return np.array(ids, "<u4")


def _encode_chunks(encoding: tiktoken.Encoding, text: str, ids: list[int]) -> None:
    start = 0
    while len(text) - start > CHUNK:
        cut = _SAFE_CUT.search(text, start + CHUNK)
        if cut is None:
            break
        ids += encoding.encode_ordinary(text[start:cut.start()])
        start = cut.start()
    ids += encoding.encode_ordinary(text[start:] if start else text)


class ByteBpe:
    """Column functions over one vocabulary.

    The rank file (under a megabyte for 50,000 tokens, fixed for a vocabulary)
    is read once by the driver and broadcast, so executors need no copy.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        bound_batches(spark)
        with open(rank_path, "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Text to packed ids (binary), without special tokens."""
        return _per_value(self._ranks, lambda e, t: encode_text(e, t).tobytes())(
            F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """Packed ids back to the raw bytes, which need not be valid UTF-8."""
        return _per_value(self._ranks, lambda e, b: e.decode_bytes(
            np.frombuffer(b, "<u4").tolist()))(ids)


def _per_value(ranks, function: Callable):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoding_of(ranks.value)
        for values in batches:
            yield pd.Series([None if v is None else function(encoding, v) for v in values],
                            dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    # Not deterministic in name only: keeps the optimizer from evaluating the
    # function once for every use of its result.
    return F.pandas_udf(run, "binary").asNondeterministic()


def token_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Per document the token count and digests of its ids and decoded bytes."""
    encoded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    both = encoded.withColumn("decoded", bpe.decode(F.col("ids")))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """(doc_id, n_tokens, ids) per document, ready for training. The ids are
    decoded again; a text that does not come back byte by byte stops the job."""
    encoded = docs.select("doc_id", "text", bpe.encode(F.col("text")).alias("ids"))
    same = bpe.decode(F.col("ids")) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.when(same, F.col("ids")).otherwise(F.raise_error(
                              F.lit("decoded ids differ from their text"))).alias("ids"))
