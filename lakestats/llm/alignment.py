"""Alignment of two tokenizations of the same texts, and which tokens go together.

Each text is encoded by a byte-level BPE vocabulary (A) and by a byte-fallback
piece vocabulary (B). Offsets at which tokens of both end cut the text into
groups; every A token of a group is linked with every B token of it.

* Cuts are found for a whole batch in lockstep: one vector of pointers into the
  A tokens and one into the B tokens, an entry for each stretch of a document. A
  step advances in every stretch the pointer whose token ends first, or both at a
  cut, and stretches that are finished leave the vectors.
* How many documents link a pair of ids is counted over the corpus. A block of
  documents sends every pair it holds once to the count and gets the total back,
  so the traffic follows the pairs of a block and not the single tokens, and no
  table of all pairs is ever in one place.

B puts a space before each text, so A encodes the text with one. A text that is
null or empty, or whose tokens don't give back its bytes (B may normalise some
characters), has no tokens, groups or links. Special tokens in a text are plain
text. Rows are treated each on their own; columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakestats.llm.batches import bound_batches
from lakestats.llm.bpe import SPLIT_PATTERN, encode_text
from lakestats.session import work_dir

#: A tokens of a document that one entry of the lockstep vectors goes through.
STRETCH = 256
#: Characters of a block of documents; a longer text is a block of its own.
BLOCK = 1 << 20
#: Characters given to B at a time; its results take far more memory.
ENCODED_AT_ONCE = 1 << 19


class Vocabulary:
    """The bytes of every token id, and its digits followed by room for a separator."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        digits = np.array([b"%d" % k for k in range(len(tokens))])
        width = digits.dtype.itemsize
        self.digits = np.zeros((len(tokens), width + 1), np.uint8)
        self.digits[:, :width] = digits.view(np.uint8).reshape(-1, width)


def _byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the
    others as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(file: bytes) -> tuple[tiktoken.Encoding, Vocabulary]:
    """A byte-level vocabulary in the JSON format of the tokenizers library, with its
    ids, run by tiktoken, which is several times faster. That takes merges by rising
    id, as the file must list them."""
    model, byte = json.loads(file)["model"], _byte_of_character()
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of the vocabulary are not in the order of their ids")
    ids = {bytes(byte[character] for character in token): k for token, k in model["vocab"].items()}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, k in ids.items():
        tokens[k] = token
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ids,
                             special_tokens={}), Vocabulary(tokens)


@lru_cache(maxsize=2)
def pieces(file: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    return model, Vocabulary([
        bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
        for k, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))])


def encode(texts: list[str | None], a_file: bytes, b_file: bytes) -> tuple[list, list]:
    """The A and B ids of every text; both empty where B doesn't give back its bytes
    (A always does)."""
    encoding, (model, vocabulary) = byte_level(a_file)[0], pieces(b_file)
    all_a, all_b, waiting, size = [], [], [], 0
    for k, text in enumerate(texts):
        waiting.append(text or "")
        size += len(waiting[-1])
        if size < ENCODED_AT_ONCE and k < len(texts) - 1:
            continue
        for text, b in zip(waiting, model.encode(waiting, num_threads=1)):
            text = " " + text
            same = len(text) > 1 and text.encode() == b"".join(map(vocabulary.tokens.__getitem__, b))
            all_a.append(encode_text(encoding, text) if same else np.empty(0, "<u4"))
            all_b.append(np.array(b if same else [], "<u4"))
        waiting, size = [], 0
    return all_a, all_b


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of A and of B that end at the same offset, in order.

    The ends rise over all documents of a batch; ``a_first`` are the A tokens with
    which documents begin."""
    stretches = [np.arange(first, stop, STRETCH)
                 for first, stop in zip(a_first, np.append(a_first[1:], len(a_ends)))]
    a = np.concatenate([np.empty(0, np.int64), *stretches])
    a_stop = np.append(a[1:], len(a_ends))[:len(a)]
    before = np.where(a > 0, a_ends[a - 1], 0) if len(a) else a
    b = np.searchsorted(b_ends, before, side="right")
    b_stop = np.append(b[1:], len(b_ends))[:len(b)]
    a_cuts, b_cuts = [a[:0]], [b[:0]]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        a_cuts.append(a[cut])
        b_cuts.append(b[cut])
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = (a < a_stop) & (b < b_stop)
        if not going.all():
            a, b, a_stop, b_stop = a[going], b[going], a_stop[going], b_stop[going]
    return np.sort(np.concatenate(a_cuts)), np.sort(np.concatenate(b_cuts))


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group, and how often each occurs there."""
    key, times = np.unique(group << 32 | ids, return_counts=True)
    return key >> 32, key & 0xFFFFFFFF, times


class Alignment:
    """The groups and links of a batch of documents."""

    def __init__(self, a_ids: list[np.ndarray], b_ids: list[np.ndarray], a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.a_count = np.array([len(ids) for ids in a_ids], np.int64)
        self.b_count = np.array([len(ids) for ids in b_ids], np.int64)
        self.a_ids, self.b_ids = (
            np.concatenate(ids).astype(np.int64) for ids in (a_ids, b_ids))
        a_cut, b_cut = common_ends(np.cumsum(a.sizes[self.a_ids]), np.cumsum(b.sizes[self.b_ids]),
                                   (np.cumsum(self.a_count) - self.a_count)[self.a_count > 0])
        self.doc_of_group = np.repeat(np.arange(len(a_ids)), self.a_count)[a_cut]
        self.group_count = np.bincount(self.doc_of_group, minlength=len(a_ids))
        self.group_of_a = np.repeat(np.arange(len(a_cut)), np.diff(a_cut, prepend=-1))
        self.group_of_b = np.repeat(np.arange(len(b_cut)), np.diff(b_cut, prepend=-1))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, pair of ids, how often) once for each pair in a document."""
        a_group, a_id, a_times = _distinct(self.group_of_a, self.a_ids)
        b_group, b_id, b_times = _distinct(self.group_of_b, self.b_ids)
        partners = np.bincount(b_group, minlength=len(self.doc_of_group))
        first = np.cumsum(partners) - partners
        width = partners[a_group]
        left = np.repeat(np.arange(len(a_group)), width)
        right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width - first[a_group], width)
        document = self.doc_of_group[a_group[left]]
        pair, times = a_id[left] << 32 | b_id[right], a_times[left] * b_times[right]
        order = np.lexsort((pair, document))
        document, pair, times = document[order], pair[order], times[order]
        new = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (pair[1:] != pair[:-1]))
                             [:len(pair)])
        return document[new], pair[new], np.add.reduceat(times, new) if len(new) else times

    def groups(self) -> list[str]:
        """Per document its groups as text: ``a1,a2|b1;a3|b2,b3``."""
        order = np.argsort(np.append(2 * self.group_of_a, 2 * self.group_of_b + 1), kind="stable")
        side = np.append(2 * self.group_of_a, 2 * self.group_of_b + 1)[order]
        width = max(self.a.digits.shape[1], self.b.digits.shape[1])
        text = np.zeros((len(order), width), np.uint8)
        from_a = side % 2 == 0
        text[from_a, :self.a.digits.shape[1]] = self.a.digits[self.a_ids]
        text[~from_a, :self.b.digits.shape[1]] = self.b.digits[self.b_ids]
        last = np.append(side[1:] != side[:-1], True)[:len(side)]
        text[:, -1] = np.where(last, np.where(from_a, ord("|"), ord(";")), ord(","))
        filled = text != 0
        ends = np.append(0, np.cumsum(filled.sum(axis=1)))[np.append(0, np.cumsum(self.a_count + self.b_count))]
        written = text[filled].tobytes().decode()
        return [written[start:max(start, end - 1)] for start, end in zip(ends, ends[1:])]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, the low bytes of all first: mostly zeros, which compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


HELD = pa.list_(pa.struct([("pair", pa.int64()), ("place", pa.int32()), ("docs", pa.int32())]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of bounded size."""
    for batch in batches:
        start = size = 0
        for k, length in enumerate(pc.utf8_length(batch.column("text")).to_pylist()):
            size += length or 0
            if size > BLOCK and k > start:
                yield batch.slice(start, k - start)
                start, size = k, length or 0
        if batch.num_rows:
            yield batch.slice(start)


def _align(a_file, b_file):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (_, a), (_, b) = byte_level(a_file.value), pieces(b_file.value)
        block = TaskContext.get().partitionId() << 32
        for batch in _blocks(batches):
            aligned = Alignment(*encode(batch.column("text").to_pylist(), a_file.value, b_file.value), a, b)
            document, pair, times = aligned.links()
            pairs, place, docs = np.unique(pair, return_inverse=True, return_counts=True)
            # Frequent pairs get small numbers.
            by_docs = np.argsort(-docs, kind="stable")
            number = np.empty(len(pairs), np.int64)
            number[by_docs] = np.arange(len(pairs))
            place = number[place]
            order = np.lexsort((place, document))
            place, times = place[order], times[order]
            ends = np.cumsum(np.bincount(document, minlength=batch.num_rows))
            spans = list(zip(np.append(0, ends[:-1]), ends))
            held = pa.StructArray.from_arrays(
                [pa.array(pairs[by_docs]), pa.array(np.arange(len(pairs), dtype=np.int32)),
                 pa.array(docs[by_docs].astype(np.int32))], fields=list(HELD.value_type))
            offsets = np.full(batch.num_rows + 1, len(pairs), np.int32)
            offsets[0] = 0  # all pairs of the block are with its first document
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(batch.num_rows, block)),
                pa.array(aligned.a_count), pa.array(aligned.b_count), pa.array(aligned.group_count),
                pa.array([int(times[start:end].sum()) for start, end in spans], pa.int64()),
                pa.array(aligned.groups(), pa.string()),
                pa.array([_packed(np.diff(place[start:end], prepend=0)) for start, end in spans], pa.binary()),
                pa.array([_packed(times[start:end]) for start, end in spans], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), held)],
                names=["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "places",
                       "times", "held"])
            block += 1

    return run


def aligned_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per row: doc_id, counts of tokens, groups and links, and the ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``). The other columns are the links for ``with_pair_counts``.

    The vocabulary files (about a megabyte each) are read by the driver and broadcast.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _align(_broadcast(spark, byte_level_path), _broadcast(spark, piece_path)),
        f"doc_id {id_type}, block long, n_a long, n_b long, n_groups long, n_links long, groups string,"
        "places binary, times binary, held array<struct<pair:long,place:int,docs:int>>")


def _broadcast(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): documents that link a pair of ids (A id in the high 32
    bits), and whether no pair of that A id has more."""
    counts = (aligned.select(F.inline("held")).groupBy("pair").agg(F.sum("docs").alias("count")))
    # A window holds at most the B vocabulary.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_a))


def _sum_up(key, documents: pa.Table, pairs: pa.Table) -> pa.Table:
    count = np.zeros(pairs.num_rows, np.int64)
    best = np.zeros(pairs.num_rows, np.int64)
    place = pairs.column("place").to_numpy()
    count[place] = pairs.column("count").to_numpy()
    best[place] = pairs.column("best").to_numpy()
    n_best, count_sum = [], []
    for places, times in zip(documents.column("places").to_pylist(), documents.column("times").to_pylist()):
        places, times = np.cumsum(_unpacked(places), dtype=np.int64), _unpacked(times).astype(np.int64)
        n_best.append(int(times @ best[places]))
        count_sum.append(int(times @ count[places]))
    return documents.drop_columns(["block", "places", "times"]).append_column(
        "n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best``, the links whose pair is the most frequent of its A id (ties
    included), and ``count_sum``, the pairs' counts over all links. ``aligned`` must
    be a stored table: it is read three times."""
    held = aligned.select("block", F.inline("held")).select("block", "place", "pair")
    counted = held.join(pair_counts(aligned), "pair").select(
        F.col("block").alias("of_block"), "place", "count", "best")
    documents = aligned.drop("held")
    kept = [f"{field.name} {field.dataType.simpleString()}" for field in documents.schema
            if field.name not in ("block", "places", "times")]
    return documents.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(
        _sum_up, ", ".join([*kept, "n_best long", "count_sum long"]))


def alignment_report(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per row the counts of both functions above and a digest of the groups."""
    path = work_dir(docs.sparkSession, "aligned-tokens")
    digest = F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2("groups", 256))
    (aligned_tokens(docs, byte_level_path, piece_path).withColumn("groups_sha256", digest)
     .drop("groups").write.parquet(path))
    return with_pair_counts(docs.sparkSession.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
