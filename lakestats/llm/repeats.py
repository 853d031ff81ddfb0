"""Removal of byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere,
in the same text or another, is removed. The search is exact:

1. Each such string holds an anchor: the ``ANCHOR``-byte string in it with the
   smallest hash. Equal strings have equal anchors, about one per 170 bytes.
2. Anchors found once are dropped. Equal surroundings of an anchor are counted
   by hash; they are repeated as a whole, and one of them stands for all.
3. The different surroundings of an anchor are sorted as suffixes, to the right
   and (reversed) to the left of it, by deep-shallow sorting: multikey
   quicksort on the first bytes, then a blind trie for each group that is still
   equal. Common prefixes of the two orders tell how far each is repeated.

Null and empty texts lose nothing. Of texts that occur several times every
copy is removed if it is long enough, rows repeated in full included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lakestats.llm.batches import bound_batches
from lakestats.llm.words import as_bytes, running_hash, span_hash
from lakestats.session import work_dir

LENGTH = 400
ANCHOR = 64
#: Bytes on either side of an anchor that a string of LENGTH bytes can reach.
REACH = LENGTH - ANCHOR
#: Depth at which the quicksort hands over to blind tries.
SHALLOW = 12
#: Surroundings that a task sorts at a time; an anchor with more is split.
BATCH = 40_000
#: Strings of such an anchor that start within so many bytes share a key.
BLOCK = 32


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors, their hashes, and hashes of their surroundings."""
    size = len(data)
    if size < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    sums = running_hash(data)
    at = np.arange(size - ANCHOR + 1)
    hashes = span_hash(sums, at, at + ANCHOR)
    # The position in the low bits makes the leftmost of equal strings the least.
    bits = np.uint64(size.bit_length())
    packed = (hashes >> bits << bits) | at.astype(np.uint64)
    width = REACH + 1
    rows = np.full((-(-len(packed) // width) + 1, width), np.iinfo(np.uint64).max)
    rows.ravel()[:len(packed)] = packed
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = size - LENGTH + 1
    least = np.minimum(after[:count], before[width - 1:width - 1 + count])
    found = np.unique(least) & ((np.uint64(1) << bits) - np.uint64(1))
    found = np.sort(found).astype(np.int64)
    start, end = (found - REACH).clip(0), (found + LENGTH).clip(max=size)
    around = span_hash(sums, start, end) + (found - start).astype(np.uint64)
    return found, hashes[found], around


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def _byte(text: bytes, depth: int) -> int:
    return text[depth] if depth < len(text) else -1


def blind_trie_order(texts: list[bytes], group: list[int]) -> list[int]:
    """Sort by a trie that stores only branching depths and bytes. A text goes
    down it blindly to some leaf; one comparison there tells where it branches
    off."""
    root: list = [-1, {0: [group[0]]}]  # inner: [depth, {byte: child}]; leaf: [index, ...]
    for new in group[1:]:
        text, node = texts[new], root[1][0]
        while len(node) == 2 and isinstance(node[1], dict):
            node = node[1].get(_byte(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(new)
            continue
        parent, key = root, 0
        node = root[1][0]
        while len(node) == 2 and isinstance(node[1], dict) and node[0] < depth:
            parent, key = node, _byte(text, node[0])
            node = node[1][key]
        if len(node) == 2 and isinstance(node[1], dict) and node[0] == depth:
            node[1][_byte(text, depth)] = [new]
        else:
            parent[1][key] = [depth, {_byte(other, depth): node, _byte(text, depth): [new]}]
    order, stack = [], [root[1][0]]
    while stack:
        node = stack.pop()
        if len(node) == 2 and isinstance(node[1], dict):
            stack += [node[1][key] for key in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def deep_shallow_order(texts: list[bytes], group: list[int]) -> list[int]:
    """Indices of the group in the order of their texts."""
    order, stack = [], [(group, 0)]
    while stack:
        part, depth = stack.pop()
        if len(part) < 2:
            order += part
        elif depth == SHALLOW:
            order += blind_trie_order(texts, part)
        else:
            pivot = _byte(texts[part[len(part) // 2]], depth)
            less, same, more = [], [], []
            for k in part:
                byte = _byte(texts[k], depth)
                (same if byte == pivot else less if byte < pivot else more).append(k)
            stack += [(more, depth), (same, depth + 1 if pivot >= 0 else SHALLOW), (less, depth)]
    return order


def _ranked(texts: list[bytes], groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of all groups, and the common prefix of each text with the one before."""
    order, shared = [], []
    for group in groups:
        ranked = deep_shallow_order(texts, group)
        order += ranked
        shared.append(-1)
        shared += [common_prefix(texts[a], texts[b]) for a, b in zip(ranked, ranked[1:])]
    return np.array(order), np.array(shared)


def extents(keys: list, left: list[bytes], right: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How far the surroundings of an anchor are repeated, to the left and to the
    right of its first byte; zero and zero if no string of LENGTH bytes is.

    ``left`` is reversed and ends at the anchor, ``right`` follows it. For each
    start of the string, texts that agree on both sides form a class.
    """
    groups: dict = {}
    for k, key in enumerate(keys):
        groups.setdefault(key, []).append(k)
    shared = [group for group in groups.values() if len(group) > 1]
    far_left, far_right = np.zeros(len(keys), int), np.zeros(len(keys), int)
    if not shared:
        return far_left, far_right
    sides = []
    for texts in (left, right):
        order, prefix = _ranked(texts, shared)
        # The longest prefix that a text shares with either neighbour.
        best = np.maximum(prefix, np.append(prefix[1:], -1))
        reach = np.full(len(keys), -1)
        reach[order] = best
        sides.append((order, prefix, reach))
    (order_l, prefix_l, reach_l), (order_r, prefix_r, reach_r) = sides
    class_l, class_r = np.zeros(len(keys), int), np.zeros(len(keys), int)
    for start in range(REACH + 1):  # bytes of the string before the anchor
        rest = REACH - start
        open_ = np.flatnonzero((reach_l >= start) & (reach_r >= rest))
        if not len(open_):
            continue
        class_l[order_l] = np.cumsum(prefix_l < start)
        class_r[order_r] = np.cumsum(prefix_r < rest)
        pair = class_l[open_] * (len(keys) + 1) + class_r[open_]
        rank = np.argsort(pair, kind="stable")
        same = pair[rank[1:]] == pair[rank[:-1]]
        hit = open_[rank[np.append(same, False) | np.append(False, same)]]
        far_left[hit] = start
        far_right[hit] = np.maximum(far_right[hit], LENGTH - start)
    return far_left, far_right


def _anchor_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            data = as_bytes(text)
            at, anchor, around = anchors(data)
            rows.append((len(data), [{"at": a, "anchor": b, "around": c} for a, b, c in zip(
                at.tolist(), anchor.view(np.int64).tolist(), around.view(np.int64).tolist())]))
        yield pd.DataFrame(rows, columns=["n_bytes", "anchors"]).assign(
            key=frame["key"].to_numpy(), text_id=frame["text_id"].to_numpy())


def _surroundings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around the anchors to compare. An anchor with very many
    surroundings is split by the bytes that strings starting close together share."""
    for frame in frames:
        rows = []
        for key, text, marks in zip(frame["key"], frame["text"], frame["marks"]):
            if marks is None:
                continue
            data = text.encode()
            for mark in marks:
                if not mark["compare"]:
                    continue
                at, anchor = mark["at"], mark["anchor"]
                around = (key, at, data[max(0, at - REACH):at][::-1],
                          data[at + ANCHOR:at + LENGTH])
                if not mark["split"]:
                    rows.append((anchor, *around))
                    continue
                for start in range(0, REACH + 1, BLOCK):
                    last = min(start + BLOCK - 1, REACH)
                    if at >= start and at - last + LENGTH <= len(data):
                        core = data[at - start:at - last + LENGTH]
                        digest = hashlib.blake2b(core, digest_size=8, key=b"%d" % start).digest()
                        rows.append((int.from_bytes(digest, "big", signed=True), *around))
        yield pd.DataFrame(rows, columns=["anchor", "key", "at", "before", "behind"])


def _sorted_spans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated spans; anchors that follow each other are sorted together."""
    rows: list[tuple] = []

    def result() -> pd.DataFrame:
        anchor, key, at, before, behind = zip(*rows)
        left, right = extents(anchor, before, behind)
        hit = np.flatnonzero(right)
        at = np.array(at)[hit]
        return pd.DataFrame({"key": np.array(key)[hit], "start": at - left[hit], "end": at + right[hit]})

    for frame in frames:
        for row in frame.itertuples(index=False, name=None):
            if len(rows) >= BATCH and row[0] != rows[-1][0]:
                yield result()
                rows = []
            rows.append(row)
    if rows:
        yield result()


def _without(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without their repeated spans."""
    for frame in frames:
        rows = []
        for doc_id, text, copied, marks, spans in zip(*(frame[c] for c in (
                "doc_id", "text", "copied", "marks", "spans"))):
            data = (text or "").encode()
            if copied and len(data) >= LENGTH:
                found = [(0, len(data))]
            else:
                found = [(max(0, m["at"] - REACH), min(len(data), m["at"] + LENGTH))
                         for m in (marks if marks is not None else ()) if m["whole"]]
                found += [(s["start"], s["end"]) for s in (spans if spans is not None else ())]
            kept, at, removed, runs, end = [], 0, 0, 0, -1
            for start, stop in sorted(found):
                if start > end:  # spans that touch are one run
                    runs += 1
                    kept.append(data[at:start])
                removed += max(0, stop - max(start, at))
                at = end = max(at, stop)
            kept.append(data[at:])
            rows.append((doc_id, len(data), removed, runs, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remaining_bytes(docs: DataFrame) -> DataFrame:
    """Per document its bytes, removed bytes and runs, and what is ``kept`` (binary)."""
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.xxhash64(F.col("doc_id"), F.lit("/"), F.col("text")).alias("key"),
                        "doc_id", "text")
    path = work_dir(spark, "anchors")
    (texts.select("key", F.xxhash64("text").alias("text_id"), "text")
     .mapInPandas(_anchor_rows, "n_bytes long, key long, text_id long,"
                  "anchors array<struct<at:int,anchor:bigint,around:bigint>>").write.parquet(path))
    found = spark.read.parquet(path).where(F.col("n_bytes") >= LENGTH)
    # With its length, the hash of a text tells it apart among very many.
    copies = found.groupBy("text_id", "n_bytes").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"),
                                          F.min_by("anchors", "key").alias("anchors"))
    places = copies.select("key", F.inline("anchors"))
    place = F.struct("key", "at")
    around = places.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("times"),
                                                    F.min(place).alias("first"))
    shared = around.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"),
                                          F.sum("times").alias("all")).where(F.col("all") > 1)
    marks = (places.join(around.join(shared, "anchor"), ["anchor", "around"])
             .select("key", F.struct(
                 "at", "anchor", (F.col("times") > 1).alias("whole"),
                 ((F.col("kinds") > 1) & (place == F.col("first"))).alias("compare"),
                 (F.col("kinds") > BATCH).alias("split")).alias("mark"))
             .where("mark.whole or mark.compare")
             .groupBy("key").agg(F.collect_list("mark").alias("marks"), F.lit(False).alias("copied")))
    # Copies lose everything; the first of them still stands for all in step 3.
    copied = (found.join(copies.where("copies > 1").select("text_id", "n_bytes"), ["text_id", "n_bytes"])
              .select("key", F.lit(True).alias("copied")).distinct())
    marks_path = work_dir(spark, "shared-anchors")
    (marks.drop("copied").join(copied, "key", "full")
     .select("key", "marks", F.coalesce("copied", F.lit(False)).alias("copied"))
     .write.parquet(marks_path))
    marked = texts.join(spark.read.parquet(marks_path), "key", "left")
    spans = (marked.mapInPandas(_surroundings, "anchor long, key long, at int, before binary,"
                                "behind binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_sorted_spans, "key long, start int, end int")
             .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return marked.join(spans, "key", "left").mapInPandas(
        _without, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def remaining_texts(docs: DataFrame) -> DataFrame:
    """Per document its bytes, removed bytes and runs, a digest of what is kept, and
    that as ``text``; characters of which only a part is left become U+FFFD."""
    return remaining_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """``remaining_texts`` without the texts."""
    return remaining_texts(docs).drop("text")
