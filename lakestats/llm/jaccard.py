"""N-gram Jaccard join by T-occurrence search, and the components of its links.

Two texts link when their sets of word n-grams have a Jaccard similarity of at
least ``percent``. The search is exact:

1. Equal sets are one node.
2. Every set is cut by hash range into more parts than two linked sets can
   differ in, so linked sets share some. Sets that share enough parts, directly
   or through others, form a candidate group.
3. Inside a group, each set queries the inverted lists of its n-grams for sets
   that occur often enough: the short lists are merged, what they leave open is
   probed in the long ones (DivideSkip). Sets already connected are skipped.

A group larger than ``BLOCK`` is searched in pairs of blocks, so a task holds a
bounded number of n-grams. Null texts and texts without words have an empty
set, link with nothing and are components of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from lakestats.llm.batches import bound_batches
from lakestats.llm.words import as_bytes, mix, window_hashes, word_hashes
from lakestats.operators.components import connected_components
from lakestats.session import write_stored

#: N-grams of one block, and of the texts that a task searches together.
BLOCK = 500_000
#: Ratio of the largest to the smallest set of a size level.
LEVEL = 1.3
#: Texts whose parts are given out at once, and shares of a very common part.
SLICE, SALTS = 500, 32
#: Bits of a part's hash. Equal ones only propose a search, so a rare false one does no
#: harm, and the parts are most of what is shuffled.
PART_BITS = 40
#: Cost of one more merged list entry against one probe.
PROBE_COST = 40


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams; a shorter text is one n-gram."""
    hashes = word_hashes(as_bytes(text), lower=True)
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def size_levels(largest: int) -> list[int]:
    """Smallest set size of each level, past ``largest``."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(int(bounds[-1] * LEVEL) + 1)
    return bounds


def signatures(grams: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """For the size level of a set and those of larger sets that it can link with:
    how many parts a linked set has in common, and the hashes of all parts.

    Linked sets of sizes a and b differ in at most (a + b)(100 - p)/(100 + p)
    n-grams, so with more parts than that some are equal. A few parts are empty,
    and all sets of a level would share those. They count only where a set has no
    more filled parts than may differ; spare parts make that rare.
    """
    size = len(grams)
    farthest = size * 100 // percent
    bounds = size_levels(farthest + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(grams), dtype=np.uint64, out=sums[1:])
    out = []
    for level in range(int(np.searchsorted(bounds, size, "right")),
                       int(np.searchsorted(bounds, farthest, "right")) + 1):
        top = int(bounds[level - 1] * LEVEL)
        count = 2 * top * (100 - percent) // (100 + percent) * 21 // 20 + 3
        parts = np.arange(count + 1, dtype=np.uint64)
        part = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        cut = np.searchsorted(part, parts)
        hashes = mix(sums[cut[1:]] - sums[cut[:-1]] + mix(parts[:-1] + np.uint64(level << 32)))
        filled = cut[1:] > cut[:-1]
        differ = (size + min(top, farthest)) * (100 - percent) // (100 + percent)
        common = int(filled.sum()) - differ
        out.append((max(common, 1), hashes[filled] if common > 0 else hashes))
    return out


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the index of a set that stands for its component."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(count), sizes)
    token = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    postings, lengths = owner[order], np.bincount(token)
    first = np.concatenate([[0], np.cumsum(lengths)])
    keys = token[order] * count + postings
    label = np.arange(count)
    members = {k: [k] for k in range(count)}

    def merge(lists: np.ndarray) -> tuple[int, np.ndarray]:
        """How often each set occurs in some lists, from the first set on."""
        found = np.concatenate([postings[a:b] for a, b in zip(first[lists], first[lists + 1])])
        low = found.min()
        return low, np.bincount(found - low)

    for query in range(count):
        size = int(sizes[query])
        lists = token[starts[query]:starts[query + 1]]
        lists = lists[lengths[lists] > 1]  # the others hold only the query
        least = -(-percent * size // 100)
        if len(lists) < least:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        long = min(least - 1, int(least / (0.0085 * np.log2(lengths[lists[-1]]) + 1)))
        short, probed = lists[:len(lists) - long], lists[len(lists) - long:]
        low, seen = merge(short)
        near = np.flatnonzero(seen[:query - low] >= least - long)
        seen, near = seen[near], near + low
        needed = -(-percent * (size + sizes[near]) // (100 + percent))
        open_ = (seen + long >= needed) & (label[near] != label[query])
        near, seen, needed = near[open_], seen[open_], needed[open_]
        if long and len(near) * long * PROBE_COST > lengths[probed].sum():
            low, more = merge(probed)
            inside = (near >= low) & (near < low + len(more))
            seen = seen + np.where(inside, more[np.where(inside, near - low, 0)], 0)
        elif long and len(near):
            wanted = probed[:, None] * count + near
            at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
            seen = seen + (keys[at] == wanted).sum(axis=0)
        for other in near[seen >= needed]:
            small, large = sorted((label[query], label[other]), key=lambda k: len(members[k]))
            if small != large:
                label[members[small]] = large
                members[large] += members.pop(small)
    return label


def _node(grams: np.ndarray) -> int:
    """The identity of a set."""
    return int(mix(grams).sum(dtype=np.uint64).view(np.int64))


def _set_rows(frames: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = (shingles(text, words) for text in frame["text"])
        yield pd.DataFrame([(len(grams), _node(grams)) for grams in sets],
                           columns=["n_shingles", "node"]).assign(
            key=frame["key"].to_numpy(), doc_id=frame["doc_id"].to_numpy())


_PART = "node long, level int, common int, part long"


def _part_rows(frames: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), SLICE):
            rows, parts = [], [np.empty(0, np.uint64)]
            for text, salt in zip(frame["text"][at:at + SLICE], frame["key"][at:at + SLICE] % SALTS):
                grams = shingles(text, words)
                for level, (common, part) in enumerate(signatures(grams, percent) if len(grams) else []):
                    rows.append((_node(grams), level, common, salt, len(part)))
                    parts.append(part)
            told = np.array(rows, np.int64).reshape(-1, 5)
            yield pd.DataFrame(np.repeat(told[:, :4], told[:, 4], axis=0),
                               columns=["node", "level", "common", "salt"]).assign(
                part=(np.concatenate(parts) >> np.uint64(64 - PART_BITS)).view(np.int64))


def _shared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per set and part, if another set has the part; they are sorted by
    part and set. The ends of a partition stay too, as their part may go on in the
    next one."""
    held, like_before = None, True
    for frame in frames:
        frame = frame[["node", "level", "common", "part"]]
        if held is not None:
            frame = pd.concat([held, frame])
        if not len(frame):
            continue
        part, node = frame["part"].to_numpy(), frame["node"].to_numpy()
        first = np.append(True, (part[1:] != part[:-1]) | (node[1:] != node[:-1]))
        frame, part = frame[first], part[first]
        same = part[1:] == part[:-1]
        shared = np.append(like_before, same) | np.append(same, False)
        yield frame[:-1][shared[:-1]]
        held = frame[-1:]
        like_before = bool(same[-1]) if len(same) else like_before
    if held is not None:
        yield held


def _search(frames: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Links inside each task; small tasks that follow each other share an index."""
    nodes, sets, held, task = [], [], 0, None

    def result():
        return pd.DataFrame({"a": nodes, "b": np.array(nodes)[linked(sets, percent)]})

    for frame in frames:
        for this, node, text in zip(frame["task"], frame["node"], frame["text"]):
            if this != task and held >= BLOCK:
                yield result()
                nodes, sets, held = [], [], 0
            task = this
            nodes.append(node)
            sets.append(shingles(text, words))
            held += len(sets[-1])
    if nodes:
        yield result()


def _key() -> Column:
    """A key from id and text: repeated rows share it, and so does a second scan."""
    return F.xxhash64(F.col("doc_id"), F.lit("/"), F.col("text"))


def _candidate_groups(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of the sets that may link with another one.

    A set that shares too few parts with all others together has no link. Without
    these sets, passages that many texts quote do not chain unlike texts together.
    """
    shared = write_stored(
        texts.select("key", "text")
        .mapInPandas(partial(_part_rows, words=words, percent=percent), f"{_PART}, salt int")
        .repartitionByRange("part", "salt").sortWithinPartitions("part", "node")
        .mapInPandas(_shared, _PART), "shared-parts")
    near = (shared.groupBy("node", "level").agg(F.count(F.lit(1)).alias("n"), F.max("common").alias("common"))
            .where("n >= common").select("node", "level"))
    shared = shared.join(near, ["node", "level"]).select("node", "part")
    hubs = shared.groupBy("part").agg(F.min("node").alias("hub"))
    return connected_components(shared.join(hubs, "part").where("node <> hub").select("node", "hub"))


def similarity_classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(key, doc_id, n_shingles, class) per row; linked rows share their class."""
    bound_batches(docs.sparkSession)
    texts = docs.select(_key().alias("key"), "doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = write_stored(texts.mapInPandas(
        partial(_set_rows, words=words), f"n_shingles long, node long, key long, doc_id {id_type}"), "shingle-sets")
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.max("n_shingles").alias("n_shingles"))
    groups = _candidate_groups(texts, words, percent)
    members = groups.withColumnRenamed("component", "group").join(
        nodes, "node")
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "group", F.least(own, other), F.greatest(own, other)))
    searched = members.join(blocks, "group").select("key", "node", F.explode(tasks).alias("task"))
    # The groups grow with the corpus, so they are never broadcast.
    links = (texts.select("key", "text").join(searched.hint("merge"), "key")
             .repartition("task").sortWithinPartitions("task", "node")
             .select("task", "node", "text")
             .mapInPandas(partial(_search, words=words, percent=percent), "a long, b long"))
    classes = connected_components(links.where("a <> b"))
    return sets.join(classes, "node", "left").select(
        "key", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce(
            "component", "node")).alias("class"))


def components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document the size of its set and the smallest id of its component."""
    rows = similarity_classes(docs, words, percent)
    least = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents less near copies: of each component the one with the
    smallest id stays, and rows repeated in full stay once."""
    rows = similarity_classes(docs, words, percent)
    kept = rows.groupBy(F.coalesce("class", "key"), F.col("class").isNull()).agg(
        F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("key"))
    whole = docs.select(_key().alias("key"), F.struct("*").alias("row"))
    return whole.join(kept.select("key"), "key").dropDuplicates(["key"]).select("row.*")
