"""Benchmark decontamination by template canonicalisation.

Numbers, units after a number and capitalised names inside a sentence become
typed placeholders, so a question asked again with other values keeps its
template; a run of names or of numbers is one placeholder. Windows of template
tokens and windows of the plain words, without regard to case, are joined with
those of the benchmark; texts and items that share one are then compared. What they cover of one item close together in a
text is added up, so words put in or left out in between do not hide it. The
slots must be consistent there: an original value always turns into the same
new value.

A window of mostly placeholders says nothing by its template and counts only
with its own words. An item of fewer than ``MIN_TOKENS`` words must stand in the
text sign by sign, up to case and white space; one of fewer than eight words
must be there without a word put in between.

Null and empty texts match nothing, repeated rows match each on their own, and
items repeated in the benchmark are matched each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lakestats.llm.batches import bound_batches
from lakestats.llm.words import as_bytes, running_hash, span_hash, window_hashes
from lakestats.session import work_dir

MIN_TOKENS = 5
#: Words in a window, by the least length of the item; shorter ones are one window.
WINDOWS = ((24, 12), (12, 6), (8, 4))
#: Share of an item's words that must be covered, and the least number of them.
COVERAGE = 0.5
LEAST_WORDS = 8
#: So many words of an item as they are count whatever their share.
LONG_QUOTE = 20
#: First bits of a hash by which most windows are ruled out before the join.
FILTER_BITS = 26

UNITS = ("mm cm m km in ft yd mi mg g kg lb oz t ml l s min h hr ms day days week weeks month "
         "months year years hour hours minute minutes second seconds dollar dollars euro euros "
         "cent cents percent usd eur gbp mph kmh kwh w kw v hz")
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_WORD = _DIGIT.copy()
_WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_POINT = np.zeros(256, bool)
_POINT[[44, 46, 58, 47]] = True  # inside a number: , . : /


def _literal(word: str) -> int:
    data = as_bytes(word)
    return span_hash(running_hash(data), np.array([0]), np.array([len(data)]))[0]


_UNIT_HASHES = np.sort(np.array([_literal(u) for u in UNITS.split()], np.uint64))


def _lower(text: str) -> bytes:
    """The text in small letters, each as many bytes long as before."""
    low, size = text.lower().encode(), len(text.encode())
    if len(low) == size:
        return low
    return "".join(c.lower() if len(c.lower().encode()) == len(c.encode()) else c
                   for c in text).encode()


class Template(NamedTuple):
    """A text as word hashes and as template tokens."""

    words: np.ndarray
    tokens: np.ndarray
    first: np.ndarray  # first word of each token, and the number of words
    values: np.ndarray  # hash of all the words of each token


def template(text: str | None) -> Template:
    data = as_bytes(text)
    padded = np.concatenate([[32, 32], data, [32, 32]]).astype(np.uint8)
    folded = padded.copy()
    folded[2:-2] = np.frombuffer(_lower(text or ""), np.uint8)
    digit = _DIGIT[padded]
    word = _WORD[padded]
    word[1:-1] |= _POINT[padded[1:-1]] & digit[:-2] & digit[2:]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    upper = padded != folded
    upper[:-1] |= (padded[:-1] >= 0xC0) & upper[1:]
    sharp = np.flatnonzero((folded[:-1] == 0xC3) & (folded[1:] == 0x9F))
    folded[sharp] = folded[sharp + 1] = ord("s")  # its capitals are SS
    words = span_hash(running_hash(folded), start, end)
    if not len(words):
        return Template(words, words, np.zeros(1, int), words)
    first, before = padded[start], padded[start - 1]
    number = _DIGIT[first]
    tokens = np.where(number, NUMBER, words)
    # A capital and small letters right after a word of the same sentence.
    behind = start + 1 + (first >= 0xC0) + (first >= 0xE0)
    capital = upper[start] & word[behind] & ~upper[behind]
    tokens[capital & (before == 32) & word[start - 2]] = NAME
    near = np.searchsorted(_UNIT_HASHES, words).clip(max=len(_UNIT_HASHES) - 1)
    unit = _UNIT_HASHES[near] == words
    unit[1:] &= number[:-1]
    unit[:1] = False
    tokens[unit] = UNIT
    again = (tokens[1:] == tokens[:-1]) & ((tokens[1:] == NAME) | (tokens[1:] == NUMBER))
    at = np.flatnonzero(np.concatenate([[True], ~again]))
    ends = np.append(at, len(words))
    place = np.arange(len(words)) - np.repeat(at, np.diff(ends))
    values = np.add.reduceat(words * (2 * place + 1).astype(np.uint64), at)
    return Template(words, tokens[at], ends, values)


def _window(length: int) -> int:
    return next((size for least, size in WINDOWS if length >= least), length)


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def _item_windows(t: Template) -> Iterator[tuple[bool, int, np.ndarray, np.ndarray]]:
    """By template or by words, the length, hashes and places of an item's windows."""
    size = _window(len(t.words))
    hashes = window_hashes(t.words, size)
    yield False, size, hashes, np.arange(len(hashes))
    if len(t.tokens) >= MIN_TOKENS:
        size = _window(len(t.tokens))
        told = np.convolve(t.tokens > 3, np.ones(size, int), "valid") * 2 >= size
        at = np.flatnonzero(told)
        yield True, size, window_hashes(t.tokens, size)[at], at


@lru_cache(maxsize=4096)
def _item(text: str | None) -> tuple[Template, list]:
    t = template(text)
    return t, list(_item_windows(t)) if len(t.words) else []


class Benchmark:
    """Windows of some items, by form (template or words), length and sorted hash."""

    def __init__(self, items: list[tuple[int, str]]):
        rows: dict[tuple[bool, int], list[tuple]] = {}
        self.ids, self.values, self.first, self.short = [], [], [], {}
        sizes = []
        for item_id, text in items:
            t, windows = _item(text)
            if not windows:
                continue
            k = len(self.ids)
            for by_template, size, hashes, at in windows:
                rows.setdefault((by_template, size), []).append((hashes, np.full(len(hashes), k), at))
            if len(t.words) < MIN_TOKENS:
                self.short[k] = re.compile(rf"(?<!\w){re.escape(_plain(text))}(?!\w)")
            self.ids.append(item_id)
            self.values.append(t.values)
            self.first.append(t.first)
            sizes.append(len(t.words))
        self.sizes = np.array(sizes, int)
        self.tables = {}
        for form, parts in rows.items():
            hashes, item, at = map(np.concatenate, zip(*parts))
            order = hashes.argsort(kind="stable")
            if len(order):
                self.tables[form] = hashes[order], item[order], at[order]

    def _hits(self, t: Template) -> np.ndarray:
        """Item, shift between text and item in words, whether by template, window
        length, and place in the text and in the item, per pair of equal windows."""
        found = [np.empty((6, 0), int)]
        for (by_template, size), (hashes, items, places) in self.tables.items():
            windows = window_hashes(t.tokens if by_template else t.words, size)
            low = np.searchsorted(hashes, windows)
            hit = np.flatnonzero(hashes[low.clip(max=len(hashes) - 1)] == windows)
            low = low[hit]
            if not len(hit):
                continue
            times = np.searchsorted(hashes, windows[hit], "right") - low
            which = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            at, item, place = np.repeat(hit, times), items[which], places[which]
            shift = at - place
            if by_template:
                shift = t.first[at] - [self.first[k][p] for k, p in zip(item, place)]
            same = np.ones(len(at), int)
            found.append(np.stack([item, shift, same * by_template, same * size, at, place]))
        hits = np.concatenate(found, axis=1)
        return hits[:, np.lexsort((hits[1], hits[0]))]

    def matches(self, text: str | None) -> list[tuple[int, int, float, bool]]:
        """Item id, windows, covered share and whether values differ, per matched item."""
        t = template(text)
        hits = self._hits(t)
        item, shift = hits[:2]
        if not len(item):
            return []
        # Copies of an item one after the other are at least its length apart.
        apart = np.diff(shift, prepend=0) > self.sizes[item] // 2
        cuts = np.flatnonzero((np.diff(item, prepend=-1) != 0) | apart)
        best: dict[int, tuple] = {}
        for a, b in zip(cuts, [*cuts[1:], len(item)]):
            k = int(item[a])
            match = self._covered(t, k, hits[2:, a:b])
            if match and (k not in best or best[k][2] < match[2]):
                best[k] = match
        if any(k in self.short for k in best):
            plain = _plain(text)
            best = {k: m for k, m in best.items()
                    if k not in self.short or self.short[k].search(plain)}
        return [best[k] for k in sorted(best)]

    def _covered(self, t: Template, k: int, hits: np.ndarray) -> tuple | None:
        """What the hits of one item close together say, if it is enough."""
        length, first = int(self.sizes[k]), self.first[k]
        covered = np.zeros(length, bool)
        by_template = hits[0] == 1
        _, size, _, place = hits[:, ~by_template]
        if len(place):
            covered[(place[:, None] + np.arange(size[0])).ravel()] = True
        quoted, windows, new_values = int(covered.sum()), len(np.unique(place)), False
        _, size, at, place = hits[:, by_template]
        if len(place):
            steps = np.arange(size[0])
            here, there = (place[:, None] + steps).ravel(), (at[:, None] + steps).ravel()
            old, new = self.values[k][here], t.values[there]
            # A full name may be followed by its first part alone.
            pairs = np.unique(np.stack([old, t.words[t.first[there]]]), axis=1)
            if pairs.shape[1] == len(np.unique(old)):
                for token in np.unique(here):
                    covered[first[token]:first[token + 1]] = True
                windows = max(windows, len(np.unique(place)))
                new_values = bool((old != new).any())
        total = int(covered.sum())
        if total >= max(COVERAGE * length, min(length, LEAST_WORDS)) or quoted >= LONG_QUOTE:
            return self.ids[k], windows, total / length, new_values
        return None


_MATCH = "array<struct<item_id:bigint,n_windows:int,coverage:double,new_values:boolean>>"


def _windows_of_items(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = [pd.DataFrame({"hash": hashes.view(np.int64), "item": key, "by_template": by_template, "size": size})
                 for key, text in zip(frame["item"], frame["text"]) for by_template, size, hashes, _ in _item(text)[1]]
        if parts:
            yield pd.concat(parts).drop_duplicates()


def _filter_of(windows: DataFrame) -> np.ndarray:
    """A set of bits, one for the first ``FILTER_BITS`` bits of each hash: of fixed size,
    whatever the benchmark holds."""
    found = windows.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit")).selectExpr(
        "shiftright(bit, 6) as word", "shiftleft(1L, cast(bit & 63 as int)) as mask")
    rows = found.groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows["word"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64).view(np.uint64)
    return bits


def _possible_windows(forms: list[tuple[bool, int]], bits):
    """Texts with windows that the benchmark may have, and the hashes of these."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                t, hits = template(text), [np.empty(0, np.uint64)]
                for by_template, size in forms:
                    hashes = window_hashes(t.tokens if by_template else t.words, size)
                    bit = hashes >> np.uint64(64 - FILTER_BITS)
                    hits.append(hashes[bits.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1])
                found.append(np.unique(np.concatenate(hits)).view(np.int64))
            frame["hashes"] = found
            yield frame[[len(hashes) > 0 for hashes in found]]

    return run


def _verified(texts: pd.Series, items: pd.Series) -> pd.Series:
    """What ``Benchmark.matches`` finds of the items that share a window with a text."""
    names = ("item_id", "n_windows", "coverage", "new_values")
    return pd.Series([[dict(zip(names, match)) for match in Benchmark(
        [(item_id, item["text"]) for item in found for item_id in item["ids"]]).matches(text)]
        for text, found in zip(texts, items)], dtype=object)


def found_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_key, found) for every text with benchmark items; ``text_key`` is its MD5.

    Windows of the benchmark and of the texts meet in a join. A filter of fixed size
    is broadcast before it, so that only texts and windows that may match get there.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = (benchmark.where("text is not null").groupBy("text").agg(F.collect_list("item_id").alias("ids"))
             .withColumn("item", F.md5("text")))
    path = work_dir(spark, "benchmark-windows")
    (items.select("item", "text").mapInPandas(_windows_of_items, "hash long, item string, by_template boolean, size int")
     .write.parquet(path))
    windows = spark.read.parquet(path)
    # Windows have a dozen lengths at most.
    forms = [tuple(row) for row in windows.select("by_template", "size").distinct().collect()]
    bits = spark.sparkContext.broadcast(_filter_of(windows))

    path = work_dir(spark, "possible-windows")
    (docs.where("text is not null").select(F.md5("text").alias("text_key"), "text")
     .mapInPandas(_possible_windows(forms, bits), "text_key string, text string, hashes array<bigint>")
     .write.parquet(path))
    possible = spark.read.parquet(path)
    shared = (possible.select("text_key", F.explode("hashes").alias("hash")).distinct()
              .join(windows.select("hash", "item").distinct(), "hash").select("text_key", "item").distinct())
    candidates = shared.join(items, "item").groupBy("text_key").agg(
        F.collect_list(F.struct("ids", "text")).alias("items"))
    texts = possible.groupBy("text_key").agg(F.first("text").alias("text"))
    verify = F.pandas_udf(_verified, _MATCH).asNondeterministic()
    return (texts.join(candidates, "text_key").select("text_key", verify("text", "items").alias("found"))
            .where(F.size("found") > 0))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per contaminated document and item, with the covered share."""
    return (docs.select("doc_id", F.md5("text").alias("text_key")).join(found_items(docs, benchmark), "text_key")
            .select("doc_id", F.inline("found")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found."""
    found = found_items(docs, benchmark).select(F.col("text_key").alias("found_key"))
    return docs.join(found, F.md5(docs["text"]) == F.col("found_key"), "left_anti")
