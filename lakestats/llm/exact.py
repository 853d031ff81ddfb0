"""Exact duplicates: texts that are equal once white space is deleted.

Every text, as bytes without white space, goes into a Patricia trie, whose
terminal nodes know the best row with that text:

1. A trie per input task merges the copies that the task reads. Its size is
   bounded: the largest subtree is handed on when the trie outgrows ``BUDGET``.
2. The texts that remain are partitioned by length and content hash. There they
   meet their copies from other tasks, again compared byte by byte in a trie.

A text held by very many rows so costs the second step one row per task of the
first, and the rows themselves are only told which trie node they belong to.

Of equal texts the row with the most characters (code points, white space
included) stays, then the one with the smallest id. Nulls count as empty texts,
which are equal to each other and to blank ones. Exactly one row of a group
stays, also when whole rows are repeated; null ids come last. Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from lakestats.llm.batches import MOST_BYTES, bound_batches
from lakestats.llm.repeats import common_prefix
from lakestats.session import work_dir

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of text that the trie of one task holds, with what its nodes take.
BUDGET = 64 << 20
_NODE_BYTES = 400


class Node:
    """``label`` leads here from the parent. A terminal node has the ``best`` rank
    of its text, the number of ``copies`` and a ``name``."""

    __slots__ = ("label", "children", "best", "copies", "name")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.best: tuple | None = None
        self.copies = 0
        self.name = 0

    def add(self, rank: tuple, copies: int, name: int) -> None:
        """One more holder of the text; the smallest rank is the best."""
        if self.best is None:
            self.best, self.name = rank, name
        elif rank < self.best:
            self.best = rank
        self.copies += copies


class PatriciaTrie:
    """A compressed radix trie over byte strings."""

    def __init__(self):
        self.root = Node(b"")
        self.size = 0

    def node_of(self, text: bytes) -> Node:
        """The node where a text ends, made if it is not there."""
        node, depth = self.root, 0
        while depth < len(text):
            parent, node = node, node.children.get(text[depth])
            if node is None:
                node = parent.children[text[depth]] = Node(text[depth:])
                self.size += len(node.label) + _NODE_BYTES
                return node
            if not text.startswith(node.label, depth):
                shared = common_prefix(node.label, text[depth:depth + len(node.label)])
                fork = parent.children[text[depth]] = Node(node.label[:shared])
                node.label = node.label[shared:]
                fork.children[node.label[0]] = node
                node = fork
                self.size += _NODE_BYTES
            depth += len(node.label)
        return node

    def take_largest(self) -> Iterator[tuple[bytes, Node]]:
        """Cut off the largest subtree below the root and give its texts; the
        empty text, which ends at the root, goes with the last one."""
        branches = self.root.children
        if branches:
            sizes = {byte: sum(len(node.label) + _NODE_BYTES for _, node in _walk(branch))
                     for byte, branch in branches.items()}
            largest = max(sizes, key=sizes.get)
            self.size -= sizes[largest]
            yield from _terminals(branches.pop(largest))
        if not branches and self.root.best is not None:
            root, self.root = self.root, Node(b"")
            yield b"", root

    def take_all(self) -> Iterator[tuple[bytes, Node]]:
        while self.root.children or self.root.best is not None:
            yield from self.take_largest()


def _walk(branch: Node) -> Iterator[tuple[bytes, Node]]:
    """All nodes of a subtree with the text that leads to their parent."""
    stack = [(b"", branch)]
    while stack:
        before, node = stack.pop()
        yield before, node
        if node.children:
            text = before + node.label
            stack += [(text, child) for child in node.children.values()]


def _terminals(branch: Node) -> Iterator[tuple[bytes, Node]]:
    return ((before + node.label, node) for before, node in _walk(branch) if node.best is not None)


def _rank(chars: int, doc_id, row: int) -> tuple:
    return -chars, doc_id is None, doc_id, row


def _merge_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the trie node of its text; each node's text once, in rows of
    their own without a ``row``."""
    trie, schema = PatriciaTrie(), None
    row = TaskContext.get().partitionId() << 33  # rows are numbered across all tasks

    def texts(found: Iterator[tuple[bytes, Node]]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, node in found:
            chars, _, doc_id, best_row = node.best
            rows.append((None, doc_id, node.name, text, -chars, best_row, node.copies))
            size += len(text)
            if size > MOST_BYTES:
                yield _batch(rows, schema)
                rows, size = [], 0
        if rows:
            yield _batch(rows, schema)

    for batch in batches:
        schema = pa.schema([("row", pa.int64()), batch.schema.field("doc_id"), ("node", pa.int64()),
                            ("text", pa.binary()), ("chars", pa.int64()), ("best_row", pa.int64()),
                            ("copies", pa.int64())])
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            text = text or ""
            node = trie.node_of(text.encode().translate(None, WHITE_SPACE))
            node.add(_rank(len(text), doc_id, row), 1, row)
            rows.append((row, doc_id, node.name, None, None, None, None))
            row += 1
        yield _batch(rows, schema)
        while trie.size > BUDGET:
            yield from texts(trie.take_largest())
    yield from texts(trie.take_all())


def _merge_across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of the first step, the row that stays of all equal texts.
    Rows come ordered by length and hash, so a trie holds the texts of one such key."""
    trie, key, held, schema = PatriciaTrie(), None, [], None

    def decided() -> list[tuple]:
        return [(name, node.best[2], node.best[3], node.copies, key[1]) for name, node in held]

    for batch in batches:
        schema = pa.schema([("node", pa.int64()), batch.schema.field("doc_id").with_name("keep_id"),
                            ("keep_row", pa.int64()), ("group_size", pa.int64()),
                            ("text_sha256", pa.string())])
        done = []
        for name, text, chars, doc_id, row, copies, *its_key in zip(*(
                batch.column(c).to_pylist() for c in (
                    "node", "text", "chars", "doc_id", "best_row", "copies", "size", "digest"))):
            if its_key != key:
                done += decided()
                trie, key, held = PatriciaTrie(), its_key, []
            node = trie.node_of(text)
            node.add(_rank(chars, doc_id, row), copies, name)
            held.append((name, node))
        if done:
            yield _batch(done, schema)
    if held:
        yield _batch(decided(), schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def exact_groups(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the id that stays (keep_id), the rows of its group, whether
    it is the one ``kept``, and the SHA-256 of its text without white space."""
    spark = docs.sparkSession
    bound_batches(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    path = work_dir(spark, "equal-texts")
    docs.select("doc_id", "text").mapInArrow(
        _merge_in_task, f"row long, doc_id {id_type}, node long, text binary, chars long,"
        "best_row long, copies long").write.parquet(path)
    stored = spark.read.parquet(path)
    texts = stored.where("row is null").withColumns({
        "size": F.octet_length("text"), "digest": F.sha2("text", 256)})
    decided = (texts.repartition("size", "digest").sortWithinPartitions("size", "digest")
               .mapInArrow(_merge_across_tasks, f"node long, keep_id {id_type},"
                           "keep_row long, group_size long, text_sha256 string"))
    return (stored.where("row is not null").select("row", "doc_id", "node").join(decided, "node")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    "text_sha256"))
