"""File topics read by offset, as a streaming source of their own.

Spark's file source takes whole files. This one knows offsets: a micro-batch takes
at most so many messages whatever the files hold, and a new stream starts at the
first or the newest message, or at a point in time. Progress is the next offset of
every topic partition, kept in the stream's checkpoint.

The driver's part reads footers and, where those don't decide, the offset column
of single row groups; the messages are read by the tasks, one row group each. The
files must lie where both reach them (a mounted folder, HDFS or an object store).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "offset_topic"
EARLIEST, LATEST = "earliest", "latest"

RECORD = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                    ("key", pa.binary()), ("value", pa.binary()),
                    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32())])

#: (topic, partition)
Slot = tuple[str, int]


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class Chunk:
    """The messages of one topic partition in one row group."""

    first: int
    last: int
    count: int
    newest: datetime
    file: str
    row_group: int


def _chunks(files: fs.FileSystem, path: str) -> Iterator[tuple[Slot, Chunk]]:
    with files.open_input_file(path) as source:
        parquet = pq.ParquetFile(source)
        names = parquet.schema_arrow.names
        for k in range(parquet.num_row_groups):
            group = parquet.metadata.row_group(k)
            if not group.num_rows:
                continue
            columns = {name: group.column(names.index(name)) for name in ("topic", "partition", "offset", "timestamp")}
            # Times in the older format have no statistics that can be read.
            stats = {name: None if column.physical_type == "INT96" else column.statistics
                     for name, column in columns.items()}
            if all(s is not None and s.has_min_max for s in stats.values()) and all(
                    stats[name].min == stats[name].max for name in ("topic", "partition")):
                newest = stats["timestamp"].max
                yield ((stats["topic"].min, stats["partition"].min), Chunk(
                    stats["offset"].min, stats["offset"].max, group.num_rows,
                    newest if newest.tzinfo else newest.replace(tzinfo=timezone.utc), path, k))
                continue
            rows = parquet.read_row_group(k, columns=list(stats)).cast(
                pa.schema([RECORD.field(name) for name in stats]))
            found = rows.group_by(["topic", "partition"]).aggregate(
                [("offset", "min"), ("offset", "max"), ("offset", "count"), ("timestamp", "max")])
            for row in found.to_pylist():
                yield (row["topic"], row["partition"]), Chunk(
                    row["offset_min"], row["offset_max"], row["offset_count"], row["timestamp_max"], path, k)


def _messages(files: fs.FileSystem, chunk: Chunk, slot: Slot, columns: list[str]) -> pa.Table:
    with files.open_input_file(chunk.file) as source:
        wanted = list(dict.fromkeys(["topic", "partition", *columns]))
        rows = pq.ParquetFile(source).read_row_group(chunk.row_group, columns=wanted)
    rows = rows.select(wanted).cast(pa.schema([RECORD.field(name) for name in wanted]))
    return rows.filter((pc.field("topic") == slot[0]) & (pc.field("partition") == slot[1])).select(columns)


class TopicIndex:
    """Where the messages of a topic lie; files are looked at once."""

    def __init__(self, path: str):
        self.files, self.path = _file_system(path)
        self.seen: set[str] = set()
        self.chunks: dict[Slot, list[Chunk]] = {}

    def refresh(self) -> None:
        """Take in files that are new."""
        found = [self.files.get_file_info(self.path)]
        if found[0].type == fs.FileType.Directory:
            found = self.files.get_file_info(fs.FileSelector(self.path, recursive=True))
        for info in found:
            hidden = any(part[:1] in "._" for part in info.path[len(self.path):].split("/") if part)
            if info.type != fs.FileType.File or hidden or info.path in self.seen:
                continue
            for slot, chunk in _chunks(self.files, info.path):
                self.chunks.setdefault(slot, []).append(chunk)
            self.seen.add(info.path)
        for chunks in self.chunks.values():
            chunks.sort(key=lambda chunk: (chunk.first, chunk.last))

    def stretches(self, slot: Slot, position: int) -> Iterator[list[Chunk]]:
        """Chunks with messages from ``position`` on, in order; those whose offsets
        interleave come together."""
        together: list[Chunk] = []
        for chunk in self.chunks.get(slot, []):
            if chunk.last < position:
                continue
            if together and chunk.first > max(other.last for other in together):
                yield together
                together = []
            together.append(chunk)
        if together:
            yield together

    def column(self, slot: Slot, chunks: list[Chunk], names: list[str]) -> pa.Table:
        return pa.concat_tables([_messages(self.files, chunk, slot, names) for chunk in chunks])

    def backlog(self, slot: Slot, position: int) -> int:
        """Messages from ``position`` on."""
        total = 0
        for chunks in self.stretches(slot, position):
            if chunks[0].first >= position:
                total += sum(chunk.count for chunk in chunks)
            else:
                offsets = self.column(slot, chunks, ["offset"])["offset"].to_numpy()
                total += int((offsets >= position).sum())
        return total

    def after(self, slot: Slot, position: int, count: int) -> int:
        """The position once ``count`` more messages are taken."""
        for chunks in self.stretches(slot, position):
            if not count:
                break
            held = sum(chunk.count for chunk in chunks)
            if chunks[0].first >= position and held <= count:
                count -= held
                position = max(chunk.last for chunk in chunks) + 1
                continue
            offsets = np.sort(self.column(slot, chunks, ["offset"])["offset"].to_numpy())
            offsets = offsets[offsets >= position][:count]
            count -= len(offsets)
            position = int(offsets[-1]) + 1
        return position

    def end(self, slot: Slot) -> int:
        return max(chunk.last for chunk in self.chunks[slot]) + 1

    def first_since(self, slot: Slot, time: datetime) -> int:
        """The smallest offset with that timestamp or a later one, else the end."""
        for chunks in self.stretches(slot, 0):
            if max(chunk.newest for chunk in chunks) >= time:
                rows = self.column(slot, chunks, ["offset", "timestamp"])
                return pc.min(rows.filter(pc.field("timestamp") >= pa.scalar(
                    time, RECORD.field("timestamp").type))["offset"]).as_py()
        return self.end(slot)


def shares(backlogs: dict[Slot, int], most: int) -> dict[Slot, int]:
    """Divide ``most`` messages over the topic partitions by what waits in each."""
    total = sum(backlogs.values())
    if total <= most:
        return backlogs
    taken = {slot: most * waiting // total for slot, waiting in backlogs.items()}
    left = most - sum(taken.values())
    for slot in sorted(backlogs, key=lambda slot: (taken[slot] - backlogs[slot], slot)):
        more = min(left, backlogs[slot] - taken[slot], 1)
        taken[slot], left = taken[slot] + more, left - more
    return taken


@dataclass
class RowGroup(InputPartition):
    """What one task reads: a row group, and the offsets wanted per topic partition."""

    file: str
    row_group: int
    wanted: dict[Slot, tuple[int, int]]

    def __post_init__(self):
        super().__init__((self.file, self.row_group))


class OffsetTopicReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.start = options.get("start", EARLIEST)
        self.most = int(options.get("most", 0))
        self.position: dict[Slot, int] | None = None
        self.index: TopicIndex | None = None

    def _index(self) -> TopicIndex:
        if self.index is None:
            self.index = TopicIndex(self.path)
        self.index.refresh()
        return self.index

    @staticmethod
    def _written(position: dict[Slot, int]) -> dict:
        topics: dict[str, dict[str, int]] = {}
        for (topic, partition), offset in sorted(position.items()):
            topics.setdefault(topic, {})[str(partition)] = offset
        return topics

    @staticmethod
    def _read(offsets: dict) -> dict[Slot, int]:
        return {(topic, int(partition)): offset for topic, partitions in offsets.items()
                for partition, offset in partitions.items()}

    def initialOffset(self) -> dict:
        index = self._index()
        if self.start == EARLIEST:
            position = {slot: chunks[0].first for slot, chunks in index.chunks.items()}
        elif self.start == LATEST:
            position = {slot: index.end(slot) for slot in index.chunks}
        else:
            time = datetime.fromisoformat(self.start)
            time = time if time.tzinfo else time.replace(tzinfo=timezone.utc)
            position = {slot: index.first_since(slot, time) for slot in index.chunks}
        self.position = position
        return self._written(position)

    def latestOffset(self) -> dict:
        # Spark asks before it plans a batch. After a restart it first plans an
        # empty one at the offsets of the checkpoint, which sets the position.
        if self.position is None:
            self.initialOffset()
        index = self._index()
        for slot, chunks in index.chunks.items():
            self.position.setdefault(slot, chunks[0].first)
        if not self.most:
            self.position |= {slot: max(index.end(slot), self.position[slot]) for slot in index.chunks}
        else:
            waiting = {slot: index.backlog(slot, self.position[slot]) for slot in index.chunks}
            self.position |= {slot: index.after(slot, self.position[slot], count)
                              for slot, count in shares(waiting, self.most).items() if count}
        return self._written(self.position)

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        before, after = self._read(start), self._read(end)
        if self.position is None:
            self.position = dict(after)
        groups: dict[tuple[str, int], dict[Slot, tuple[int, int]]] = {}
        if before != after:
            index = self._index()
            for slot, stop in after.items():
                for chunk in index.chunks.get(slot, []):
                    first = before.get(slot, chunk.first)
                    if chunk.first < stop and chunk.last >= first:
                        groups.setdefault((chunk.file, chunk.row_group), {})[slot] = (first, stop)
        return [RowGroup(file, k, wanted) for (file, k), wanted in sorted(groups.items())]

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(self.path)
        with files.open_input_file(partition.file) as source:
            rows = pq.ParquetFile(source).read_row_group(partition.row_group, columns=RECORD.names)
        rows = rows.select(RECORD.names).cast(RECORD)
        for (topic, number), (first, stop) in partition.wanted.items():
            mine = rows.filter((pc.field("topic") == topic) & (pc.field("partition") == number)
                               & (pc.field("offset") >= first) & (pc.field("offset") < stop))
            yield from mine.sort_by("offset").to_batches(max_chunksize=10_000)


class OffsetTopic(DataSource):
    """``spark.readStream.format("offset_topic")`` with the options ``path``,
    ``start`` (earliest, latest or an ISO time, UTC unless it says otherwise) and
    ``most``, the messages of a micro-batch."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return ("topic string, partition int, offset bigint, key binary, value binary,"
                "timestamp timestamp, timestamp_type int")

    def streamReader(self, schema) -> OffsetTopicReader:
        return OffsetTopicReader(self.options)
