"""WARC archives of web pages: writing, and reading with segment reassembly.

Payloads are sent in chunked transfer framing. A record whose block is longer
than ``SEGMENT`` bytes is written as a first segment and continuation records,
which name it as their origin. The reader groups segments by origin, orders
them by number, verifies the total length and decodes the chunks. Of records
with equal payloads one is the response and the others are revisits without a
payload.

An archive is one gzip member per file; the writer ends every record with the
blank lines that the format asks for. A null page counts as empty. Rows that
repeat the largest page id of a payload are responses too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestats.llm.batches import bound_batches
from lakestats.session import work_dir

#: Largest block of one record, and most records of one archive file: a file
#: has at most 128 MB before compression.
SEGMENT = 1 << 16
RECORDS_PER_FILE = 2000
CHUNK = 1 << 14
DATE = "2026-01-01T00:00:00Z"
END = b"\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def records(record_id: str, page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, revisit: bool) -> list[bytes]:
    """The record of one page, cut into segments if it is long."""
    common = {"WARC-Date": DATE, "WARC-Target-URI": None if url is None else re.sub(r"\s", "%20", url),
              "WARC-Payload-Digest": f"sha1:{digest}"}
    own = {"WARC-Record-ID": f"<urn:page:{record_id}>", "WARC-Page-ID": page_id}
    kind = "Content-Type: text/html; charset=utf-8\r\n"
    if revisit:
        head = f"HTTP/1.1 200 OK\r\n{kind}Content-Length: {len(payload)}\r\n\r\n".encode()
        return [_record({"WARC-Type": "revisit", **own, **common, "WARC-Profile": REVISIT,
                         "WARC-Refers-To-Page": refers_to,
                         "Content-Type": "application/http;msgtype=response"}, head)]
    chunks = [payload[k:k + CHUNK] for k in range(0, len(payload), CHUNK)]
    block = b"".join([f"HTTP/1.1 200 OK\r\n{kind}Transfer-Encoding: chunked\r\n\r\n".encode(),
                      *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"])
    cuts = range(0, len(block), SEGMENT)
    out = []
    for number, at in enumerate(cuts, 1):
        segment = {}
        if len(cuts) > 1:
            segment["WARC-Segment-Number"] = number
        if number > 1:
            segment["WARC-Segment-Origin-ID"] = own["WARC-Record-ID"]
            if number == len(cuts):
                segment["WARC-Segment-Total-Length"] = len(block)
            first = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{record_id}:{number}>"}
        else:
            first = {"WARC-Type": "response", **own}
        out.append(_record({**first, **common, **segment,
                            "Content-Type": "application/http;msgtype=response"},
                           block[at:at + SEGMENT]))
    return out


def _records(record_id: pd.Series, page_id: pd.Series, url: pd.Series, html: pd.Series,
             digest: pd.Series, refers_to: pd.Series) -> pd.Series:
    rows = zip(record_id, page_id.astype(object).where(page_id.notna(), None), url, html, digest,
               refers_to.astype(object).where(refers_to.notna(), None))
    return pd.Series([records(r, None if p is None else int(p), u, h.encode(), d,
                              None if t is None else int(t), t is not None)
                      for r, p, u, h, d, t in rows], dtype=object)


def _digests(html: pd.Series) -> pd.Series:
    """Bare base32 SHA-1 of the UTF-8 payload."""
    return pd.Series([_digest(h.encode()) for h in html], dtype=object)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``."""
    bound_batches(pages.sparkSession)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    key = F.sha1(F.col("html").cast("binary"))
    # The response of a payload: equal payloads combine before the shuffle.
    largest = rows.groupBy(key.alias("payload")).agg(F.max("page_id").alias("response"))
    placed = rows.withColumn("payload", key).join(largest, "payload")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    record_id = F.concat_ws("-", F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
                            F.monotonically_increasing_id())
    (placed.select(F.explode(F.pandas_udf(_records, "array<binary>")(record_id, "page_id", "url", "html",
                                      F.pandas_udf(_digests, "string")("html"), refers_to)).alias("record"))
     .select(F.col("record").cast("string").alias("value"))  # bytes as they are
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse(archive: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream."""
    buffer = b""
    for part in archive:
        buffer += part
        at = 0
        while (head := buffer.find(END, at)) >= 0:
            headers = dict(line.split(": ", 1) for line in
                           buffer[at:head].decode().split("\r\n")[1:])
            end = head + 4 + int(headers["Content-Length"])
            if len(buffer) < end + 4:
                break
            if buffer[end:end + 4] != END:
                raise ValueError(f"record {headers.get('WARC-Record-ID')} has a wrong length")
            yield headers, buffer[head + 4:end]
            at = end + 4
        buffer = buffer[at:]
    if buffer:
        raise ValueError("the archive ends inside a record")


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in parts of bounded size."""
    while data:
        member = zlib.decompressobj(31)
        while not member.eof:
            part = member.decompress(data, 1 << 22)
            data = member.unconsumed_tail
            if not part and not data and not member.eof:
                raise ValueError("the archive is truncated")
            yield part
        data = member.unused_data


_SEGMENT = ("origin string, number int, total long, page_id long, record_type string,"
            "digest string, refers_to long, block binary")


def _segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in _SEGMENT.split(",")]
    number = lambda value: None if value is None else int(value)
    for frame in frames:
        for content in frame["content"]:
            rows, held = [], 0
            for h, block in parse(_inflated(content)):
                rows.append((h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]),
                             int(h.get("WARC-Segment-Number", 1)),
                             number(h.get("WARC-Segment-Total-Length")), number(h.get("WARC-Page-ID")),
                             h["WARC-Type"], h["WARC-Payload-Digest"].removeprefix("sha1:"),
                             number(h.get("WARC-Refers-To-Page")), block))
                held += len(block)
                if held > 1 << 23:
                    yield _frame(rows, names)
                    rows, held = [], 0
            yield _frame(rows, names)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({c: "Int64" for c in ("total", "page_id", "refers_to")})


def payload_of(block: bytes) -> tuple[int, str | None]:
    """Length and digest of the payload of an HTTP block. Without chunks the
    block has headers only, which state the length."""
    head, _, body = block.partition(END)
    if b"Transfer-Encoding: chunked" not in head:
        return int(re.search(rb"Content-Length: (\d+)", head)[1]), None
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line], 16)
        if not size:
            break
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
    payload = b"".join(parts)
    return len(payload), _digest(payload)


def _payload(block: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([payload_of(b) for b in block], columns=["bytes", "digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: payload length and digest, record type and what it refers to.

    A group holds the segments of one record. Segments that are missing, or a
    payload that is not what its digest says, stop the job.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInPandas(_segments, _SEGMENT)
    first = F.min_by(F.struct("page_id", "record_type", "digest", "refers_to"), "number")
    whole = segments.groupBy("origin").agg(
        first.alias("r"), F.max("total").alias("total"), F.max("number").alias("last"),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"))
    block = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["block"]))
    joined = whole.withColumn("block", block)
    sound = (F.size("parts") == F.col("last")) & (
        F.octet_length("block") == F.coalesce("total", F.octet_length("block")))
    checked = joined.select("r", F.when(sound, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("missing segments of "), F.col("origin")))).alias("block"))
    read = checked.select("r", F.pandas_udf(_payload, "bytes long, digest string")("block").alias("p"))
    digest = F.when(F.coalesce("p.digest", "r.digest") == F.col("r.digest"), F.col("r.digest")
                    ).otherwise(F.raise_error(F.lit("a payload differs from its digest")))
    return read.select("r.page_id", F.col("p.bytes").alias("payload_bytes"),
                       digest.alias("payload_digest"), "r.record_type", "r.refers_to")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write archives of the pages under the shared folder and read them back."""
    path = work_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
