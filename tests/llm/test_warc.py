"""WARC archives: exact round trips and damaged input."""

import base64
import hashlib
import zlib

import pytest

from lakestats.llm import warc
from lakestats.session import work_dir
from tests.llm.texts import by_id

SCHEMA = "page_id long, url string, html string, record string, block int"


def pages(spark, htmls):
    return spark.createDataFrame([(k, f"http://a.example/{k} x", h, "r", 1)
                                  for k, h in enumerate(htmls)], SCHEMA)


def test_round_trip(spark):
    long = "".join(f"<p>{k} ä\r\n\r\n</p>" for k in range(40_000))  # several segments
    htmls = [None, "", "<p>a</p>", "<p>é\r\n\r\n0\r\n\r\n</p>", "<p>a</p>", long, long, "\n"]
    rows = by_id(warc.archive_round_trip(pages(spark, htmls)), "page_id")
    assert len(rows) == len(htmls)
    for k, html in enumerate(htmls):
        payload = (html or "").encode()
        last = max(j for j, other in enumerate(htmls) if (other or "") == (html or ""))
        assert rows[k].payload_bytes == len(payload)
        assert rows[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[k].record_type == ("response" if k == last else "revisit")
        assert rows[k].refers_to == (None if k == last else last)


def test_empty_table_and_repeated_rows(spark):
    assert warc.archive_round_trip(pages(spark, ["x"]).limit(0)).count() == 0
    twice = pages(spark, ["x"]).union(pages(spark, ["x"]))
    assert [r.record_type for r in warc.archive_round_trip(twice).collect()] == ["response"] * 2


def test_null_page_id_and_url(spark):
    rows = spark.createDataFrame([(None, None, "a", "r", 1), (None, None, None, "r", 1)], SCHEMA)
    found = warc.archive_round_trip(rows).collect()
    assert sorted(r.payload_bytes for r in found) == [0, 1]
    assert {r.page_id for r in found} == {None}


def test_missing_segment_stops_the_job(spark, tmp_path):
    """A made-up archive from which one continuation record was cut."""
    payload = b"abcdefgh" * 40_000
    records = warc.records("7", 7, "http://a.example/", payload, "X", None, False)
    assert len(records) > 3
    with open(tmp_path / "cut.warc.gz", "wb") as file:
        gzip = zlib.compressobj(wbits=31)
        file.write(gzip.compress(b"".join(r + warc.END for r in records[:1] + records[2:])) + gzip.flush())
    with pytest.raises(Exception, match="missing segments"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_records_written_elsewhere_are_read(spark):
    """Each record may be a gzip member of its own."""
    records = warc.records("1", 1, None, b"<p>x</p>", warc._digest(b"<p>x</p>"), None, False)
    data = b""
    for record in records * 2:
        gzip = zlib.compressobj(wbits=31)
        data += gzip.compress(record + warc.END) + gzip.flush()
    assert len(list(warc.parse(warc._inflated(data)))) == 2
    with pytest.raises(ValueError, match="truncated|inside"):
        list(warc.parse(warc._inflated(data[:-20])))
    assert work_dir(spark, "warc") != work_dir(spark, "warc")
