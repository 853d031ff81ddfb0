"""Landing CSV records rebuilt from physical lines, checked against Python's
csv module, and the incremental keyed merge."""

from __future__ import annotations

import csv
import io
import tempfile

import pytest

from lakestats.jobs import landing as jobs
from lakestats.plans.landing_merge import current_bio, merge_landing_lines
from lakestats.schemas import BIO_COLUMNS
from lakestats.sources import landing as landing_source
from lakestats.sources.landing import read_split_csv
from lakestats.sources.tables import read_table
from tests.test_session import shuffle_files


def _python_records(lines):
    """(file, first_line, fields) of every non-header record, by csv."""
    out = []
    by_file = {}
    for f, n, text in lines:
        by_file.setdefault(f, []).append((n, text[:-1] if text.endswith("\r") else text))
    for f, rows in by_file.items():
        rows.sort()
        text = "\n".join(t for _, t in rows)
        reader = csv.reader(io.StringIO(text, newline=""))
        starts = []
        # Line where each record starts: count physical lines consumed.
        consumed = 0
        records = []
        for rec in reader:
            starts.append(rows[consumed][0])
            consumed = reader.line_num
            records.append(rec)
        for start, rec in list(zip(starts, records))[1:]:
            out.append((f, start, [v if v != "" else None for v in rec]))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_records_match_python_csv(spark, folder, request):
    root = request.getfixturevalue(folder)
    lines = [tuple(r) for r in read_table(spark, root, "bio_landing_lines").collect()]
    want = _python_records(lines)
    good = sorted((f, s, tuple(v)) for f, s, v in want if len(v) == 10)
    bad = sorted((f, s, len(v)) for f, s, v in want if len(v) != 10)
    records = landing_source.records_from_lines(read_table(spark, root, "bio_landing_lines"))
    got_good = landing_source.well_formed_records(records).collect()
    got = sorted((r["file_name"], r["first_line"],
                  tuple([str(r["athlete_id"]) if r["athlete_id"] is not None else None]
                        + [r[c] for c in BIO_COLUMNS[1:]])) for r in got_good)
    assert [(f, s) for f, s, _ in got] == [(f, s) for f, s, _ in good]
    for (_, _, a), (_, _, b) in zip(got, good):
        assert a[1:] == b[1:]
    got_bad = sorted((r["file_name"], r["first_line"], r["fields"])
                     for r in jobs.landing_bio_quarantine(spark, root).collect())
    assert got_bad == bad


def test_records_across_blocks(spark, monkeypatch):
    # Made-up landing lines: quoted line breaks, doubled quotes, a carriage
    # return, too few and too many fields, and blocks of two lines so that
    # records cross block boundaries.
    monkeypatch.setattr(landing_source, "BLOCK_LINES", 2)
    header = ",".join(BIO_COLUMNS)
    text_lines = [header,
                  '1,"Ann ""A"" Lee",Female,1980,"170',
                  '",60,X,XXA,"multi',
                  'line, with comma',
                  'end",\r',
                  '2,Bob,Male,,,,,,,',
                  '3,Too,Few',
                  '4,a,b,c,d,e,f,g,h,i,extra']
    rows = [("f1.csv", i + 1, t) for i, t in enumerate(text_lines)]
    rows += [("f2.csv", 1, header), ("f2.csv", 2, '5,"E",Male,,,,,,,')]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    records = landing_source.records_from_lines(lines)
    good = {r["athlete_id"]: r for r in landing_source.well_formed_records(records).collect()}
    assert sorted(good) == [1, 2, 5]
    assert good[1]["name"] == 'Ann "A" Lee' and good[1]["height"] == "170\n"
    assert good[1]["description"] == "multi\nline, with comma\nend"
    assert good[1]["special_notes"] is None
    assert good[1]["first_line"] == 2 and good[5]["first_line"] == 2
    bad = sorted((r["first_line"], r["fields"])
                 for r in landing_source.quarantined_records(records).collect())
    assert bad == [(7, 3), (8, 11)]
    expected = _python_records(rows)
    assert len(expected) == 5


def test_upsert_keeps_last_record_and_skips_merged_files(spark, sf001):
    lines = read_table(spark, sf001, "bio_landing_lines")
    path = tempfile.mkdtemp(prefix="upsert-")
    assert merge_landing_lines(spark, lines, path) > 0
    assert merge_landing_lines(spark, lines, path) == 0
    merged = {r["athlete_id"]: tuple(r) for r in current_bio(spark, path).collect()}
    raw = [tuple(r) for r in lines.collect()]
    last = {}
    for f, start, fields in sorted(_python_records(raw), key=lambda x: (x[0], x[1])):
        if len(fields) == 10:
            last[int(fields[0])] = tuple([int(fields[0])] + fields[1:])
    assert merged == last


def test_upsert_file_by_file_equals_all_at_once(spark):
    # Made-up records: the same id in two files, merged in either order.
    header = ",".join(BIO_COLUMNS)
    rows = [("a.csv", 1, header), ("a.csv", 2, "7,Old,Male,,,,,,,"), ("a.csv", 3, "8,Keep,Female,,,,,,,"),
            ("b.csv", 1, header), ("b.csv", 2, "7,New,Male,,,,,,,")]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    together, apart = tempfile.mkdtemp(), tempfile.mkdtemp()
    merge_landing_lines(spark, lines, together)
    merge_landing_lines(spark, lines.filter("file_name = 'b.csv'"), apart)
    merge_landing_lines(spark, lines.filter("file_name = 'a.csv'"), apart)
    a = sorted(tuple(r) for r in current_bio(spark, together).collect())
    b = sorted(tuple(r) for r in current_bio(spark, apart).collect())
    assert a == b and [r[1] for r in a] == ["New", "Keep"]


@pytest.fixture
def small_ranges(spark):
    """Files are read in ranges of 30 kB, each by its own task."""
    settings = {"spark.sql.files.maxPartitionBytes": "30000", "spark.sql.files.openCostInBytes": "30000"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_large_file_is_read_in_ranges(spark, sf001, small_ranges):
    """Same types and rows as from a task per file, malformed records included."""
    folder = tempfile.mkdtemp()
    lines = read_table(spark, sf001, "bio_landing_lines").orderBy("file_name", "line_number").collect()
    for name in {r.file_name for r in lines}:
        with open(f"{folder}/{name.replace('/', '-')}", "w", newline="") as file:
            file.writelines(f"{r.line}\n" for r in lines if r.file_name == name)
    whole = landing_source.read_landing_csv(spark, folder, multiline=True, malformed="bad")
    split = landing_source.read_split_csv(spark, folder, malformed="bad")
    assert spark.read.text(folder).rdd.getNumPartitions() > 20
    assert split.schema == whole.schema
    rows = [sorted(map(str, df.drop("bad").collect())) for df in (split, whole)]
    assert rows[0] == rows[1] and len(rows[0]) > 2000
    bad = [[r for r in df.collect() if r.bad is not None] for df in (split, whole)]
    assert len(bad[0]) == len(bad[1]) > 0


def test_types_are_inferred_as_by_the_csv_reader(spark, small_ranges):
    folder = tempfile.mkdtemp()
    # Made-up rows with line breaks, empty fields and one type a column.
    with open(f"{folder}/a.csv", "w", newline="") as file:
        file.write("i,l,d,day,time,b,s,none,nan\n" + "".join(
            f'{k},{k * 10**10},{k}.5,2026-01-{k % 28 + 1:02d},2026-01-01 10:00:{k % 60:02d},{"tf"[k % 2] == "t"},'
            f'"x\n""{k}"", y",,{"nan" if k % 9 == 0 else k}\n' for k in range(3000)))
    whole, split = (read(spark, folder) for read in (
        lambda *a: landing_source.read_landing_csv(*a, multiline=True), landing_source.read_split_csv))
    assert split.schema == whole.schema and split.exceptAll(whole).count() == 0 and split.count() == 3000


def test_lines_without_open_quotes_are_not_shuffled(spark):
    """Their text stays where it is read; only counts per block go over the network."""
    work = tempfile.mkdtemp()
    (spark.range(20_000).selectExpr("id", "concat('\"', sha2(string(id), 512), ', x\"') as text").coalesce(2)
     .write.options(header=True, escape='"').csv(f"{work}/plain"))
    before = shuffle_files(spark)
    table = read_split_csv(spark, f"{work}/plain")
    table.write.parquet(f"{work}/table")
    assert spark.read.parquet(f"{work}/table").count() == 20_000
    assert sum(file.stat().st_size for file in shuffle_files(spark) - before) < 200_000


def test_lines_with_open_quotes_are_not_shuffled(spark, small_ranges):
    """Records over several lines are put together where they are read, also those of
    several ranges; only the parts of these go over the network."""
    work = tempfile.mkdtemp()
    # Made-up rows; every third has line breaks within quotes, one is longer than two ranges.
    rows = [(k, f"{k:064d}\n,\n\"\n{k}" if k % 3 == 0 else f"{k:064d}") for k in range(20_000)]
    rows[7_000] = (7_000, "line\n" * 15_000 + "end")
    (spark.createDataFrame(rows, "id int, text string").coalesce(2)
     .write.options(header=True, escape='"').csv(f"{work}/open"))
    before = shuffle_files(spark)
    table = read_split_csv(spark, f"{work}/open")
    table.write.parquet(f"{work}/table")
    assert sorted(map(tuple, spark.read.parquet(f"{work}/table").collect())) == rows
    assert sum(file.stat().st_size for file in shuffle_files(spark) - before) < 400_000
