"""Landing files: CSV read by Spark, and CSV records rebuilt from raw lines.

``read_landing_csv`` is the plain reader (header, optional type inference).

``records_from_lines`` takes the landing files as a table of physical lines
``(file_name, line_number, line)`` and rebuilds the CSV records distributed:
a line starts a record when the number of double quotes before it in its
file is even. That parity is a prefix sum over the file, computed in two
levels (within blocks of lines, then over block totals) so that no file is
ever handled by a single task, however large it is. ``read_split_csv`` does the
same with files that Spark reads in byte ranges; there the lines of a range come in
order, so that a task puts its records together as it reads, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestats.schemas import BIO_COLUMNS
from lakestats.session import session_setting, write_stored

# Lines per block of the two-level prefix scan.
BLOCK_LINES = 1 << 14

# One CSV field: a double-quoted field with doubled inner quotes (may hold
# commas and line feeds), or an unquoted run without commas; each field
# starts at the beginning of the record or right after a comma. Possessive
# quantifiers keep the Java regex engine from recursing per character on
# long fields.
CSV_FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,"]*+)'


def read_landing_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     infer: bool = True, multiline: bool = False,
                     recursive: bool = True, null_text: str = "",
                     malformed: str | None = None) -> DataFrame:
    """CSV files with a header under ``path`` (sub-folders included when
    ``recursive``); types inferred unless a schema is given. Quotes inside a
    quoted field are doubled. ``null_text`` is how the files write a null; with
    another text than the empty one, empty fields stay empty text. ``malformed``
    names a further column for the raw text of records whose fields don't fit.

    Inference reads the data twice; pass a schema for large inputs.
    """
    reader = (spark.read.option("header", True).option("multiLine", multiline)
              .option("recursiveFileLookup", recursive)
              .option("escape", '"').option("nullValue", null_text))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    if malformed:
        fields = schema or reader.csv(path).schema
        reader = (reader.option("columnNameOfCorruptRecord", malformed)
                  .schema(T.StructType([*fields, T.StructField(malformed, T.StringType())])))
    return reader.csv(path)


def _unquote(token: Column) -> Column:
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.replace(token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(token)
    return F.when(value != "", value)


def _in_order(parts: str, text: str) -> Column:
    """The texts of a list of structs, in the order of their first field."""
    return F.array_join(F.transform(F.array_sort(parts), lambda part: part[text]), "\n")


def _odd_quotes(line: str) -> Column:
    """1 if a line has an odd number of quotes, else 0."""
    return F.pmod(F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit(""))), F.lit(2))


def _assembled(lines: DataFrame) -> DataFrame:
    """CSV records (``file_name, first, raw, is_header``) of physical lines.

    ``lines`` has ``file_name, block, at, line``: blocks of bounded size follow each
    other in a file, and so do the lines of a block by ``at``, which is unique in its
    file. ``first`` is that of the record's first line. In a block where no quote is open
    at the end of a line, every line is a record and stays where it is. The text of the
    others is shuffled once, by block; only records that go over the end of a block are
    put together after it.
    """
    lines = lines.withColumn("odd", _odd_quotes("line"))
    in_file = Window.partitionBy("file_name")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.sum("odd").alias("odd_lines"), F.min("at").alias("start"))
              .select("file_name", "block", "odd_lines",
                      F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)).alias("before"),
                      F.min_by("start", "block").over(in_file).alias("header")))

    # One row per block is little next to the text.
    lines = lines.join(F.broadcast(blocks), ["file_name", "block"])
    plain = (F.col("odd_lines") == 0) & (F.pmod("before", F.lit(2)) == 0)
    single = lines.where(plain).select("file_name", F.col("at").alias("first"), F.col("line").alias("raw"),
                                       (F.col("at") == F.col("header")).alias("is_header"))

    # A line starts a record if the quotes before it in the file are even.
    so_far = Window.partitionBy("file_name", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    closed = F.pmod(F.col("before") + F.sum("odd").over(so_far) - F.col("odd"), F.lit(2)) == 0
    started = (lines.where(~plain).withColumn("begins", F.when(closed, F.col("at")))
               .withColumn("first", F.max("begins").over(so_far)))
    pieces = started.groupBy("file_name", "block", "first").agg(
        F.collect_list(F.struct("at", "line")).alias("parts"), F.sum("odd").alias("odd"),
        F.first("header").alias("header")).withColumn("raw", _in_order("parts", "line"))

    whole = F.col("first").isNotNull() & (F.pmod("odd", F.lit(2)) == 0)
    by_block = in_file.orderBy("block", F.col("first").asc_nulls_first())
    crossing = (pieces.where(~whole).withColumn("first", F.last("first", ignorenulls=True).over(by_block))
                .groupBy("file_name", "first")
                .agg(F.collect_list(F.struct("block", "raw")).alias("parts"), F.first("header").alias("header"))
                .withColumn("raw", _in_order("parts", "raw")))
    columns = ["file_name", "first", "raw", (F.col("first") == F.col("header")).alias("is_header")]
    return single.unionByName(pieces.where(whole).select(*columns)).unionByName(crossing.select(*columns))


def records_from_lines(lines: DataFrame) -> DataFrame:
    """CSV records of landing files given as physical lines.

    Returns ``file_name, first_line, raw, fields, is_header`` where ``raw`` is
    the record's lines joined by line feeds (one trailing carriage return
    removed from each line), ``fields`` the field texts (empty -> null,
    quotes removed) and ``is_header`` marks the first record of each file.
    """
    records = _assembled(lines.select(
        "file_name", F.floor(F.col("line_number") / BLOCK_LINES).alias("block"),
        F.col("line_number").alias("at"), F.regexp_replace("line", r"\r\z", "").alias("line")))
    tokens = F.regexp_extract_all(F.col("raw"), F.lit(CSV_FIELD_PATTERN), 1)
    return records.select("file_name", F.col("first").alias("first_line"), "raw",
                          F.transform(tokens, _unquote).alias("fields"), "is_header")


#: Texts of each type, as the CSV reader infers them.
TYPE_PATTERNS = {
    "int": r"[+-]?\d+", "bigint": r"[+-]?\d+", "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d{2}-\d{2}", "timestamp": r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}.*", "boolean": r"(?i)true|false"}
#: Types that a column with texts of several of them gets, narrowest first.
WIDER = [["int", "bigint", "double"], ["date", "timestamp"], ["boolean"]]


def _inferred(rows: DataFrame, names: list[str]) -> str:
    """The schema with the narrowest type that fits all texts of a column."""
    def kind(text: Column) -> Column:
        found = F.lit(None)
        for name, pattern in reversed(TYPE_PATTERNS.items()):
            found = F.when(text.rlike(f"^(?:{pattern})\\z") & text.try_cast(name).isNotNull(), name).otherwise(found)
        return F.when(text.isNotNull(), F.coalesce(found, F.lit("string")))

    kinds = rows.agg(*(F.collect_set(kind(F.col(f"`{name}`"))).alias(str(k)) for k, name in enumerate(names))).first()
    types = []
    for found in kinds:
        fitting = next((ladder for ladder in WIDER if found and set(found) <= set(ladder)), ["string"])
        types.append(max(found, key=fitting.index) if fitting != ["string"] else "string")
    return ", ".join(f"`{name}` {kind}" for name, kind in zip(names, types))


#: Parts of a record: the end of one that began in an earlier range, a whole one, and
#: the start of one that is still open at the end of its range.
TAIL, WHOLE, HEAD = 0, 1, 2
PIECES = "file_name string, block long, part int, is_header boolean, raw string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of lines that come in order, range by range. Only the lines of the record
    that is open at the end of a batch are held."""
    now, held, quotes, part, header = None, [], 0, WHOLE, False

    def rows(raws: list[str], parts: list[int], headers: list[bool]) -> pa.RecordBatch:
        size = len(raws)
        return pa.RecordBatch.from_arrays(
            [pa.array([now[0]] * size, pa.string()), pa.array([now[1]] * size, pa.int64()),
             pa.array(parts, pa.int32()), pa.array(headers, pa.bool_()), pa.array(raws, pa.string())],
            names=["file_name", "block", "part", "is_header", "raw"])

    def left_open() -> pa.RecordBatch:
        return rows(["\n".join(held)], [TAIL if part == TAIL else HEAD], [header])

    for batch in batches:
        names, blocks, before, leads, odd, lines = (batch.column(k) for k in range(6))
        at = blocks.to_numpy()
        names = names.dictionary_encode()
        name = names.indices.to_numpy()
        cuts = np.flatnonzero((at[1:] != at[:-1]) | (name[1:] != name[:-1])) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(at)]):
            if start == stop:
                continue
            here = (names[int(start)].as_py(), int(at[start]))
            if here != now:
                if held:
                    yield left_open()
                now, held, quotes = here, [], before[int(start)].as_py() % 2
                part, header = (TAIL if quotes else WHOLE), leads[int(start)].as_py()
            texts = lines.slice(start, stop - start).to_pylist()
            ends = np.flatnonzero((quotes + np.cumsum(odd.to_numpy()[start:stop])) % 2 == 0) + 1
            quotes = (quotes + int(odd.to_numpy()[start:stop].sum())) % 2
            if not len(ends):
                held += texts
                continue
            begins = [0, *ends[:-1]]
            raws = [texts[a] if b - a == 1 else "\n".join(texts[a:b]) for a, b in zip(begins, ends)]
            if held:
                raws[0] = "\n".join([*held, *texts[:ends[0]]])
            yield rows(raws, [part] + [WHOLE] * (len(raws) - 1), [header] + [False] * (len(raws) - 1))
            held, part, header = texts[ends[-1]:], WHOLE, False
    if held:
        yield left_open()


def _records_in_ranges(text: DataFrame) -> DataFrame:
    """CSV records (``raw, is_header``) of ``file_name, block, line``, as Spark reads
    text files in byte ranges that begin at ``block``.

    The quotes of the ranges before tell whether a range begins within a record. Each
    range is then read once and its records are stored; only those that go over the
    end of a range are shuffled.
    """
    text = text.withColumn("odd", _odd_quotes("line"))
    in_file = Window.partitionBy("file_name")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (text.groupBy("file_name", "block").agg(F.sum("odd").alias("odd_lines"))
              .select("file_name", "block", F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)).alias("before"),
                      (F.col("block") == F.min("block").over(in_file)).alias("leads")))
    # One row per range is little next to the text.
    lines = text.join(F.broadcast(ranges), ["file_name", "block"]).select(
        "file_name", "block", "before", "leads", "odd", "line")
    with session_setting(text.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        pieces = write_stored(lines.mapInArrow(_pieces, PIECES), "landing-records")

    by_block = in_file.orderBy("block", "part")
    crossing = (pieces.where(F.col("part") != WHOLE)
                .withColumn("first", F.last(F.when(F.col("part") == HEAD, F.col("block")), ignorenulls=True).over(by_block))
                .groupBy("file_name", "first")
                .agg(F.collect_list(F.struct("block", "raw")).alias("parts"), F.max("is_header").alias("is_header"))
                .select(_in_order("parts", "raw").alias("raw"), "is_header"))
    return pieces.where(F.col("part") == WHOLE).select("raw", "is_header").unionByName(crossing)


def read_split_csv(spark: SparkSession, path: str, schema: str | None = None,
                   recursive: bool = True, null_text: str = "", malformed: str | None = None) -> DataFrame:
    """What ``read_landing_csv`` reads with ``multiline``, but a large file is read by
    several tasks, in ranges of ``spark.sql.files.maxPartitionBytes``. Quotes outside
    of quoted fields must be balanced, as the ranges count them."""
    text = (spark.read.option("recursiveFileLookup", recursive).option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))
    records = _records_in_ranges(text)
    raw = F.regexp_replace("raw", r"\r\z", "")
    records = records.where(~F.col("is_header") & (raw != "")).select(raw.alias("raw"))
    names = spark.read.option("header", True).option("recursiveFileLookup", recursive).csv(path).columns
    options = {"escape": '"', "nullValue": null_text, "multiLine": "true", "mode": "PERMISSIVE"}

    if malformed:
        options["columnNameOfCorruptRecord"] = malformed

    def parsed(fields: str) -> DataFrame:
        fields += f", `{malformed}` string" if malformed else ""
        # As rows of a generator, a record is parsed once and not once per column.
        return records.select(F.inline(F.array(F.from_csv("raw", fields, options))))

    return parsed(schema or _inferred(parsed(", ".join(f"`{name}` string" for name in names)), names))


def well_formed_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-header records with exactly as many fields as columns, typed.

    The first column (an id) is read as a 64-bit integer; the rest stay text.
    """
    columns = columns or BIO_COLUMNS
    ok = records.filter(~F.col("is_header") & (F.size("fields") == len(columns)))
    cols = [F.col("fields")[0].try_cast("bigint").alias(columns[0])]
    cols += [F.col("fields")[i].alias(c) for i, c in enumerate(columns) if i > 0]
    return ok.select(*cols, "file_name", "first_line")


def quarantined_records(records: DataFrame, expected_fields: int = len(BIO_COLUMNS)) -> DataFrame:
    """Non-header records with the wrong number of fields, with position."""
    return (records.filter(~F.col("is_header") & (F.size("fields") != expected_fields))
            .select("file_name", "first_line", F.size("fields").alias("fields"), "raw"))
