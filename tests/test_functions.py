"""Truth tables of the column functions on edge values, and a property test
of the text cleaning over all code points."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from lakestats.functions import (birth_date, birth_place, birth_year, circa,
                                 clean_text, lenient_number, medal_kind,
                                 medal_label, nan_to_null,
                                 strict_number)
from lakestats.functions.messages import parse_stream_event, quarantine_reason
from lakestats.operators.quality import field_completeness
from lakestats.schemas import BIO_COLUMNS

NINES = "9" * 44


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


STRICT_CASES = [
    ("180", 180.0), ("180.5", 180.5), (" 180", None), ("180 ", None), ("180\n", 180.0),
    ("180\r\n", 180.0), ("180 ", 180.0), ("180\n\n", None), ("180.", None), ("-180", None),
    (".5", None), ("0", 0.0), ("0.0", 0.0), ("nan", None), ("NaN", None), ("abc", None),
    ("", None), ("70-75", None), ("60, 62", None), ("1e3", None), ("１８０", None),
    ("82 kg", None), ("1.80 m", None), (NINES, math.inf), (None, None),
]

LENIENT_CASES = [
    ("180", 180.0), ("180.5", 180.5), (" 180", 180.0), ("180 ", 180.0), ("180\n", 180.0),
    ("180.", 180.0), ("-180", 180.0), (".5", 5.0), ("0", 0.0), ("nan", None), ("", None),
    ("70-75", 70.0), ("7075", 7075.0), ("60, 62", 60.0), ("1e3", 1.0),
    ("１８０", None), ("82 kg", 82.0), ("1.80 m", 1.7999999523162842),
    (NINES, math.inf), (None, None),
]


@pytest.mark.parametrize("fn,cases", [(strict_number, STRICT_CASES),
                                      (lenient_number, LENIENT_CASES)])
def test_number_readings(spark, fn, cases):
    got = _one(spark, fn, [c[0] for c in cases])
    for (text, want), value in zip(cases, got):
        if want is None:
            assert value is None, (text, value)
        else:
            assert value == pytest.approx(want), (text, value)


def test_clean_text_examples(spark):
    cases = [(None, None), ("José-María (b. 1990)", "JosMara b. 1990"),
             ("a,b.c\\d\"e'f", "a,b.c\\d\"e'f"), ("\t\n 　\u001c", "\t\n 　\u001c"),
             ("70-75", "7075"), ("(!)", "")]
    got = _one(spark, clean_text, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def _python_clean(text: str) -> str:
    return re.sub(r"[^a-zA-Z0-9,.\\\"'\s]", "", text)


def test_trim_space_matches_python_strip(spark):
    from lakestats.functions import trim_space
    spaces = [chr(c) for c in range(0, 0x3001) if chr(c).isspace()]
    values = [f"{sp}{sp}a{sp}b{sp}" for sp in spaces] + ["", "  ", None, "x"]
    got = _one(spark, trim_space, values)
    assert got == [None if v is None else v.strip() for v in values]


def test_clean_text_matches_python_rule_on_all_code_points(spark):
    # Every code point from U+0001 to U+2FFFF (surrogates excluded), in
    # chunks, against Python's Unicode-aware rule.
    points = [chr(c) for c in range(1, 0x30000) if not 0xD800 <= c <= 0xDFFF]
    chunks = ["".join(points[i:i + 4096]) for i in range(0, len(points), 4096)]
    # ASCII-only inputs take the translate path: every ASCII character
    # alone, all of them together, and mixed with text.
    chunks += [chr(c) for c in range(0, 128)]
    chunks += ["".join(chr(c) for c in range(0, 128)), "Ann-Marie (b. 1990) #1!"]
    got = _one(spark, clean_text, chunks)
    for chunk, value in zip(chunks, got):
        assert value == _python_clean(chunk)


def test_medal_label_and_kind(spark):
    values = [None, "nan", "", "NaN", " ", "Gold", "gold", " Silver", "Bronze ", "x"]
    assert _one(spark, medal_label, values) == [
        "No Medal", "No Medal", "No Medal", "NaN", " ", "Gold", "gold", " Silver", "Bronze ", "x"]
    assert _one(spark, medal_kind, values) == [
        None, None, None, None, None, "Gold", "Gold", "Silver", "Bronze", None]


def test_nan_to_null(spark):
    values = ["nan", "NaN", "NAN", " nan", "nan ", "nanx", "", None, "Gold"]
    assert _one(spark, nan_to_null, values) == [
        None, None, None, " nan", "nan ", "nanx", "", None, "Gold"]
    floats = _one(spark, nan_to_null, [float("nan"), 1.5], "double")
    assert floats == [None, 1.5]


def test_birth_parts(spark):
    import datetime as dt
    values = ["14 March 1978 in Oslo, Norway", "c. 1930", "1978-02-30", "31 February 1978",
              None, " 2001-05-06 ", "3 MAY 1999", "born 12 May 1950", "19781"]
    assert _one(spark, birth_date, values) == [
        dt.date(1978, 3, 14), None, None, None, None, dt.date(2001, 5, 6), dt.date(1999, 5, 3),
        None, None]
    assert _one(spark, birth_year, values) == [1978, 1930, 1978, 1978, None, 2001, 1999, 1950, None]
    assert _one(spark, circa, values) == [False, True, False, False, False, False, False, False, False]
    assert _one(spark, birth_place, values)[:2] == ["Oslo, Norway", None]


def test_reading_disagreements_by_text(spark):
    from lakestats.operators.bio import reading_disagreements
    # Made-up biography rows: plain, range, list, padded, unit, empty and null texts.
    rows = [(1, "180", "70-75"), (2, "180", "60, 62"), (3, " 180", "82 kg"),
            (4, "", None), (5, None, "1e3"), (6, "180\n", "70-75")]
    bio = spark.createDataFrame(rows, "athlete_id long, height string, weight string")
    got = {(r["measure"], r["text"]): (r["stream_value"], r["gold_value"], r["reading"], r["rows"])
           for r in reading_disagreements(bio).collect()}
    assert got == {
        ("weight", "70-75"): (None, 7075.0, "gold_only", 2),
        ("weight", "60, 62"): (None, 60.0, "gold_only", 1),
        ("height", " 180"): (None, 180.0, "gold_only", 1),
        ("weight", "82 kg"): (None, 82.0, "gold_only", 1),
        ("weight", "1e3"): (None, 1.0, "gold_only", 1),
    }


def test_only_one_whole_object_is_a_message(spark):
    """Made-up messages with something after the object."""
    good = '{"athlete_id": 1, "sport": "Judo"}'
    texts = [good, f" {good} \n", f"{good} trailing", f"{good}{good}", f"{good},{good}", f"{good}],[{good}",
             f"{good}]", f"[{good}]", "", "1"]
    df = spark.createDataFrame([(k, bytearray(t.encode())) for k, t in enumerate(texts)], "id int, value binary")
    got = {r.id: (r.why, r.sport) for r in df.select(
        "id", quarantine_reason("value").alias("why"), parse_stream_event("value").sport.alias("sport")).collect()}
    assert got == {k: (None, "Judo") if k < 2 else ("invalid_json", None) for k in range(len(texts))}


def test_padded_nan_text_counts(spark):
    row = dict.fromkeys(BIO_COLUMNS) | {"height": " " * 100 + "NaN", "athlete_id": 1}
    df = spark.createDataFrame([tuple(row[c] for c in BIO_COLUMNS)],
                               ", ".join(f"{c} {'long' if c == 'athlete_id' else 'string'}" for c in BIO_COLUMNS))
    height = field_completeness(df).where("column_name = 'height'").first()
    assert (height.nan_texts, height.unreadable) == (1, 0)
