"""Decoding topic messages that carry one result row as a JSON object.

A message value is UTF-8 JSON. Only a top-level object yields fields; an
array, a scalar, truncated text or invalid bytes yield nulls. Integer fields
accept JSON integers only and text fields JSON strings only: a quoted "123", a
float 123.0 or a number as sport gives null for that field, and the other
fields survive.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestats.schemas import RESULT_MESSAGE_SCHEMA, STREAM_EVENT_SCHEMA

# Field names that make an object a result message.
RESULT_FIELD_NAMES = ["athlete_id", "sport", "medal", "country_noc", "event"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(c: Column | str = "value") -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_whole_json(raw: Column) -> Column:
    """True for valid UTF-8 text that is one JSON value and nothing else. The
    JSON functions stop at the end of the first value; inside an array, whatever
    follows it breaks the array or changes its length."""
    whole = F.json_array_length(F.concat(F.lit("["), raw, F.lit(",0]"))) == 2
    return F.coalesce(F.is_valid_utf8(raw) & whole, F.lit(False))


def _is_object(raw: Column) -> Column:
    return is_whole_json(raw) & F.json_object_keys(raw).isNotNull()


def object_text(c: Column | str) -> Column:
    """The text when it is valid UTF-8 holding a JSON object, else null."""
    raw = _col(c).cast("string")
    return F.when(_is_object(raw), raw)


@F.pandas_udf(T.StringType())
def _last_of_each(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: json.dumps(json.loads(text), ensure_ascii=False), na_action="ignore")


def without_repeated_fields(text: Column) -> Column:
    """JSON objects in which a field name comes twice keep the last one, as readers
    of single fields do. All other texts stay as they are and never leave the JVM's
    format."""
    names = F.json_object_keys(text)
    repeated = F.size(names) > F.size(F.array_distinct(names))
    return F.coalesce(_last_of_each(F.when(repeated, text)), text)


def parse_json_fields(c: Column | str, schema: T.StructType) -> Column:
    """Struct of the schema's fields; all null unless the value is an object.

    Spark reads any JSON value as text, so text fields are read as variants,
    which know their type.
    """
    def is_text(field: T.StructField) -> bool:
        return isinstance(field.dataType, T.StringType)

    # An explicit option keeps the optimizer from parsing once per field.
    parsed = F.from_json(object_text(c), T.StructType([
        T.StructField(f.name, T.VariantType() if is_text(f) else f.dataType) for f in schema]),
        {"mode": "PERMISSIVE"})
    return F.struct(*(
        (F.when(F.schema_of_variant(parsed[f.name]) == "STRING",
                F.variant_get(parsed[f.name], "$", "string")) if is_text(f)
         else parsed[f.name]).alias(f.name) for f in schema))


def parse_stream_event(c: Column | str = "value") -> Column:
    """The enrichment stream's five fields (athlete_id 32-bit)."""
    return parse_json_fields(c, STREAM_EVENT_SCHEMA)


def parse_result_message(c: Column | str = "value") -> Column:
    """Ids (64-bit), sport, event, medal and country code of a message."""
    return parse_json_fields(c, RESULT_MESSAGE_SCHEMA)


def quarantine_reason(c: Column | str = "value") -> Column:
    """Why the stream cannot use a message, or null when it can.

    'invalid_json': not valid UTF-8 JSON with an object at the top level;
    'no_result_fields': an object without any result field;
    'bad_athlete_id': athlete_id absent, null, or not a 32-bit JSON integer.
    """
    raw = _col(c).cast("string")
    keys = F.json_object_keys(raw)
    has_fields = F.arrays_overlap(keys, F.array(*[F.lit(n) for n in RESULT_FIELD_NAMES]))
    athlete_id = parse_stream_event(c).getField("athlete_id")
    return (F.when(~_is_object(raw), F.lit("invalid_json"))
            .when(~has_fields, F.lit("no_result_fields"))
            .when(athlete_id.isNull(), F.lit("bad_athlete_id")))
