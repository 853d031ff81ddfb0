"""Text cleaning for the silver layer and name comparison.

``clean_text`` deletes every character except ASCII letters and digits,
comma, point, backslash, double and single quote, and white space. It runs
as one native ``regexp_replace`` per column, inside whole-stage code
generation, with no Python worker.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters kept by the cleaning: ASCII letters and digits, comma, point,
# backslash, double quote, single quote, and the white space code points
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000. Everything else is deleted.
CLEAN_TEXT_PATTERN = (
    r"[^a-zA-Z0-9,.\\\"'\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same white space as text, for trimming.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _kept_ascii(code: int) -> bool:
    ch = chr(code)
    return ch.isascii() and (ch.isalnum() or ch in ",.\\\"'" or ch in WHITE_SPACE)


# ASCII characters the cleaning deletes (the complement of the kept set
# within U+0000-007F), for the fast path on ASCII-only text.
DELETED_ASCII = "".join(chr(c) for c in range(128) if not _kept_ascii(c))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Delete disallowed characters; null stays null.

    ASCII-only text (UTF-8 length equal to character length) goes through
    ``translate``, several times cheaper than a regular expression; other
    text through one ``regexp_replace`` with the full Unicode rule.
    """
    text = _col(c)
    return (F.when(F.octet_length(text) == F.length(text), F.translate(text, DELETED_ASCII, ""))
            .otherwise(F.regexp_replace(text, CLEAN_TEXT_PATTERN, "")))


def clean_string_columns(df: DataFrame) -> DataFrame:
    """Apply ``clean_text`` to every string column in one projection.

    Columns of other types pass unchanged; order and names are kept.
    """
    strings = {f.name for f in df.schema.fields
               if isinstance(f.dataType, T.StringType)}
    return df.select([clean_text(F.col(c)).alias(c) if c in strings else F.col(c)
                      for c in df.columns])


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (the set above)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def _name_key(value: str | None) -> str | None:
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    text = " ".join(text.split())
    return text.casefold()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a person's name.

    NFC form, runs of white space (no-break and ideographic spaces included)
    made one space, ends trimmed, full case folding. Accents and hyphens
    stay. Python's Unicode tables are needed for NFC and case folding, so
    this is an Arrow-batched pandas UDF; callers apply it to distinct names
    only.
    """
    return names.map(_name_key)
