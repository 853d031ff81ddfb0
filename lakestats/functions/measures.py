"""Heights and weights as people write them: ranges, lists, units, any digits."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestats.functions.text import trim_space

_NUMBER = r"(\d+(?:\.\d+)?)"
#: Units and their size in centimetres or kilograms.
HEIGHT_UNITS = {"cm": "1", "m": "100"}
WEIGHT_UNITS = {"kg": "1", "lb": "0.45359237"}
#: Measures from here on are typing errors.
TOO_LARGE = 300

#: The decimal digits of all other scripts, and what they stand for.
_DIGITS = {chr(k): str(unicodedata.decimal(chr(k))) for k in range(128, sys.maxunicode + 1)
           if unicodedata.decimal(chr(k), None) is not None}


def read_measure(text: Column, units: dict[str, str]) -> Column:
    """Centimetres or kilograms as an exact decimal: of a number, or of the mean of two
    ('70-75', '60, 62'), with a unit or without. Null for other texts, and for values
    that no person has."""
    plain = F.lower(F.translate(trim_space(text), "".join(_DIGITS), "".join(_DIGITS.values())))
    pattern = rf"^{_NUMBER}(?:(?:-|, ){_NUMBER})?(?:\s*({'|'.join(units)}))?\z"
    part = lambda k: F.regexp_extract(plain, pattern, k)
    first, second = (part(k).try_cast("decimal(16,8)") for k in (1, 2))
    size = F.lit(next(iter(units.values())))
    for unit, value in units.items():
        size = F.when(part(3) == unit, value).otherwise(size)
    value = (F.when(part(2) == "", first).otherwise((first + second) / 2) * size.cast("decimal(12,8)")).try_cast("decimal(20,10)")
    return F.when(plain.rlike(pattern) & (value > 0) & (value < TOO_LARGE), value)
