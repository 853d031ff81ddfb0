"""Reading measures (height, weight) from free text.

Two readings exist because the stream and the batch job disagree:

* strict: the whole text must be a plain decimal number; used by the stream,
  where a biography without two positive numbers is left out;
* lenient: the first number found anywhere in the text; used by the batch
  gold step after text cleaning.

Both yield 32-bit floats; averages over them are computed in double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number of ASCII digits, optionally followed by one line
# terminator (\r\n, \n, \r, U+0085, U+2028, U+2029), and nothing else.
STRICT_NUMBER_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z"

# The first run of ASCII digits, optionally a point and further digits.
LENIENT_NUMBER_PATTERN = r"([0-9]+\.?[0-9]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_number(c: Column | str) -> Column:
    """Float of a text that is exactly a decimal number, else null."""
    text = _col(c)
    digits = F.regexp_extract(text, STRICT_NUMBER_PATTERN, 1)
    return F.when(text.rlike(STRICT_NUMBER_PATTERN), digits.try_cast("float"))


def lenient_number(c: Column | str) -> Column:
    """Float of the first number inside a text, null when there is none."""
    return F.regexp_extract(_col(c), LENIENT_NUMBER_PATTERN, 1).try_cast("float")


def valid_measure(c: Column | str) -> Column:
    """True when a parsed measure is present and positive."""
    value = _col(c)
    return value.isNotNull() & (value > 0)
