"""Birth text of a biography: date, year, circa flag and place.

The field holds forms such as '14 March 1978', '14 March 1978 in Oslo,
Norway', '1978', 'c. 1930' and ISO dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestats.functions.text import trim_space

# English month names, January to December.
MONTHS = ["january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december"]

# Leading 'D Month YYYY' (any case), and a whole ISO 'YYYY-MM-DD'.
DAY_MONTH_YEAR_PATTERN = r"(?i)^([0-9]{1,2}) ([a-z]+) ([0-9]{4})(?![0-9])"
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
# A run of exactly four ASCII digits.
YEAR_PATTERN = r"(?<![0-9])([0-9]{4})(?![0-9])"
# Edition text such as '1988 Summer Games': the first four digits.
EDITION_YEAR_PATTERN = r"([0-9]{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(name: Column) -> Column:
    expr = None
    for i, month in enumerate(MONTHS, start=1):
        expr = (F.when(name == month, F.lit(i)) if expr is None
                else expr.when(name == month, F.lit(i)))
    return expr


def _valid_date(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def birth_date(c: Column | str) -> Column:
    """Date of a leading 'D Month YYYY' or a whole ISO date, when valid."""
    text = trim_space(_col(c))
    dmy_month = _month_number(F.lower(F.regexp_extract(text, DAY_MONTH_YEAR_PATTERN, 2)))
    dmy = _valid_date(F.regexp_extract(text, DAY_MONTH_YEAR_PATTERN, 3).cast("int"),
                      dmy_month,
                      F.regexp_extract(text, DAY_MONTH_YEAR_PATTERN, 1).cast("int"))
    iso = _valid_date(F.regexp_extract(text, ISO_DATE_PATTERN, 1).cast("int"),
                      F.regexp_extract(text, ISO_DATE_PATTERN, 2).cast("int"),
                      F.regexp_extract(text, ISO_DATE_PATTERN, 3).cast("int"))
    return (F.when(text.rlike(DAY_MONTH_YEAR_PATTERN) & dmy_month.isNotNull(), dmy)
            .when(text.rlike(ISO_DATE_PATTERN), iso))


def birth_year(c: Column | str) -> Column:
    """Year of the birth date, else the first run of exactly four digits."""
    text = trim_space(_col(c))
    first_year = F.when(text.rlike(YEAR_PATTERN),
                        F.regexp_extract(text, YEAR_PATTERN, 1).cast("int"))
    return F.coalesce(F.year(birth_date(c)), first_year)


def circa(c: Column | str) -> Column:
    """True when the birth text starts with 'c.' (any case)."""
    return F.coalesce(F.lower(trim_space(_col(c))).startswith("c."), F.lit(False))


def birth_place(c: Column | str) -> Column:
    """Text after the first ' in ', trimmed, else null."""
    text = trim_space(_col(c))
    pos = F.instr(text, " in ")
    return F.when(pos > 0, trim_space(text.substr(pos + 4, F.length(text))))


def edition_year(c: Column | str) -> Column:
    """Year of an edition text: its first four consecutive digits."""
    text = _col(c)
    return F.when(text.rlike(EDITION_YEAR_PATTERN),
                  F.regexp_extract(text, EDITION_YEAR_PATTERN, 1).cast("int"))
