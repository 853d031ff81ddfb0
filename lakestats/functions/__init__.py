"""Column expressions; all native Spark SQL except ``name_key``."""

from lakestats.functions.births import (birth_date, birth_place, birth_year,
                                        circa, edition_year)
from lakestats.functions.labels import (NO_MEDAL, medal_kind, medal_label,
                                        nan_to_null, nan_to_null_columns)
from lakestats.functions.messages import (parse_result_message,
                                          parse_stream_event, quarantine_reason,
                                          value_text)
from lakestats.functions.numbers import (lenient_number, strict_number,
                                         valid_measure)
from lakestats.functions.text import (clean_string_columns, clean_text,
                                      name_key, trim_space)

__all__ = [
    "birth_date", "birth_place", "birth_year", "circa", "edition_year",
     "NO_MEDAL", "medal_kind", "medal_label",
    "nan_to_null", "nan_to_null_columns", "parse_result_message",
    "parse_stream_event", "quarantine_reason", "value_text", "lenient_number",
    "strict_number", "valid_measure",
    "clean_string_columns", "clean_text", "name_key", "trim_space",
]
