"""Strict parsing of strings into typed values. Ambiguous input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import DAY_PATTERN

_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_INTEGER_PART_PATTERN = r"([+-]?[0-9]+)(?:\.[0-9]+)?"
_NUMBER_PATTERN = r"([+-]?[0-9]+(?:\.[0-9]+)?)"

# Accepted input pattern for each type. The first capture group is the part to cast.
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PART_PATTERN,
    "bigint": _INTEGER_PART_PATTERN,
    "double": _NUMBER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "date": f"({DAY_PATTERN})",
    "timestamp_ntz": f"({DAY_PATTERN}(?:[ T]{_TIME_PATTERN})?)",
}


def parse_text(text: Column, target_type: str) -> Column:
    """Cast `text` to the SQL type `target_type`, ignoring surrounding spaces.

    Integer casts truncate the fractional part. Decimal commas, units, day-first dates, invalid
    times and numeric overflow yield null instead of raising an error or being coerced.
    """
    pattern = _PATTERNS_BY_TYPE.get(target_type.partition("(")[0])
    if pattern is not None:
        text = F.nullif(F.regexp_extract(F.trim(text), rf"\A{pattern}\z", 1), F.lit(""))
    return text.try_cast(target_type)
