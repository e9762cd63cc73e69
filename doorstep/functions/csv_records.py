"""Strict parsing of individual CSV records.

Spark's CSV parser is permissive: it pads short records, closes unterminated quotes and parses ``1,290`` or
``NaN`` as numbers. ``from_csv`` also leaks the rest of a line containing U+FFFF into subsequent rows. Feeds
that must reject malformed lines and return them to the sender use these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"[+-]?[0-9]+"

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields; null if any field has malformed quoting."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated = concat(line, lit(","))
    fields = transform(regexp_extract_all(terminated, lit(f"({_FIELD}),")), unquote)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD},)++\z"), fields
    )


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``; null if the text is empty or invalid for that type."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return nullif(text, lit(""))
    value = text.try_cast(data_type)
    matches_format = text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z")
    return when(
        (
            matches_format & (F.abs(value) < float("inf"))
            if type_name == "double"
            else matches_format
        ),
        value,
    )
