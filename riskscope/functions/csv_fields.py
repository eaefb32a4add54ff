"""Strict field parsing and type casting for a single CSV record.

``from_csv`` is permissive: it closes open quotes, pads short records and trims numbers. Ingestion
needs to see malformed lines unmodified in order to quarantine them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

# Possessive quantifiers never backtrack, so fields of any length match in linear time.
_FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Accepted string format for each data type. Year 0000 is rejected as an invalid calendar year.
_TYPE_PATTERNS = {
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    LongType(): r"\A[+-]?[0-9]++\z",
    DoubleType(): r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def extract_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first quoting error."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def is_well_quoted(line: Column, fields: Column) -> Column:
    """Return whether the raw fields reconstruct the full line, meaning its quoting is valid."""
    return F.array_join(fields, ",") == line


def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw field without trimming; empty values, even quoted, become null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(F.startswith(field, F.lit('"')), unescaped).otherwise(field), F.lit("")
    )


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``; return null if padded, malformed, invalid or out of range."""
    if data_type == StringType():
        return text
    value = F.when(
        F.rlike(text, F.lit(_TYPE_PATTERNS[data_type])), text.try_cast(data_type)
    )
    return (
        F.when(F.abs(value) < float("inf"), value)
        if data_type == DoubleType()
        else value
    )
