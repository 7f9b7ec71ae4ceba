"""Column expressions for parsing and formatting CSV text.

Spark's CSV source binds columns by position across a whole directory, cannot number the records in a file and cannot
reject a single file. Parsing each file's text directly solves all three. The regexes use possessive quantifiers, so
matching takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerloom.functions.dates import format_iso_timestamp
from ledgerloom.functions.feed_text import contains_any

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def strip_bom(content: Column) -> Column:
    return F.when(
        content.startswith("\N{BYTE ORDER MARK}"), F.substr(content, F.lit(2))
    ).otherwise(content)


def first_record(text: Column) -> Column:
    """Return the first non-blank record, or null if there is none."""
    return F.when(
        text.rlike(r"(?!\r?\n|\z)"), F.regexp_extract(text, _RECORD_PATTERN, 0)
    )


def records(text: Column) -> Column:
    """Split well-formed CSV text into records, including the header and skipping blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def is_well_formed(text: Column, max_fields: Column) -> Column:
    """Check that every quote is closed and no record has more than `max_fields` fields."""
    pattern = F.format_string(
        rf"\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,%d}}+(?:\r?\n|\z))*+\z",
        max_fields - 1,
    )
    return F.regexp_like(text, pattern)


def cells(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null, while a quoted empty field becomes an empty string."""
    unquoted = F.regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).when(cell != "", cell)


def format_csv_record(fields: Iterable[StructField]) -> Column:
    """Serialize the given columns as one CSV record whose values round-trip through `unquote`."""
    return F.concat_ws(
        ",", *(F.coalesce(_format_csv_field(field), F.lit("")) for field in fields)
    )


def _format_csv_field(field: StructField) -> Column:
    value = F.col(field.name)
    match field.dataType:
        case StringType():
            return _quote_if_needed(value)
        case ArrayType() | StructType():
            return _quote_if_needed(F.to_json(value, {"ignoreNullFields": "false"}))
        case TimestampType():
            return format_iso_timestamp(value)
        case BooleanType():
            return F.when(value, "True").when(~value, "False")
    return value.cast("string")


def _quote_if_needed(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(
        (text == "") | contains_any(text, '"', ",", "\r", "\n"), quoted
    ).otherwise(text)
