"""Strict CSV parsing: split records into fields and cast them.

Spark's ``from_csv`` and ``cast`` are permissive: they accept stray quotes, trim whitespace and
parse ``2024-1`` as a date. Ingestion must detect such input instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Possessive quantifiers keep matching at linear time and constant stack depth for any input length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"\r\n]*+)'

_INTEGER = r"-?[0-9]++(?:\.0++)?"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"
_FLOAT = rf"{_DECIMAL}(?:[eE][-+]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTIONAL_SECONDS = r"(?:\.[0-9]{1,6})?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def count_occurrences(text: Column, character: str) -> Column:
    """Count occurrences of an ASCII character; many times faster than ``regexp_count``."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def is_well_formed_record(text: Column, n_fields: int) -> Column:
    """Check whether ``text`` is exactly one CSV record with ``n_fields`` fields."""
    is_valid_quoted = _full_match(text, rf"{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}")
    has_line_break = text.contains("\n") | text.contains("\r")
    is_valid_unquoted = ~has_line_break & (count_occurrences(text, ",") == n_fields - 1)
    return when(text.contains('"'), is_valid_quoted).otherwise(is_valid_unquoted)


def opens_quote(line: Column) -> Column:
    """Check whether ``line`` can start a record and end inside a quoted field."""
    return _full_match(line, rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}')


def closes_quote(line: Column) -> Column:
    """Check whether ``line`` can start inside a quoted field and end the record."""
    return _full_match(line, rf'{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?')


def stays_quoted(line: Column) -> Column:
    """Check whether ``line`` can start inside a quoted field and end inside it or a later one."""
    return opens_quote(concat(lit('"'), line))


def count_unquoted_commas(line: Column) -> Column:
    """Count unquoted commas. If ``line`` starts inside quotes, this counts the quoted ones."""
    return count_occurrences(regexp_replace(line, r'"[^"]*+"?', ""), ",")


def null_if_missing(value: Column) -> Column:
    """Replace any of the ``NULL_TOKENS`` with null."""
    return when(~value.isin(*NULL_TOKENS), value)


def split_record(text: Column) -> Column:
    """Split a well-formed record into unquoted values, converting missing values to null."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD})"))
    values = when(text.contains('"'), transform(fields, unquote)).otherwise(
        split(text, ",")
    )
    return transform(values, null_if_missing)


def try_cast_text(
    text: Column, data_type: DataType, full_range: bool = False
) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values instead of raising.

    Integers may be written as ``01037`` or ``40.0``, decimals are rounded to their scale, and
    dates parse as midnight. ``full_range`` also accepts values found only in table exports:
    fractional seconds and infinite doubles.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(
            _full_match(text, _INTEGER),
            substring_index(text, ".", 1).try_cast(data_type),
        )

    value = text.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return when(_full_match(text, _DECIMAL), value)
    if isinstance(data_type, DoubleType):
        is_valid = _full_match(text, _FLOAT) & (F.abs(value) < float("inf"))
        return when(
            is_valid | text.isin("Infinity", "-Infinity") if full_range else is_valid,
            value,
        )
    if isinstance(data_type, TimestampNTZType):
        return when(
            _full_match(
                text,
                f"{_DATE}(?:{_TIME_OF_DAY}{_FRACTIONAL_SECONDS if full_range else ''})?",
            ),
            value,
        )
    raise TypeError(f"no CSV conversion to {data_type.simpleString()}")
