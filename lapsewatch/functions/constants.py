"""Helpers for passing small nested values between queries as literals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import DataType

# Spark's default JSON format would truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def encoded(value: Column) -> Column:
    """Serialize a struct or array to JSON that ``literal_from_json`` restores losslessly."""
    return to_json(value, _LOSSLESS_JSON_OPTIONS)


def literal_from_json(json_text: str, data_type: DataType) -> Column:
    """Parse ``json_text`` as ``data_type``. The optimizer constant-folds it into a literal."""
    return from_json(lit(json_text), data_type, _LOSSLESS_JSON_OPTIONS)


def first_row_as_literal(df: DataFrame) -> Column:
    """Eagerly collect the first row as a struct literal. A subquery would rerun in every job."""
    return literal_from_json(df.select(encoded(struct("*"))).first()[0], df.schema)
