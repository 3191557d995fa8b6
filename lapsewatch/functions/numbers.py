"""Exact ratios and monetary totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from lapsewatch.schemas import MONEY_TOTAL

_EXACT_DECIMAL_TYPE = "decimal(30,2)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide counts or amounts, rounding half away from zero; return null if the divisor is 0.

    Rounding uses integer arithmetic. Dividing first would turn 201 / 200 into
    1.00499..., which rounds the wrong way.
    """
    dividend = numerator.cast(_EXACT_DECIMAL_TYPE)
    divisor = denominator.cast(_EXACT_DECIMAL_TYPE)
    rounding_offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    scaled_ratio = call_function(
        "div", dividend * (2 * 10**scale) + rounding_offset, divisor * 2
    )
    return when(divisor != 0, scaled_ratio / 10**scale)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part * 100, total, 2)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 where it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def money_sum(amount: Column | str) -> Column:
    """Sum ``amount`` exactly and cast it to the decimal type shared by all reports."""
    return F.sum(amount).cast(MONEY_TOTAL)


def null_to_zero(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return coalesce(value, lit(0))
