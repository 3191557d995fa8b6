"""Date arithmetic on TIMESTAMP_NTZ columns. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    extract,
    floor,
    lit,
    make_date,
    make_dt_interval,
    month,
    pmod,
    rpad,
    trunc,
    year,
)

from lapsewatch.schemas import TIMESTAMP

SECONDS_PER_DAY = 86_400


def month_start(timestamp: Column) -> Column:
    """Truncate to the month. Casting to date avoids ``date_trunc``'s time zone dependence."""
    return trunc(timestamp.cast("date"), "month").cast(TIMESTAMP)


def month_number(timestamp: Column) -> Column:
    """Return the number of months since year 0, so that differences count calendar months."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_start_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the timestamp at the start of that month."""
    return make_date(floor(month_index / 12), pmod(month_index, 12) + 1, lit(1)).cast(
        TIMESTAMP
    )


def month_label(timestamp: Column, name_width: int | None = None) -> Column:
    """Format as the English month name, optionally space-padded, and the year: ``May 2023``."""
    month_name = date_format(timestamp, "MMMM")
    if name_width:
        month_name = rpad(month_name, name_width, " ")
    return concat(month_name, date_format(timestamp, " yyyy"))


def days_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour days. ``datediff`` counts date boundaries and can be one higher."""
    return extract(lit("DAY"), end - start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")
