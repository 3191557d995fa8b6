"""Tests for column expressions, using Python arithmetic and the csv module as references."""

import csv
import io
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, when

from lapsewatch.functions import csv_text, times
from lapsewatch.functions.numbers import percentage
from lapsewatch.schemas import DOUBLE, INT, MONEY, TIMESTAMP
from tests.made_up import parse_datetime

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@few_examples
@given(st.lists(st.tuples(*[st.integers(-(10**16), 10**16)] * 2), min_size=30))
def test_percentage_rounds_half_away_from_zero(spark, pairs):
    pairs = [(a, b) for a, b in pairs if abs(a) <= 10**9 * abs(b)]
    pairs += [(201, 20_000), (-201, 20_000), (201, -20_000), (1, 0), (0, -5)]

    def exact_percentage(part, total):
        with localcontext(prec=60):
            return float(
                (100 * Decimal(part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )

    actual = evaluate(spark, percentage(col("a"), col("b")), "a long, b long", pairs)
    assert actual == [exact_percentage(a, b) if b else None for a, b in pairs]


def test_calendar_arithmetic_ignores_dst_gap_at_midnight(spark):
    # In the session time zone, DST moved clocks from 00:00 to 01:00 on 1 October 2023.
    start, end = col("start"), col("end")
    calendar_struct = struct(
        times.month_start(end),
        times.month_label(times.month_start(end), 9),
        times.month_start_from_number(times.month_number(start) + 4),
        times.whole_days_between(start, end),
        times.seconds_between(start, end),
    )
    rows = [
        (
            parse_datetime("2023-09-30 00:30:00.25"),
            parse_datetime("2023-10-01 00:30:00"),
        )
    ]
    (actual,) = evaluate(
        spark, calendar_struct, "start timestamp_ntz, end timestamp_ntz", rows
    )
    assert tuple(actual) == (
        parse_datetime("2023-10-01"),
        "October   2023",
        parse_datetime("2024-01-01"),
        0,
        86_399.75,
    )


@few_examples
@given(
    st.lists(st.lists(st.text('ab ,"\r\n\\é📦\0'), min_size=3, max_size=3), min_size=30)
)
def test_split_record_round_trips_csv_writer_output(spark, records):
    def to_csv_row(values):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return (buffer.getvalue().removesuffix("\r\n"),)

    text = col("text")
    fields = when(csv_text.is_well_formed_record(text, 3), csv_text.split_record(text))
    expected = [[value or None for value in values] for values in records]
    assert (
        evaluate(spark, fields, "text string", list(map(to_csv_row, records)))
        == expected
    )


def test_is_well_formed_record_rejects_malformed_input(spark):
    # Synthetic corrupt records.
    malformed = [
        "a",
        "a,b,c",
        '"a,b',
        'a"x,b',
        '"a"x,b',
        ' "a",b',
        "a,b\n",
        "a\r,b",
        '"a""",b"',
        "",
    ]
    is_well_formed = evaluate(
        spark,
        csv_text.is_well_formed_record(col("t"), 2),
        "t string",
        list(zip(malformed)),
    )
    assert not any(is_well_formed)


def test_split_record_preserves_very_long_field(spark):
    value = 'a "quote", a break\n' * 100_000
    record = 'x,"' + value.replace('"', '""') + '"'
    fields = when(
        csv_text.is_well_formed_record(col("t"), 2), csv_text.split_record(col("t"))
    )
    assert evaluate(spark, fields, "t string", [(record,)]) == [["x", value]]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            INT,
            {"01037": 1037, "40.0": 40, "-2147483648": -(2**31), "0" * 50 + "7": 7},
            ["12.5", "2147483648", "+1", " 1", "1\n", "1.", "1e3", "١", "9" * 50],
        ),
        (
            MONEY,
            {
                "19.995": Decimal("20.00"),
                "-0.005": Decimal("-0.01"),
                "1.004" + "9" * 50: 1,
            },
            ["99999999.995", "1,5", ".5", "1e2", "9" * 50],
        ),
        (DOUBLE, {"-23.5": -23.5, "2E+2": 200.0}, ["1e999", "Infinity", "1d", "0x1p3"]),
        (
            TIMESTAMP,
            {
                text: parse_datetime(text)
                for text in ("2024-02-29", "0001-01-01 00:00:01")
            },
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1",
                "2024-01-01 23:59:60",
                "2024-01-01 00:00:00.5",
            ],
        ),
    ],
    ids=str,
)
def test_try_cast_text_returns_null_for_invalid_values(
    spark, data_type, fitting, unfit
):
    rows = list(zip([*fitting, *unfit]))
    actual = evaluate(
        spark, csv_text.try_cast_text(col("t"), data_type), "t string", rows
    )
    assert actual == [*fitting.values()] + [None] * len(unfit)
