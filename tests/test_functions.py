"""Tests for column expressions, using synthetic strings to cover each rule's edge cases."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform
from pyspark.sql.types import TimestampNTZType

from tests.support import plain_loading as plain
from tests.support.rows import create_df
from tillcast.functions import csv_text, parsing
from tillcast.functions.amounts import money_sum
from tillcast.functions.display import format_iso8601
from tillcast.functions.periods import DAY, MONTH, WEEK
from tillcast.schemas import DATE, NUMBER, TEXT, schema_of
from tillcast.session import overridden

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type=TEXT) -> list:
    df = create_df(
        spark, schema_of(value=data_type), [{"value": value} for value in values]
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


PARSER_CASES = {
    parsing.read_text: {
        "NA": None,
        "": None,
        "#N/A N/A": None,
        "na": "na",
        " NA": " NA",
    },
    parsing.read_number: {
        **{" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-1E2": -100.0, "1e-999": 0.0},
        **dict.fromkeys(
            ["12,50", "$8.99", "1d", "0x1p3", "inf", "1e999", "\t1", "1\n", ".", "٣"]
        ),
    },
    parsing.read_quantity: {
        **{
            "3.0": 3,
            " -4 ": -4,
            "12e2": 1200,
            "1200e-2": 12,
            "0e999999999": 0,
            "0" * 50 + "7": 7,
        },
        **{str(2**63 - 1): 2**63 - 1, f"{-(2**63)}.0": -(2**63), "3." + "0" * 60: 3},
        **dict.fromkeys(
            ["2.5", str(2**63), "1e19", "1e-999999999", "3." + "0" * 60 + "1"]
        ),
    },
    parsing.read_date: {
        **{"1/5/2024": date(2024, 1, 5), "02/29/2024": date(2024, 2, 29)},
        **{"1/1/1678": date(1678, 1, 1), "12/31/2261": date(2261, 12, 31)},
        **dict.fromkeys(
            ["2/29/2023", "13/1/2024", "0/1/2024", "12/31/1677", "1/1/2262"]
        ),
        **dict.fromkeys(
            ["1/5/24", " 1/5/2024", "1/5/2024\n", "1/5/2024 0:00", "2024-01-05"]
        ),
    },
    parsing.lenient_date: {
        "2024-01-05": date(2024, 1, 5),
        "2024-1-5": None,
        "2024-02-30": None,
    },
    parsing.strict_date: {"1/5/2024": date(2024, 1, 5), "N/A": None},
    parsing.read_hour: {
        "0:00": 0,
        "09:59:59": 9,
        "23:00": 23,
        "24:00": None,
        "1:08 PM": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parsers_match_documented_behavior(spark, reader, ansi):
    cases = PARSER_CASES[reader] | {None: None}
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, evaluate(spark, reader, cases))) == cases


def test_strict_date_raises_on_unparseable_input(spark):
    with pytest.raises(Exception, match="Not a date: soon"):
        evaluate(spark, parsing.strict_date, ["soon"])


@few_examples
@given(st.lists(st.text("0019..e+- ", max_size=6), min_size=150, max_size=150))
def test_numeric_parsers_match_python_reference(spark, texts):
    assert evaluate(spark, parsing.read_number, texts) == [
        plain.number(text) for text in texts
    ]
    assert evaluate(spark, parsing.read_quantity, texts) == [
        plain.quantity(text) for text in texts
    ]


fields = st.lists(st.text('a ,"\n\r\\é', max_size=4), min_size=1, max_size=4)


@few_examples
@given(
    st.lists(fields, min_size=40, max_size=40),
    st.sampled_from(["\n", "\r\n", "\n\r\n"]),
)
def test_csv_text_round_trips_fields(spark, records, ending):
    def quote_if_needed(field: str) -> str:
        can_omit_quotes = field and not set(field) & set(',"\r\n')
        return field if can_omit_quotes else '"' + field.replace('"', '""') + '"'

    def parse_csv(text_col):
        records_col = csv_text.records_of(text_col)
        fields_col = transform(records_col, csv_text.fields_of)
        return struct(
            csv_text.headers_of(text_col),
            fields_col,
            csv_text.field_counts(records_col),
        )

    text = "\ufeff" + ending.join(
        ",".join(map(quote_if_needed, record)) for record in records
    )
    [(headers, data_rows, field_counts)] = evaluate(spark, parse_csv, [text])
    assert [headers, *data_rows] == records
    assert field_counts == [len(record) for record in records[1:]]


def test_quote_inside_unquoted_field_is_literal(spark):
    text = 'a,b\nTV 32" up,1\nTV 40" up,2\n'
    assert evaluate(spark, csv_text.records_of, [text]) == [
        ['TV 32" up,1', 'TV 40" up,2']
    ]


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    [headers] = evaluate(spark, csv_text.headers_of, ['"' + 'a""\n' * 200_000 + '",b'])
    assert headers == ['a"\n' * 200_000, "b"]


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    amounts = [Decimal(n * 7919 % 100_003) / 10_000 for n in range(5000)]
    df = create_df(
        spark, schema_of(value=NUMBER), [{"value": float(amount)} for amount in amounts]
    )
    assert df.repartition(partitions).agg(money_sum("value")).first()[0] == float(
        sum(amounts)
    )


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([1e-9, 2e-9], 3e-9),
        ([1e308, 1.0], 1e308),
        ([math.nan, -math.inf, 2.0], 2.0),
        ([None], 0.0),
    ],
)
def test_money_sum_handles_extreme_magnitudes_and_skips_non_finite_values(
    spark, amounts, total
):
    assert evaluate(spark, money_sum, amounts, NUMBER) == [
        pytest.approx(total, rel=1e-15, abs=0)
    ]


@pytest.mark.parametrize(
    "grain, latest, last_complete",
    [
        (DAY, date(2024, 3, 1), (date(2024, 3, 1), date(2024, 3, 1))),
        (WEEK, date(2024, 1, 7), (date(2024, 1, 1), date(2024, 1, 7))),
        (WEEK, date(1969, 12, 27), (date(1969, 12, 15), date(1969, 12, 21))),
        (MONTH, date(2024, 2, 29), (date(2024, 2, 1), date(2024, 2, 29))),
        (MONTH, date(1960, 1, 30), (date(1959, 12, 1), date(1959, 12, 31))),
    ],
)
def test_last_complete_period(spark, grain, latest, last_complete):
    def get_period_bounds(date_col):
        return struct(
            grain.start(grain.last_complete(date_col)),
            grain.end(grain.last_complete(date_col)),
        )

    assert evaluate(spark, get_period_bounds, [latest], DATE) == [last_complete]


def test_formats_timestamps_as_iso8601(spark):
    timestamps = [datetime(2024, 1, 5, 13, 8), datetime(2024, 1, 5, 13, 8, 1, 250_000)]
    data_type = TimestampNTZType()
    formatted = evaluate(
        spark, lambda column: format_iso8601(column, data_type), timestamps, data_type
    )
    assert formatted == [timestamp.isoformat() for timestamp in timestamps]
