from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import dates, log_fields, money, numbers, text
from tests.support import frame


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, data_type, cases):
        df = frame(spark, f"value {data_type}", [(value,) for value in cases])
        results = [result for (result,) in df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_to_cents_rounds_half_away_from_zero(check):
    cases = {
        1.005: 101,
        -1.005: -101,
        2.675: 268,
        0.125: 13,
        59.970000000000006: 5997,
        1.0049: 100,
    }
    check(
        money.to_cents,
        "double",
        cases | dict.fromkeys([None, float("nan"), float("-inf")]),
    )
    check(money.to_cents, "float", {80.99: 8099, 99.99: 9999, 100.0: 10000})


def test_to_cents_matches_decimal_rounding(check):
    rng = Random(1)
    amounts = [
        Decimal(rng.randint(-(10**digits), 10**digits)) / 1000
        for digits in [4, 12] * 500
    ]
    cases = {float(a): int((a * 100).to_integral_value(ROUND_HALF_UP)) for a in amounts}
    check(money.to_cents, "double", cases)


def test_mean_cents_rounds_half_away_from_zero(check):
    cases = {6: 2, 5: 1, -6: -2, -5: -1, 0: 0, 4 * 10**17 + 2: 10**17 + 1}
    check(lambda total: money.mean_cents(total, lit(4)), "bigint", cases)


def test_parse_integer_requires_ascii_digits_and_int64_range(check):
    valid = {
        " +007 ": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 30: 0,
    }
    invalid = [
        str(2**63),
        "",
        " ",
        "1.0",
        "1e3",
        "\t1",
        "1\n",
        "1 2",
        "٣",
        "1_0",
        "+",
        "1L",
    ]
    check(numbers.parse_integer, "string", valid | dict.fromkeys(invalid))


def test_parse_price_rounds_exactly(check):
    valid = {
        " 4.25E1 ": "42.50",
        "19.125": "19.13",
        "-19.125": "-19.13",
        "1.004" + "9" * 60: "1.00",
        "5.": "5.00",
        "+.5": "0.50",
        "1e-999999999": "0.00",
        "0e999999999999": "0.00",
        "999999999." + "9" * 40: "1000000000.00",
    }
    invalid = [
        "1e9",
        "-1000000000",
        "1e999999999",
        "NaN",
        "Infinity",
        "12,99",
        "",
        ".",
        "1d",
        "1e",
    ]
    cases = {field: Decimal(price) for field, price in valid.items()} | dict.fromkeys(
        invalid
    )
    check(numbers.parse_price, "string", cases)


def test_floor_division_is_exact(check):
    values = [0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63)]
    check(
        lambda value: numbers.floor_div(value, 7),
        "bigint",
        {value: value // 7 for value in values},
    )


@pytest.mark.parametrize(
    "zone, day", [("UTC", 29), ("America/New_York", 29), ("America/Los_Angeles", 28)]
)
def test_epoch_ms_to_date_uses_given_time_zone(check, zone, day):
    cases = {1375070400000: date(2013, 7, day), None: None}
    check(lambda millis: dates.epoch_ms_to_date(millis, zone), "bigint", cases)


def test_epoch_ms_to_date_handles_utc_day_boundaries(check):
    cases = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        253402300799999: date(9999, 12, 31),
    }
    check(dates.epoch_ms_to_date, "bigint", cases)


def test_floor_time_ignores_session_time_zone(check):
    dst_gap_timestamp = datetime(2014, 9, 28, 3, 10)
    timestamps = [
        datetime(2014, 7, 1, 9, 59, 59, 999000),
        datetime(1960, 1, 1, 0, 0, 1),
    ]
    cases = {
        ts: ts.replace(minute=0, second=0, microsecond=0)
        for ts in [*timestamps, dst_gap_timestamp]
    }
    check(lambda ts: dates.floor_time(ts, timedelta(hours=1)), "timestamp_ntz", cases)


def test_period_key_truncates_without_validating_dates(check):
    month_cases = {
        "2014-07-03 00:00": "2014-07",
        "2014/07/09 1-2": "2014/07/09",
        "7-9": "7-9",
        " x": "",
    }
    check(lambda value: dates.period_key(value, "month"), "string", month_cases)
    check(
        lambda value: dates.period_key(value, "year"),
        "date",
        {date(2014, 7, 3): "2014"},
    )
    with pytest.raises(ValueError, match="grain"):
        dates.period_key(col("value"), "week")


def test_highlight_treats_regex_metacharacters_as_literals(check):
    cases = {
        "a.b axb a.b \t\r\v\f": "$1a.b\\ axb $1a.b\\",
        " a.b\u00a0": " $1a.b\\\u00a0",
        " ": "",
    }
    check(lambda line: text.highlight(line, "a.b", "$1", "\\"), "string", cases)


def test_count_occurrences_counts_non_overlapping_matches(check):
    check(
        lambda line: text.count_occurrences(line, lit("éé")),
        "string",
        {"ééééé": 2, "e": 0},
    )


def test_pad_right_counts_code_points_and_never_truncates(check):
    check(
        lambda value: text.pad_right(value, 3),
        "string",
        {"🌿": "🌿  ", "": "   ", "long": "long"},
    )


def test_log_field_extraction(check):
    order_cases = {
        "a order=007x": 7,
        "a order=x order=5": None,
        "reorder=5": None,
        " order=" + "1" * 19: None,
    }
    check(log_fields.named_order, "string", order_cases)
    check(
        log_fields.duration_ms,
        "string",
        {" took=5s took=9ms took=1ms": 9, "took=9ms": None},
    )
    exception_cases = {
        "Exceptions, a.IOException: BException": "IOException",
        "exception": None,
    }
    check(log_fields.exception_name, "string", exception_cases)
    check(
        log_fields.frame_name,
        "string",
        {"\tat a.b(c(1))": "a.b", "\tat ": "", " at a.b": None},
    )
