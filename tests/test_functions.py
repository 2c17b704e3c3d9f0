import math
import random
import re
from datetime import date, timedelta

import pandas as pd
from pyspark.sql.functions import array, col, from_utc_timestamp

from eventimpact.functions.aggregates import deterministic_sum
from eventimpact.functions.dates import add_business_days, is_iana_timezone, utc_date
from eventimpact.functions.parsing import parse_iso_date, parse_unsigned_int
from eventimpact.functions.prices import (
    change_label,
    direction,
    finish_band,
    finite_or_null,
    percent_change,
    format_two_decimals,
)
from eventimpact.models.requests import MAX_WINDOW_CALENDAR_DAYS, with_event_window
from tests.builders import day, utc_timestamp


def evaluate_column(spark, data_type, values, column):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(column).collect()]


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    valid = {"7": 7, " 07 ": 7, "0": 0, "999999999": 999_999_999}
    invalid = [
        "",
        " ",
        "R",
        "3=",
        "+1",
        "-1",
        "1.0",
        "1 2",
        "1234567890",
        "７",
        "1\n",
        "\t1",
        None,
    ]
    expected = [*valid.values()] + [None] * len(invalid)
    assert (
        evaluate_column(spark, "string", [*valid, *invalid], parse_unsigned_int("x"))
        == expected
    )


def test_parse_iso_date_matches_strict_parser_on_malformed_input(spark):
    def parse_strict(text):
        try:
            match = re.fullmatch(r" *([0-9]{4}-[0-9]{2}-[0-9]{2}) *", text)
            return match and date.fromisoformat(match[1])
        except ValueError:
            return None

    # Fuzz the parser with randomly corrupted synthetic dates.
    rng = random.Random(0)
    inputs = ["2024-02-29", "2026-02-29", "0000-01-01", "0001-01-01"]
    for _ in range(20_000):
        chars = list(rng.choice(["2026-03-08", "2025-12-31", " 2024-02-10 "]))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*"0139-+ T\t\n\0é７:", ""]
            )
        inputs.append("".join(chars))
    assert evaluate_column(spark, "string", inputs, parse_iso_date("x")) == [
        parse_strict(text) for text in inputs
    ]


def test_add_business_days_matches_pandas(spark):
    dates = [date(2025, 12, 20) + timedelta(n) for n in range(21)]
    offsets = range(-12, 13)
    shifted = array(*[add_business_days(col("x"), n) for n in offsets if n])
    expected = [
        [(start + pd.offsets.BDay(n)).date() for n in offsets if n] for start in dates
    ]
    assert evaluate_column(spark, "date", dates, shifted) == expected


def test_event_windows_stay_within_max_calendar_days(spark):
    race_dates = spark.createDataFrame(
        [(date(2026, 3, n),) for n in range(2, 9)], "race_date date"
    )
    windows = with_event_window(race_dates).collect()
    assert windows[-1][1:] == (day("2026-03-02"), day("2026-03-16"))
    assert (
        max((w.race_date - w.start_date).days for w in windows)
        <= MAX_WINDOW_CALENDAR_DAYS
    )
    assert (
        max((w.end_date - w.race_date).days - 1 for w in windows)
        == MAX_WINDOW_CALENDAR_DAYS
    )


def test_local_dates_respect_timezone_and_dst(spark):
    cases = [
        ("2026-03-08T15:00", "Asia/Tokyo", "2026-03-09"),
        ("2026-03-08T15:00", "UTC", "2026-03-08"),
        ("2026-01-05T04:30", "America/New_York", "2026-01-04"),
        ("2026-07-06T04:30", "America/New_York", "2026-07-06"),
        ("1969-12-31T23:59:59.5", "UTC", "1969-12-31"),
    ]
    df = spark.createDataFrame(
        [(utc_timestamp(ts), tz) for ts, tz, _ in cases], "t timestamp, z string"
    )
    actual = df.select(utc_date(from_utc_timestamp("t", col("z")))).collect()
    assert [value for (value,) in actual] == [day(expected) for *_, expected in cases]


def test_is_iana_timezone_accepts_only_named_zones(spark):
    zones = ["Asia/Tokyo", "UTC", "EST", "+09:00", "Tokyo", ""]
    assert (
        evaluate_column(spark, "string", zones, is_iana_timezone(col("x")))
        == [True] * 3 + [False] * 3
    )


def test_non_finite_prices_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.0, -1.0]
    assert evaluate_column(spark, "double", values, finite_or_null("x")) == [
        None
    ] * 4 + [0.0, -1.0]


def test_percent_change_is_null_for_zero_or_null_base(spark):
    df = spark.createDataFrame(
        [(50.0, 40.0), (0.0, 1.0), (None, 1.0)], "a double, b double"
    )
    assert [c for (c,) in df.select(percent_change("a", "b")).collect()] == [
        -20.0,
        None,
        None,
    ]


def test_labels_match_python_float_rounding(spark):
    rng = random.Random(0)
    values = [0.125, 0.375, 0.005, 1.005, 2.675, -0.001, 1234567.891, 99.995]
    values += [round(rng.uniform(-50, 50), 3) for _ in range(5_000)]
    values += [1e15 + 0.125, -(2.0**46), 2.0**63, 1e23, 1.7976931348623157e308]
    values += [
        rng.uniform(-1, 1) * 10.0**exponent
        for exponent in [*range(10, 20)] * 30 + [99, 200]
    ]
    assert evaluate_column(spark, "double", values, format_two_decimals("x")) == [
        f"{v:.2f}" for v in values
    ]
    assert evaluate_column(spark, "double", [-0.001, None], change_label("x")) == [
        "-0.00%",
        None,
    ]


def test_deterministic_sum_is_order_independent_for_mixed_magnitudes(spark):
    values = [1e17, 0.25, -1e17, 3e30, 1.5, -3e30]
    for ordering in (values, sorted(values)):
        assert evaluate_column(
            spark, "double", ordering, deterministic_sum(col("x"))
        ) == [1.75]


def test_direction_is_green_only_for_gains(spark):
    values = [0.1, 0.0, -0.1, None, math.nan]
    assert (
        evaluate_column(spark, "double", values, direction("x"))
        == ["green"] + ["red"] * 4
    )


def test_maps_positions_to_finish_bands(spark):
    bands = {
        0: "other",
        1: "win",
        3: "podium",
        4: "top_ten",
        11: "other",
        None: "unplaced",
    }
    assert evaluate_column(spark, "int", bands, finish_band("x")) == list(
        bands.values()
    )
