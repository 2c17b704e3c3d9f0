import csv
import json

import pytest

from eventimpact.errors import MissingTableError
from eventimpact.sources import bars, payloads
from eventimpact.sources.landing import read_source
from eventimpact.sources.queries import scan_requested_prices
from eventimpact.sources.sponsor_csv import read_sponsor_csv, write_sponsor_csv
from tests.builders import (
    make_calendar_payload,
    day,
    make_price_bar,
    utc_timestamp,
    write_source_tables,
    payload,
    race,
    make_races_body,
    make_results_payload,
    make_source_df,
    make_sponsor_row,
)
from tests.support import assert_same_table, to_sorted_rows

AS_OF = day("2026-03-10")
EMPTY_RACES_BODY = make_races_body([])


def checked(spark, rows):
    return payloads.validate_payloads(
        make_source_df(spark, "api_payloads", rows), AS_OF
    )


def test_body_must_be_complete_json_object_with_expected_array(spark):
    # Synthetic response bodies, deliberately malformed.
    invalid = [
        None,
        "",
        "null",
        EMPTY_RACES_BODY[:-1],
        EMPTY_RACES_BODY + "x",
        EMPTY_RACES_BODY * 2,
        f"{EMPTY_RACES_BODY},{EMPTY_RACES_BODY}",
        f"[{EMPTY_RACES_BODY}]",
    ]
    invalid += [
        EMPTY_RACES_BODY.replace('"', "'"),
        EMPTY_RACES_BODY.lower(),
        EMPTY_RACES_BODY.replace("[]", '"[]"'),
        EMPTY_RACES_BODY + "]",
    ]
    valid = [
        EMPTY_RACES_BODY,
        f" \n{EMPTY_RACES_BODY}\n",
        make_races_body([1, None, {"Results": "none"}]),
    ]
    df = checked(spark, [payload("races", body) for body in invalid + valid]).orderBy(
        "payload_id"
    )
    assert [row.verdict for row in df.collect()] == ["bad_body"] * len(invalid) + [
        None
    ] * len(valid)


def test_json_numbers_preserve_original_text(spark):
    tokens = ["1.50", "1E5", "-0", "7", "-12", "0.1234567890123456789012", "2e-3"]
    results_json = ", ".join(
        f'{{"note": "a \\" 1.0 \\\\", "position":{token}}}' for token in tokens
    )
    race_json = f'{{"round": 1.0, "raceName": "GP: 2.50", "Results": [{results_json}]}}'
    payloads_df = checked(
        spark, [payload("results", EMPTY_RACES_BODY.replace("[]", f"[{race_json}]"), 1)]
    )
    rows = (
        payloads.explode_results(payloads_df)
        .select("round", "race_name", "position")
        .collect()
    )
    assert rows == [("1.0", "GP: 2.50", token) for token in tokens]


def test_verdict_reports_first_failed_validation(spark):
    rows = [
        payload("races ", None, season=2027, http_status=500),
        payload("RACES", None, season=2027, http_status=500),
        payload("races", None, http_status=None),
        payload("constructors", EMPTY_RACES_BODY),
    ]
    verdicts = [
        row.verdict for row in checked(spark, rows).orderBy("payload_id").collect()
    ]
    assert verdicts == ["bad_endpoint", "future_year", "http_error", "bad_body"]


def test_current_payloads_selects_latest_valid_payload(spark):
    first = payload("races", EMPTY_RACES_BODY)
    tied = payload("Races", EMPTY_RACES_BODY)
    stale = payload("races", EMPTY_RACES_BODY, fetched_at=utc_timestamp("2026-01-01"))
    invalid = payload("races", "", fetched_at=utc_timestamp("2026-05-01"))
    current_df = payloads.current_payloads(
        checked(spark, [first, tied, stale, invalid])
    )
    assert [row.payload_id for row in current_df.collect()] == [tied["payload_id"]]


def test_results_are_included_through_latest_completed_round(spark):
    rows = [
        make_calendar_payload(
            race(1, "2026-06-01"), race(2, "2026-03-10"), race(3, "2026-03-11")
        ),
        *[
            make_results_payload(n, "TBC", "GP", [("d", "red", n)])
            for n in (0, 1, 2, 3)
        ],
        make_results_payload(1, "2025-03-01", "GP", [("d", "red", 9)], season=2025),
    ]
    results_df = payloads.get_completed_results(
        payloads.current_payloads(checked(spark, rows)), AS_OF
    )
    assert to_sorted_rows(results_df.select("position", "date")) == [
        ("1", "TBC"),
        ("2", "TBC"),
    ]


def test_filter_payloads_matches_round_and_validates_arguments(spark):
    season_payload = payload("Results", EMPTY_RACES_BODY)
    round_payload = payload("results", EMPTY_RACES_BODY, 3)
    df = make_source_df(
        spark,
        "api_payloads",
        [season_payload, round_payload, payload("races", EMPTY_RACES_BODY)],
    )
    for race_round, expected in ((None, season_payload), (3, round_payload)):
        actual = payloads.filter_payloads(
            df, 2026, "RESULTS", AS_OF, race_round
        ).collect()
        assert [row.payload_id for row in actual] == [expected["payload_id"]]
    with pytest.raises(ValueError, match="endpoint"):
        payloads.filter_payloads(df, 2026, "laps", AS_OF)
    with pytest.raises(ValueError, match="future"):
        payloads.filter_payloads(df, 2027, "races", AS_OF)


@pytest.mark.parametrize(
    ("n_ranges", "closes"), [(8, [1, 2]), (2, [0, 1, 2]), (1, [0, 1, 2, 3])]
)
def test_outlier_windows_do_not_widen_scan(
    spark, tmp_path, monkeypatch, n_ranges, closes
):
    monkeypatch.setattr(bars, "MAX_SCAN_RANGES", n_ranges)
    timestamps = ["2026-02-20", "2026-03-01T15:00", "2026-03-04T04:59", "2026-03-20"]
    price_bars = [
        make_price_bar(ticker, ts, n)
        for n, ts in enumerate(timestamps)
        for ticker in ("T", "OTHER")
    ]
    start_dates = "DATE '2026-03-02', DATE '1999-01-01', DATE '9999-12-31'"
    windows_df = spark.sql(
        f"SELECT 'T' AS ticker, explode(array({start_dates})) AS start_date"
    )
    feed_df = read_source(
        spark, write_source_tables(tmp_path, price_bars=price_bars), "price_bars"
    )
    filtered_df = bars.prefilter_deliveries(
        feed_df, windows_df.selectExpr("*", "start_date + 2 AS end_date")
    )
    assert [close for (close,) in to_sorted_rows(filtered_df.select("close"))] == closes


def test_requested_prices_use_local_dates_and_report_missing_tickers(spark, tmp_path):
    timestamps = ["2026-03-01T14:59", "2026-03-01T15:00", "2026-03-02T15:00"]
    price_bars = [
        make_price_bar("T", ts, n, exchange="East") for n, ts in enumerate(timestamps)
    ]
    exchange = {"exchange": "East", "time_zone": "Asia/Tokyo"}
    data_dir = write_source_tables(
        tmp_path, price_bars=price_bars, exchanges=[exchange]
    )
    monday = day("2026-03-02")

    def scan_until(end_date):
        prices_df = scan_requested_prices(
            spark, data_dir, ["T", "t", "T", None], monday, end_date
        )
        return to_sorted_rows(
            prices_df.select("ticker", "ticker_date", "status", "close")
        )

    assert scan_until(day("2026-03-03")) == [
        ("T", monday, "ok", 1),
        ("t", None, "no_data", None),
    ]
    assert scan_until(monday) == [(ticker, None, "no_data", None) for ticker in "Tt"]


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    values = [
        "0012",
        "1E5",
        "NA",
        "NULL",
        " a ",
        'a,"b"',
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "\r",
    ]
    values += [
        "a\r\nb",
        "\n",
        "é\U0001f3ce",
        "#",
        "\ufeffa",
        "\0",
        "x" * 30_000,
        "sponsor",
        None,
    ]
    rows = [
        make_sponsor_row(value, value, sponsor=value, currency=value)
        for value in values
    ]
    df = make_source_df(spark, "sponsors", rows)
    write_sponsor_csv(df.repartition(3), str(tmp_path / "csv"))
    loaded_df = read_sponsor_csv(spark, str(tmp_path / "csv"))
    assert (loaded_df.count(), to_sorted_rows(loaded_df)) == (
        len(values),
        to_sorted_rows(df),
    )


def test_plain_csv_rows_are_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "list.csv"
    header = "constructor,sponsor,ticker,exchange,yfinance_ticker,currency"
    path.write_bytes(
        f'{header}\r\nRed,"Z, Inc.",007,East,007.E,JPY\r\nBlue,A,,,A,USD\r\n'.encode()
    )
    assert to_sorted_rows(read_sponsor_csv(spark, str(path))) == [
        (1, "Red", "Z, Inc.", "007", "East", "007.E", "JPY"),
        (2, "Blue", "A", None, None, "A", "USD"),
    ]
    path.write_text(
        header.replace("sponsor,ticker", "ticker,sponsor") + "\na,b,c,d,e,f\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_sponsor_csv(spark, str(path)).collect()


def test_read_source_supports_json_lines_and_csv(spark, tmp_path):
    payload_rows = [
        make_calendar_payload(race(1, "2026-03-08")),
        payload("races", None, http_status=None),
    ]
    lines = [json.dumps(payload_row, default=str) for payload_row in payload_rows]
    (tmp_path / "api_payloads.json").write_text("\n".join(lines))
    bar_df = make_source_df(
        spark, "price_bars", [make_price_bar("007", "2026-03-09", 1.5)]
    )
    with open(tmp_path / "price_bars.csv", "w") as file:
        (row,) = bar_df.toArrow().to_pylist()
        csv.writer(file).writerows(
            [row, {**row, "bar_ts": "2026-03-09T00:00:00"}.values()]
        )

    expected_df = make_source_df(spark, "api_payloads", payload_rows)
    assert_same_table(read_source(spark, str(tmp_path), "api_payloads"), expected_df)
    assert_same_table(read_source(spark, str(tmp_path), "price_bars"), bar_df)
    with pytest.raises(MissingTableError, match="teams"):
        read_source(spark, str(tmp_path), "teams")
