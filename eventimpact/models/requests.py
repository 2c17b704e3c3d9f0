"""Build price requests for each ticker and race, and match them to daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, unix_date

from eventimpact.functions.dates import add_business_days
from eventimpact.functions.parsing import parse_iso_date
from eventimpact.models.keys import HISTORY_KEY, HISTORY_BAR_KEY, SPONSOR_EVENT_KEY
from eventimpact.operators.intervals import with_run_number
from eventimpact.operators.joins import HotKeys, range_join, skew_join

WINDOW_DAYS = 5
# Upper bound on the calendar days from a race to either end of its window, including weekends.
MAX_WINDOW_CALENDAR_DAYS = WINDOW_DAYS + 2 * (WINDOW_DAYS // 5 + 1)
WINDOW_COLUMNS = ["start_date", "end_date"]
SPONSORSHIP_KEYS = ["constructor", "yfinance_ticker"]
# Only used to size the salting of skewed teams and tickers; does not affect results.
ESTIMATED_RACES_PER_TEAM = 25


def with_event_window(
    events: DataFrame, days_before: int = WINDOW_DAYS, days_after: int = WINDOW_DAYS
) -> DataFrame:
    """Add the window of business days around ``race_date``. ``end_date`` is exclusive."""
    race_date = col("race_date")
    start = add_business_days(race_date, -days_before)
    end = add_business_days(race_date, days_after + 1)
    return events.withColumns({"start_date": start, "end_date": end})


def get_team_race_dates(raw_results: DataFrame) -> DataFrame:
    """Return the distinct teams and race dates in raw results. Unparseable dates become null."""
    raw_pairs = raw_results.select("constructor", "date")
    return raw_pairs.select(
        "constructor", parse_iso_date("date").alias("race_date")
    ).distinct()


def get_listed_tickers(sponsors: DataFrame) -> DataFrame:
    """Return the distinct ``display_name`` and ``ticker`` pairs in the sponsor list."""
    return (
        sponsors.select(SPONSORSHIP_KEYS)
        .dropna()
        .distinct()
        .toDF("display_name", "ticker")
    )


def shared_tickers(sponsorships: DataFrame) -> HotKeys:
    """Find tickers that sponsor enough teams that joins on their requests need salting."""
    return HotKeys(sponsorships, ["ticker"], fan_out=ESTIMATED_RACES_PER_TEAM)


def find_skewed_teams(sponsorships: DataFrame) -> HotKeys:
    """Find teams with enough sponsors that the join building their requests needs salting."""
    return HotKeys(sponsorships, ["display_name"], fan_out=ESTIMATED_RACES_PER_TEAM)


def with_listed_currency(sponsorships: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Add the currency from each ticker's first line in the sponsor list, regardless of team."""
    currencies = sponsors.groupBy(col("yfinance_ticker").alias("ticker")).agg(
        min_by("currency", "line_no").alias("currency")
    )
    return skew_join(sponsorships, currencies, ["ticker"], "left")


def build_team_windows(team_race_dates: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the race dates of known teams, with the display name and event window."""
    return with_event_window(team_race_dates.dropna().join(teams, "constructor"))


def build_price_requests(
    team_race_dates: DataFrame, teams: DataFrame, sponsors: DataFrame
) -> DataFrame:
    """Build one request per team, race date and sponsor, skipping unknown and unsponsored teams."""
    sponsorships = get_listed_tickers(sponsors)
    with_currency = with_listed_currency(sponsorships, sponsors)
    requests = find_skewed_teams(sponsorships).join(
        with_currency, build_team_windows(team_race_dates, teams)
    )
    return requests.select(*HISTORY_KEY, "display_name", "currency", *WINDOW_COLUMNS)


def get_sponsor_events(requests: DataFrame) -> DataFrame:
    """Return each ticker's distinct race dates and windows, at most one per calendar day."""
    return requests.select(*SPONSOR_EVENT_KEY, *WINDOW_COLUMNS).distinct()


def build_fetch_ranges(requests: DataFrame) -> DataFrame:
    """Merge each ticker's request windows into the fewest date ranges that cover them exactly."""
    windows = requests.groupBy("ticker", *WINDOW_COLUMNS).agg(
        count("*").alias("n_requests")
    )
    start = unix_date("start_date")
    end = unix_date("end_date")
    return (
        with_run_number(windows, ["ticker"], start, end, 0, "range_no")
        .groupBy("ticker", "range_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("n_requests").alias("n_requests"),
        )
        .drop("range_no")
    )


def window_bars(
    requests: DataFrame, bars: DataFrame, skewed_tickers: HotKeys
) -> DataFrame:
    """Return the bars in each request's window, including weekends as some markets trade on Sundays."""
    joined = range_join(requests, bars, skewed_tickers, "ticker_date")
    return joined.select(
        *HISTORY_BAR_KEY, "currency", "open", "close", "high", "low", "volume"
    )


def compute_request_coverage(
    requests: DataFrame, bars: DataFrame, skewed_tickers: HotKeys
) -> DataFrame:
    """Count each request's bars and flag whether it has bars both before and after the race."""
    trading_days = bars.select("ticker", "ticker_date")
    joined = range_join(
        requests, trading_days, skewed_tickers, "ticker_date", keep_unmatched=True
    )
    two_sided = expr(
        "(min(ticker_date) < race_date AND max(ticker_date) > race_date) IS TRUE"
    )
    return joined.groupBy(*HISTORY_KEY, "display_name", *WINDOW_COLUMNS).agg(
        count("ticker_date").alias("n_bars"), two_sided.alias("two_sided")
    )
