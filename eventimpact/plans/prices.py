"""Price ingestion by team and race date, shared by the load and repair jobs."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventimpact.dataset import Dataset
from eventimpact.functions.parsing import parse_iso_date
from eventimpact.models.keys import HISTORY_KEY, HISTORY_BAR_KEY
from eventimpact.models.requests import build_price_requests, window_bars
from eventimpact.models.staging import to_raw_prices, to_window_bars
from eventimpact.models.tables import (
    MISSING_PRICES,
    RAW_PRICES,
    STAGED_PRICES,
    UNKNOWN_TEAMS,
)
from eventimpact.models.teams import filter_unknown_teams, require_known_teams
from eventimpact.operators.joins import HotKeys, split_by_hash
from eventimpact.plans.transform import refresh_models
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.store import Transaction


class PriceFetch:
    """Price requests and bars for the distinct (constructor, race_date) pairs in ``team_dates``.

    ``team_dates`` is read multiple times. In strict mode, an unknown team raises an error here,
    before anything is written to the store.
    """

    def __init__(self, data: Dataset, team_dates: DataFrame):
        if data.strict:
            require_known_teams(team_dates, data.teams)
        self.data = data
        self.pairs = team_dates
        self.requests = materialize(
            build_price_requests(team_dates, data.teams, data.sponsors)
        )
        self.bars = window_bars(
            self.requests, data.bars_for(self.requests), data.shared_tickers
        )
        self._renewed = team_dates

    def write(self, txn: Transaction, retired: DataFrame | None = None) -> None:
        """Delete all raw prices for the ``retired`` pairs, then append the fetched bars.

        After this call, ``bars`` reads from the written data.
        """
        if retired is not None:
            self._renewed = self.pairs.unionByName(retired)
            delete_prices(txn, retired)
        txn.append(RAW_PRICES, to_raw_prices(self.bars))
        self.bars = to_window_bars(txn.last_written(RAW_PRICES))

    def upsert(self, txn: Transaction) -> None:
        """Upsert the bars into the raw prices by history key and date."""
        self.bars = materialize(self.bars)
        delete_prices(txn, self.bars.select(HISTORY_BAR_KEY))
        self.write(txn)

    def report(self, txn: Transaction) -> None:
        """Refresh the missing-price and unknown-team reports.

        Entries for written pairs are upserted, and entries for retired pairs are deleted.
        """
        missing_prices = self.requests.join(
            self.bars.select(HISTORY_KEY).distinct(), HISTORY_KEY, "left_anti"
        )
        unknown_teams = filter_unknown_teams(self.pairs, self.data.teams)
        run_concurrently(
            txn.spark,
            partial(txn.upsert, MISSING_PRICES, missing_prices, self._renewed),
            partial(txn.upsert, UNKNOWN_TEAMS, unknown_teams, self._renewed),
        )


def finalize_load(txn: Transaction, data: Dataset, *fetches: PriceFetch | None) -> None:
    """Refresh staging, the mart and the reports to match the transaction's raw tables."""

    def update_reports() -> None:
        for fetch in filter(None, fetches):
            fetch.report(txn)

    run_concurrently(
        txn.spark, partial(refresh_models, txn, data.strict), update_reports
    )


def delete_prices(txn: Transaction, keys_df: DataFrame) -> None:
    """Delete the raw prices that match a row of ``keys_df``, parsing dates as staging does.

    ``keys_df`` contains constructor and race_date, and optionally ticker and ticker_date to
    narrow the match. Only month partitions with matching prices are rewritten, and prices for
    other races are copied without a shuffle.
    """
    if not txn.folders(RAW_PRICES):
        return
    delete_keys = keys_df.dropna().withColumnRenamed("race_date", "_race_date")

    def split_prices(months: Collection[str]) -> tuple[DataFrame, DataFrame]:
        date_cols = {
            "_race_date": parse_iso_date("race_date"),
            "ticker_date": col("date").cast("date"),
        }
        typed_prices = txn.read(RAW_PRICES, months).withColumns(date_cols)
        return split_by_hash(typed_prices, delete_keys, ["constructor", "_race_date"])

    candidate_prices, _ = split_prices(STAGED_PRICES.partitions_of(keys_df.dropna()))
    skewed_teams = HotKeys(candidate_prices, ["constructor"])
    extra_join_keys = [name for name in delete_keys.columns if name != "constructor"]
    if months := RAW_PRICES.partitions_of(
        skewed_teams.join(candidate_prices, delete_keys, "left_semi", extra_join_keys)
    ):
        affected_prices, unaffected_prices = split_prices(months)
        retained_prices = skewed_teams.join(
            affected_prices, delete_keys, "left_anti", extra_join_keys
        )
        output_df = unaffected_prices.unionByName(
            retained_prices.hint("rebalance", "_race_date")
        )
        txn.replace(RAW_PRICES, output_df, months, clustered=True)
